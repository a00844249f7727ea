"""Star loads that store tables, and the checks run on what they stored.

* :func:`load_star_keyed`     - merges dimensions into stored tables by key and
  appends plays with ids after the stored maximum.
* :func:`load_star_warehouse` - stages typed copies, then appends distinct
  inserts; every run appends.
* :func:`load_star_lake`      - replaces partitioned Parquet folders.
* :func:`refresh_star`        - reloads staging, replaces fact and dimensions,
  then fails the run if a table is empty (after writing its report).

Replaced tables are written beside the old ones and take their place together at the
end of a load (see :mod:`tablewright.operators.snapshots`); :func:`stored_folder` tells
where a table is.  A load that fails midway leaves them as they were.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewright.functions.time import epoch_exact
from tablewright.operators.checks import (
    check_constraints,
    check_non_empty,
    check_non_empty_paths,
    check_output_exists,
    check_sql,
    raise_on_failure,
)
from tablewright.operators.ids import running_sums
from tablewright.operators.sinks import (
    create_table,
    load_append,
    load_replace,
    parquet_partitioned,
    read_parquet_or_none,
)
from tablewright.operators.small_folders import read_small_folders
from tablewright.operators.snapshots import Snapshot, stored_folder
from tablewright.plans import star
from tablewright.plans.playlog import user_rows
from tablewright.plans.star import CATALOG_ORDER, PLAY_ORDER, plays
from tablewright.session import materialize, scratch_path
from tablewright.sources.files import json_tree_scan
from tablewright.sources.tables import EVENT_FIELDS_DDL, SONG_FIELDS_DDL, read_table

KEYED_SCHEMAS = {
    "songs": "song_id string, title string, artist_id string, year int, duration decimal(38,18)",
    "artists": "artist_id string, name string, location string, latitude decimal(38,18), longitude decimal(38,18)",
    "users": "user_id int, first_name string, last_name string, gender string, level string",
    "time": "start_time timestamp_ntz, hour int, day int, week int, month int, year int, weekday int",
    "songplays": "songplay_id bigint, start_time timestamp_ntz, user_id int, level string, song_id string, "
    "artist_id string, session_id int, location string, user_agent string",
}
STAR_TABLES = ["songs", "artists", "users", "time", "songplays"]


def _counts(spark: SparkSession, tables: dict[str, tuple[str, str]]) -> DataFrame:
    """(table, rows) for stored tables given as name -> (path, schema), counted from the files."""
    return _row_counts({name: spark.read.schema(schema).parquet(path) for name, (path, schema) in tables.items()})


def _row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    frames = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table"), "rows") for name, df in tables.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def stored_tables(spark: SparkSession, out: str, schemas: dict[str, str]) -> dict[str, tuple[str, str]]:
    """``(folder, schema)`` of stored star tables by name."""
    return {name: (stored_folder(spark, out, name), schema) for name, schema in schemas.items()}


# ---------------------------------------------------------------- keyed star


def _user_extremes(events: DataFrame) -> DataFrame:
    """Each playing user's first play with the names it shows, and the last with its level.

    What a later batch is compared with.
    """
    return user_rows(events).groupBy("user_id").agg(
        F.min(F.struct(*PLAY_ORDER, "first_name", "last_name", "gender")).alias("first"),
        F.max(F.struct(*PLAY_ORDER, "level")).alias("last"),
    )


def _add_new(rows: DataFrame, stored: DataFrame | None, key: str, path: str) -> None:
    """Append the rows whose key is not stored yet; stored rows are not written again."""
    fresh = rows if stored is None else rows.join(stored.select(key), key, "left_anti").select(*stored.columns)
    fresh.write.mode("append").parquet(path)


def load_star_keyed(spark: SparkSession, catalog: DataFrame, events: DataFrame, out: str) -> DataFrame:
    """Merge one batch of songs and plays into the keyed star under ``out``.

    Stored songs, artists and time rows keep their values and new ones are
    appended.  Users have the names of their first play and the level of their
    last, in play order, whichever batch brings them; the two plays are kept in
    ``user_plays``.  Plays are appended with ids continuing after the stored
    maximum.  Returns (table, rows) read back.
    """
    paths = {t: f"{out}/{t}" for t in STAR_TABLES if t != "users"}
    stored = {t: read_parquet_or_none(spark, path, KEYED_SCHEMAS[t]) for t, path in paths.items()}
    _add_new(star.dim_songs_first(catalog), stored["songs"], "song_id", paths["songs"])
    _add_new(star.dim_artists_first(catalog), stored["artists"], "artist_id", paths["artists"])
    _add_new(star.dim_time_keyed(events), stored["time"], "start_time", paths["time"])

    seen = _user_extremes(events)
    before = read_parquet_or_none(spark, stored_folder(spark, out, "user_plays"), seen.schema)
    if before is not None:
        seen = before.unionByName(seen).groupBy("user_id").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    users = Snapshot(spark, out)
    seen = users.write("user_plays", seen)
    users.write("users", seen.select("user_id", "first.first_name", "first.last_name", "first.gender", "last.level"))
    users.commit()

    start = 1
    if stored["songplays"] is not None:
        top = stored["songplays"].agg(F.max("songplay_id")).first()[0]
        start = 1 if top is None else top + 1
    songs_back = spark.read.schema(KEYED_SCHEMAS["songs"]).parquet(paths["songs"])
    artists_back = spark.read.schema(KEYED_SCHEMAS["artists"]).parquet(paths["artists"])
    fact = star.fact_plays_keyed_dims(events, songs_back, artists_back, start)
    fact.write.mode("append").parquet(paths["songplays"])
    return _counts(spark, stored_tables(spark, out, KEYED_SCHEMAS))


def load_star_files(spark: SparkSession, songs: str, logs: str, out: str) -> DataFrame:
    """Load the keyed star from folders of raw JSON song files and play logs, at any depth.

    Files take turns by path and rows by their place in the file.  Returns the
    stored songplays.
    """
    catalog = json_tree_scan(spark, songs, SONG_FIELDS_DDL, with_position=True, small_files=True)
    events = json_tree_scan(spark, logs, EVENT_FIELDS_DDL, with_position=True)
    load_star_keyed(spark, catalog, events, out)
    return spark.read.schema(KEYED_SCHEMAS["songplays"]).parquet(f"{out}/songplays")


# ------------------------------------------------------------ warehouse star

STAGING_EVENTS_SCHEMA = (
    "artist string, auth string, first_name string, gender string, item_in_session int, last_name string, "
    "length decimal(18,6), level string, location string, method string, page string, registration double, "
    "session_id int, song string, status int, ts bigint, user_agent string, user_id int"
)
STAGING_SONGS_SCHEMA = (
    "num_songs int, artist_id string, artist_latitude decimal(18,6), artist_longitude decimal(18,6), "
    "artist_location string, artist_name string, song_id string, title string, duration decimal(18,6), year int"
)
WAREHOUSE_SCHEMAS = {
    "staging_events": STAGING_EVENTS_SCHEMA,
    "staging_songs": STAGING_SONGS_SCHEMA,
    "songs": "song_id string, title string, artist_id string, year bigint, duration double",
    "artists": "artist_id string, name string, location string, latitude double, longitude double",
    "users": "user_id int, first_name string, last_name string, gender string, level string",
    "time": "start_time timestamp_ntz, hour int, day int, week int, month int, year int, weekday int",
    "songplays": "songplay_id bigint, start_time timestamp_ntz, user_id int, level string, song_id string, "
    "artist_id string, session_id int, location string, user_agent string",
}


def load_star_warehouse(spark: SparkSession, catalog: DataFrame, events: DataFrame, out: str) -> DataFrame:
    """Stage typed copies, then insert the five star tables from them; every run appends.

    Rows rejected by staging (overlong text) are appended to
    ``<out>/rejected_events`` and ``<out>/rejected_songs``.
    """
    paths = {t: f"{out}/{t}" for t in WAREHOUSE_SCHEMAS}
    staged_events = star.stage_events(events, "warehouse")
    staged_songs = star.stage_songs(catalog, "warehouse")
    staged_events.rows.write.mode("append").parquet(paths["staging_events"])
    staged_songs.rows.write.mode("append").parquet(paths["staging_songs"])
    staged_events.rejected.write.mode("append").parquet(f"{out}/rejected_events")
    staged_songs.rejected.write.mode("append").parquet(f"{out}/rejected_songs")

    stored_fact = read_parquet_or_none(spark, paths["songplays"], WAREHOUSE_SCHEMAS["songplays"])
    start = 0
    if stored_fact is not None:
        top = stored_fact.agg(F.max("songplay_id")).first()[0]
        start = 0 if top is None else top + 1
    fact = star.warehouse_fact_from_staging(staged_events.rows, staged_songs.rows, start)
    inserts = {
        **star.dims_from_staging(staged_events.rows, staged_songs.rows),
        "time": star.dim_time_all_events(staged_events.rows),
        "songplays": fact,
    }
    for name, df in inserts.items():
        df.write.mode("append").parquet(paths[name])
    return _counts(spark, {t: (paths[t], WAREHOUSE_SCHEMAS[t]) for t in WAREHOUSE_SCHEMAS})


# ----------------------------------------------------------------- lake star

LAKE_SCHEMAS = {
    "songs": "song_id string, title string, artist_id string, year bigint, duration double",
    "artists": "artist_id string, name string, location string, latitude double, longitude double",
    "users": "user_id string, first_name string, last_name string, gender string, level string",
    "time": "start_time timestamp_ntz, hour int, day int, week int, month int, year int, weekday int",
    "songplays": "songplay_id bigint, start_time timestamp_ntz, user_id string, level string, song_id string, "
    "artist_id string, session_id bigint, location string, user_agent string, year int, month int",
}
LAKE_PARTITIONS = {
    "songs": ["year", "artist_id"],
    "artists": [],
    "users": [],
    "time": ["year", "month"],
    "songplays": ["year", "month"],
}


def lake_star_frames(catalog: DataFrame, events: DataFrame) -> dict[str, DataFrame]:
    return {
        "songs": star.dim_songs_distinct(catalog),
        "artists": star.dim_artists_distinct(catalog),
        "users": star.dim_users_distinct(events, user_id_type="string", with_empty_ids=True),
        "time": star.dim_time_lake(events),
        "songplays": star.fact_plays_lake(events, catalog),
    }


def read_lake_table(spark: SparkSession, out: str, name: str, small_folders_by: list[str] | None = None) -> DataFrame:
    """A lake star table read back with its declared schema (partition columns typed).

    ``small_folders_by``: the columns that it has very many small folders by, if it has.
    """
    folder, schema = stored_folder(spark, out, name), StructType.fromDDL(LAKE_SCHEMAS[name])
    if small_folders_by:
        return read_small_folders(spark, folder, schema, small_folders_by)
    return spark.read.schema(schema).parquet(folder).select(*schema.names)


def load_star_lake(
    spark: SparkSession,
    catalog: DataFrame,
    events: DataFrame,
    out: str,
    partitions: dict[str, list[str]] | None = None,
) -> DataFrame:
    """Write the five lake tables under ``out``, replacing earlier output; (table, rows) read back."""
    layout = partitions or LAKE_PARTITIONS
    load, stored = Snapshot(spark, out), {}
    for name, df in lake_star_frames(catalog, events).items():
        by = layout.get(name) or []
        # An artist has few songs, so songs by artist lie in about as many folders as there are artists.
        stored[name] = load.write(name, df, by, small_folders="artist_id" in by)
    load.commit()
    return _row_counts(stored)


# -------------------------------------------------------------- refresh star

REFRESH_SCHEMAS = {
    "songplays": "playid string, start_time timestamp_ntz, userid int, level string, songid string, "
    "artistid string, sessionid int, location string, user_agent string",
    "users": "user_id int, first_name string, last_name string, gender string, level string",
    "songs": "song_id string, title string, artist_id string, year bigint, duration double",
    "artists": "artist_id string, name string, location string, latitude double, longitude double",
    "time": "start_time timestamp_ntz, hour int, day int, week int, month string, year int, weekday string",
}


def refresh_star(spark: SparkSession, catalog: DataFrame, events: DataFrame, out: str, fail: bool = True) -> DataFrame:
    """Reload staging, replace the fact and the dimensions from it, then check each table has rows.

    Rows with overlong text are kept in ``rejected_events`` and ``rejected_songs``.
    Returns (table, rows, passed), which is stored as ``quality`` too.  All tables
    change together at the end.  With ``fail`` the run then raises
    :class:`~tablewright.operators.checks.DataQualityError` if any table is empty.
    """
    load = Snapshot(spark, out)
    events_staged, songs_staged = star.stage_events(events, "refresh"), star.stage_songs(catalog, "refresh")
    load.write("rejected_events", events_staged.rejected)
    load.write("rejected_songs", songs_staged.rejected)
    se = load.write("staging_events", events_staged.rows)
    ss = load.write("staging_songs", songs_staged.rows)
    stored = {"songplays": load.write("songplays", star.refresh_fact_from_staging(se, ss))}
    tables = {**star.dims_from_staging(se, ss), "time": star.dim_time_refresh(stored["songplays"])}
    stored |= {name: load.write(name, rows) for name, rows in tables.items()}
    checks = check_non_empty(spark, stored)
    report = load.write("quality", checks.select(F.col("check").alias("table"), F.col("observed").alias("rows"), "passed"))
    load.commit()
    if fail:
        raise_on_failure(report, name="table")
    return report


# ----------------------------------------------------------------- replays


def upsert_replay_by_file(events: DataFrame) -> DataFrame:
    """Table sizes of the keyed load after each log file, applying files in name order.

    Keyed merges only ever add keys, so after file f the users and time tables
    hold the keys first seen in files up to f, and songplays every play up to f.
    Counting each key once at its first file and taking running sums over the
    per-file table gives every step without replaying the load.
    """
    p = plays(events)
    files = events.select("source_file").distinct()
    users = (
        p.where(F.col("userId") != "").groupBy("userId").agg(F.min("source_file").alias("source_file"))
        .groupBy("source_file").agg(F.count(F.lit(1)).alias("_users"))
    )
    times = (
        p.groupBy(epoch_exact("ts").alias("_t")).agg(F.min("source_file").alias("source_file"))
        .groupBy("source_file").agg(F.count(F.lit(1)).alias("_time"))
    )
    facts = p.groupBy("source_file").agg(F.count(F.lit(1)).alias("_plays"))
    per_file = files.join(users, "source_file", "left").join(times, "source_file", "left").join(
        facts, "source_file", "left"
    ).na.fill(0, ["_users", "_time", "_plays"])
    sums = running_sums(per_file, ["_users", "_time", "_plays"], "source_file")
    return sums.select(
        "source_file", F.col("_users").alias("users"), F.col("_time").alias("time"), F.col("_plays").alias("songplays")
    )


# ---------------------------------------------------------------------- jobs


def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, root, "song_catalog"), read_table(spark, root, "event_log")


def star_load_keyed_job(spark: SparkSession, root: str) -> DataFrame:
    return load_star_keyed(spark, *_inputs(spark, root), scratch_path(spark, "star_keyed"))


def star_load_warehouse_job(spark: SparkSession, root: str) -> DataFrame:
    return load_star_warehouse(spark, *_inputs(spark, root), scratch_path(spark, "star_warehouse"))


def star_load_lake_job(spark: SparkSession, root: str) -> DataFrame:
    return load_star_lake(spark, *_inputs(spark, root), scratch_path(spark, "star_lake"))


def star_refresh_hourly_job(spark: SparkSession, root: str) -> DataFrame:
    return refresh_star(spark, *_inputs(spark, root), scratch_path(spark, "star_refresh"))


def upsert_replay_by_file_job(spark: SparkSession, root: str) -> DataFrame:
    return upsert_replay_by_file(read_table(spark, root, "event_log"))


REFRESH_FACT_DDL = REFRESH_SCHEMAS["songplays"]


def _load_twice(spark: SparkSession, root: str, replace: bool) -> DataFrame:
    catalog, events = _inputs(spark, root)
    location = scratch_path(spark, "songplays_table")
    table = "songplays_" + location.rsplit("-", 1)[-1]
    create_table(spark, table, REFRESH_FACT_DDL, location)
    fact = materialize(star.fact_plays_refresh(events, catalog))
    load = load_replace if replace else load_append
    counts = [(1, load(spark, table, fact)), (2, load(spark, table, fact))]
    return spark.createDataFrame(counts, "load int, rows bigint")


def load_append_job(spark: SparkSession, root: str) -> DataFrame:
    """Append the refresh fact twice to an empty songplays table; count after each load."""
    return _load_twice(spark, root, replace=False)


def load_replace_job(spark: SparkSession, root: str) -> DataFrame:
    """Replace a songplays table's content with the refresh fact twice; count after each load."""
    return _load_twice(spark, root, replace=True)


def partitioned_table_write_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the lake fact partitioned by year and month and read it back with its schema."""
    catalog, events = _inputs(spark, root)
    out = scratch_path(spark, "songplays_partitioned")
    parquet_partitioned(star.fact_plays_lake(events, catalog), f"{out}/songplays", ["year", "month"])
    return read_lake_table(spark, out, "songplays")


def output_exists_check_job(spark: SparkSession, root: str) -> DataFrame:
    """Build the lake star, then require data files in its five folders and in a missing one."""
    out = scratch_path(spark, "star_lake")
    load_star_lake(spark, *_inputs(spark, root), out).collect()
    folders = {t: stored_folder(spark, out, t) for t in STAR_TABLES}
    folders["missing"] = f"{out}/missing"
    return check_output_exists(spark, folders)


def tables_non_empty_check_job(spark: SparkSession, root: str) -> DataFrame:
    """Build the keyed star, then require each of its five stored tables to hold rows."""
    out = scratch_path(spark, "star_keyed")
    load_star_keyed(spark, *_inputs(spark, root), out).collect()
    return check_non_empty_paths(spark, stored_tables(spark, out, KEYED_SCHEMAS))


DEFAULT_VALUE_CHECKS = [
    ("users_null_id", "SELECT COUNT(*) FROM dim_users_current WHERE user_id IS NULL", "=", 0),
    ("plays_null_time", "SELECT COUNT(*) FROM fact_plays_keyed WHERE start_time IS NULL", "=", 0),
    ("songs_rows", "SELECT COUNT(*) FROM dim_songs_first", ">", 0),
    (
        "plays_equal_events",
        "SELECT (SELECT COUNT(*) FROM fact_plays_keyed) - "
        "(SELECT COUNT(*) FROM event_log WHERE page = 'NextSong')",
        "=",
        0,
    ),
]


def sql_value_checks_job(spark: SparkSession, root: str, checks: list | None = None) -> DataFrame:
    """Name the keyed tables as views and run scalar checks over them."""
    catalog, events = _inputs(spark, root)
    views = {
        "event_log": events,
        "song_catalog": catalog,
        "dim_users_current": star.dim_users_current(events),
        "dim_songs_first": star.dim_songs_first(catalog),
        "fact_plays_keyed": star.fact_plays_keyed(events, catalog),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return check_sql(spark, checks or DEFAULT_VALUE_CHECKS)


STAR_KEYS = {
    "songplays": ["songplay_id"],
    "users": ["user_id"],
    "songs": ["song_id"],
    "artists": ["artist_id"],
    "time": ["start_time"],
}


def star_constraint_audit_job(spark: SparkSession, root: str) -> DataFrame:
    """Build the lake star and audit each table's declared key."""
    out = scratch_path(spark, "star_lake")
    load_star_lake(spark, *_inputs(spark, root), out).collect()
    small = {"songs": LAKE_PARTITIONS["songs"]}
    return check_constraints({t: (read_lake_table(spark, out, t, small.get(t)), STAR_KEYS[t]) for t in STAR_KEYS})


# ------------------------------------------------------- reference SQL (DuckDB)

_COUNT = "SELECT '{name}' AS \"table\", count(*) AS rows FROM ({sql}) t"


def _count_union(parts: dict[str, str]) -> str:
    return "\nUNION ALL\n".join(_COUNT.format(name=n, sql=s) for n, s in parts.items())


_PLAYS_SQL = "SELECT * FROM event_log WHERE page = 'NextSong'"

STAR_LOAD_KEYED_SQL = _count_union({
    "songs": star.DIM_SONGS_FIRST_SQL,
    "artists": star.DIM_ARTISTS_FIRST_SQL,
    "users": star.DIM_USERS_CURRENT_SQL,
    "time": star.DIM_TIME_KEYED_SQL,
    "songplays": _PLAYS_SQL,
})

_WAREHOUSE_FACT_ROWS_SQL = f"""
SELECT DISTINCT make_timestamp((se.ts // 1000) * 1000000) AS start_time, se.user_id, se.level, ss.song_id,
       ss.artist_id, se.session_id, se.location, se.user_agent
FROM ({star.STAGE_EVENTS_WAREHOUSE_SQL}) se
JOIN ({star.STAGE_SONGS_SQL}) ss ON se.song = ss.title AND se.artist = ss.artist_name AND se.length = ss.duration
WHERE se.page = 'NextSong'
"""

_STAGED_USERS_SQL = """
SELECT DISTINCT user_id, first_name, last_name, gender, level FROM ({events}) se
WHERE page = 'NextSong' AND user_id IS NOT NULL
"""

STAR_LOAD_WAREHOUSE_SQL = _count_union({
    "staging_events": star.STAGE_EVENTS_WAREHOUSE_SQL,
    "staging_songs": star.STAGE_SONGS_SQL,
    "songs": f"SELECT DISTINCT song_id, title, artist_id, year, duration FROM ({star.STAGE_SONGS_SQL}) ss",
    "artists": "SELECT DISTINCT artist_id, artist_name, artist_location, artist_latitude, artist_longitude "
    f"FROM ({star.STAGE_SONGS_SQL}) ss",
    "users": _STAGED_USERS_SQL.format(events=star.STAGE_EVENTS_WAREHOUSE_SQL),
    "time": f"SELECT DISTINCT ts // 1000 FROM ({star.STAGE_EVENTS_WAREHOUSE_SQL}) se",
    "songplays": _WAREHOUSE_FACT_ROWS_SQL,
})

_LAKE_FACT_ROWS_SQL = """
SELECT p.ts FROM event_log p JOIN song_catalog s
  ON p.artist = s.artist_name AND p.song = s.title AND p.length = s.duration
WHERE p.page = 'NextSong'
"""

STAR_LOAD_LAKE_SQL = _count_union({
    "songs": star.DIM_SONGS_DISTINCT_SQL,
    "artists": star.DIM_ARTISTS_DISTINCT_SQL,
    "users": "SELECT DISTINCT userId, firstName, lastName, gender, level FROM event_log WHERE page = 'NextSong'",
    "time": star.DIM_TIME_LAKE_SQL,
    "songplays": _LAKE_FACT_ROWS_SQL,
})

STAR_REFRESH_HOURLY_SQL = f"""
SELECT "table", rows, rows > 0 AS passed FROM (
{_count_union({
    "songplays": star.FACT_PLAYS_REFRESH_SQL,
    "users": _STAGED_USERS_SQL.format(events=star.STAGE_EVENTS_REFRESH_SQL),
    "songs": f"SELECT DISTINCT song_id, title, artist_id, year, trunc(duration) FROM ({star.STAGE_SONGS_SQL}) ss",
    "artists": "SELECT DISTINCT artist_id, artist_name, artist_location, trunc(artist_latitude), trunc(artist_longitude) "
    f"FROM ({star.STAGE_SONGS_SQL}) ss",
    "time": star.FACT_PLAYS_REFRESH_SQL,
})}) r
"""

UPSERT_REPLAY_BY_FILE_SQL = f"""
WITH p AS ({_PLAYS_SQL}),
files AS (SELECT DISTINCT source_file FROM event_log),
u AS (SELECT f, count(*) AS n FROM (SELECT userId, min(source_file) AS f FROM p WHERE userId <> '' GROUP BY userId)
      GROUP BY f),
t AS (SELECT f, count(*) AS n FROM (SELECT ts, min(source_file) AS f FROM p GROUP BY ts) GROUP BY f),
s AS (SELECT source_file AS f, count(*) AS n FROM p GROUP BY source_file),
per AS (SELECT files.source_file, coalesce(u.n, 0) AS nu, coalesce(t.n, 0) AS nt, coalesce(s.n, 0) AS ns
        FROM files LEFT JOIN u ON u.f = files.source_file LEFT JOIN t ON t.f = files.source_file
        LEFT JOIN s ON s.f = files.source_file)
SELECT source_file,
       CAST(sum(nu) OVER (ORDER BY source_file) AS BIGINT) AS users,
       CAST(sum(nt) OVER (ORDER BY source_file) AS BIGINT) AS time,
       CAST(sum(ns) OVER (ORDER BY source_file) AS BIGINT) AS songplays
FROM per
"""

_REFRESH_ROWS = f"(SELECT count(*) FROM ({star.FACT_PLAYS_REFRESH_SQL}) f)"
LOAD_APPEND_SQL = f"SELECT 1 AS load, {_REFRESH_ROWS} AS rows UNION ALL SELECT 2, 2 * {_REFRESH_ROWS}"
LOAD_REPLACE_SQL = f"SELECT 1 AS load, {_REFRESH_ROWS} AS rows UNION ALL SELECT 2, {_REFRESH_ROWS}"

TABLES_NON_EMPTY_CHECK_SQL = f"""
SELECT "table" AS "check", rows AS observed, '>' AS comparison, CAST(0 AS BIGINT) AS expected, rows > 0 AS passed
FROM ({STAR_LOAD_KEYED_SQL}) k
"""

SQL_VALUE_CHECKS_SQL = f"""
SELECT 'users_null_id' AS "check", CAST(0 AS BIGINT) AS observed, '=' AS comparison, CAST(0 AS BIGINT) AS expected,
       true AS passed
UNION ALL SELECT 'plays_null_time', 0, '=', 0, true
UNION ALL SELECT 'songs_rows', (SELECT count(*) FROM ({star.DIM_SONGS_FIRST_SQL}) s), '>', 0,
                 (SELECT count(*) FROM ({star.DIM_SONGS_FIRST_SQL}) s) > 0
UNION ALL SELECT 'plays_equal_events', 0, '=', 0, true
"""


def _audit_sql(name: str, sql: str, key: str) -> str:
    return f"""
SELECT '{name}' AS "table",
       CAST(count(*) FILTER (WHERE k IS NOT NULL AND n > 1) AS BIGINT) AS key_duplicates,
       CAST(coalesce(sum(n) FILTER (WHERE k IS NULL), 0) AS BIGINT) AS null_keys
FROM (SELECT {key} AS k, count(*) AS n FROM ({sql}) t GROUP BY {key}) g"""


STAR_CONSTRAINT_AUDIT_SQL = f"""
SELECT "table", key_duplicates, null_keys, key_duplicates = 0 AND null_keys = 0 AS passed FROM (
{_audit_sql("songplays", "SELECT row_number() OVER () AS songplay_id FROM (" + _LAKE_FACT_ROWS_SQL + ") x", "songplay_id")}
UNION ALL {_audit_sql("users", "SELECT DISTINCT userId, firstName, lastName, gender, level FROM event_log WHERE page = 'NextSong'", "userId")}
UNION ALL {_audit_sql("songs", star.DIM_SONGS_DISTINCT_SQL, "song_id")}
UNION ALL {_audit_sql("artists", star.DIM_ARTISTS_DISTINCT_SQL, "artist_id")}
UNION ALL {_audit_sql("time", star.DIM_TIME_LAKE_SQL, "start_time")}
) a
"""
