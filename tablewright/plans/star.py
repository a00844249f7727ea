"""The song-play star schema: one fact (songplays) and four dimensions
(songs, artists, users, time) built from a play log and a song catalogue.

The same star is built under four profiles that differ in how time is cut,
how weekdays are numbered, how songs are matched and whether rows are made
distinct:

* ``keyed``     - one row per key (first record wins), exactly one fact row per
  play, at most one matched song, ids numbered from 1 in play order.
* ``warehouse`` - typed staging first, distinct tuples, matched plays only,
  fan-out then distinct, ids from 0.
* ``lake``      - distinct tuples from the raw records, exact matches fanned
  out, start times rounded, fact partitioned by play year and month.
* ``refresh``   - every play kept, songs matched on whole-second durations,
  a hashed play key, one time row per fact row.

Plays are the log events with ``page = 'NextSong'``.  Play order is
(ts, sessionId, itemInSession, source_file, line_no); catalogue order is
(source_file, line_no).
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.keys import hash_key
from tablewright.functions.numeric import exact_decimal, int_or_null, truncate_decimal
from tablewright.functions.time import (
    calendar_parts,
    epoch_exact,
    epoch_rounded,
    epoch_truncated,
    weekday_number,
)
from tablewright.operators.conform import Conformed, Field, conform, store_rejected
from tablewright.operators.ids import sequence_id
from tablewright.operators.merge import first_per_key
from tablewright.operators.relational import lookup_first, top_k
from tablewright.session import scratch_path, stored
from tablewright.sources.tables import EVENT_FIELDS_DDL, SONG_FIELDS_DDL, read_table

PLAY_ORDER = ["ts", "sessionId", "itemInSession", "source_file", "line_no"]
CATALOG_ORDER = ["source_file", "line_no"]
PLAY_PAGE = "NextSong"


def plays(events: DataFrame) -> DataFrame:
    """The song-play events: ``page`` equal to 'NextSong' exactly (case-sensitive)."""
    return events.where(F.col("page") == PLAY_PAGE)


# ---------------------------------------------------------------- dimensions


def dim_songs_first(catalog: DataFrame) -> DataFrame:
    """One row per song_id from its first catalogue record; duration as an exact decimal."""
    first = first_per_key(catalog, ["song_id"], CATALOG_ORDER, ["title", "artist_id", "year", "duration"])
    return first.select(
        "song_id",
        "title",
        "artist_id",
        F.col("year").cast("int").alias("year"),
        exact_decimal("duration").alias("duration"),
    )


def dim_songs_distinct(catalog: DataFrame) -> DataFrame:
    """The distinct (song_id, title, artist_id, year, duration) tuples of the catalogue."""
    return catalog.select("song_id", "title", "artist_id", "year", "duration").distinct()


def dim_artists_first(catalog: DataFrame) -> DataFrame:
    """One row per artist_id from the artist's first catalogue record."""
    first = first_per_key(
        catalog,
        ["artist_id"],
        CATALOG_ORDER,
        ["artist_name", "artist_location", "artist_latitude", "artist_longitude"],
    )
    return first.select(
        "artist_id",
        F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"),
        exact_decimal("artist_latitude").alias("latitude"),
        exact_decimal("artist_longitude").alias("longitude"),
    )


def dim_artists_distinct(catalog: DataFrame) -> DataFrame:
    """The distinct (artist_id, name, location, latitude, longitude) tuples of the catalogue."""
    return catalog.select(
        "artist_id",
        F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"),
        F.col("artist_longitude").alias("longitude"),
    ).distinct()


def _user_plays(events: DataFrame) -> DataFrame:
    return plays(events).where(F.col("userId") != "")


def dim_users_distinct(events: DataFrame, user_id_type: str = "int", with_empty_ids: bool = False) -> DataFrame:
    """Every distinct user tuple seen in a play; level changes give several rows.

    ``user_id_type='string'`` keeps the id text; ``with_empty_ids`` also keeps
    plays whose userId is empty.
    """
    src = plays(events) if with_empty_ids else _user_plays(events)
    uid = F.col("userId") if user_id_type == "string" else int_or_null("userId", user_id_type)
    return src.select(
        uid.alias("user_id"),
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
        "gender",
        "level",
    ).distinct()


def dim_users_current(events: DataFrame) -> DataFrame:
    """One row per playing user: name and gender from the first play, level from the last."""
    order = F.struct(*PLAY_ORDER)
    per_user = _user_plays(events).groupBy("userId").agg(
        F.min_by(F.struct("firstName", "lastName", "gender"), order).alias("first"),
        F.max_by(F.col("level"), order).alias("level"),
    )
    return per_user.select(
        int_or_null("userId").alias("user_id"),
        F.col("first.firstName").alias("first_name"),
        F.col("first.lastName").alias("last_name"),
        F.col("first.gender").alias("gender"),
        "level",
    )


def _time_columns(start: str, weekday: str) -> list:
    parts = calendar_parts(start)
    return [
        F.col(start).alias("start_time"),
        *[parts[p].alias(p) for p in ("hour", "day", "week", "month", "year")],
        weekday_number(start, weekday).alias("weekday"),
    ]


def dim_time_keyed(events: DataFrame) -> DataFrame:
    """Distinct play instants to the millisecond; weekday Monday 0 to Sunday 6."""
    starts = plays(events).select(epoch_exact("ts").alias("start_time")).distinct()
    return starts.select(*_time_columns("start_time", "monday0"))


def dim_time_all_events(events: DataFrame) -> DataFrame:
    """Distinct instants of all events cut to whole seconds; weekday Sunday 0 to Saturday 6."""
    starts = events.select(epoch_truncated("ts").alias("start_time")).distinct()
    return starts.select(*_time_columns("start_time", "sunday0"))


def dim_time_lake(events: DataFrame) -> DataFrame:
    """Distinct play instants rounded to the second; weekday Sunday 1 to Saturday 7."""
    starts = plays(events).select(epoch_rounded("ts").alias("start_time")).distinct()
    return starts.select(*_time_columns("start_time", "sunday1"))


def dim_time_refresh(fact: DataFrame) -> DataFrame:
    """One time row per fact row (not distinct); month and weekday as unpadded text."""
    parts = calendar_parts("start_time")
    return fact.select(
        "start_time",
        parts["hour"].alias("hour"),
        parts["day"].alias("day"),
        parts["week"].alias("week"),
        parts["month"].cast("string").alias("month"),
        parts["year"].alias("year"),
        weekday_number("start_time", "sunday0").cast("string").alias("weekday"),
    )


# ------------------------------------------------------------------- staging

_WAREHOUSE_TEXT = 255
_REFRESH_TEXT = 256


def event_fields(profile: str) -> list[Field]:
    """The columns of staged log events, see :func:`stage_events`."""
    if profile == "warehouse":
        lim = {"method": 25, "user_agent": 512, "gender": 1}
        text_limit = _WAREHOUSE_TEXT
        length = truncate_decimal("length", 6)
        registration = F.col("registration").cast("double")
    elif profile == "refresh":
        lim = {}
        text_limit = _REFRESH_TEXT
        length = truncate_decimal("length", 0)
        registration = truncate_decimal("registration", 0)
    else:
        raise ValueError(f"unknown staging profile {profile!r}")

    def text(name: str, source: str) -> Field:
        return Field(name, F.col(source), lim.get(name, text_limit))

    return [
        text("artist", "artist"),
        text("auth", "auth"),
        text("first_name", "firstName"),
        text("gender", "gender"),
        Field("item_in_session", F.col("itemInSession").cast("int")),
        text("last_name", "lastName"),
        Field("length", length),
        text("level", "level"),
        text("location", "location"),
        text("method", "method"),
        text("page", "page"),
        Field("registration", registration),
        Field("session_id", F.col("sessionId").cast("int")),
        text("song", "song"),
        Field("status", F.col("status").cast("int")),
        Field("ts", F.col("ts").cast("bigint")),
        text("user_agent", "userAgent"),
        Field("user_id", int_or_null("userId")),
    ]


def stage_events(events: DataFrame, profile: str = "warehouse") -> Conformed:
    """Typed staging of every log event, by field name; overlong text is rejected.

    ``warehouse``: length decimal(18,6) (extra digits cut), registration double,
    text up to 255 characters (method 25, user_agent 512, gender 1).
    ``refresh``: length and registration decimal(18,0) cut toward zero, all text
    up to 256 characters.
    """
    return conform(events, event_fields(profile), ["source_file", "line_no"])


#: Where each log field is found in a raw JSON log line, in log order.
LOG_PATHS = [f"$.{field.split()[0]}" for field in EVENT_FIELDS_DDL.split(", ")]

# Types that staged numbers must fit, by profile; other fields are text.
_COUNTERS = {"itemInSession": "int", "sessionId": "int", "status": "int", "ts": "bigint", "userId": "int"}
_EVENT_NUMBERS = {
    "warehouse": _COUNTERS | {"length": "decimal(18,6)", "registration": "double"},
    "refresh": _COUNTERS | {"length": "decimal(18,0)", "registration": "decimal(18,0)"},
}
_SONG_NUMBERS = {"num_songs": "int", "year": "int"} | dict.fromkeys(["artist_latitude", "artist_longitude", "duration"], "decimal(18,0)")


def _fields_by_path(lines: DataFrame, paths: dict[str, str], numbers: dict[str, str], text_limit: int | None = None) -> DataFrame:
    """Fields of raw JSON ``line`` found by path, and in ``reason`` those that do not fit.

    Numbers that will be cut stay as they are (double).  An empty userId is null.
    """
    values, misfits = [], [F.when(F.col("_json").isNull(), F.lit("line"))]
    for name, path in paths.items():
        value = text = F.try_variant_get("_json", path, "string")
        wrong = F.length(text) > text_limit if text_limit else F.lit(False)
        if name == "userId":
            text = F.nullif(text, F.lit(""))
            value = text.try_cast(numbers[name]).cast("string")
            wrong = text.isNotNull() & value.isNull()
        elif name in numbers:
            value = F.try_variant_get("_json", path, numbers[name])
            wrong = text.isNotNull() & value.isNull()
            if numbers[name].startswith("decimal"):
                value = F.when(~wrong, F.try_variant_get("_json", path, "double"))
        values.append(value.alias(name))
        misfits.append(F.when(wrong, F.lit(re.sub("([A-Z])", r"_\1", name).lower())))
    parsed = lines.select("source_file", "line_no", F.try_parse_json("line").alias("_json"))
    # Stored, as later filters on fields would otherwise move into this step and parse each line again for every field.
    return stored(parsed.select("source_file", "line_no", *values, F.concat_ws(",", *misfits).alias("reason")), "parsed_lines")


def _staged_lines(fields: DataFrame, stage: Callable[[DataFrame], Conformed]) -> Conformed:
    staged = stage(fields.where("reason = ''"))
    return Conformed(staged.rows, staged.rejected.unionByName(fields.where("reason != ''").select("source_file", "line_no", "reason")))


def stage_events_by_paths(lines: DataFrame, paths: list[str] = LOG_PATHS, profile: str = "warehouse") -> Conformed:
    """Staging of raw JSON log lines, see :func:`stage_events`: the i-th path fills the i-th log field.

    ``lines`` has ``source_file``, ``line_no`` and ``line``.  A path that finds nothing
    gives null.  Rejected are lines that are not JSON (reason ``line``), values that
    do not fit their column's type, and overlong text.
    """
    names = [field.split()[0] for field in EVENT_FIELDS_DDL.split(", ")]
    if len(paths) != len(names):
        raise ValueError(f"{len(names)} paths are needed, one per log field, not {len(paths)}")
    fields = _fields_by_path(lines, dict(zip(names, paths)), _EVENT_NUMBERS[profile])
    return _staged_lines(fields, lambda events: stage_events(events, profile))


def stage_song_lines(lines: DataFrame) -> Conformed:
    """Refresh staging of raw JSON song lines by field name, see :func:`stage_songs`.

    Rejected are lines that are not JSON, values that do not fit and any overlong text.
    """
    names = [field.split()[0] for field in SONG_FIELDS_DDL.split(", ")]
    fields = _fields_by_path(lines, {name: f"$.{name}" for name in names}, _SONG_NUMBERS, _REFRESH_TEXT)
    return _staged_lines(fields, lambda songs: stage_songs(songs, "refresh"))


def stage_songs(catalog: DataFrame, profile: str = "warehouse") -> Conformed:
    """Typed staging of every song record; titles over 256 characters are rejected.

    ``warehouse`` keeps 6 decimals of the coordinates and duration;
    ``refresh`` cuts them toward zero to whole numbers.  Both return the
    warehouse types.
    """
    scale = {"warehouse": 6, "refresh": 0}[profile]

    def num(name: str) -> Field:
        return Field(name, truncate_decimal(name, scale).cast("decimal(18,6)"))

    def text(name: str) -> Field:
        return Field(name, F.col(name), _REFRESH_TEXT if name == "title" else None)

    fields = [
        Field("num_songs", F.col("num_songs").cast("int")),
        text("artist_id"),
        num("artist_latitude"),
        num("artist_longitude"),
        text("artist_location"),
        text("artist_name"),
        text("song_id"),
        text("title"),
        num("duration"),
        Field("year", F.col("year").cast("int")),
    ]
    return conform(catalog, fields, ["source_file", "line_no"])


def dims_from_staging(staged_events: DataFrame, staged_songs: DataFrame) -> dict[str, DataFrame]:
    """The distinct users, songs and artists of staged rows and their staged values.

    Tuples that staging made equal count once.  Types are those of the dimensions
    built from raw rows; plays without a user id give no user.
    """
    log = staged_events.select(
        "page", "gender", "level", F.col("user_id").cast("string").alias("userId"),
        F.col("first_name").alias("firstName"), F.col("last_name").alias("lastName"),
    )
    numbers = {"year": "bigint", "duration": "double", "artist_latitude": "double", "artist_longitude": "double"}
    catalog = staged_songs.withColumns({name: F.col(name).cast(kind) for name, kind in numbers.items()})
    return {"users": dim_users_distinct(log), "songs": dim_songs_distinct(catalog), "artists": dim_artists_distinct(catalog)}


# --------------------------------------------------------------------- facts


def _song_match_keys(songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Keyed songs with their artist's name: (title, duration, name, song_id, artist_id)."""
    named = artists.select("artist_id", "name")
    return songs.join(named, "artist_id").select("title", "duration", "name", "song_id", "artist_id")


def keyed_matches(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every play with at most one matched (song_id, artist_id): the lowest song_id among
    keyed songs whose title, duration and artist name equal the play's song, length and artist."""
    return keyed_matches_dims(events, dim_songs_first(catalog), dim_artists_first(catalog))


def keyed_matches_dims(events: DataFrame, songs: DataFrame, artists: DataFrame) -> DataFrame:
    """:func:`keyed_matches` against stored keyed song and artist dimensions."""
    return _look_songs_up(_play_rows(events), songs, artists)


def _play_rows(events: DataFrame) -> DataFrame:
    """Plays with the columns that the keyed fact and its song lookup need."""
    return plays(events).select(
        *PLAY_ORDER, "userId", "level", "location", "userAgent", "artist", "song",
        exact_decimal("length").alias("_length"),
    )


def _look_songs_up(rows: DataFrame, songs: DataFrame, artists: DataFrame) -> DataFrame:
    return lookup_first(
        rows,
        _song_match_keys(songs, artists),
        ["song", "_length", "artist"],
        ["title", "duration", "name"],
        ["song_id"],
        {"song_id": "song_id", "artist_id": "artist_id"},
    ).drop("_length")


def fact_plays_keyed(events: DataFrame, catalog: DataFrame, start: int = 1) -> DataFrame:
    """One fact row per play, ids ``start``.. in play order, at most one matched song."""
    return fact_plays_keyed_dims(events, dim_songs_first(catalog), dim_artists_first(catalog), start)


def fact_plays_keyed_dims(
    events: DataFrame, songs: DataFrame, artists: DataFrame, start: int = 1, in_order: bool = True
) -> DataFrame:
    """:func:`fact_plays_keyed` against stored keyed dimensions, numbered in play order or in any.

    Plays are numbered before songs are looked up, so the sampling pass that finds
    the ranges of the order reads the log alone and not the join.
    """
    order = PLAY_ORDER if in_order else None
    numbered = sequence_id(_play_rows(events), "songplay_id", order_by=order, start=start)
    return _look_songs_up(numbered, songs, artists).select(
        "songplay_id",
        epoch_exact("ts").alias("start_time"),
        int_or_null("userId").alias("user_id"),
        "level",
        "song_id",
        "artist_id",
        F.col("sessionId").cast("int").alias("session_id"),
        "location",
        F.col("userAgent").alias("user_agent"),
    )


def fact_plays_lake(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Plays joined to every raw song record with equal artist name, title and duration
    (unmatched plays dropped, k matches give k rows), with the play's year and month."""
    p = plays(events).select("ts", "userId", "level", "sessionId", "location", "userAgent", "artist", "song", "length")
    songs = catalog.select("artist_name", "title", "duration", "song_id", "artist_id")
    cond = (p["artist"] == songs["artist_name"]) & (p["song"] == songs["title"]) & (p["length"] == songs["duration"])
    joined = p.join(songs, cond, "inner").select(
        epoch_rounded("ts").alias("start_time"),
        F.col("userId").alias("user_id"),
        "level",
        "song_id",
        "artist_id",
        F.col("sessionId").alias("session_id"),
        "location",
        F.col("userAgent").alias("user_agent"),
    )
    parts = calendar_parts("start_time")
    with_period = joined.withColumn("year", parts["year"]).withColumn("month", parts["month"])
    return sequence_id(with_period, "songplay_id", start=1)


def fact_plays_warehouse(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Staged plays joined to staged songs at 6 decimals, made distinct, ids from 0."""
    return warehouse_fact_from_staging(
        stage_events(events, "warehouse").rows, stage_songs(catalog, "warehouse").rows
    )


def warehouse_fact_from_staging(staged_events: DataFrame, staged_songs: DataFrame, start: int = 0) -> DataFrame:
    """Matched staged plays (fan-out), made distinct, numbered from ``start``."""
    se = plays(staged_events)
    ss = staged_songs.select("title", "artist_name", "duration", "song_id", "artist_id")
    cond = (se["song"] == ss["title"]) & (se["artist"] == ss["artist_name"]) & (se["length"] == ss["duration"])
    rows = se.join(ss, cond, "inner").select(
        epoch_truncated("ts").alias("start_time"),
        "user_id",
        "level",
        "song_id",
        "artist_id",
        "session_id",
        "location",
        "user_agent",
    ).distinct()
    return sequence_id(rows, "songplay_id", start=start)


def fact_plays_refresh(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every staged play, left-joined to staged songs on whole-second durations,
    keyed by MD5(session id text + start time text); fan-out keeps repeated keys."""
    return refresh_fact_from_staging(stage_events(events, "refresh").rows, stage_songs(catalog, "refresh").rows)


def refresh_fact_from_staging(staged_events: DataFrame, staged_songs: DataFrame) -> DataFrame:
    """The refresh fact from staged events and staged songs (refresh types)."""
    se = plays(staged_events)
    ss = staged_songs.select("title", "artist_name", "duration", "song_id", "artist_id")
    cond = (se["song"] == ss["title"]) & (se["artist"] == ss["artist_name"]) & (se["length"] == ss["duration"])
    joined = se.join(ss, cond, "left").withColumn("start_time", epoch_truncated("ts"))
    return joined.select(
        hash_key("session_id", "start_time").alias("playid"),
        "start_time",
        F.col("user_id").alias("userid"),
        "level",
        F.col("song_id").alias("songid"),
        F.col("artist_id").alias("artistid"),
        F.col("session_id").alias("sessionid"),
        "location",
        "user_agent",
    )


# ------------------------------------------------------------------- queries


def matched_plays(fact: DataFrame) -> DataFrame:
    """Fact rows whose song and artist were both resolved."""
    return fact.where(F.col("song_id").isNotNull() & F.col("artist_id").isNotNull())


def top_songs_by_plays(fact: DataFrame, catalog: DataFrame, k: int = 10) -> DataFrame:
    """The k songs with most plays (ties by song_id), with title and artist name.

    ``fact`` is any table with a row per play and its ``song_id``.
    """
    counts = fact.where(F.col("song_id").isNotNull()).groupBy("song_id").agg(F.count(F.lit(1)).alias("plays"))
    top = top_k(counts, "plays", k, ["song_id"])
    songs = dim_songs_first(catalog).select("song_id", "title", "artist_id")
    artists = dim_artists_first(catalog).select("artist_id", F.col("name").alias("artist_name"))
    named = top.join(songs, "song_id", "left").join(artists, "artist_id", "left")
    return named.select("song_id", "title", "artist_name", "plays").orderBy(
        F.col("plays").desc(), F.col("song_id")
    )


def artist_song_listing(catalog: DataFrame) -> DataFrame:
    """Songs of the keyed song dimension with their artist's name from the keyed artist dimension."""
    songs = dim_songs_first(catalog).select("song_id", "title", "artist_id")
    artists = dim_artists_first(catalog).select("artist_id", "name")
    return songs.join(artists, "artist_id").select("song_id", "title", "artist_id", "name")


def top_artists_by_titles(catalog: DataFrame, k: int = 5) -> DataFrame:
    """The k artist names with most titles in the listing (ties by name)."""
    listing = artist_song_listing(catalog)
    counts = listing.groupBy("name").agg(F.count("title").alias("titles"))
    return top_k(counts, "titles", k, ["name"])


def titles_by_artist(catalog: DataFrame, name: str | None = None) -> DataFrame:
    """Distinct titles of one artist name (exact text).  With no name, the top artist by titles."""
    listing = artist_song_listing(catalog)
    if name is None:
        wanted = top_artists_by_titles(catalog, 1).select("name")
        listing = listing.join(F.broadcast(wanted), "name", "left_semi")
    else:
        listing = listing.where(F.col("name") == F.lit(name))
    return listing.select("title").distinct()


# ---------------------------------------------------------------------- jobs


def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, root, "event_log"), read_table(spark, root, "song_catalog")


def dim_songs_first_job(spark: SparkSession, root: str) -> DataFrame:
    return dim_songs_first(read_table(spark, root, "song_catalog"))


def dim_songs_distinct_job(spark: SparkSession, root: str) -> DataFrame:
    return dim_songs_distinct(read_table(spark, root, "song_catalog"))


def dim_artists_first_job(spark: SparkSession, root: str) -> DataFrame:
    return dim_artists_first(read_table(spark, root, "song_catalog"))


def dim_artists_distinct_job(spark: SparkSession, root: str) -> DataFrame:
    return dim_artists_distinct(read_table(spark, root, "song_catalog"))


def dim_users_distinct_job(spark: SparkSession, root: str) -> DataFrame:
    return dim_users_distinct(read_table(spark, root, "event_log"))


def dim_users_current_job(spark: SparkSession, root: str) -> DataFrame:
    return dim_users_current(read_table(spark, root, "event_log"))


def dim_time_keyed_job(spark: SparkSession, root: str) -> DataFrame:
    return dim_time_keyed(read_table(spark, root, "event_log"))


def dim_time_all_events_job(spark: SparkSession, root: str) -> DataFrame:
    return dim_time_all_events(read_table(spark, root, "event_log"))


def dim_time_lake_job(spark: SparkSession, root: str) -> DataFrame:
    return dim_time_lake(read_table(spark, root, "event_log"))


def dim_time_refresh_job(spark: SparkSession, root: str) -> DataFrame:
    return dim_time_refresh(fact_plays_refresh(*_inputs(spark, root)))


def stage_events_warehouse_job(spark: SparkSession, root: str) -> DataFrame:
    return store_rejected(stage_events(read_table(spark, root, "event_log"), "warehouse"), scratch_path(spark, "rejected_events"))


def stage_events_refresh_job(spark: SparkSession, root: str) -> DataFrame:
    return store_rejected(stage_events(read_table(spark, root, "event_log"), "refresh"), scratch_path(spark, "rejected_events"))


def stage_songs_job(spark: SparkSession, root: str, profile: str = "warehouse") -> DataFrame:
    return store_rejected(stage_songs(read_table(spark, root, "song_catalog"), profile), scratch_path(spark, "rejected_songs"))


def fact_plays_keyed_job(spark: SparkSession, root: str) -> DataFrame:
    return fact_plays_keyed(*_inputs(spark, root))


def fact_plays_lake_job(spark: SparkSession, root: str) -> DataFrame:
    return fact_plays_lake(*_inputs(spark, root))


def fact_plays_warehouse_job(spark: SparkSession, root: str) -> DataFrame:
    return fact_plays_warehouse(*_inputs(spark, root))


def fact_plays_refresh_job(spark: SparkSession, root: str) -> DataFrame:
    return fact_plays_refresh(*_inputs(spark, root))


def matched_plays_job(spark: SparkSession, root: str) -> DataFrame:
    return matched_plays(fact_plays_keyed(*_inputs(spark, root)))


def top_songs_by_plays_job(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    events, catalog = _inputs(spark, root)
    return top_songs_by_plays(keyed_matches(events, catalog), catalog, k)


def artist_song_listing_job(spark: SparkSession, root: str) -> DataFrame:
    return artist_song_listing(read_table(spark, root, "song_catalog"))


def top_artists_by_titles_job(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    return top_artists_by_titles(read_table(spark, root, "song_catalog"), k)


def titles_by_artist_job(spark: SparkSession, root: str, name: str | None = None) -> DataFrame:
    return titles_by_artist(read_table(spark, root, "song_catalog"), name)


# ------------------------------------------------------- reference SQL (DuckDB)
# Independent statements of what the queries above return, over views named
# after the input tables.  Tests compare each query with its statement.

# Epoch milliseconds as exact, truncated and rounded wall-clock timestamps.
_EXACT = "make_timestamp({ms} * 1000)"
_TRUNC = "make_timestamp(({ms} // 1000) * 1000000)"
_ROUND = "make_timestamp((({ms} + 500) // 1000) * 1000000)"
_DEC = "CAST(CAST({x} AS VARCHAR) AS DECIMAL(38,18))"
_PLAY_ORDER_SQL = "ts, sessionId, itemInSession, source_file, line_no"


def _time_sql(source: str, weekday: str) -> str:
    return (
        "SELECT start_time, CAST(hour(start_time) AS INTEGER) AS hour, CAST(day(start_time) AS INTEGER) AS day, "
        "CAST(weekofyear(start_time) AS INTEGER) AS week, CAST(month(start_time) AS INTEGER) AS month, "
        f"CAST(year(start_time) AS INTEGER) AS year, CAST({weekday} AS INTEGER) AS weekday FROM ({source}) t"
    )


DIM_SONGS_FIRST_SQL = f"""
SELECT song_id, title, artist_id, CAST(year AS INTEGER) AS year, {_DEC.format(x="duration")} AS duration
FROM (SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY source_file, line_no) AS rn FROM song_catalog)
WHERE rn = 1
"""

DIM_SONGS_DISTINCT_SQL = "SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_catalog"

DIM_ARTISTS_FIRST_SQL = f"""
SELECT artist_id, artist_name AS name, artist_location AS location,
       {_DEC.format(x="artist_latitude")} AS latitude, {_DEC.format(x="artist_longitude")} AS longitude
FROM (SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY source_file, line_no) AS rn FROM song_catalog)
WHERE rn = 1
"""

DIM_ARTISTS_DISTINCT_SQL = """
SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
       artist_latitude AS latitude, artist_longitude AS longitude
FROM song_catalog
"""

DIM_USERS_DISTINCT_SQL = """
SELECT DISTINCT CAST(userId AS INTEGER) AS user_id, firstName AS first_name, lastName AS last_name, gender, level
FROM event_log WHERE page = 'NextSong' AND userId <> ''
"""

DIM_USERS_CURRENT_SQL = f"""
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY userId ORDER BY {_PLAY_ORDER_SQL}) AS rf,
         row_number() OVER (PARTITION BY userId ORDER BY ts DESC, sessionId DESC, itemInSession DESC,
                            source_file DESC, line_no DESC) AS rl
  FROM event_log WHERE page = 'NextSong' AND userId <> '')
SELECT CAST(f.userId AS INTEGER) AS user_id, f.firstName AS first_name, f.lastName AS last_name, f.gender, l.level
FROM r f JOIN r l ON f.userId = l.userId AND f.rf = 1 AND l.rl = 1
"""

DIM_TIME_KEYED_SQL = _time_sql(
    f"SELECT DISTINCT {_EXACT.format(ms='ts')} AS start_time FROM event_log WHERE page = 'NextSong'",
    "isodow(start_time) - 1",
)
DIM_TIME_ALL_EVENTS_SQL = _time_sql(
    f"SELECT DISTINCT {_TRUNC.format(ms='ts')} AS start_time FROM event_log", "dayofweek(start_time)"
)
DIM_TIME_LAKE_SQL = _time_sql(
    f"SELECT DISTINCT {_ROUND.format(ms='ts')} AS start_time FROM event_log WHERE page = 'NextSong'",
    "dayofweek(start_time) + 1",
)

# Text columns of a log event with their staging length limits.
_WAREHOUSE_LIMITS = {
    "artist": 255, "auth": 255, "firstName": 255, "gender": 1, "lastName": 255, "level": 255,
    "location": 255, "method": 25, "page": 255, "song": 255, "userAgent": 512,
}
FITS_WAREHOUSE_SQL = " AND ".join(f"coalesce(length({c}), 0) <= {n}" for c, n in _WAREHOUSE_LIMITS.items())
FITS_REFRESH_SQL = " AND ".join(f"coalesce(length({c}), 0) <= 256" for c in _WAREHOUSE_LIMITS)
_SONG_TEXT = ["artist_id", "artist_location", "artist_name", "song_id", "title"]
_SONG_FITS = " AND ".join(f"coalesce(length({c}), 0) <= 256" for c in _SONG_TEXT)
# Cut a double's text to at most 6 decimals (toward zero), then read it as a decimal.
_CUT6 = "CAST(regexp_extract(CAST({x} AS VARCHAR), '^-?[0-9]+(\\.[0-9]{{0,6}})?') AS DECIMAL(18,6))"
_CUT0 = "CAST(trunc({x}) AS DECIMAL(18,0))"

_STAGE_COMMON = """artist, auth, firstName AS first_name, gender, CAST(itemInSession AS INTEGER) AS item_in_session,
  lastName AS last_name, {length} AS length, level, location, method, page, {registration} AS registration,
  CAST(sessionId AS INTEGER) AS session_id, song, CAST(status AS INTEGER) AS status, ts, userAgent AS user_agent,
  CAST(NULLIF(userId, '') AS INTEGER) AS user_id"""

STAGE_EVENTS_WAREHOUSE_SQL = (
    "SELECT "
    + _STAGE_COMMON.format(length=_CUT6.format(x="length"), registration="registration")
    + f" FROM event_log WHERE {FITS_WAREHOUSE_SQL}"
)
STAGE_EVENTS_REFRESH_SQL = (
    "SELECT "
    + _STAGE_COMMON.format(length=_CUT0.format(x="length"), registration=_CUT0.format(x="registration"))
    + f" FROM event_log WHERE {FITS_REFRESH_SQL}"
)

STAGE_SONGS_SQL = f"""
SELECT CAST(num_songs AS INTEGER) AS num_songs, artist_id, {_CUT6.format(x="artist_latitude")} AS artist_latitude,
       {_CUT6.format(x="artist_longitude")} AS artist_longitude, artist_location, artist_name, song_id, title,
       {_CUT6.format(x="duration")} AS duration, CAST(year AS INTEGER) AS year
FROM song_catalog WHERE {_SONG_FITS}
"""

FACT_PLAYS_KEYED_SQL = f"""
WITH songs AS ({DIM_SONGS_FIRST_SQL}),
artists AS ({DIM_ARTISTS_FIRST_SQL}),
best AS (
  SELECT s.title, s.duration, a.name, min(s.song_id) AS song_id
  FROM songs s JOIN artists a ON s.artist_id = a.artist_id GROUP BY s.title, s.duration, a.name),
p AS (SELECT *, row_number() OVER (ORDER BY {_PLAY_ORDER_SQL}) AS songplay_id
      FROM event_log WHERE page = 'NextSong')
SELECT CAST(p.songplay_id AS BIGINT) AS songplay_id, {_EXACT.format(ms='p.ts')} AS start_time,
       CAST(NULLIF(p.userId, '') AS INTEGER) AS user_id, p.level, b.song_id, k.artist_id,
       CAST(p.sessionId AS INTEGER) AS session_id, p.location, p.userAgent AS user_agent
FROM p
LEFT JOIN best b ON p.song = b.title AND {_DEC.format(x="p.length")} = b.duration AND p.artist = b.name
LEFT JOIN songs k ON k.song_id = b.song_id
"""

MATCHED_PLAYS_SQL = (
    f"SELECT * FROM ({FACT_PLAYS_KEYED_SQL}) f WHERE song_id IS NOT NULL AND artist_id IS NOT NULL"
)

FACT_PLAYS_REFRESH_SQL = f"""
WITH se AS (SELECT * FROM event_log WHERE page = 'NextSong' AND {FITS_REFRESH_SQL}),
ss AS (SELECT * FROM song_catalog WHERE {_SONG_FITS})
SELECT md5(CAST(CAST(se.sessionId AS INTEGER) AS VARCHAR)
           || strftime({_TRUNC.format(ms='se.ts')}, '%Y-%m-%d %H:%M:%S')) AS playid,
       {_TRUNC.format(ms='se.ts')} AS start_time, CAST(NULLIF(se.userId, '') AS INTEGER) AS userid, se.level,
       ss.song_id AS songid, ss.artist_id AS artistid, CAST(se.sessionId AS INTEGER) AS sessionid,
       se.location, se.userAgent AS user_agent
FROM se LEFT JOIN ss ON se.song = ss.title AND se.artist = ss.artist_name
  AND trunc({_DEC.format(x="se.length")}) = trunc({_DEC.format(x="ss.duration")})
"""

DIM_TIME_REFRESH_SQL = f"""
SELECT start_time, CAST(hour(start_time) AS INTEGER) AS hour, CAST(day(start_time) AS INTEGER) AS day,
       CAST(weekofyear(start_time) AS INTEGER) AS week, CAST(month(start_time) AS VARCHAR) AS month,
       CAST(year(start_time) AS INTEGER) AS year, CAST(dayofweek(start_time) AS VARCHAR) AS weekday
FROM ({FACT_PLAYS_REFRESH_SQL}) f
"""

TOP_SONGS_BY_PLAYS_SQL = f"""
WITH f AS ({FACT_PLAYS_KEYED_SQL}),
songs AS ({DIM_SONGS_FIRST_SQL}),
artists AS ({DIM_ARTISTS_FIRST_SQL}),
c AS (SELECT song_id, count(*) AS plays FROM f WHERE song_id IS NOT NULL GROUP BY song_id
      ORDER BY plays DESC, song_id LIMIT 10)
SELECT c.song_id, s.title, a.name AS artist_name, CAST(c.plays AS BIGINT) AS plays
FROM c LEFT JOIN songs s ON s.song_id = c.song_id LEFT JOIN artists a ON a.artist_id = s.artist_id
"""

ARTIST_SONG_LISTING_SQL = f"""
SELECT s.song_id, s.title, s.artist_id, a.name
FROM ({DIM_SONGS_FIRST_SQL}) s JOIN ({DIM_ARTISTS_FIRST_SQL}) a ON s.artist_id = a.artist_id
"""

TOP_ARTISTS_BY_TITLES_SQL = f"""
SELECT name, CAST(count(title) AS BIGINT) AS titles FROM ({ARTIST_SONG_LISTING_SQL}) l
GROUP BY name ORDER BY titles DESC, name LIMIT 5
"""

TITLES_BY_ARTIST_SQL = f"""
SELECT DISTINCT title FROM ({ARTIST_SONG_LISTING_SQL}) l
WHERE name = (SELECT name FROM ({TOP_ARTISTS_BY_TITLES_SQL}) t ORDER BY titles DESC, name LIMIT 1)
"""
