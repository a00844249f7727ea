"""Query-shaped keyed tables from the CSV event export.

The export is cut to an eleven-column extract (rows with an artist), from which
three tables are built, each keyed and laid out for one lookup:

* ``plays_by_session``      - (session_id, item_in_session) -> artist, song, length
* ``plays_by_user_session`` - (user_id, session_id, item_in_session) -> artist, song, names
* ``listeners_by_song``     - (song, user_id) -> names

A repeated key keeps its last write, the row with the greatest
(source_file, line_no), as an upserting key-value store would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.numeric import int_or_null
from tablewright.operators.merge import last_per_key
from tablewright.operators.relational import top_k
from tablewright.operators.sinks import csv_export_quoted, keyed_table_write, read_quoted_csv
from tablewright.session import scratch_path
from tablewright.sources.files import csv_folder_scan
from tablewright.sources.tables import EVENT_CSV_COLUMNS, read_table

# The extract's columns: CSV positions 0, 2 to 8, 12, 13 and 16.
EXTRACT_POSITIONS = [0, 2, 3, 4, 5, 6, 7, 8, 12, 13, 16]
EXTRACT_COLUMNS = [EVENT_CSV_COLUMNS[i] for i in EXTRACT_POSITIONS]
WRITE_ORDER = ["source_file", "line_no"]


def event_csv_scan(raw: DataFrame) -> DataFrame:
    """All data lines of the CSV files, the 17 columns by position, text unchanged."""
    return raw.select(*[raw.columns[i] for i in range(len(EVENT_CSV_COLUMNS))])


def event_extract(raw: DataFrame, keep_order: bool = False) -> DataFrame:
    """Rows whose artist is not empty text, cut to the eleven extract columns.

    ``keep_order`` also carries (source_file, line_no) for last-write merges.
    """
    cols = [raw.columns[i] for i in EXTRACT_POSITIONS]
    extra = WRITE_ORDER if keep_order else []
    return raw.where(F.col("artist") != "").select(*cols, *extra)


def plays_by_session(extract: DataFrame) -> DataFrame:
    rows = extract.select(
        int_or_null("sessionId").alias("session_id"),
        int_or_null("itemInSession").alias("item_in_session"),
        "artist",
        "song",
        F.nullif(F.col("length"), F.lit("")).cast("float").alias("length"),
        *WRITE_ORDER,
    )
    return last_per_key(rows, ["session_id", "item_in_session"], WRITE_ORDER, ["artist", "song", "length"])


def plays_by_user_session(extract: DataFrame) -> DataFrame:
    rows = extract.where(F.col("userId") != "").select(
        int_or_null("userId").alias("user_id"),
        int_or_null("sessionId").alias("session_id"),
        int_or_null("itemInSession").alias("item_in_session"),
        "artist",
        "song",
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
        *WRITE_ORDER,
    )
    return last_per_key(
        rows,
        ["user_id", "session_id", "item_in_session"],
        WRITE_ORDER,
        ["artist", "song", "first_name", "last_name"],
    )


def listeners_by_song(extract: DataFrame) -> DataFrame:
    rows = extract.where(F.col("userId") != "").select(
        "song",
        int_or_null("userId").alias("user_id"),
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
        *WRITE_ORDER,
    )
    return last_per_key(rows, ["song", "user_id"], WRITE_ORDER, ["first_name", "last_name"])


# Lookup layouts: (partition key, clustering columns) of each table.
LAYOUTS = {
    "plays_by_session": (["session_id"], ["item_in_session"]),
    "plays_by_user_session": (["user_id", "session_id"], ["item_in_session"]),
    "listeners_by_song": (["song"], ["user_id"]),
}


def song_at_session_item(table: DataFrame, session_id: int = 338, item_in_session: int = 4) -> DataFrame:
    """Artist, song and length at one (session, item); no row when absent."""
    return table.where(
        (F.col("session_id") == session_id) & (F.col("item_in_session") == item_in_session)
    ).select("artist", "song", "length")


def session_playlist(table: DataFrame, user_id: int = 10, session_id: int = 182) -> DataFrame:
    """One user's session in item order, with the user's name."""
    return (
        table.where((F.col("user_id") == user_id) & (F.col("session_id") == session_id))
        .select("item_in_session", "artist", "song", "first_name", "last_name")
        .orderBy("item_in_session")
    )


def song_listeners(table: DataFrame, song: str | None = None) -> DataFrame:
    """Names of every listener of one song, once per user id.  With no song, the
    song with the most listeners (ties by song text)."""
    if song is None:
        counts = table.groupBy("song").agg(F.count(F.lit(1)).alias("n"))
        wanted = top_k(counts, "n", 1, ["song"]).select("song")
        return table.join(F.broadcast(wanted), "song", "left_semi").select("first_name", "last_name")
    return table.where(F.col("song") == F.lit(song)).select("first_name", "last_name")


def load_session_lookup_tables(spark: SparkSession, raw: DataFrame, out: str) -> DataFrame:
    """Write the extract and the three keyed tables under ``out``; report rows read back.

    Each table is range-partitioned and sorted by its key, so a lookup of one
    key touches few files and row groups.  Rewriting replaces earlier output.
    """
    extract = event_extract(raw, keep_order=True)
    extract.select(*EXTRACT_COLUMNS).write.mode("overwrite").parquet(f"{out}/event_extract")
    builders = {
        "plays_by_session": plays_by_session,
        "plays_by_user_session": plays_by_user_session,
        "listeners_by_song": listeners_by_song,
    }
    for name, build in builders.items():
        key, clustering = LAYOUTS[name]
        keyed_table_write(build(extract), f"{out}/{name}", key, clustering)
    counts = [
        spark.read.parquet(f"{out}/{name}").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table"), "rows"
        )
        for name in ["event_extract", *builders]
    ]
    report = counts[0]
    for c in counts[1:]:
        report = report.unionByName(c)
    return report


def load_session_lookup_files(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Build the extract and the lookup tables from a folder of raw CSV event files.

    The last write of a key is the row from the greatest file path, then the latest
    in that file.  Returns the stored ``plays_by_user_session``.
    """
    raw = csv_folder_scan(spark, folder, EVENT_CSV_COLUMNS, with_position=True, multiline=True)
    load_session_lookup_tables(spark, raw, out)
    return spark.read.parquet(f"{out}/plays_by_user_session")


# ---------------------------------------------------------------------- jobs


def _extract(spark: SparkSession, root: str) -> DataFrame:
    return event_extract(read_table(spark, root, "event_csv"), keep_order=True)


def event_csv_scan_job(spark: SparkSession, root: str) -> DataFrame:
    return event_csv_scan(read_table(spark, root, "event_csv"))


def event_extract_job(spark: SparkSession, root: str) -> DataFrame:
    return event_extract(read_table(spark, root, "event_csv"))


def event_extract_export_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the extract as fully quoted, headed CSV and return the rows read back."""
    out = scratch_path(spark, "event_extract_csv")
    csv_export_quoted(event_extract(read_table(spark, root, "event_csv")), out)
    return read_quoted_csv(spark, out, EXTRACT_COLUMNS)


def plays_by_session_job(spark: SparkSession, root: str) -> DataFrame:
    return plays_by_session(_extract(spark, root))


def plays_by_user_session_job(spark: SparkSession, root: str) -> DataFrame:
    return plays_by_user_session(_extract(spark, root))


def listeners_by_song_job(spark: SparkSession, root: str) -> DataFrame:
    return listeners_by_song(_extract(spark, root))


def song_at_session_item_job(spark: SparkSession, root: str, session_id: int = 338, item_in_session: int = 4) -> DataFrame:
    return song_at_session_item(plays_by_session(_extract(spark, root)), session_id, item_in_session)


def session_playlist_job(spark: SparkSession, root: str, user_id: int = 10, session_id: int = 182) -> DataFrame:
    return session_playlist(plays_by_user_session(_extract(spark, root)), user_id, session_id)


def song_listeners_job(spark: SparkSession, root: str, song: str | None = None) -> DataFrame:
    return song_listeners(listeners_by_song(_extract(spark, root)), song)


def session_lookup_tables_load_job(spark: SparkSession, root: str) -> DataFrame:
    out = scratch_path(spark, "session_lookup_tables")
    return load_session_lookup_tables(spark, read_table(spark, root, "event_csv"), out)


# ------------------------------------------------------- reference SQL (DuckDB)

_EXTRACT_COLS_SQL = ", ".join(EXTRACT_COLUMNS)

EVENT_CSV_SCAN_SQL = f"SELECT {', '.join(EVENT_CSV_COLUMNS)} FROM event_csv"

EVENT_EXTRACT_SQL = f"SELECT {_EXTRACT_COLS_SQL} FROM event_csv WHERE artist <> ''"

EVENT_EXTRACT_EXPORT_SQL = EVENT_EXTRACT_SQL

_LAST_WRITE = "row_number() OVER (PARTITION BY {key} ORDER BY source_file DESC, line_no DESC) AS rn"

PLAYS_BY_SESSION_SQL = f"""
SELECT session_id, item_in_session, artist, song, length FROM (
  SELECT CAST(sessionId AS INTEGER) AS session_id, CAST(itemInSession AS INTEGER) AS item_in_session, artist, song,
         CAST(NULLIF(length, '') AS FLOAT) AS length,
         {_LAST_WRITE.format(key="CAST(sessionId AS INTEGER), CAST(itemInSession AS INTEGER)")}
  FROM event_csv WHERE artist <> '') WHERE rn = 1
"""

PLAYS_BY_USER_SESSION_SQL = f"""
SELECT user_id, session_id, item_in_session, artist, song, first_name, last_name FROM (
  SELECT CAST(userId AS INTEGER) AS user_id, CAST(sessionId AS INTEGER) AS session_id,
         CAST(itemInSession AS INTEGER) AS item_in_session, artist, song, firstName AS first_name,
         lastName AS last_name,
         {_LAST_WRITE.format(key="CAST(userId AS INTEGER), CAST(sessionId AS INTEGER), CAST(itemInSession AS INTEGER)")}
  FROM event_csv WHERE artist <> '' AND userId <> '') WHERE rn = 1
"""

LISTENERS_BY_SONG_SQL = f"""
SELECT song, user_id, first_name, last_name FROM (
  SELECT song, CAST(userId AS INTEGER) AS user_id, firstName AS first_name, lastName AS last_name,
         {_LAST_WRITE.format(key="song, CAST(userId AS INTEGER)")}
  FROM event_csv WHERE artist <> '' AND userId <> '') WHERE rn = 1
"""

SONG_AT_SESSION_ITEM_SQL = (
    f"SELECT artist, song, length FROM ({PLAYS_BY_SESSION_SQL}) t WHERE session_id = 338 AND item_in_session = 4"
)

SESSION_PLAYLIST_SQL = f"""
SELECT item_in_session, artist, song, first_name, last_name FROM ({PLAYS_BY_USER_SESSION_SQL}) t
WHERE user_id = 10 AND session_id = 182 ORDER BY item_in_session
"""

SONG_LISTENERS_SQL = f"""
WITH l AS ({LISTENERS_BY_SONG_SQL})
SELECT first_name, last_name FROM l
WHERE song = (SELECT song FROM l GROUP BY song ORDER BY count(*) DESC, song LIMIT 1)
"""

SESSION_LOOKUP_TABLES_LOAD_SQL = f"""
SELECT 'event_extract' AS "table", count(*) AS rows FROM ({EVENT_EXTRACT_SQL}) a
UNION ALL SELECT 'plays_by_session', count(*) FROM ({PLAYS_BY_SESSION_SQL}) b
UNION ALL SELECT 'plays_by_user_session', count(*) FROM ({PLAYS_BY_USER_SESSION_SQL}) c
UNION ALL SELECT 'listeners_by_song', count(*) FROM ({LISTENERS_BY_SONG_SQL}) d
"""
