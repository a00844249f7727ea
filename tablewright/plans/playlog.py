"""Play-log scans, conversions, per-user merges and listening analytics.

Everything here reads the typed play log (and, for a few reports, the song
catalogue).  Hot keys are expected: one user may produce a large share of all
events, so per-user work is expressed as aggregations that combine partially
before the shuffle, and the one ordered per-user scan (level changes) is split
into time buckets.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.functions.fold import loose_text
from tablewright.functions.keys import hash_key
from tablewright.functions.numeric import int_or_null
from tablewright.functions.time import epoch_exact, epoch_rounded, epoch_truncated
from tablewright.operators.merge import first_per_key, insert_if_absent, last_per_key, upsert_columns
from tablewright.plans.star import (
    _EXACT,
    _PLAY_ORDER_SQL,
    _ROUND,
    _TRUNC,
    CATALOG_ORDER,
    DIM_ARTISTS_FIRST_SQL,
    DIM_SONGS_FIRST_SQL,
    DIM_USERS_CURRENT_SQL,
    PLAY_ORDER,
    dim_songs_first,
    dim_users_current,
    keyed_matches,
    plays,
)
from tablewright.sources.tables import read_table

# ------------------------------------------------------------------- scans


def glob_to_regex(pattern: str) -> str:
    """Translate a file pattern (``*`` within a folder, ``**`` across folders, ``?`` one
    character) into a regular expression that matches anywhere in a path."""
    out = []
    i = 0
    while i < len(pattern):
        ch = pattern[i]
        if pattern.startswith("**", i):
            out.append(".*")
            i += 2
            continue
        out.append({"*": "[^/]*", "?": "[^/]"}.get(ch, re.escape(ch)))
        i += 1
    return "".join(out)


def select_files(events: DataFrame, pattern: str | None) -> DataFrame:
    """Rows whose ``source_file`` matches ``pattern`` (all rows when None)."""
    if not pattern:
        return events
    return events.where(F.col("source_file").rlike(glob_to_regex(pattern)))


def play_time_conversions(events: DataFrame) -> DataFrame:
    """Each distinct ts as exact, truncated and rounded UTC timestamps."""
    ts = events.select("ts").distinct()
    return ts.select(
        "ts",
        epoch_exact("ts").alias("exact_time"),
        epoch_truncated("ts").alias("truncated_time"),
        epoch_rounded("ts").alias("rounded_time"),
    )


def play_hash_keys(events: DataFrame) -> DataFrame:
    """Hashed play key of each distinct (sessionId, ts): MD5(session text + second-level time)."""
    pairs = events.select(F.col("sessionId").alias("session_id"), "ts").distinct()
    with_time = pairs.withColumn("start_time", epoch_truncated("ts"))
    return with_time.select("session_id", "ts", "start_time", hash_key("session_id", "start_time").alias("playid"))


# ---------------------------------------------------------------- analytics

LOG_FIELDS = [
    "artist", "auth", "firstName", "gender", "itemInSession", "lastName", "length", "level",
    "location", "method", "page", "registration", "sessionId", "song", "status", "ts",
    "userAgent", "userId",
]


def session_summary(events: DataFrame) -> DataFrame:
    """One row per session over distinct events (repeats and re-deliveries count once)."""
    distinct = events.select(*LOG_FIELDS).distinct()
    is_play = F.col("page") == "NextSong"
    per_session = distinct.groupBy("sessionId").agg(
        F.max(F.when(F.col("userId") != "", F.col("userId"))).alias("user_id"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(is_play).alias("plays"),
        F.min("ts").alias("_min_ts"),
        F.max("ts").alias("_max_ts"),
        F.count_distinct(F.when(is_play, F.struct("artist", "song"))).alias("songs"),
    )
    return per_session.select(
        F.col("sessionId").alias("session_id"),
        "user_id",
        "events",
        "plays",
        epoch_exact("_min_ts").alias("first_time"),
        epoch_exact("_max_ts").alias("last_time"),
        ((F.col("_max_ts") - F.col("_min_ts")) / F.lit(1000.0)).alias("span_seconds"),
        "songs",
    )


def user_level_changes(events: DataFrame, bucket_ms: int = 3_600_000) -> DataFrame:
    """Plays whose level differs from the same user's previous play (in play order).

    A single ordered window per user would put a heavy user's whole history in
    one task.  Instead plays are windowed per (user, time bucket); the first
    play of each bucket takes its predecessor from a small per-bucket summary
    (last level of the user's previous non-empty bucket).
    """
    p = plays(events).where(F.col("userId") != "").select(
        "userId", "level", *PLAY_ORDER, F.floor(F.col("ts") / F.lit(bucket_ms)).alias("_bucket")
    )
    order = F.struct(*PLAY_ORDER)
    in_bucket = Window.partitionBy("userId", "_bucket").orderBy(*PLAY_ORDER)
    ranked = p.withColumn("_rn", F.row_number().over(in_bucket)).withColumn(
        "_prev", F.lag("level").over(in_bucket)
    )
    buckets = p.groupBy("userId", "_bucket").agg(F.max_by("level", order).alias("_last_level"))
    across = Window.partitionBy("userId").orderBy("_bucket")
    carried = buckets.select(
        "userId", "_bucket", F.lag("_last_level").over(across).alias("_carry")
    )
    every = ranked.join(carried, ["userId", "_bucket"], "left").withColumn(
        "_prev_level", F.when(F.col("_rn") == 1, F.col("_carry")).otherwise(F.col("_prev"))
    )
    changes = every.where(F.col("_prev_level").isNotNull() & ~F.col("level").eqNullSafe(F.col("_prev_level")))
    return changes.select(
        int_or_null("userId").alias("user_id"),
        epoch_exact("ts").alias("changed_at"),
        F.col("_prev_level").alias("from_level"),
        F.col("level").alias("to_level"),
    )


def dim_users_history(events: DataFrame, bucket_ms: int = 3_600_000) -> DataFrame:
    """One row per version of a user: a longest run of plays with equal names, gender and level.

    A version is valid from its first play to the first play of the next one.  As in
    :func:`user_level_changes`, plays are windowed per user and time bucket, so a
    heavy user is many tasks; only bucket totals and version starts are windowed
    over a user's whole history.
    """
    p = plays(events).where(F.col("userId") != "").select(
        "userId",
        F.struct("firstName", "lastName", "gender", "level").alias("_shown"),
        *PLAY_ORDER,
        F.floor(F.col("ts") / F.lit(bucket_ms)).alias("_bucket"),
    )
    in_bucket = Window.partitionBy("userId", "_bucket").orderBy(*PLAY_ORDER)
    user = Window.partitionBy("userId")
    by_bucket = user.orderBy("_bucket")
    buckets = (
        p.groupBy("userId", "_bucket")
        .agg(F.count(F.lit(1)).alias("_n"), F.max_by("_shown", F.struct(*PLAY_ORDER)).alias("_last"))
        .select(
            "userId",
            "_bucket",
            F.lag("_last").over(by_bucket).alias("_carried"),
            (F.sum("_n").over(by_bucket) - F.col("_n")).alias("_before"),
            F.sum("_n").over(user).alias("_total"),
        )
    )
    ranked = p.withColumn("_rank", F.row_number().over(in_bucket)).withColumn("_prev", F.lag("_shown").over(in_bucket))
    starts = (
        ranked.join(buckets, ["userId", "_bucket"])
        .where(~F.col("_shown").eqNullSafe(F.coalesce("_prev", "_carried")))
        .withColumn("_at", F.col("_before") + F.col("_rank"))
    )
    by_start = user.orderBy("_at")
    return starts.select(
        int_or_null("userId").alias("user_id"),
        F.row_number().over(by_start).alias("version"),
        F.col("_shown.firstName").alias("first_name"),
        F.col("_shown.lastName").alias("last_name"),
        F.col("_shown.gender").alias("gender"),
        F.col("_shown.level").alias("level"),
        epoch_exact("ts").alias("valid_from"),
        epoch_exact(F.lead("ts").over(by_start)).alias("valid_to"),
        (F.coalesce(F.lead("_at").over(by_start), F.col("_total") + 1) - F.col("_at")).alias("plays"),
    )


def daily_active_users_approx(events: DataFrame, rsd: float | None = None) -> DataFrame:
    """Distinct non-empty users per UTC day, within 5% of the exact count.

    By default the count is exact: days are few, and Spark de-duplicates
    (day, user) pairs in each task before the shuffle, so even a user with a
    third of all events adds one row per task and day.  A HyperLogLog++ sketch
    (``rsd`` relative error) can miss by one on a small day when two users
    share a register, which breaks a 5% bound, so it is only used on request.
    """
    day = F.to_date(epoch_exact("ts"))
    user = F.when(F.col("userId") != "", F.col("userId"))
    count = F.count_distinct(user) if rsd is None else F.approx_count_distinct(user, rsd)
    return events.groupBy(day.alias("day")).agg(count.alias("users"))


def distinct_listeners_per_song_approx(events: DataFrame) -> DataFrame:
    """Distinct non-empty listeners per played (artist, song).

    Most songs have few listeners, where a sketch is both larger than the ids and
    easily off by more than 5%; so they are counted exactly, repeats being removed
    before the shuffle.
    """
    return plays(events).groupBy("artist", "song").agg(
        F.count_distinct(F.when(F.col("userId") != "", F.col("userId"))).alias("listeners")
    )


def session_gaps(events: DataFrame, threshold: float = 300.0) -> DataFrame:
    """Sessions with more than ``threshold`` seconds between the starts of two plays in a row.

    Starts are made distinct first, so repeated plays and re-delivered files change
    nothing and a session's window holds its listening time only.
    """
    starts = plays(events).select("sessionId", "ts").distinct()
    in_order = Window.partitionBy("sessionId").orderBy("ts")
    gaps = starts.withColumn("gap", (F.col("ts") - F.lag("ts").over(in_order)) / F.lit(1000.0))
    return gaps.where(F.col("gap") > threshold).groupBy(F.col("sessionId").alias("session_id")).agg(
        F.count(F.lit(1)).alias("gaps"), F.max("gap").alias("longest_gap_seconds")
    )


def session_length_quantiles_approx(
    events: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99), accuracy: int = 10_000
) -> DataFrame:
    """Approximate quantiles of plays per session (sessions without plays count 0)."""
    per_session = events.groupBy("sessionId").agg(F.count_if(F.col("page") == "NextSong").alias("plays"))
    q = per_session.agg(F.percentile_approx("plays", list(quantiles), accuracy).alias("qs"))
    pairs = F.arrays_zip(F.array(*[F.lit(x) for x in quantiles]).alias("quantile"), F.col("qs").alias("plays"))
    return q.select(F.inline(pairs)).select(
        F.col("quantile").cast("double"), F.col("plays").cast("bigint")
    )


def plays_by_hour_and_level(events: DataFrame) -> DataFrame:
    """Plays and exact distinct non-empty listeners per UTC hour of day and level."""
    hour = F.hour(epoch_exact("ts"))
    return plays(events).groupBy(hour.alias("hour"), "level").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct(F.when(F.col("userId") != "", F.col("userId"))).alias("listeners"),
    )


def late_event_report(events: DataFrame) -> DataFrame:
    """Files holding events dated before the file's own date (from its YYYY-MM-DD name)."""
    file_day = F.to_date(F.regexp_extract("source_file", r"(\d{4}-\d{2}-\d{2})", 1), "yyyy-MM-dd")
    event_day = F.to_date(epoch_exact("ts"))
    dated = events.select("source_file", file_day.alias("_fd"), event_day.alias("_ed"))
    late = dated.where(F.col("_ed") < F.col("_fd"))
    return late.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("late_events"),
        F.max(F.datediff("_fd", "_ed")).cast("int").alias("max_days_late"),
    )


# ------------------------------------------------------------- catalogue reports

SONG_TUPLE = ["title", "artist_id", "artist_name", "duration", "year"]


def catalogue_conflict_report(catalog: DataFrame) -> DataFrame:
    """Song ids whose records disagree: row count and number of distinct tuples."""
    per_id = catalog.groupBy("song_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct(F.struct(*SONG_TUPLE)).alias("variants"),
    )
    return per_id.where(F.col("variants") > 1)


def song_first_record_per_file(catalog: DataFrame) -> DataFrame:
    """The first record (lowest line_no) of each song file, all columns."""
    cols = [c for c in catalog.columns if c != "source_file"]
    return first_per_key(catalog, ["source_file"], ["line_no"], cols).select(*catalog.columns)


def unmatched_play_report(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Unmatched plays of the keyed fact per (artist, song), flagging near misses
    (equal after NFC normalization, lower-casing and trimming, duration ignored)."""
    unmatched = keyed_matches(events, catalog).where(F.col("song_id").isNull())
    pairs = unmatched.groupBy("artist", "song").agg(F.count(F.lit(1)).alias("plays"))
    folded = pairs.select(
        "artist", "song", "plays", loose_text("artist").alias("_a"), loose_text("song").alias("_s")
    )
    known = (
        catalog.select("artist_name", "title").distinct()
        .select(loose_text("artist_name").alias("_a"), loose_text("title").alias("_s"))
        .distinct()
        .withColumn("_hit", F.lit(True))
    )
    flagged = folded.join(known, ["_a", "_s"], "left")
    return flagged.select("artist", "song", "plays", F.coalesce("_hit", F.lit(False)).alias("near_match"))


# ------------------------------------------------------------------ merges

USER_COLUMNS = ["user_id", "first_name", "last_name", "gender", "level"]


def user_rows(events: DataFrame) -> DataFrame:
    return plays(events).where(F.col("userId") != "").select(
        int_or_null("userId").alias("user_id"),
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
        "gender",
        "level",
        *PLAY_ORDER,
    )


def users_last_write(events: DataFrame) -> DataFrame:
    """Last write wins per user: the whole row of the user's last play."""
    return last_per_key(user_rows(events), ["user_id"], PLAY_ORDER, USER_COLUMNS[1:])


def users_upsert_level(stored: DataFrame, new_events: DataFrame) -> DataFrame:
    """Merge new plays into a users table: level takes the newest value, names and gender keep the first."""
    return upsert_columns(stored, user_rows(new_events), ["user_id"], ["level"], PLAY_ORDER)


def songs_insert_if_absent(stored: DataFrame, new_records: DataFrame) -> DataFrame:
    """Insert song rows whose song_id is not stored yet (first new record per id by file order)."""
    rows = new_records.select(
        "song_id", "title", "artist_id", F.col("year").cast("int").alias("year"),
        F.col("duration").cast("decimal(38,18)").alias("duration"), *CATALOG_ORDER,
    )
    return insert_if_absent(stored, rows, ["song_id"], CATALOG_ORDER)


# ---------------------------------------------------------------------- jobs


def next_song_events_job(spark: SparkSession, root: str) -> DataFrame:
    return plays(read_table(spark, root, "event_log"))


def event_log_typed_scan_job(spark: SparkSession, root: str, pattern: str | None = None) -> DataFrame:
    return select_files(read_table(spark, root, "event_log"), pattern)


def play_time_conversions_job(spark: SparkSession, root: str) -> DataFrame:
    return play_time_conversions(read_table(spark, root, "event_log"))


def play_hash_keys_job(spark: SparkSession, root: str) -> DataFrame:
    return play_hash_keys(read_table(spark, root, "event_log"))


def session_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return session_summary(read_table(spark, root, "event_log"))


def user_level_changes_job(spark: SparkSession, root: str) -> DataFrame:
    return user_level_changes(read_table(spark, root, "event_log"))


def dim_users_history_job(spark: SparkSession, root: str) -> DataFrame:
    return dim_users_history(read_table(spark, root, "event_log"))


def session_gaps_job(spark: SparkSession, root: str) -> DataFrame:
    return session_gaps(read_table(spark, root, "event_log"))


def daily_active_users_approx_job(spark: SparkSession, root: str) -> DataFrame:
    return daily_active_users_approx(read_table(spark, root, "event_log"))


def distinct_listeners_per_song_approx_job(spark: SparkSession, root: str) -> DataFrame:
    return distinct_listeners_per_song_approx(read_table(spark, root, "event_log"))


def session_length_quantiles_approx_job(spark: SparkSession, root: str) -> DataFrame:
    return session_length_quantiles_approx(read_table(spark, root, "event_log"))


def plays_by_hour_and_level_job(spark: SparkSession, root: str) -> DataFrame:
    return plays_by_hour_and_level(read_table(spark, root, "event_log"))


def late_event_report_job(spark: SparkSession, root: str) -> DataFrame:
    return late_event_report(read_table(spark, root, "event_log"))


def catalogue_conflict_report_job(spark: SparkSession, root: str) -> DataFrame:
    return catalogue_conflict_report(read_table(spark, root, "song_catalog"))


def song_first_record_per_file_job(spark: SparkSession, root: str) -> DataFrame:
    return song_first_record_per_file(read_table(spark, root, "song_catalog"))


def unmatched_play_report_job(spark: SparkSession, root: str) -> DataFrame:
    return unmatched_play_report(read_table(spark, root, "event_log"), read_table(spark, root, "song_catalog"))


def users_last_write_job(spark: SparkSession, root: str) -> DataFrame:
    return users_last_write(read_table(spark, root, "event_log"))


def users_upsert_level_job(
    spark: SparkSession, root: str, stored_files: str = "log_data/2018/11/", new_files: str = "log_data/2018/12/"
) -> DataFrame:
    """Users built from the ``stored_files`` logs, then merged with plays of ``new_files``."""
    events = read_table(spark, root, "event_log")
    stored = dim_users_current(select_files(events, stored_files))
    return users_upsert_level(stored, select_files(events, new_files))


def songs_insert_if_absent_job(spark: SparkSession, root: str) -> DataFrame:
    """Songs stored from first-line records, then the second-line records inserted if absent."""
    catalog = read_table(spark, root, "song_catalog")
    stored = dim_songs_first(catalog.where(F.col("line_no") == 1))
    return songs_insert_if_absent(stored, catalog.where(F.col("line_no") == 2))


# ------------------------------------------------------- reference SQL (DuckDB)

DIM_USERS_HISTORY_SQL = """
WITH p AS (
  SELECT *, (firstName, lastName, gender, level) AS shown,
         row_number() OVER (PARTITION BY userId ORDER BY ts, sessionId, itemInSession, source_file, line_no) AS n
  FROM event_log WHERE page = 'NextSong' AND userId <> ''
), marked AS (
  SELECT *, CASE WHEN n = 1 OR shown IS DISTINCT FROM lag(shown) OVER (PARTITION BY userId ORDER BY n)
                 THEN 1 ELSE 0 END AS opens
  FROM p
), numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY userId ORDER BY n) AS version FROM marked
), versions AS (
  SELECT userId, version, arg_min(shown, n) AS shown, min(ts) AS since, count(*) AS plays
  FROM numbered GROUP BY userId, version
)
SELECT CAST(userId AS INT) AS user_id, CAST(version AS INT) AS version, shown[1] AS first_name, shown[2] AS last_name,
       shown[3] AS gender, shown[4] AS level, epoch_ms(since) AS valid_from,
       epoch_ms(lead(since) OVER (PARTITION BY userId ORDER BY version)) AS valid_to, plays
FROM versions"""

NEXT_SONG_EVENTS_SQL = "SELECT * FROM event_log WHERE page = 'NextSong'"

EVENT_LOG_TYPED_SCAN_SQL = "SELECT * FROM event_log"

PLAY_TIME_CONVERSIONS_SQL = f"""
SELECT DISTINCT ts, {_EXACT.format(ms='ts')} AS exact_time, {_TRUNC.format(ms='ts')} AS truncated_time,
       {_ROUND.format(ms='ts')} AS rounded_time
FROM event_log
"""

PLAY_HASH_KEYS_SQL = f"""
SELECT DISTINCT sessionId AS session_id, ts, {_TRUNC.format(ms='ts')} AS start_time,
       md5(CAST(sessionId AS VARCHAR) || strftime({_TRUNC.format(ms='ts')}, '%Y-%m-%d %H:%M:%S')) AS playid
FROM event_log
"""

SESSION_SUMMARY_SQL = f"""
WITH d AS (SELECT DISTINCT {", ".join(LOG_FIELDS)} FROM event_log)
SELECT sessionId AS session_id, max(CASE WHEN userId <> '' THEN userId END) AS user_id,
       count(*) AS events, count(*) FILTER (WHERE page = 'NextSong') AS plays,
       {_EXACT.format(ms='min(ts)')} AS first_time, {_EXACT.format(ms='max(ts)')} AS last_time,
       CAST(max(ts) - min(ts) AS DOUBLE) / 1000 AS span_seconds,
       count(DISTINCT CASE WHEN page = 'NextSong' THEN {{'a': artist, 's': song}} END) AS songs
FROM d GROUP BY sessionId
"""

USER_LEVEL_CHANGES_SQL = f"""
WITH p AS (
  SELECT userId, level, ts, lag(level) OVER (PARTITION BY userId ORDER BY {_PLAY_ORDER_SQL}) AS prev
  FROM event_log WHERE page = 'NextSong' AND userId <> '')
SELECT CAST(userId AS INTEGER) AS user_id, {_EXACT.format(ms='ts')} AS changed_at, prev AS from_level,
       level AS to_level
FROM p WHERE prev IS NOT NULL AND level IS DISTINCT FROM prev
"""

PLAYS_BY_HOUR_AND_LEVEL_SQL = f"""
SELECT CAST(hour({_EXACT.format(ms='ts')}) AS INTEGER) AS hour, level, count(*) AS plays,
       count(DISTINCT NULLIF(userId, '')) AS listeners
FROM event_log WHERE page = 'NextSong' GROUP BY 1, 2
"""

LATE_EVENT_REPORT_SQL = f"""
WITH d AS (
  SELECT source_file, CAST(regexp_extract(source_file, '([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})', 1) AS DATE) AS fd,
         CAST({_EXACT.format(ms='ts')} AS DATE) AS ed
  FROM event_log)
SELECT source_file, count(*) AS late_events, CAST(max(datediff('day', ed, fd)) AS INTEGER) AS max_days_late
FROM d WHERE ed < fd GROUP BY source_file
"""

CATALOGUE_CONFLICT_REPORT_SQL = """
SELECT song_id, count(*) AS records,
       count(DISTINCT {'t': title, 'a': artist_id, 'n': artist_name, 'd': duration, 'y': year}) AS variants
FROM song_catalog GROUP BY song_id
HAVING count(DISTINCT {'t': title, 'a': artist_id, 'n': artist_name, 'd': duration, 'y': year}) > 1
"""

SONG_FIRST_RECORD_PER_FILE_SQL = """
SELECT source_file, line_no, num_songs, artist_id, artist_latitude, artist_longitude, artist_location,
       artist_name, song_id, title, duration, year
FROM (SELECT *, row_number() OVER (PARTITION BY source_file ORDER BY line_no) AS rn FROM song_catalog)
WHERE rn = 1
"""

_FOLD = "regexp_replace(lower(nfc_normalize({x})), '^\\s+|\\s+$', '', 'g')"

UNMATCHED_PLAY_REPORT_SQL = f"""
WITH songs AS ({DIM_SONGS_FIRST_SQL}),
artists AS ({DIM_ARTISTS_FIRST_SQL}),
keys AS (SELECT DISTINCT s.title, s.duration, a.name FROM songs s JOIN artists a ON s.artist_id = a.artist_id),
p AS (SELECT artist, song, CAST(CAST(length AS VARCHAR) AS DECIMAL(38,18)) AS len
      FROM event_log WHERE page = 'NextSong'),
u AS (SELECT p.artist, p.song, count(*) AS plays FROM p
      LEFT JOIN keys k ON p.song = k.title AND p.len = k.duration AND p.artist = k.name
      WHERE k.title IS NULL GROUP BY p.artist, p.song),
c AS (SELECT DISTINCT {_FOLD.format(x='artist_name')} AS a, {_FOLD.format(x='title')} AS s FROM song_catalog)
SELECT u.artist, u.song, u.plays, (c.a IS NOT NULL) AS near_match
FROM u LEFT JOIN c ON {_FOLD.format(x='u.artist')} = c.a AND {_FOLD.format(x='u.song')} = c.s
"""

USERS_LAST_WRITE_SQL = f"""
SELECT CAST(userId AS INTEGER) AS user_id, firstName AS first_name, lastName AS last_name, gender, level
FROM (SELECT *, row_number() OVER (PARTITION BY userId ORDER BY ts DESC, sessionId DESC, itemInSession DESC,
                                   source_file DESC, line_no DESC) AS rn
      FROM event_log WHERE page = 'NextSong' AND userId <> '')
WHERE rn = 1
"""

USERS_UPSERT_LEVEL_SQL = f"""
WITH stored AS ({DIM_USERS_CURRENT_SQL.replace("FROM event_log WHERE", "FROM event_log WHERE source_file LIKE '%log_data/2018/11/%' AND")}),
n AS (SELECT *, row_number() OVER (PARTITION BY userId ORDER BY {_PLAY_ORDER_SQL}) AS rf,
             row_number() OVER (PARTITION BY userId ORDER BY ts DESC, sessionId DESC, itemInSession DESC,
                                source_file DESC, line_no DESC) AS rl
      FROM event_log WHERE page = 'NextSong' AND userId <> '' AND source_file LIKE '%log_data/2018/12/%'),
nf AS (SELECT CAST(userId AS INTEGER) AS user_id, firstName, lastName, gender FROM n WHERE rf = 1),
nl AS (SELECT CAST(userId AS INTEGER) AS user_id, level FROM n WHERE rl = 1),
ids AS (SELECT user_id FROM stored UNION SELECT user_id FROM nf)
SELECT ids.user_id,
       CASE WHEN s.user_id IS NOT NULL THEN s.first_name ELSE nf.firstName END AS first_name,
       CASE WHEN s.user_id IS NOT NULL THEN s.last_name ELSE nf.lastName END AS last_name,
       CASE WHEN s.user_id IS NOT NULL THEN s.gender ELSE nf.gender END AS gender,
       CASE WHEN nl.user_id IS NOT NULL THEN nl.level ELSE s.level END AS level
FROM ids LEFT JOIN stored s ON s.user_id = ids.user_id LEFT JOIN nf ON nf.user_id = ids.user_id
LEFT JOIN nl ON nl.user_id = ids.user_id
"""

SONGS_INSERT_IF_ABSENT_SQL = """
WITH stored AS (
  SELECT song_id, title, artist_id, CAST(year AS INTEGER) AS year,
         CAST(CAST(duration AS VARCHAR) AS DECIMAL(38,18)) AS duration
  FROM (SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY source_file, line_no) AS rn
        FROM song_catalog WHERE line_no = 1) WHERE rn = 1),
fresh AS (
  SELECT song_id, title, artist_id, CAST(year AS INTEGER) AS year,
         CAST(CAST(duration AS VARCHAR) AS DECIMAL(38,18)) AS duration
  FROM (SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY source_file, line_no) AS rn
        FROM song_catalog WHERE line_no = 2) WHERE rn = 1)
SELECT * FROM stored
UNION ALL
SELECT * FROM fresh WHERE song_id NOT IN (SELECT song_id FROM stored)
"""

DAILY_ACTIVE_USERS_APPROX_SQL = f"""
SELECT CAST({_EXACT.format(ms='ts')} AS DATE) AS day, count(DISTINCT NULLIF(userId, '')) AS users
FROM event_log GROUP BY 1
"""

SESSION_GAPS_SQL = """
SELECT sessionId AS session_id, count(*) AS gaps, max(gap) AS longest_gap_seconds
FROM (
    SELECT sessionId, (ts - lag(ts) OVER (PARTITION BY sessionId ORDER BY ts)) / 1000.0::DOUBLE AS gap
    FROM event_log WHERE page = 'NextSong'
) g
WHERE gap > 300 GROUP BY sessionId
"""
