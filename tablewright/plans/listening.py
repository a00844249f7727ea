"""What listening histories tell: which songs go together, who keeps coming back, and how
many plays each version of the star links to a song.

Repeated and late events do not change recommendations or retention: both look at which
songs a session had and which weeks a user listened in, not at how often.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.functions.numeric import exact_decimal, int_or_null
from tablewright.functions.time import epoch_exact
from tablewright.operators.conform import Field, misfits
from tablewright.operators.ids import sequence_id
from tablewright.plans import star
from tablewright.plans.star import plays
from tablewright.session import materialize
from tablewright.sources.tables import read_table


#: Songs heard in sessions that one task pairs; some 35 times as many pairs.
_HEARD_PER_TASK = 50_000


def song_recommendations(events: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` songs that share most listening sessions with each song.

    Ties go to the lower artist, then song.  Songs that share no session have no rows.

    Songs are numbered in the order of their text, so pairs are pairs of numbers and
    ties are broken by number.  Each pair is counted once, from its lower song.  Pairs
    grow with the square of a session's songs; one listener plays a session, so it has
    as many songs as one can hear in a sitting, however large the log.  The number of
    tasks follows the number of songs heard, so that a task's share does not grow.
    """
    heard = plays(events).where("artist IS NOT NULL AND song IS NOT NULL").select("sessionId", "artist", "song")
    songs = sequence_id(heard.select("artist", "song").distinct(), "id", ["artist", "song"])
    numbered = materialize(heard.distinct().join(songs, ["artist", "song"]).select("sessionId", "id"))
    tasks = max(int(events.sparkSession.conf.get("spark.sql.shuffle.partitions")), numbered.count() // _HEARD_PER_TASK)
    numbered = numbered.repartition(tasks, "sessionId")
    pairs = numbered.withColumnRenamed("id", "a").join(numbered.withColumnRenamed("id", "b"), "sessionId").where("a < b")
    shared = pairs.repartition(tasks, "a", "b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("sessions"))
    both = shared.select("sessions", F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))
    best = Window.partitionBy("a").orderBy(F.desc("sessions"), "b")
    ranked = both.repartition(tasks, "a").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    others = songs.select(F.col("id").alias("b"), F.col("artist").alias("other_artist"), F.col("song").alias("other_song"))
    named = ranked.join(songs.withColumnRenamed("id", "a"), "a").join(others, "b")
    return named.select("artist", "song", "rank", "other_artist", "other_song", "sessions")


def listener_retention(events: DataFrame) -> DataFrame:
    """How many of the users who began to listen in a week listen in each later week.

    Weeks begin on Monday (UTC).  A cohort has a row for every week up to the last in
    which any user listened, also where none of its own did.
    """
    week = F.trunc(epoch_exact("ts").cast("date"), "week")
    # A user's weeks are at most those that the log spans.
    per_user = plays(events).where(F.col("userId") != "").groupBy(int_or_null("userId").alias("user_id")).agg(
        F.min(week).alias("cohort_week"), F.collect_set(week).alias("weeks")
    )
    active = materialize(
        per_user.select("cohort_week", F.explode("weeks").alias("week"))
        .groupBy("cohort_week", "week").agg(F.count(F.lit(1)).alias("active_users"))
    )
    last = F.lit(active.agg(F.max("week")).first()[0]).cast("date")
    cohorts = active.where("week = cohort_week").select("cohort_week", F.col("active_users").alias("cohort_users"))
    weeks = cohorts.withColumn("week", F.explode(F.sequence("cohort_week", last, F.expr("INTERVAL 7 DAYS"))))
    filled = weeks.join(active, ["cohort_week", "week"], "left").na.fill(0, ["active_users"])
    return filled.select(
        "cohort_week",
        (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since"),
        "cohort_users",
        "active_users",
        (F.col("active_users") / F.col("cohort_users")).alias("retention"),
    )


def star_versions_comparison(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Number of plays by which versions of the play fact find a song for them.

    Each version matches by its own rules (see :mod:`tablewright.plans.star`).  A play
    that staging rejects has no song in that version.

    Plays are first counted by artist, title and length, so that a song played very
    often is one row when it is looked up.
    """
    staged = {version: star.event_fields(version) for version in ("warehouse", "refresh")}

    def staged_length(version: str) -> Column:
        fields: list[Field] = staged[version]
        length = next(f.expr for f in fields if f.name == "length")
        return F.when(misfits(fields) == "", length)

    lengths = {
        "keyed": exact_decimal("length"),
        "warehouse": staged_length("warehouse"),
        "lake": F.col("length"),
        "refresh": staged_length("refresh"),
    }
    counts = plays(events).groupBy("artist", "song", *[length.alias(f"_{v}") for v, length in lengths.items()]).agg(
        F.count(F.lit(1)).alias("plays")
    )
    names = star.dim_artists_first(catalog).select("artist_id", F.col("name").alias("artist_name"))
    songs = {
        "keyed": star.dim_songs_first(catalog).join(names, "artist_id"),
        "warehouse": star.stage_songs(catalog, "warehouse").rows,
        "lake": catalog,
        "refresh": star.stage_songs(catalog, "refresh").rows,
    }
    for version, known in songs.items():
        keys = known.select(
            F.col("artist_name").alias("artist"), F.col("title").alias("song"), F.col("duration").alias("_duration"),
        ).distinct().withColumn(version, F.lit(True))
        same = [counts[c] == keys[c] for c in ("artist", "song")] + [counts[f"_{version}"] == keys["_duration"]]
        counts = counts.join(keys, same, "left").select(*[counts[c] for c in counts.columns], F.coalesce(version, F.lit(False)).alias(version))
    return counts.groupBy(*songs).agg(F.sum("plays").alias("plays"))


# ---------------------------------------------------------------------- jobs


def song_recommendations_job(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return song_recommendations(read_table(spark, root, "event_log"), k)


def listener_retention_job(spark: SparkSession, root: str) -> DataFrame:
    return listener_retention(read_table(spark, root, "event_log"))


def star_versions_comparison_job(spark: SparkSession, root: str) -> DataFrame:
    return star_versions_comparison(read_table(spark, root, "event_log"), read_table(spark, root, "song_catalog"))


# ------------------------------------------------------- reference SQL (DuckDB)

SONG_RECOMMENDATIONS_SQL = """
WITH h AS (SELECT DISTINCT sessionId, artist, song FROM event_log
           WHERE page = 'NextSong' AND artist IS NOT NULL AND song IS NOT NULL),
c AS (SELECT a.artist, a.song, b.artist AS other_artist, b.song AS other_song, count(*) AS sessions
      FROM h a JOIN h b ON a.sessionId = b.sessionId AND (a.artist <> b.artist OR a.song <> b.song) GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY artist, song ORDER BY sessions DESC, other_artist, other_song) AS rank FROM c)
SELECT artist, song, CAST(rank AS INTEGER) AS rank, other_artist, other_song, sessions FROM r WHERE rank <= 10
"""

LISTENER_RETENTION_SQL = """
WITH w AS (SELECT DISTINCT CAST(userId AS INTEGER) AS u, CAST(date_trunc('week', make_timestamp(ts * 1000)) AS DATE) AS week
           FROM event_log WHERE page = 'NextSong' AND userId <> ''),
f AS (SELECT u, min(week) AS cohort_week FROM w GROUP BY u),
n AS (SELECT cohort_week, count(*) AS cohort_users FROM f GROUP BY cohort_week),
g AS (SELECT n.*, CAST(unnest(generate_series(cohort_week, (SELECT max(week) FROM w), INTERVAL 7 DAY)) AS DATE) AS week FROM n)
SELECT g.cohort_week, CAST((g.week - g.cohort_week) // 7 AS INTEGER) AS weeks_since, cohort_users,
       count(w.u) AS active_users, count(w.u) / cohort_users AS retention
FROM g JOIN f ON f.cohort_week = g.cohort_week LEFT JOIN w ON w.u = f.u AND w.week = g.week
GROUP BY g.cohort_week, g.week, cohort_users
"""

_SAME_SONG = "s.title = p.song AND s.artist_name = p.artist"

STAR_VERSIONS_COMPARISON_SQL = f"""
WITH p AS (SELECT *, {star.FITS_WAREHOUSE_SQL} AS fits_w, {star.FITS_REFRESH_SQL} AS fits_r FROM event_log WHERE page = 'NextSong'),
k AS (SELECT s.title, a.name AS artist_name, s.duration
      FROM ({star.DIM_SONGS_FIRST_SQL}) s JOIN ({star.DIM_ARTISTS_FIRST_SQL}) a ON s.artist_id = a.artist_id),
st AS ({star.STAGE_SONGS_SQL})
SELECT EXISTS (SELECT 1 FROM k s WHERE {_SAME_SONG} AND s.duration = CAST(CAST(p.length AS VARCHAR) AS DECIMAL(38,18))) AS keyed,
       fits_w AND EXISTS (SELECT 1 FROM st s WHERE {_SAME_SONG} AND s.duration = CAST(p.length AS DECIMAL(18,6))) AS warehouse,
       EXISTS (SELECT 1 FROM song_catalog s WHERE {_SAME_SONG} AND s.duration = p.length) AS lake,
       fits_r AND EXISTS (SELECT 1 FROM st s WHERE {_SAME_SONG} AND trunc(s.duration) = trunc(p.length)) AS refresh,
       count(*) AS plays
FROM p GROUP BY ALL
"""
