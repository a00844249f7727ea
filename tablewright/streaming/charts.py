"""Keep a chart of each hour's most played songs while play events stream in.

Events may come late, out of order and more than once.  Each micro-batch keeps its plays
in a table with a folder per day.  After the last one, the hours of the days that they
touch are ranked anew from all plays kept for them; other days are neither read nor
written.  An event thus counts in its own hour however late it comes, and its copies are
seen wherever they arrive.  Late events reach back to many days, so ranking after each
batch would rank nearly all plays again every time.
Progress lives in the stream checkpoint.  A batch that is replayed after a failure
replaces its own plays; days of a run that stopped before ranking are ranked by the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.functions.time import epoch_exact
from tablewright.operators.sinks import parquet_replace_partitions, read_parquet_or_none
from tablewright.plans.star import plays
from tablewright.sources.tables import EVENT_FIELDS_DDL, SCHEMAS
from tablewright.streaming.progress import mark, pending

CHART_SCHEMA = "hour_start timestamp_ntz, rank int, artist string, song string, plays bigint"
_EVENT_FIELDS = [field.split()[0] for field in EVENT_FIELDS_DDL.split(", ")]
_HOUR_MS = 3_600_000


def hourly_charts(events: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most played songs of each UTC hour; ties go to the lower artist, then song.

    Events that agree in every log field count once.  Plays without artist or song do not count.
    """
    named = plays(events).where("artist IS NOT NULL AND song IS NOT NULL").select(*_EVENT_FIELDS).distinct()
    hour = epoch_exact(F.col("ts") - F.pmod("ts", F.lit(_HOUR_MS)))
    counts = named.groupBy(hour.alias("hour_start"), "artist", "song").agg(F.count(F.lit(1)).alias("plays"))
    order = Window.partitionBy("hour_start").orderBy(F.desc("plays"), "artist", "song")
    ranked = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("hour_start", "rank", "artist", "song", "plays")


def hourly_charts_stream(
    spark: SparkSession, landing: str, out: str, checkpoint: str, k: int = 10, files_per_batch: int = 1
) -> None:
    """Bring the charts under ``out`` up to date with every log file that earlier runs have not seen.

    ``landing`` holds the log files (Parquet with the play-log schema, possibly in
    ``key=value`` sub-folders).
    """
    stream = spark.readStream.schema(SCHEMAS["event_log"]).option("maxFilesPerTrigger", files_per_batch).parquet(landing)

    def fold(batch: DataFrame, batch_id: int) -> None:
        rows = plays(batch).select(*_EVENT_FIELDS, epoch_exact("ts").cast("date").alias("day"), F.lit(batch_id).alias("batch"))
        parquet_replace_partitions(rows, f"{out}/plays", ["day", "batch"])

    query = (
        stream.writeStream.foreachBatch(fold)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    kept = read_parquet_or_none(spark, f"{out}/plays", f"{EVENT_FIELDS_DDL}, day date, batch int")
    if kept is None:
        return
    fresh, last = pending(spark, kept, "batch", f"{out}/_ranked")
    if last is None:
        return
    # A value per day that the log spans, at most.
    days = [r.day for r in fresh.select("day").distinct().collect()]
    charts = hourly_charts(kept.where(F.col("day").isin(days)), k)
    parquet_replace_partitions(charts.withColumn("day", F.col("hour_start").cast("date")), f"{out}/charts", ["day"])
    mark(spark, last, f"{out}/_ranked")


def read_hourly_charts(spark: SparkSession, out: str) -> DataFrame:
    """The stored charts; empty before the first play."""
    stored = read_parquet_or_none(spark, f"{out}/charts", CHART_SCHEMA)
    return spark.createDataFrame([], CHART_SCHEMA) if stored is None else stored.drop("day")


# Reference SQL (DuckDB): one chart made from the whole log at once.
HOURLY_SONG_CHARTS_SQL = f"""
WITH e AS (SELECT DISTINCT {", ".join(_EVENT_FIELDS)} FROM event_log
           WHERE page = 'NextSong' AND artist IS NOT NULL AND song IS NOT NULL),
c AS (SELECT date_trunc('hour', make_timestamp(ts * 1000)) AS hour_start, artist, song, count(*) AS plays FROM e GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY hour_start ORDER BY plays DESC, artist, song) AS rank FROM c)
SELECT hour_start, CAST(rank AS INTEGER) AS rank, artist, song, plays FROM r WHERE rank <= 10
"""
