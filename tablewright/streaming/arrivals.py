"""Add newly arrived monthly arrival files to the partitioned immigration table.

A delivery is a folder of files, however many a month is split into.  Each
micro-batch keeps its raw rows in a staging table with a folder per month.  After the last
one, the months that they touch are rebuilt, each once, from their latest delivery, and
replace those months' folders; no other month is read.  Rows without a year or month form
one of their own.  The stored counts thus do not depend on how files fall into batches, a month delivered again
replaces the earlier one with all its ports, and other months are not rewritten.
Progress lives in the stream checkpoint; a batch that is replayed replaces its own
staged rows, and months of a run that stopped before rebuilding are rebuilt by the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from tablewright.operators.sinks import parquet_partitioned, parquet_replace_partitions, read_parquet_or_none
from tablewright.plans.arrivals import country_labels, decode_arrivals, visa_labels
from tablewright.sources.tables import SCHEMAS
from tablewright.streaming.progress import mark, pending


def _folder(value: float | None) -> str:
    """How Spark names the folder of a partition value."""
    return "__HIVE_DEFAULT_PARTITION__" if value is None else str(value)


def monthly_arrivals_stream(
    spark: SparkSession,
    landing: str,
    label_lines: DataFrame,
    table: str,
    checkpoint: str,
    files_per_batch: int = 1,
    extra_columns: str | None = None,
) -> None:
    """Decode every new monthly file under ``landing`` into ``table``, staging beside it.

    The files of one delivery lie in one folder, which later deliveries do not use.

    ``extra_columns`` declares further columns present in the landing layout
    (for example a ``key=value`` folder column); they are not stored.
    """
    schema = SCHEMAS["arrivals_drift"] + (f", {extra_columns}" if extra_columns else "")
    staging = f"{table}_staging"
    countries = country_labels(label_lines)
    visas = visa_labels(label_lines)
    stream = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing)
        .withColumn("_delivery", F.regexp_extract("_metadata.file_path", "^(.*)/[^/]*$", 1))
        .withColumn("_arrived", F.col("_metadata.file_modification_time"))
    )

    def fold(batch: DataFrame, batch_id: int) -> None:
        named = batch.withColumn("_batch", F.lit(batch_id))
        parquet_replace_partitions(named, staging, ["_batch", "i94yr", "i94mon"])

    query = (
        stream.writeStream.foreachBatch(fold)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    staged = read_parquet_or_none(spark, staging, StructType(stream.schema.fields + [StructField("_batch", IntegerType())]))
    if staged is None:
        return
    fresh, last = pending(spark, staged, "_batch", f"{staging}_built")
    # A row per month of the files that have come.
    for year, month in fresh.select("i94yr", "i94mon").distinct().collect():
        rows = staged.where(F.col("i94yr").eqNullSafe(year) & F.col("i94mon").eqNullSafe(month)).drop("_batch")
        arrived = rows.groupBy("_delivery").agg(F.max("_arrived").alias("at"))
        latest = arrived.agg(F.max_by("_delivery", F.struct("at", "_delivery"))).first()[0]
        decoded = decode_arrivals(rows.where(F.col("_delivery") == latest), countries, visas)
        parquet_partitioned(decoded.drop("i94yr", "i94mon"), f"{table}/i94yr={_folder(year)}/i94mon={_folder(month)}", ["i94port"])
    if last is not None:
        mark(spark, last, f"{staging}_built")


def stored_month_counts(spark: SparkSession, table: str) -> DataFrame:
    """Rows stored per (i94yr, i94mon)."""
    stored = spark.read.parquet(table)
    return stored.groupBy(F.col("i94yr").cast("double").alias("i94yr"), F.col("i94mon").cast("double").alias("i94mon")).agg(
        F.count(F.lit(1)).alias("rows")
    )
