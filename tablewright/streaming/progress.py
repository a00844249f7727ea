"""What a stream has stored and what has been made of it.

Micro-batches only store their rows.  Tables that are built from stored rows are
brought up to date once, after a run's last batch, so a day or month is built once a run
however many batches have brought rows for it.  A run that stops before that leaves
its batches pending, and the next run builds what they touch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.sinks import read_parquet_or_none


def pending(spark: SparkSession, stored: DataFrame, batch: str, marks: str) -> tuple[DataFrame, int | None]:
    """Stored rows of batches after the last one marked in ``marks``, and the highest such batch (None: no rows)."""
    done = read_parquet_or_none(spark, marks, "batch bigint")
    last = done.agg(F.max("batch")).first()[0] if done is not None else None
    rows = stored if last is None else stored.where(F.col(batch) > last)
    return rows, rows.agg(F.max(batch)).first()[0]


def mark(spark: SparkSession, batch: int, marks: str) -> None:
    """Note that all batches up to ``batch`` are built in."""
    spark.createDataFrame([(batch,)], "batch bigint").coalesce(1).write.mode("append").parquet(marks)
