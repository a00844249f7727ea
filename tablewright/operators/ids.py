"""Consecutive surrogate ids and running sums without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
Instead, rows are (optionally) range-partitioned and sorted by the order
columns, each row is tagged with ``monotonically_increasing_id`` (partition
index in the upper bits, position within the partition in the lower 33 bits),
and the tagged rows are checkpointed once so the layout is fixed.  Per-partition
counts - one row per partition - give each partition's offset, and a broadcast
join of that tiny table turns the tags into consecutive ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.session import materialize

_POSITION_BITS = 33
_POSITION_MASK = (1 << _POSITION_BITS) - 1


def sequence_id(
    df: DataFrame,
    name: str,
    order_by: list | None = None,
    start: int = 1,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` numbering rows ``start``, ``start+1``, ... in ``order_by`` order (any order if None)."""
    spark = df.sparkSession
    if order_by:
        n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
        df = df.repartitionByRange(n, *order_by).sortWithinPartitions(*order_by)
    tagged = materialize(df.withColumn("_seq_tag", F.monotonically_increasing_id()))
    tagged = tagged.withColumn("_seq_part", F.shiftright("_seq_tag", _POSITION_BITS))
    counts = tagged.groupBy("_seq_part").agg(F.count(F.lit(1)).alias("_seq_n"))
    before = Window.orderBy("_seq_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_seq_part", F.coalesce(F.sum("_seq_n").over(before), F.lit(0)).alias("_seq_off")
    )
    offsets = offsets.withColumn("_seq_start", F.lit(start).cast("bigint"))
    # One row per partition of the tagged data: bounded by the partition count.
    numbered = tagged.join(F.broadcast(offsets), "_seq_part")
    ident = (
        F.col("_seq_start")
        + F.col("_seq_off")
        + F.col("_seq_tag").bitwiseAND(F.lit(_POSITION_MASK))
    ).cast("bigint")
    cols = [c for c in tagged.columns if not c.startswith("_seq_")]
    return numbered.select(ident.alias(name), *cols)


def running_sums(df: DataFrame, columns: list[str], order_by: str) -> DataFrame:
    """Replace ``columns`` by their sums over all rows up to and including each, in order of a unique column.

    Sums run within range partitions; what comes before a partition is added from
    a table with one row per partition.
    """
    ranged = materialize(df.repartitionByRange(order_by).withColumn("_part", F.spark_partition_id()))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.partitionBy("_part").orderBy(order_by).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = ranged.groupBy("_part").agg(*[F.sum(c).alias(c) for c in columns])
    offsets = totals.select("_part", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"_before_{c}") for c in columns])
    # One row per partition: bounded by the partition count.
    joined = ranged.join(F.broadcast(offsets), "_part")
    sums = {c: F.sum(c).over(upto) + F.col(f"_before_{c}") for c in columns}
    return joined.select(*[sums[c].alias(c) if c in sums else F.col(c) for c in df.columns])
