"""Mixing sources to target weights by cutting each source at its exact budget.

Every document gets a hash-random key.  Within a source, documents are taken in
key order until the source's budget of words is spent; the document at the cut
gives only its leading words, so each source meets its budget to the word.  A
budget above the source's size repeats the whole source first, epoch by epoch.

Keys are uniform, so equal ranges of keys hold equal shares of a source.  Words
are summed by source and key range, the ranges are added up in key order, and
only the one range that a source's budget ends in is looked at row by row.  A
source with a third of the corpus is thus never in one task, and texts are not
shuffled: the outcome per source is a single cut that each row is compared with.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.llm.text import broadcast_if_small, read_table, spaced_word_count
from tablewright.operators.ids import sequence_id
from tablewright.session import materialize

#: Key ranges per source, as a power of two.
RANGE_BITS = 12


def _key() -> Column:
    return F.xxhash64(F.lit("mix"), F.col("doc_id"))


def sized(documents: DataFrame) -> DataFrame:
    """``(doc_id, source, size)`` of documents, computed once; size counts spaced words, 0 for null texts."""
    return materialize(documents.select("doc_id", "source", spaced_word_count(F.col("text")).alias("size")))


def cycled_weights(sources: DataFrame, cycle: int = 3) -> DataFrame:
    """Add ``weight`` to a table of sources: 1, 2, ... ``cycle``, repeating, by code point, null last."""
    numbered = sequence_id(sources, "_n", [F.col("source").asc_nulls_last()], start=0)
    return numbered.withColumn("weight", F.col("_n") % cycle + 1).drop("_n")


def source_targets(sources: DataFrame, max_epochs: int = 3) -> DataFrame:
    """Add ``target`` to one row per source with ``source_size`` and ``weight``.

    The sum of all sizes is shared by weight.  No target exceeds ``max_epochs``
    times its source's size; the excess is shared again by weight among the
    others until none is above.  Sources without words get 0.
    """
    rows = materialize(sources.withColumn("_cap", F.col("source_size").cast("double") * max_epochs))
    level, full = 0.0, -1  # words per unit of weight; sources held at their cap
    while True:
        capped = F.col("_cap") <= F.col("weight") * level
        total, spent, weight, now = rows.agg(
            F.coalesce(F.sum("source_size"), F.lit(0)),
            F.coalesce(F.sum(F.when(capped, F.col("_cap"))), F.lit(0.0)),
            F.coalesce(F.sum(F.when(~capped, F.col("weight"))), F.lit(0)),
            F.count(F.when(capped, 1)),
        ).first()
        if now == full or not weight:
            break
        level, full = (total - spent) / weight, now
    return rows.withColumn("target", F.least("_cap", F.col("weight") * F.lit(level))).drop("_cap")


def source_cuts(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Where each source's budget ends.

    One row per source: its ``source_size`` and ``target``, the whole ``epochs``
    taken, and for the rest the key and id at the cut with the words taken there
    (``part`` of ``whole``).
    """
    rows = sizes.select("source", _key().alias("key"), "doc_id", "size")
    slot = F.shiftright("key", 64 - RANGE_BITS).alias("slot")
    before = Window.partitionBy("source").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    spans = (
        rows.groupBy("source", slot)
        .agg(F.sum("size").alias("words"))
        .withColumn("before", F.coalesce(F.sum("words").over(before), F.lit(0)))
    )
    whole = F.round("target").cast("bigint")
    budget = targets.select(
        F.col("source").alias("of"),
        "source_size",
        "target",
        F.when(F.col("source_size") > 0, F.floor(whole / F.col("source_size"))).otherwise(0).alias("epochs"),
    ).withColumn("rest", whole - F.col("epochs") * F.col("source_size"))
    same = F.col("source").eqNullSafe(F.col("of"))
    ending = (
        spans.join(budget, same)
        .where("before < rest and rest <= before + words")
        .select("of", F.col("slot").alias("last"), (F.col("rest") - F.col("before")).alias("left"))
    )
    inside = rows.join(ending, same & (slot == F.col("last"))).groupBy("of", "left", "key", "doc_id")
    order = Window.partitionBy("of").orderBy("key", "doc_id")
    cut = (
        inside.agg(F.sum("size").alias("whole"))
        .withColumn("upto", F.sum("whole").over(order.rowsBetween(Window.unboundedPreceding, 0)))
        .where("upto >= left and upto - whole < left")
        .select(F.col("of").alias("at"), "key", "doc_id", "whole", (F.col("left") - F.col("upto") + F.col("whole")).alias("part"))
    )
    return budget.join(cut, F.col("of").eqNullSafe(F.col("at")), "left").select(
        F.col("of").alias("source"), "source_size", "target", "epochs", "key", "doc_id", "part", "whole"
    )


def apply_cuts(documents: DataFrame, size: Column, cuts: DataFrame) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``taken`` (words taken, repeats counted) to documents.

    ``taken`` is a whole multiple of ``size`` but for the one document per source
    at the cut.  A null source is a source like any other.  Rows that share a
    ``doc_id``, or have none, stand at one place in the order and share what the
    cut leaves there by size.  Columns of these names are replaced.
    """
    added = ["size", "source_size", "target", "taken"]
    kept = [c for c in documents.columns if c not in added]
    rows = documents.withColumn("size", size)
    cut = cuts.select(F.struct(*cuts.columns).alias("_cut"), F.col("source").alias("_of"))
    place, end = F.struct(_key(), rows["doc_id"]), F.struct("_cut.key", "_cut.doc_id")
    rest = (
        F.when(F.col("_cut.part").isNull() | (place > end), 0)
        .when(place == end, F.expr("size * _cut.part div _cut.whole"))
        .otherwise(F.col("size"))
    )
    return rows.join(cut, rows["source"].eqNullSafe(F.col("_of")), "left").select(
        *[rows[c] for c in kept],
        "size",
        "_cut.source_size",
        "_cut.target",
        (F.col("size") * F.col("_cut.epochs") + rest).cast("bigint").alias("taken"),
    )


def _cuts_of(sizes: DataFrame) -> DataFrame:
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    return broadcast_if_small(materialize(source_cuts(sizes, source_targets(cycled_weights(sources)))))


def mix_documents(documents: DataFrame) -> DataFrame:
    """The documents that the mix takes words from, with ``size``, ``source_size``, ``target`` and ``taken``."""
    cuts = _cuts_of(sized(documents))
    return apply_cuts(documents, spaced_word_count(F.col("text")), cuts).where("taken > 0")


def source_mix_job(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document the mix takes, with its source's size and target."""
    sizes = sized(read_table(spark, root, "documents"))
    return apply_cuts(sizes, F.col("size"), _cuts_of(sizes)).select("doc_id", "size", "source_size", "target", "taken")
