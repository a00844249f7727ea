"""Set, ranking and lookup operators."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_aligned(*frames: DataFrame) -> DataFrame:
    """Bag union by column name; a column missing from a frame is null there.

    Columns of the first frame come first, then each later frame's new columns.
    """
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def top_k(df: DataFrame, measure: str, k: int, ties: list[str]) -> DataFrame:
    """The ``k`` rows with the largest ``measure``, ties broken by ``ties`` ascending.

    Planned as a per-partition top-k plus a final merge (TakeOrderedAndProject),
    so only k rows per task reach the final step.
    """
    return df.orderBy(F.col(measure).desc(), *[F.col(c).asc() for c in ties]).limit(k)


def lookup_first(
    df: DataFrame,
    table: DataFrame,
    left_on: list[str],
    right_on: list[str],
    pick_by: list[str],
    take: dict[str, str],
) -> DataFrame:
    """Left lookup returning at most one match per row: the table row lowest by ``pick_by``.

    The table is first reduced to one row per key (a partial aggregation), so
    the join never multiplies rows and the row count of ``df`` is kept.
    ``take`` maps table columns to output names.  Null keys never match.
    """
    src = list(take)
    reduced = table.groupBy(*[F.col(r).alias(f"_k{i}") for i, r in enumerate(right_on)]).agg(
        F.min_by(F.struct(*src), F.struct(*pick_by)).alias("_hit")
    )
    cond = [df[l] == reduced[f"_k{i}"] for i, l in enumerate(left_on)]
    joined = df.join(reduced, cond, "left")
    return joined.select(*[df[c] for c in df.columns], *[F.col(f"_hit.{s}").alias(t) for s, t in take.items()])
