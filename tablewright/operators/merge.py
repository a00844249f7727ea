"""Keyed merges with explicit order, as aggregations (no single-key bottleneck).

Spark has no arrival order, so "first" and "last" always name their order
columns.  Every merge is a ``groupBy(key)`` with ``min_by``/``max_by`` over a
struct, which Spark computes partially before the shuffle: a key holding a
third of all rows costs one partial row per task, not one giant group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _order(order_by: list) -> Column:
    return F.struct(*[F.col(c) if isinstance(c, str) else c for c in order_by])


def first_per_key(df: DataFrame, key: list[str], order_by: list, cols: list[str] | None = None) -> DataFrame:
    """One row per key: the values of ``cols`` from the row that sorts first by ``order_by``."""
    cols = cols if cols is not None else [c for c in df.columns if c not in key]
    picked = df.groupBy(*key).agg(F.min_by(F.struct(*cols), _order(order_by)).alias("_row"))
    return picked.select(*key, *[F.col(f"_row.{c}").alias(c) for c in cols])


def last_per_key(df: DataFrame, key: list[str], order_by: list, cols: list[str] | None = None) -> DataFrame:
    """One row per key: the values of ``cols`` from the row that sorts last by ``order_by``."""
    cols = cols if cols is not None else [c for c in df.columns if c not in key]
    picked = df.groupBy(*key).agg(F.max_by(F.struct(*cols), _order(order_by)).alias("_row"))
    return picked.select(*key, *[F.col(f"_row.{c}").alias(c) for c in cols])


def insert_if_absent(stored: DataFrame, rows: DataFrame, key: list[str], order_by: list) -> DataFrame:
    """Insert-or-ignore: stored rows win; a new key takes its first new row by ``order_by``."""
    cols = [c for c in stored.columns if c not in key]
    fresh = first_per_key(rows, key, order_by, cols).join(stored.select(*key), key, "left_anti")
    return stored.unionByName(fresh.select(*stored.columns))


def upsert_columns(
    stored: DataFrame, rows: DataFrame, key: list[str], update: list[str], order_by: list[str]
) -> DataFrame:
    """Insert-or-update: ``update`` columns take the newest value, the others keep the first.

    Stored rows count as older than every new row.  Within the new rows,
    ``order_by`` decides which is first and last.
    """
    keep = [c for c in stored.columns if c not in key and c not in update]
    types = dict(rows.dtypes)
    old = stored.select(
        *stored.columns,
        F.lit(0).alias("_src"),
        *[F.lit(None).cast(types[c]).alias(f"_o_{c}") for c in order_by],
    )
    new = rows.select(
        *stored.columns, F.lit(1).alias("_src"), *[F.col(c).alias(f"_o_{c}") for c in order_by]
    )
    both = old.unionByName(new)
    ordering = _order(["_src", *[f"_o_{c}" for c in order_by]])
    merged = both.groupBy(*key).agg(
        F.min_by(F.struct(*keep), ordering).alias("_first"),
        F.max_by(F.struct(*update), ordering).alias("_last"),
    )
    out = merged.select(
        *key, *[F.col(f"_first.{c}").alias(c) for c in keep], *[F.col(f"_last.{c}").alias(c) for c in update]
    )
    return out.select(*stored.columns)


def upsert_rows(stored: DataFrame, rows: DataFrame, key: list[str], order_by: list[str]) -> DataFrame:
    """Last write wins: a new row for an existing key replaces the whole row."""
    cols = [c for c in stored.columns if c not in key]
    types = dict(rows.dtypes)
    old = stored.select(
        *stored.columns, F.lit(0).alias("_src"), *[F.lit(None).cast(types[c]).alias(f"_o_{c}") for c in order_by]
    )
    new = rows.select(*stored.columns, F.lit(1).alias("_src"), *[F.col(c).alias(f"_o_{c}") for c in order_by])
    both = old.unionByName(new)
    return last_per_key(both, key, ["_src", *[f"_o_{c}" for c in order_by]], cols).select(*stored.columns)
