"""Connected components of a link table, by repeated star contraction.

Each pass points every node's larger neighbours at the smallest node it knows
(large star), then does the same for its smaller ones (small star).  Paths
shorten by a factor each time, so passes grow with the logarithm of the longest
path.  All work is aggregations and equi-joins over links; the driver only sees
one count and one checksum a pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """From ``(a, b)`` links to ``(node, root)``, where root is the smallest node reachable.

    The roots themselves are left out, as are nodes without links.  Null ends,
    self-links and repeated links are ignored.
    """
    edges = materialize(_downward(links.select("a", "b")))
    seen = _state(edges)
    while seen[0]:
        edges = materialize(_small_star(_large_star(edges)))
        now = _state(edges)
        if now == seen:
            break
        seen = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _downward(links: DataFrame) -> DataFrame:
    """Each link once, from its larger to its smaller end."""
    return links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.least("a", "m").alias("b")).unionByName(
        # a node with no larger neighbour keeps its link to the smallest one
        least.where("m < a").select("a", F.col("m").alias("b"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return _downward(moved.unionByName(least.select("a", F.col("m").alias("b"))))


def _state(edges: DataFrame) -> tuple[int, int]:
    row = edges.agg(
        F.count(F.lit(1)), F.coalesce(F.bit_xor(F.xxhash64("a", "b")), F.lit(0))
    ).first()
    return row[0], row[1]
