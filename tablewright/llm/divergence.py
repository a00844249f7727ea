"""How much the sources of a language differ in their vocabulary, and by which terms.

Every group of documents, by language and source, gives each term of its language a
share of its words.  Two shares are compared by how far they are apart for their
size; summed over all terms this tells how far two sources are apart, and term by
term it shows what a source overuses against its language.

Most terms are rare, so most share their counts with many others.  Terms are ranked
by *cells*: all terms of a group with the same count there and in the language have
the same value, which is worked out once.  Cells are ranked by value, with the number
of terms in better ones; only cells that reach the wanted ranks are expanded to terms.

Texts are counted where they are read.  What moves is a row for each task, group and
term, and later one for each group and term.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.llm.text import as_bytes, broadcast_if_small, read_table
from tablewright.session import materialize

#: Letters and all non-ASCII characters make terms; A-Z count as a-z.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 97 <= c <= 122 else 32 for c in range(256))
#: Counts that a task holds before it passes them on.
MOST_COUNTS = 500_000
SCALE = 1_000_000_000


def term_counts(documents: DataFrame) -> DataFrame:
    """``(lang, source, term, n, docs)``: occurrences of a term in a group, and documents that hold it."""

    def rows(counts: dict) -> pd.DataFrame:
        found = [(*group, term, n, docs[term]) for group, (words, docs) in counts.items() for term, n in words.items()]
        return pd.DataFrame(found, columns=["lang", "source", "term", "n", "docs"])

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict = defaultdict(lambda: (Counter(), Counter()))
        for batch in batches:
            for lang, source, raw in zip(batch["lang"], batch["source"], batch["raw"]):
                terms = raw.translate(_LETTERS).split() if raw else ()
                words, docs = counts[lang, source]
                words.update(terms)
                docs.update(set(terms))
            if sum(len(words) for words, _ in counts.values()) > MOST_COUNTS:
                yield rows(counts)
                counts.clear()
        yield rows(counts)

    raw = documents.select("lang", "source", as_bytes(F.col("text")).alias("raw"))
    counted = raw.mapInPandas(count, "lang string, source string, term binary, n bigint, docs bigint")
    return counted.groupBy("lang", "source", F.col("term").cast("string").alias("term")).agg(
        F.sum("n").alias("n"), F.sum("docs").alias("docs")
    )


def share(count: Column, words: Column, terms: Column) -> Column:
    """A term's smoothed share of ``words``, in units of ``1 / SCALE``; exact for any count."""
    return 1 + F.call_function(
        "div", F.lit(SCALE).cast("decimal(10,0)") * (count + 2).cast("decimal(20,0)"), (words + 2 * terms).cast("decimal(20,0)")
    )


def distance(p: Column, q: Column) -> Column:
    """How far two shares are apart for their size."""
    return F.call_function("div", (p - q) * (p - q), p + q)


def _groups(documents: DataFrame, kept: DataFrame, totals: DataFrame) -> DataFrame:
    """One row per group: its number in its language, the words of both, and the language's terms."""
    langs = totals.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("total").alias("lang_words"))
    words = kept.groupBy("lang", "source").agg(F.sum("n").alias("words"))
    found = documents.select("lang", "source").distinct().join(words, ["lang", "source"], "left").join(langs, "lang", "left")
    number = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    return materialize(found.na.fill(0, ["words", "terms", "lang_words"]).withColumn("place", number))


def _top_terms(kept: DataFrame, groups: DataFrame, top: int) -> DataFrame:
    cells = kept.groupBy("lang", "source", "n", "total").agg(F.count(F.lit(1)).alias("members")).join(groups, ["lang", "source"])
    p, q = share(F.col("n"), F.col("words"), F.col("terms")), share(F.col("total"), F.col("lang_words"), F.col("terms"))
    cells = cells.withColumns({"p": p, "q": q}).where("p > q").withColumn("value", distance(F.col("p"), F.col("q")))
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"))
    # Each cell has a term at least, so none after the first ``top`` can matter.
    first = cells.withColumn("_rank", F.rank().over(by_value)).where(F.col("_rank") <= top)
    better = F.coalesce(F.sum("members").over(by_value.rangeBetween(Window.unboundedPreceding, -1)), F.lit(0))
    first = first.withColumn("_better", better).where(F.col("_better") < top).select("lang", "source", "n", "total", "value")
    terms = kept.join(broadcast_if_small(materialize(first)), ["lang", "source", "n", "total"])
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "term")
    ranked = terms.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value", "rank")


def _distance_sums(kept: DataFrame, groups: DataFrame) -> DataFrame:
    """``(lang, a, b, value)`` for groups ``a < b`` of a language: their distance summed over its terms.

    A task adds terms up in one table of groups by groups for each language, which is as
    large as the language's part of the result.
    """

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, terms in batch.groupby("lang"):
                unseen = terms["unseen"].iloc[0]
                shares = np.tile(unseen, (len(terms), 1))
                shares[np.repeat(np.arange(len(terms)), terms["place"].map(len)), np.concatenate(terms["place"].to_list())] = (
                    np.concatenate(terms["p"].to_list())
                )
                table = sums.setdefault(lang, np.zeros((len(unseen), len(unseen)), dtype=np.int64))
                for a in range(len(unseen) - 1):
                    p, q = shares[:, a, None], shares[:, a + 1 :]
                    table[a, a + 1 :] += ((p - q) ** 2 // (p + q)).sum(axis=0)
        for lang, table in sums.items():
            a, b = np.triu_indices(len(table), 1)
            yield pd.DataFrame({"lang": lang, "a": a, "b": b, "value": table[a, b]})

    known = groups.where("terms > 0")
    unseen = known.groupBy("lang").agg(
        F.sort_array(F.collect_list(F.struct("place", share(F.lit(0), F.col("words"), F.col("terms")).alias("p")))).alias("unseen")
    )
    seen = kept.join(broadcast_if_small(known), ["lang", "source"]).select(
        "lang", "term", "place", share(F.col("n"), F.col("words"), F.col("terms")).alias("p")
    )
    vectors = seen.groupBy("lang", "term").agg(F.collect_list(F.struct("place", "p")).alias("seen"))
    vectors = vectors.join(broadcast_if_small(unseen), "lang").select("lang", "seen.place", "seen.p", F.col("unseen.p").alias("unseen"))
    return vectors.mapInPandas(add, "lang string, a int, b int, value bigint").groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))


def _ranked_pairs(kept: DataFrame, groups: DataFrame) -> DataFrame:
    ours = groups.select("lang", "source", "place")
    theirs = groups.select("lang", F.col("source").alias("item"), F.col("place").alias("other"))
    pairs = ours.join(theirs, "lang").where("place != other").withColumns({"a": F.least("place", "other"), "b": F.greatest("place", "other")})
    valued = pairs.join(_distance_sums(kept, groups), ["lang", "a", "b"], "left").withColumn("value", F.coalesce("value", F.lit(0)))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return valued.select("lang", "source", F.lit("pair").alias("part"), "item", "value", F.row_number().over(order).alias("rank"))


def source_divergence(documents: DataFrame, min_documents: int = 10, top_terms: int = 10) -> DataFrame:
    """``(lang, source, part, item, value, rank)`` for every group of documents.

    With part ``pair``, items are the other sources of the language, farthest first.
    With part ``term``, they are the ``top_terms`` terms that the group uses most beyond
    its language.  Equal values stand in order of their items' UTF-8 bytes.  Terms in
    fewer than ``min_documents`` documents of the language are left out; a language
    without terms has pairs of value 0.  Null texts, languages and sources count as
    empty, and repeated rows count again.
    """
    docs = documents.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts = materialize(term_counts(docs))
    totals = counts.groupBy("lang", "term").agg(F.sum("n").alias("total"), F.sum("docs").alias("held"))
    totals = materialize(totals.where(F.col("held") >= min_documents).drop("held"))
    kept = materialize(counts.drop("docs").join(totals, ["lang", "term"]))
    groups = _groups(docs, kept, totals)
    return _ranked_pairs(kept, groups).unionByName(_top_terms(kept, groups, top_terms))


def source_divergence_job(spark: SparkSession, root: str) -> DataFrame:
    """How the sources of all documents differ, by language."""
    return source_divergence(read_table(spark, root, "documents"))
