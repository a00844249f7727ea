"""Ranked lexical search: the best documents for each of a set of queries.

A term's *impact* on a document grows with its occurrences there and falls with the
document's length; a document's score is the sum of impacts of the query's terms, each
times the term's weight.  Scoring every document for every query exactly would look up
each query's terms in each document.

Instead, each document's impacts are folded into a sketch: terms are hashed to a fixed
number of places, and a place keeps the largest impact that falls on it.  Looking up a
query's terms there gives an upper bound of the score, for a whole batch of documents at
a time.  Documents are then scored exactly in order of falling bounds until no bound can
reach the query's last rank.  The result is exact; sketches only save work.

Documents are read where they lie.  Queries come in blocks of bounded size, so that any
number of them can be asked; each task returns its best documents for a query.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.llm.text import as_bytes, bare_words, read_table
from tablewright.session import materialize

#: Places in a sketch.
PLACES = 1024
#: Query terms, repeats across queries included, that are sent to tasks at a time.
BLOCK_TERMS = 200_000
#: Distinct terms that a task counts before it passes them on.
MOST_TERMS = 500_000
#: Documents scored exactly at a time.
_STEP = 32
_NO_ID = (1 << 63) - 1
_SCALE = 1_000_000_000


def term_documents(documents: DataFrame) -> DataFrame:
    """``(term, docs, words)``: documents that hold each term.

    The row with an empty term counts all documents with terms, and in ``words`` their terms.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        docs: Counter[bytes] = Counter()
        total = 0
        for batch in batches:
            for raw in batch["raw"]:
                if words := bare_words(raw):
                    docs.update({b"", *words})
                    total += len(words)
            if len(docs) > MOST_TERMS:
                yield pd.DataFrame({"term": list(docs), "docs": list(docs.values()), "words": 0})
                docs.clear()
        yield pd.DataFrame({"term": [b"", *docs], "docs": [0, *docs.values()], "words": [total] + [0] * len(docs)})

    counted = documents.select(as_bytes(F.col("text")).alias("raw")).mapInPandas(count, "term binary, docs bigint, words bigint")
    return counted.groupBy("term").agg(F.sum("docs").alias("docs"), F.sum("words").alias("words"))


def query_terms(queries: DataFrame) -> DataFrame:
    """``(item_id, term)`` of each query, once each; queries that share an id are one query."""

    @F.pandas_udf("array<binary>")
    def split(texts: pd.Series) -> pd.Series:
        return texts.map(lambda raw: list(set(bare_words(raw))))

    return queries.select("item_id", F.explode(split(as_bytes(F.col("text")))).alias("term")).distinct()


class _Block:
    """Weighted queries as numbers of terms, and the search of one batch of documents for them."""

    def __init__(self, queries: list[tuple[list[bytes], list[int]]], places: int):
        self.places = places
        terms = sorted({term for words, _ in queries for term in words})
        self.numbers = {term: i for i, term in enumerate(terms)}
        self.place = np.array([xxhash.xxh64_intdigest(term) % places for term in terms])
        self.queries = [(np.array([self.numbers[t] for t in words]), np.array(weights, dtype=np.int64)) for words, weights in queries]

    def impacts(self, texts: list[bytes | None], docs: int, words: int) -> tuple[np.ndarray, np.ndarray]:
        """Impacts of the block's terms: keys (document times terms plus term) in order, and values."""
        found, length = [], np.ones(len(texts), dtype=np.int64)
        for i, raw in enumerate(texts):
            terms = bare_words(raw)
            length[i] = 10 + 90 * len(terms) * docs // words
            here = [n for n in map(self.numbers.get, terms) if n is not None]
            found.append(np.array(here, dtype=np.int64) + i * len(self.numbers))
        keys, count = np.unique(np.concatenate(found), return_counts=True)
        return keys, _SCALE * count // (1000 * count + 8 * length[keys // len(self.numbers)])

    def sketches(self, keys: np.ndarray, values: np.ndarray, texts: int) -> np.ndarray:
        """One column per document, with the largest impact at each place."""
        table = np.zeros((self.places, texts), dtype=np.int64)
        np.maximum.at(table, (self.place[keys % len(self.numbers)], keys // len(self.numbers)), values)
        return table

    def exact(self, query: int, docs: np.ndarray, keys: np.ndarray, values: np.ndarray) -> np.ndarray:
        terms, weights = self.queries[query]
        wanted = docs[:, None] * len(self.numbers) + terms
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        return (np.where(keys[at] == wanted, values[at], 0) * weights).sum(axis=1)


def _best(ids: np.ndarray, scores: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:top]
    return ids[order], scores[order]


def _search(documents: DataFrame, queries: list[tuple[list[bytes], list[int]]], docs: int, words: int, top: int) -> DataFrame:
    """``(query, doc_id, score)``: each task's best documents for each query, by the query's number."""
    shared = documents.sparkSession.sparkContext.broadcast(queries)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block = _Block(shared.value, PLACES)
        best = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(block.queries)
        for batch in batches:
            ids = batch["doc_id"].to_numpy()
            keys, values = block.impacts(batch["raw"].to_list(), docs, words) if len(ids) else ((), ())
            if not len(keys):
                continue
            table = block.sketches(keys, values, len(ids))
            for number, (terms, weights) in enumerate(block.queries):
                bounds = weights @ table[block.place[terms]]
                least = best[number][1][-1] if len(best[number][1]) == top else 1
                left = np.flatnonzero(bounds >= least)
                left = left[np.lexsort((ids[left], -bounds[left]))]
                for start in range(0, len(left), _STEP):
                    step = left[start : start + _STEP]
                    known, scores = best[number]
                    if len(scores) == top and (-bounds[step[0]], ids[step[0]]) > (-scores[-1], known[-1]):
                        break
                    exact = block.exact(number, step, keys, values)
                    step, exact = step[exact > 0], exact[exact > 0]
                    best[number] = _best(np.concatenate([known, ids[step]]), np.concatenate([scores, exact]), top)
        for number, (known, scores) in enumerate(best):
            yield pd.DataFrame({"query": number, "doc_id": known, "score": scores})

    rows = documents.select(F.coalesce("doc_id", F.lit(_NO_ID)).alias("doc_id"), as_bytes(F.col("text")).alias("raw"))
    return rows.mapInPandas(search, "query int, doc_id bigint, score bigint")


def _first_ranks(found: DataFrame, keys: list[str], top: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def search_documents(documents: DataFrame, queries: DataFrame, top: int = 10) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``top`` documents with a score above 0 for each query.

    ``queries`` has ``item_id`` and ``text``.  Equal scores rank by ``doc_id``, nulls last.
    Repeated documents each take a rank.  Null texts have no terms; a null ``item_id`` is an
    id like any other.
    """
    frequency = materialize(term_documents(documents))
    total = frequency.where(F.octet_length("term") == 0).first()
    docs, words = (total["docs"], max(total["words"], 1)) if total else (0, 1)
    weight = F.floor(1000 * F.log(F.lit(2.0 * docs + 2) / (2 * F.col("docs") + 1)))
    weighted = query_terms(queries).join(frequency, "term").select("item_id", "term", weight.alias("weight"))
    asked = materialize(weighted.groupBy("item_id").agg(F.collect_list("term").alias("terms"), F.collect_list("weight").alias("weights")))
    blocks = (asked.agg(F.sum(F.size("terms"))).first()[0] or 0) // BLOCK_TERMS + 1
    found = None
    for number in range(blocks):
        block = asked.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == number).collect()
        pairs = [([bytes(t) for t in row.terms], row.weights) for row in block]
        names = documents.sparkSession.createDataFrame(
            [(i, row.item_id) for i, row in enumerate(block)], f"query int, item_id {dict(queries.dtypes)['item_id']}"
        )
        part = _search(documents, pairs, docs, words, top).join(F.broadcast(names), "query").drop("query")
        found = part if found is None else found.unionByName(part)
    # Tasks are many on a large corpus: their results meet in groups of tasks first.
    some = _first_ranks(found.withColumn("_tasks", F.spark_partition_id() % 256), ["item_id", "_tasks"], top)
    ranked = _first_ranks(some.drop("rank", "_tasks"), ["item_id"], top)
    return ranked.select("item_id", "rank", F.nullif("doc_id", F.lit(_NO_ID)).alias("doc_id"), "score")


def benchmark_search_job(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents closest to each benchmark item."""
    return search_documents(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
