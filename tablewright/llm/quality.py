"""Quality classifier: histogram gradient-boosted trees over document statistics.

Statistics are cheap counts over a whole text.  Trees are grown on histograms of
binned statistics from a bounded sample of labelled documents, few numbers each, so
growing them takes seconds in one process.  Scoring is spread over all documents:
the trees are complete and flattened into arrays, and each level moves a whole
batch of documents at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.text import as_bytes, read_table

#: Labelled documents that the trees are grown on, about.
SAMPLE_DOCUMENTS = 20_000

BINS, TREES, DEPTH, RATE = 64, 60, 3, 0.2

_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_CAPITALS = np.isin(np.arange(256), np.arange(65, 91))
_DIGITS = np.isin(np.arange(256), np.arange(48, 58))
_STOPS = np.isin(np.arange(256), list(b".,;:?"))


def document_statistics(raw: bytes | None) -> list[float]:
    """Numbers that tell prose from junk; all of them are 0 for an empty text."""
    words = raw.split() if raw else []
    if not words:
        return [0.0] * 12
    n, size = len(words), len(raw)
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    lines = [line for line in raw.split(b"\n") if line.strip()]
    same = sum(map(bytes.__eq__, words, words[1:]))
    return [
        np.log(n),
        (size - n) / n,
        len(set(words)) / n,
        same / n,
        len(lines) / n,
        1 - len(set(lines)) / len(lines),
        counts[_SYMBOLS].sum() / n,
        counts[_CAPITALS].sum() / size,
        counts[_DIGITS].sum() / size,
        counts[_STOPS].sum() / n,
        counts[33] / n,
        max(map(len, words)) / 100,
    ]


@dataclass
class Trees:
    """Complete trees of one depth: a row per tree, nodes in order from the root down."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    base: float

    def probability(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        total, rows = np.full(len(x), self.base), np.arange(len(x))
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(x), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def grow(x: np.ndarray, y: np.ndarray) -> Trees:
    """Boost logistic loss by splits of statistics at up to ``BINS`` quantiles; every tie goes to the first."""
    features, inner = x.shape[1], 2**DEPTH - 1
    edges = np.quantile(x, np.arange(1, BINS) / BINS, axis=0)
    binned = np.stack([np.searchsorted(edges[:, f], x[:, f]) for f in range(features)], axis=1)
    share = np.clip(y.mean(), 1e-6, 1 - 1e-6)
    base = float(np.log(share / (1 - share)))
    total, rows = np.full(len(y), base), np.arange(len(y))
    trees = Trees(np.zeros((TREES, inner), np.int64), np.full((TREES, inner), np.inf), np.zeros((TREES, inner + 1)), base)
    for t in range(TREES):
        p = 1 / (1 + np.exp(-total))
        slope, bend = y - p, p * (1 - p)
        node = np.zeros(len(y), np.int64)
        for level in range(DEPTH):
            first, width = 2**level - 1, 2**level
            place = ((node - first)[:, None] * features + np.arange(features)) * BINS + binned
            shape = (width, features, BINS)
            sums = [np.bincount(place.ravel(), np.repeat(v, features), width * features * BINS).reshape(shape).cumsum(2) for v in (slope, bend)]
            g, h = sums[0][:, :, :-1], sums[1][:, :, :-1]
            all_g, all_h = sums[0][:, :1, -1:], sums[1][:, :1, -1:]
            gain = g**2 / (h + 1) + (all_g - g) ** 2 / (all_h - h + 1) - all_g**2 / (all_h + 1)
            gain[(h < 1) | (all_h - h < 1)] = 0
            best = gain.reshape(width, -1).argmax(axis=1)
            split = gain.reshape(width, -1).max(axis=1) > 1e-9
            feature, cut = best // (BINS - 1), best % (BINS - 1)
            trees.feature[t, first : first + width] = feature
            trees.threshold[t, first : first + width] = np.where(split, edges[cut, feature], np.inf)
            at = node - first
            node = 2 * node + 1 + (x[rows, feature[at]] > trees.threshold[t, node])
        leaf = node - inner
        steps = np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, bend, inner + 1) + 1)
        trees.leaf[t] = RATE * steps
        total += trees.leaf[t][leaf]
    return trees


def fit_quality(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> Trees:
    """Trees for ``labels.quality`` (0 or 1) from about ``sample`` labelled documents, taken by the hash of their id.

    Without any label, every score is 0.5.
    """
    known = labels.where("quality in (0, 1) and doc_id is not null").select("doc_id", "quality")
    share = min(1.0, sample / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # bounded by ``sample``

    @F.pandas_udf("array<double>")
    def statistics(batch: pd.Series) -> pd.Series:
        return pd.Series([document_statistics(raw) for raw in batch])

    rows = texts.select("doc_id", "quality", statistics(as_bytes(F.col("text"))).alias("x")).toPandas()
    if rows.empty:
        rows = pd.DataFrame({"doc_id": [0, 0], "quality": [0, 1], "x": [document_statistics(None)] * 2})
    rows["x"] = rows["x"].map(tuple)
    rows = rows.sort_values(["doc_id", "quality", "x"])  # sums then do not depend on the order of tasks
    return grow(np.array(rows["x"].tolist()), rows["quality"].to_numpy(np.float64))


def quality_score(text: Column, trees: Trees) -> Column:
    """Probability that a text is good; null counts as empty."""

    @F.pandas_udf("double")
    def score(batch: pd.Series) -> pd.Series:
        return pd.Series(trees.probability(np.array([document_statistics(raw) for raw in batch]).reshape(len(batch), -1)))

    return score(as_bytes(text))


def quality_scores_job(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document; a fifth of the documents, by the checksum of their id, are held out from learning."""
    documents, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    trees = fit_quality(documents, labels.where(~held_out))
    scored = documents.select("doc_id", held_out.alias("held_out"), quality_score(F.col("text"), trees).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
