"""Passages that documents repeat from earlier ones, found in suffix trees.

A passage is repeated if some run of ``window`` words in it also starts earlier in the
corpus.  In a suffix tree of all texts, such runs are the nodes at a depth of ``window``
words that have two leaves or more: the first leaf is the original, the others repeat it.
Neighbouring repeated runs join to the longest repeated passages.

One tree of a corpus fits no machine, so suffixes are split by how they begin into groups
that fit a task, and each group is a subtree of its own.  A suffix goes by its first word.
Where that word starts more suffixes than a group can take, the prefix is lengthened to
the whole run, whose suffixes all stand under one node.

Only what lies at the depth of ``window`` words matters, so a suffix travels as a 64-bit
hash of its first ``window`` words with its place, packed by group.  Within some millions
of words, all but the first of equal suffixes are settled before anything is sent.  A run
that half the corpus repeats thus costs its group one entry for each of these stretches.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.text import as_bytes, read_table
from tablewright.session import materialize

#: Suffixes in one group, on average.
GROUP_SUFFIXES = 2_000_000
#: Words whose suffixes are compared before they are sent.
STRETCH_WORDS = 2_000_000
_NO_ID = (1 << 63) - 1
_BASE = 0x9E3779B97F4A7C15  # any odd number
_INVERSE = pow(_BASE, -1, 1 << 64)

_PLACES = "stretch bigint, docs binary, sizes binary, starts binary"


class _Symbols(dict):
    """A 64-bit number for each word."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 1_000_000:
            self.clear()
        number = self[word] = xxhash.xxh64_intdigest(word)
        return number


def _numbers(words: list[bytes], symbols: _Symbols) -> np.ndarray:
    return np.fromiter(map(symbols.__getitem__, words), dtype=np.uint64, count=len(words))


def run_hashes(symbols: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` symbols."""
    if len(symbols) < size:
        return np.empty(0, dtype=np.uint64)
    sums = np.zeros(len(symbols) + 1, dtype=np.uint64)
    np.cumsum(symbols * np.cumprod(np.full(len(symbols), _BASE, dtype=np.uint64)), out=sums[1:])
    found = (sums[size:] - sums[:-size]) * np.cumprod(np.full(len(symbols) - size + 1, _INVERSE, dtype=np.uint64))
    found ^= found >> np.uint64(32)
    found *= np.uint64(_BASE)
    return found ^ (found >> np.uint64(29))


def later_leaves(hashes: np.ndarray, docs: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Which suffixes stand under a node together with an earlier one.

    ``docs`` has two columns, an id and a checksum.  Equal places are one leaf.
    """
    order = np.lexsort((docs[:, 1], starts, docs[:, 0], hashes))
    ordered = hashes[order]
    new = np.ones(len(order), dtype=bool)
    new[1:] = ordered[1:] != ordered[:-1]
    first = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    later = np.zeros(len(order), dtype=bool)
    later[order] = (docs[order, 0] != docs[first, 0]) | (starts[order] != starts[first])
    return later


def _pack(docs: np.ndarray, starts: np.ndarray) -> list[bytes]:
    """Places as a few bytes each; those of a document stand together, in order."""
    new = np.flatnonzero(np.append(True, (docs[1:] != docs[:-1]).any(axis=1)))
    sizes = np.diff(np.append(new, len(docs)))
    steps = np.diff(starts, prepend=0)
    steps[new] = starts[new]
    ids = docs[new].copy()
    ids[1:, 0] -= docs[new][:-1, 0]
    return [zlib.compress(a.tobytes(), 1) for a in (ids, sizes.astype(np.int32), steps.astype(np.int32))]


def _unpack(docs: bytes, sizes: bytes, starts: bytes) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(zlib.decompress(docs), dtype=np.int64).reshape(-1, 2).copy()
    ids[:, 0] = np.cumsum(ids[:, 0])
    counts = np.frombuffer(zlib.decompress(sizes), dtype=np.int32)
    steps = np.frombuffer(zlib.decompress(starts), dtype=np.int32)
    sums, new = np.cumsum(steps, dtype=np.int64), np.cumsum(counts) - counts
    return np.repeat(ids, counts, axis=0), sums - np.repeat(sums[new] - steps[new], counts)


def _frequent_words(rows: DataFrame, share: float) -> np.ndarray:
    """Symbols of all words that start more than ``share`` of the suffixes, among at most ``2 / share`` in all.

    Of such a word, at least half stands where its local share is over half of ``share``, so
    only those counts are sent.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        symbols = _Symbols()
        for batch in batches:
            found = [_numbers(raw.split(), symbols) for raw in batch["raw"] if raw]
            if found:
                word, n = np.unique(np.concatenate(found), return_counts=True)
                often = n > share / 2 * n.sum()
                yield pd.DataFrame({"word": word[often].view(np.int64), "n": n[often]})
                yield pd.DataFrame({"word": None, "n": [n.sum()]})

    counts = rows.select("raw").mapInPandas(count, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    counts = materialize(counts)
    total = counts.where("word is null").first()
    found = counts.where("word is not null").where(F.col("n") > share / 2 * (total.n if total else 0)).collect()
    return np.sort(np.array([row.word for row in found], dtype=np.int64).view(np.uint64))


def _suffixes(rows: DataFrame, window: int, groups: int, frequent: np.ndarray) -> DataFrame:
    """Suffixes by group; those already known to repeat come without hashes."""

    def settle(stretch: int, symbols: np.ndarray, docs: np.ndarray, sizes: np.ndarray) -> Iterator[tuple]:
        hashes = run_hashes(symbols, window)
        doc = np.repeat(np.arange(len(sizes)), sizes)
        starts = np.arange(len(doc)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        inside = np.flatnonzero(doc[: len(hashes)] == doc[window - 1 :]) if len(hashes) else np.empty(0, dtype=np.int64)
        hashes, first, doc, starts = hashes[inside], symbols[inside], docs[doc[inside]], starts[inside]
        later = later_leaves(hashes, doc, starts)
        if later.any():
            yield stretch, *_pack(doc[later], starts[later]), stretch % groups, None
        hashes, first, doc, starts = hashes[~later], first[~later], doc[~later], starts[~later]
        at = np.minimum(np.searchsorted(frequent, first), max(len(frequent) - 1, 0))
        long = frequent[at] == first if len(frequent) else np.zeros(len(first), dtype=bool)
        part = (np.where(long, hashes >> np.uint64(8), first) % np.uint64(groups)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        ends = np.searchsorted(part[order], np.arange(groups + 1))
        for number in np.flatnonzero(np.diff(ends)):
            chosen = order[ends[number] : ends[number + 1]]
            yield stretch, *_pack(doc[chosen], starts[chosen]), int(number), hashes[chosen].tobytes()

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        symbols, texts, docs, held = _Symbols(), [], [], 0
        stretch = TaskContext.get().partitionId() << 32

        def settled() -> pd.DataFrame:
            rows = settle(stretch, np.concatenate(texts), np.array(docs), np.array([len(t) for t in texts]))
            return pd.DataFrame(rows, columns=["stretch", "docs", "sizes", "starts", "part", "hashes"])

        for batch in batches:
            for ident, check, raw in zip(batch["id"], batch["check"], batch["raw"]):
                if raw:
                    texts.append(_numbers(raw.split(), symbols))
                    docs.append((ident, check))
                    held += len(texts[-1])
                if held > STRETCH_WORDS:
                    yield settled()
                    texts, docs, held, stretch = [], [], 0, stretch + 1
        if texts:
            yield settled()

    return rows.mapInPandas(send, _PLACES + ", part int, hashes binary")


def _subtree(group: pd.DataFrame) -> pd.DataFrame:
    """The places of a group's suffixes that stand under a node with an earlier one, by stretch."""
    known = group["hashes"].isna()
    settled, group = group.loc[known, ["stretch", "docs", "sizes", "starts"]], group[~known]
    if group.empty:
        return settled
    places = [_unpack(*row) for row in zip(group["docs"], group["sizes"], group["starts"])]
    ends = np.cumsum([len(starts) for _, starts in places])
    docs, starts = np.concatenate([p[0] for p in places]), np.concatenate([p[1] for p in places])
    later = np.split(later_leaves(np.frombuffer(b"".join(group["hashes"]), dtype=np.uint64), docs, starts), ends[:-1])
    rows = [(s, *_pack(p[0][at], p[1][at])) for s, p, at in zip(group["stretch"], places, later) if at.any()]
    return pd.concat([settled, pd.DataFrame(rows, columns=settled.columns)])


def _join_runs(window: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def passages(stretch: pd.DataFrame) -> pd.DataFrame:
        """One row per document of a stretch, with its repeated runs joined to passages."""
        places = [_unpack(*row) for row in zip(stretch["docs"], stretch["sizes"], stretch["starts"])]
        docs, starts = np.concatenate([p[0] for p in places]), np.concatenate([p[1] for p in places])
        order = np.lexsort((starts, docs[:, 1], docs[:, 0]))
        docs, starts = docs[order], starts[order]
        other = np.append(True, (docs[1:] != docs[:-1]).any(axis=1))
        new = np.flatnonzero(other | (np.diff(starts, prepend=0) > window))
        last = np.append(new[1:], len(starts)) - 1
        cuts = np.flatnonzero(other[new])
        return pd.DataFrame(
            {
                "id": docs[new[cuts], 0],
                "check": docs[new[cuts], 1],
                "starts": np.split(starts[new], cuts[1:]),
                "ends": np.split(starts[last] + window, cuts[1:]),
            }
        )

    return passages


def repeated_passages(documents: DataFrame, window: int = 20) -> DataFrame:
    """``(place, starts, ends)`` for each document that repeats earlier text.

    The arrays bound its repeated passages, in words from 0: those that runs of ``window``
    words cover which also start earlier, in a document of smaller ``doc_id`` or before in
    the same one.  ``place`` is that of :func:`place_column`.
    """
    rows = documents.select(place_column().alias("place"), as_bytes(F.col("text")).alias("raw")).select("place.*", "raw")
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = size // (6 * GROUP_SUFFIXES) + 1  # about six bytes a word
    suffixes = _suffixes(rows, window, groups, _frequent_words(rows, 0.1 / groups))
    later = suffixes.groupBy("part").applyInPandas(_subtree, _PLACES)
    found = later.groupBy("stretch").applyInPandas(_join_runs(window), "id bigint, check bigint, starts array<int>, ends array<int>")
    # Repeated rows have the same passages.
    return found.groupBy(F.struct("id", "check").alias("place")).agg(F.first("starts").alias("starts"), F.first("ends").alias("ends"))


def place_column() -> Column:
    """What tells a document from others: its id, last if null, and a checksum of its text."""
    return F.struct(
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_NO_ID)).alias("id"),
        F.coalesce(F.crc32(F.col("text").cast("binary")), F.lit(0)).alias("check"),
    )


def kept_words(raw: bytes | None, starts: np.ndarray | None, ends: np.ndarray | None) -> tuple[int, list[bytes]]:
    """The number of words in a text, and those outside the passages."""
    words = raw.split() if raw else []
    if starts is None:
        return len(words), words
    bounds = zip([0, *ends], [*starts, len(words)])
    return len(words), [word for start, end in bounds for word in words[start:end]]


def without_repeats(documents: DataFrame, window: int = 20) -> DataFrame:
    """Documents with ``n_words``, ``n_removed`` and ``kept``: their text without repeated passages.

    Each word goes that a run of ``window`` words covers which also starts earlier; what is
    left is joined by single spaces.  Null texts have no words.  Rows that share a ``doc_id``
    do not repeat each other at equal places, so repeated rows are treated alike; rows
    without an id come last.  Columns of these names are replaced.
    """
    added = ["n_words", "n_removed", "kept"]
    names = [c for c in documents.columns if c not in added]

    @F.pandas_udf("n_words bigint, n_removed bigint, kept string")
    def remove(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.DataFrame:
        found = [kept_words(*row) for row in zip(texts, starts, ends)]
        return pd.DataFrame([(n, n - len(kept), b" ".join(kept).decode()) for n, kept in found], columns=added)

    passages = repeated_passages(documents, window)
    passages = passages.select(*[F.col(c).alias(f"_{c}") for c in passages.columns])
    rows = documents.select(*names, place_column().alias("_of"))
    joined = rows.join(passages, F.col("_of") == F.col("_place"), "left")
    kept = remove(as_bytes(F.col("text")), F.col("_starts"), F.col("_ends"))
    return joined.withColumn("_kept", kept).select(*names, "_kept.*")


def repeated_text_job(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document repeat earlier text, and a digest of the others."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    return without_repeats(documents).select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
