"""Near-duplicate documents by SimHash fingerprints and an index of their bytes.

A fingerprint has eight byte positions.  Two fingerprints that differ in at most
``d`` bits differ in at most ``d`` bytes, so they share at least ``8 - d`` of the
eight positional bytes.  The inverted index is keyed by every choice of that many
positions with the bytes found there: a pair meets in a posting list exactly when
its tally of shared positional bytes reaches the guaranteed minimum.  Only the
``8 * d`` bits outside the key are free, so however many copies a text has, a
posting list of distinct fingerprints has at most ``2 ** (8 * d)`` entries.

Inside a posting list, pairs are verified by looking up each fingerprint with one
bit or more flipped; the list yields one link per member, to the smallest
fingerprint of its chain, and never its pairs.  The links are then contracted to
components across the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.components import connected_components
from tablewright.llm.text import as_bytes, broadcast_if_small, read_table
from tablewright.session import materialize

_BYTES = 8
_SEED = 42


def text_fingerprint(raw: bytes | None, shingle_words: int) -> int:
    """SimHash of a UTF-8 text as a signed 64-bit number; 0 for a text without words.

    Shingles are runs of ``shingle_words`` spaced words, repeats included, after
    A-Z are lower-cased; a shorter text is one shingle.  A bit is set if it is
    set in over half of the shingles' hashes.
    """
    words = raw.lower().split() if raw else []
    if not words:
        return 0
    if len(words) <= shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(s, _SEED) for s in shingles), dtype="<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, _BYTES), axis=1, bitorder="little")
    most = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)
    return int(np.packbits(most, bitorder="little").view("<i8")[0])


def fingerprint_column(text: Column, shingle_words: int) -> Column:
    """SimHash fingerprint of a text column, see :func:`text_fingerprint`."""

    @F.pandas_udf("bigint")
    def simhash(raw: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(x, shingle_words) for x in raw], dtype="int64")

    return simhash(as_bytes(text))


def _shared_positions(max_distance: int) -> list[tuple[int, ...]]:
    return list(combinations(range(_BYTES), _BYTES - max_distance))


def _postings(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Posting lists of two or more distinct fingerprints: ``(positions, members)``."""
    keys = []
    for number, kept in enumerate(_shared_positions(max_distance)):
        mask = int(np.uint64(sum(0xFF << (8 * p) for p in kept)).astype(np.int64))
        keys.append(F.struct(F.lit(number).alias("positions"), F.col("fp").bitwiseAND(F.lit(mask)).alias("shared")))
    return (
        fingerprints.select("fp", F.explode(F.array(*keys)).alias("key"))
        .groupBy("key.positions", "key.shared")
        .agg(F.collect_list("fp").alias("members"))
        .where(F.size("members") > 1)
        .select("positions", "members")
    )


def _chains(codes: np.ndarray, flips: list[int]) -> np.ndarray:
    """For sorted distinct codes, the index of each one's chain of codes a flip apart."""
    ends, others = [], []
    for flip in flips:
        found = np.searchsorted(codes, codes ^ flip)
        found[found == len(codes)] = 0
        hit = np.flatnonzero(codes[found] == codes ^ flip)
        ends.append(hit)
        others.append(found[hit])
    a, b = np.concatenate(ends), np.concatenate(others)
    chain = np.arange(len(codes))
    while True:
        before = chain.copy()
        np.minimum.at(chain, a, chain[b])
        chain = chain[chain]
        if np.array_equal(before, chain):
            return chain


def _links(postings: DataFrame, max_distance: int) -> DataFrame:
    free = [[p for p in range(_BYTES) if p not in kept] for kept in _shared_positions(max_distance)]
    width = 8 * max_distance
    flips = [sum(1 << b for b in c) for n in range(1, max_distance + 1) for c in combinations(range(width), n)]

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if batch.empty:
                continue
            sizes = batch["members"].map(len).to_numpy()
            fps = np.concatenate(batch["members"].to_numpy()).astype(np.int64)
            row = np.repeat(np.arange(len(batch), dtype=np.int64), sizes)
            outside = np.array(free)[batch["positions"].to_numpy()][row]
            codes = row << width  # the posting list, then the bytes outside its key
            for i in range(max_distance):
                codes |= ((fps >> (8 * outside[:, i])) & 0xFF) << (8 * i)
            order = np.argsort(codes)
            fps, chain = fps[order], _chains(codes[order], flips)
            linked = np.flatnonzero(chain != np.arange(len(chain)))
            yield pd.DataFrame({"a": fps[linked], "b": fps[chain[linked]]})

    return postings.mapInPandas(verify, "a bigint, b bigint")


def near_duplicate_classes(fingerprints: DataFrame, id_column: str, max_distance: int = 2) -> DataFrame:
    """Add ``component_id`` to rows of ``(id_column, fp)``: the smallest id reachable over near copies.

    ``class_fp`` is a fingerprint of the class, the same for all its rows.

    Fingerprints ``max_distance`` (0 to 2) or fewer bits apart are linked, and
    classes are closed over links.  Equal fingerprints, zero included, are one
    class.  Rows keep their number, repeated rows and null ids too; a class whose
    ids are all null has a null ``component_id``.  ``fp`` must not be null.
    """
    if not 0 <= max_distance <= 2:
        raise ValueError("max_distance must be 0, 1 or 2: posting lists of more free bits have no useful bound")
    rows = materialize(fingerprints)
    first = rows.groupBy("fp").agg(F.min(id_column).alias("_first"))
    if max_distance:
        roots = connected_components(_links(_postings(first.select("fp"), max_distance), max_distance))
        member = first.join(roots, first["fp"] == roots["node"], "left").select(
            "fp", "_first", F.coalesce("root", "fp").alias("_root")
        )
        least = member.groupBy("_root").agg(F.min("_first").alias("component_id"))
        first = member.join(least, "_root").select("fp", "component_id", F.col("_root").alias("class_fp"))
    else:
        first = first.select("fp", F.col("_first").alias("component_id"), F.col("fp").alias("class_fp"))
    return rows.join(first, "fp")


def near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``(id, fingerprint, component_id)`` for every document; null texts count as empty.

    ``fingerprint`` is 16 lower-case hexadecimal digits.
    """
    fingerprints = documents.select(id_column, fingerprint_column(F.col(text_column), shingle_words).alias("fp"))
    classes = near_duplicate_classes(fingerprints, id_column, max_distance)
    return classes.select(id_column, F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_per_class(documents: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """The documents with one row of each near-duplicate class, that of the smallest ``doc_id``.

    Each class keeps exactly one row, also where rows are repeated or different texts
    share a ``doc_id``.  Rows without a ``doc_id`` cannot be told apart, so they all stay.
    Only ids are gathered by class; texts move once at most, to meet the list of ids to
    leave out, and not at all while that list is short.
    """
    fingerprint = fingerprint_column(F.col("text"), shingle_words)
    classes = near_duplicate_classes(documents.select("doc_id", fingerprint.alias("fp")), "doc_id", max_distance)
    texts = classes.where("doc_id is not null").groupBy("class_fp", "doc_id", "fp").agg(F.count(F.lit(1)).alias("n"))
    first = texts.groupBy("class_fp").agg(F.min(F.struct("doc_id", "fp")).alias("first"))
    texts = materialize(texts.join(first, "class_fp").withColumn("stays", F.struct("doc_id", "fp") == F.col("first")))
    ids = texts.groupBy("doc_id").agg(F.sum("n").alias("n"), F.max("stays").alias("stays"))
    ids = materialize(ids.where("n > 1 or not stays"))
    kept = documents.join(broadcast_if_small(ids.select("doc_id")), "doc_id", "left_anti").select(documents.columns)
    shared = ids.where("stays").select("doc_id")
    if shared.isEmpty():
        return kept
    # Ids with several rows: their texts tell which of them stay.
    rows = documents.join(shared, "doc_id", "left_semi").withColumn("_fp", fingerprint)
    stays = texts.where("stays").select("doc_id", F.col("fp").alias("_fp"))
    once = rows.join(stays, ["doc_id", "_fp"], "left_semi").dropDuplicates(["doc_id", "_fp"])
    return kept.unionByName(once.select(documents.columns))


def near_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate classes of all documents: three-word shingles, at most two differing bits."""
    return near_duplicates(read_table(spark, root, "documents"))
