"""Benchmark passages in documents, by a prefix-filtered join with exact windows.

A window is a run of consecutive words of a benchmark item.  A document can only
contain a window if it contains the window's rarest word, so that one word is the
prefix to join on: words are ordered by the number of documents they occur in,
counted over the whole corpus.  Where a document has such a word, the word's
position in the window bounds where the window would start and end, and the words
there are compared with the window's.

Benchmarks are small beside the corpus but have no size limit: they are indexed in
blocks of bounded size, one at a time.  A task holds documents against one block, so
its memory does not grow with the benchmark.  With one block, documents are scanned
once and never shuffled, so a passage that half the corpus repeats costs its readers
nothing more.  With several, each has a scan of its own, and what they find is joined
back to the documents by a digest of the text.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.text import BROADCAST_ROWS, as_bytes, bare_words, document_frequency, read_table
from tablewright.session import materialize

#: Bytes of benchmark text in one block; its index takes about forty times as much memory.
BLOCK_BYTES = 4 << 20

Index = dict[bytes, dict[tuple[int, int], dict[tuple[bytes, ...], list[str]]]]


def item_windows(items: Iterable[tuple[str, bytes]], size: int) -> dict[tuple[bytes, ...], list[str]]:
    """Windows of ``size`` words with the items that have them; a shorter item is one window."""
    windows: dict[tuple[bytes, ...], list[str]] = defaultdict(list)
    for item, raw in items:
        words = bare_words(raw)
        for window in {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else ():
            windows[window].append(item)
    return windows


def index_by_rarest(windows: dict[tuple[bytes, ...], list[str]], frequency: dict[bytes, int]) -> Index:
    """Windows under their rarest word, then its position in the window and the window's length."""
    index: Index = defaultdict(lambda: defaultdict(dict))
    for window, items in windows.items():
        place = min(range(len(window)), key=lambda i: (frequency.get(window[i], 0), window[i], i))
        index[window[place]][place, len(window)][window] = items
    return {word: dict(places) for word, places in index.items()}


def passages(words: list[bytes], index: Index) -> list[tuple[int, int, str]]:
    """``(start, end, item)`` of every occurrence of a window, overlapping ones of an item joined."""
    if index.keys().isdisjoint(words):
        return []
    found: dict[str, list[list[int]]] = defaultdict(list)
    for at, word in enumerate(words):
        for (place, length), windows in index.get(word, {}).items():
            start = at - place
            if start < 0 or start + length > len(words):
                continue
            for item in windows.get(tuple(words[start : start + length]), ()):
                found[item].append([start, start + length])
    joined = []
    for item, spans in found.items():
        spans.sort()
        last = spans[0]
        for span in spans[1:]:
            if span[0] <= last[1]:
                last[1] = max(last[1], span[1])
            else:
                joined.append((*last, item))
                last = span
        joined.append((*last, item))
    return joined


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[str, bytes]]]:
    """The items with text in blocks of about ``BLOCK_BYTES``, each small enough for the driver."""
    items = benchmark.where("text is not null").select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), F.col("text").cast("binary").alias("raw")
    )
    total = items.agg(F.coalesce(F.sum(F.octet_length("raw")), F.lit(0))).first()[0]
    count = total // BLOCK_BYTES + 1
    for block in range(count):
        part = items.where(F.pmod(F.xxhash64("item", "raw"), F.lit(count)) == block)
        yield [(row.item, bytes(row.raw)) for row in part.distinct().collect()]


def _scan(text: Column, index: Broadcast[Index] | None) -> Column:
    """``n_words`` of each text and its ``passages`` from one block of the benchmark."""

    @F.pandas_udf("n_words bigint, passages array<struct<start:int,end:int,item:string>>")
    def scan(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for raw in texts:
            words = bare_words(raw)
            rows.append((len(words), passages(words, index.value) if index else []))
        return pd.DataFrame(rows, columns=["n_words", "passages"])

    return scan(as_bytes(text))


def with_passages(documents: DataFrame, benchmark: DataFrame, window_words: int = 10) -> DataFrame:
    """Documents with a column ``_scan``: ``n_words`` and ``passages`` (array of start, end, item).

    Null texts have no words, and neither have null items.  Repeated items count
    once; items without an id count as one item named by an empty text.
    """
    context = documents.sparkSession.sparkContext
    shared = []
    for items in _blocks(benchmark):
        windows = item_windows(items, window_words)
        vocabulary = frozenset(word for window in windows for word in window)
        if windows:
            shared.append(context.broadcast(index_by_rarest(windows, document_frequency(documents, vocabulary))))
    text = F.col("text")
    if len(shared) < 2:
        return documents.withColumn("_scan", _scan(text, shared[0] if shared else None))

    found = None
    for index in shared:
        part = documents.select(F.sha2(text.cast("binary"), 256).alias("_digest"), _scan(text, index)["passages"].alias("found"))
        part = part.select("_digest", F.explode("found").alias("passage")).distinct()
        found = found.unionByName(part) if found else part
    found = materialize(found)
    by_text = found.groupBy("_digest").agg(F.collect_set("passage").alias("_passages"))
    if found.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS:
        by_text = F.broadcast(by_text)
    rows = documents.withColumn("_digest", F.sha2(text.cast("binary"), 256)).join(by_text, "_digest", "left")
    n_words = _scan(text, None)["n_words"]
    scan = F.struct(n_words.alias("n_words"), F.coalesce("_passages", F.array()).alias("passages"))
    return rows.select(*[F.col(c) for c in documents.columns if c != "_scan"], scan.alias("_scan"))


def clean_documents(documents: DataFrame, benchmark: DataFrame, window_words: int = 10) -> DataFrame:
    """The documents without any benchmark window, unchanged."""
    clean = with_passages(documents, benchmark, window_words).where(F.size("_scan.passages") == 0)
    return clean.select(documents.columns)


def contamination_job(spark: SparkSession, root: str) -> DataFrame:
    """Per document, the words inside benchmark windows and the items they come from."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    found = with_passages(documents, read_table(spark, root, "benchmark")).select("doc_id", "_scan.*")
    # Words covered by passages in order of their start: each adds what lies past the furthest end so far.
    covered = F.aggregate(
        F.sort_array("passages"),
        F.struct(F.lit(0).alias("end"), F.lit(0).cast("bigint").alias("words")),
        lambda a, p: F.struct(
            F.greatest(a["end"], p["end"]).alias("end"),
            (a["words"] + F.greatest(p["end"] - F.greatest(a["end"], p["start"]), F.lit(0))).alias("words"),
        ),
        lambda a: a["words"],
    )
    items = F.sort_array(F.array_distinct(F.transform("passages", lambda p: p["item"])))
    return found.select("doc_id", "n_words", covered.alias("n_hit"), items.alias("items")).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
