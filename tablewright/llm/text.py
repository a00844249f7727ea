"""What counts as a word, for column expressions and for UTF-8 bytes inside a task.

Two notions are used.  *Spaced* words are runs of anything but ASCII white
space.  *Bare* words are runs of ASCII letters and digits and of all non-ASCII
characters, after A-Z are lower-cased; punctuation separates them.

Tasks read texts as binary columns: ``bytes.split`` and ``bytes.translate`` then
do the work on whole texts without decoding them.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACED_WORD = r"[^\x20\x09-\x0D]+"

_BARE = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256)
)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The input table ``name`` under ``root``."""
    return spark.read.parquet(f"{root}/{name}.parquet")


def spaced_word_count(text: Column) -> Column:
    """Number of spaced words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(SPACED_WORD)), F.lit(0)).cast("bigint")


def bare_words(raw: bytes | None) -> list[bytes]:
    """The bare words of a UTF-8 text; none for null."""
    return raw.translate(_BARE).split() if raw else []


#: Rows up to which a table is broadcast; with a few short columns, some 10 MB.
BROADCAST_ROWS = 100_000


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """``table`` marked for broadcast if it has at most ``BROADCAST_ROWS`` rows, else as it is.

    For computed tables joined to texts: the planner has no size for them, and
    would shuffle the texts to find out.
    """
    return F.broadcast(table) if table.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else table


#: Bytes of text that a Python task holds at once.
BATCH_BYTES = 4 << 20


def as_bytes(text: Column) -> Column:
    """A text column for tasks in Python: as UTF-8, in batches of ``BATCH_BYTES`` instead of 10,000 texts of any length.

    The limit is a setting of the session, which holds until the plan has run.
    """
    SparkSession.active().conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return text.cast("binary")


def document_frequency(
    documents: DataFrame, vocabulary: frozenset[bytes], words: Callable[[bytes | None], list[bytes]] = bare_words
) -> dict[bytes, int]:
    """In how many documents each word of the vocabulary occurs; at most a row per word comes back."""
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter[bytes] = Counter()
        for batch in batches:
            for raw in batch["raw"]:
                seen.update(shared.value.intersection(words(raw)))
        yield pd.DataFrame({"word": list(seen), "n": list(seen.values())}).astype({"n": "int64"})

    counts = documents.select(as_bytes(F.col("text")).alias("raw")).mapInPandas(count, "word binary, n bigint")
    return {bytes(word): n for word, n in counts.groupBy("word").agg(F.sum("n")).collect()}
