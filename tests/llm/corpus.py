"""Small made-up corpora for the tests, odd rows included."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices("abcdeéß", k=rng.randint(2, 5))) for _ in range(n)]


def documents(spark: SparkSession, texts: list, sources: list | None = None, ids: list | None = None) -> DataFrame:
    """Documents with the given texts; ids count from 0 unless given."""
    rows = [
        (ids[i] if ids else i, t, "en", sources[i] if sources else "web", None if t is None else len(t))
        for i, t in enumerate(texts)
    ]
    return spark.createDataFrame(rows, DOCUMENTS)


#: Texts that operators meet rarely: none, empty, blank, one word, symbols only, very long.
ODD_TEXTS = [None, "", " \n\t", "word", "!!! ???", "long text " * 20_000]
