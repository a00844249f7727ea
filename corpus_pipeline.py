"""The corpus pipeline: from raw documents to a mix ready for tokenizing.

Each stage is a function of ``(spark, docs, root)`` that works on all documents
its predecessor kept; ``root`` is the folder of input tables.  Between stages the
documents are written as Parquet under ``spark.checkpoint.dir`` and read again, so
a lost executor costs at most a part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.llm.decontaminate import clean_documents
from tablewright.llm.language import identified_documents
from tablewright.llm.mixing import mix_documents
from tablewright.llm.simhash import keep_one_per_class
from tablewright.llm.surrogates import replace_entities
from tablewright.llm.text import read_table
from tablewright.session import scratch_path

#: Secret that surrogates depend on; whoever has it can link them to known entities.
SURROGATE_KEY = "tablewright"


def identify_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Set each document's language; documents without a clear one go."""
    return identified_documents(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return keep_one_per_class(docs, shingle_words=3, max_distance=2)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return clean_documents(docs, read_table(spark, root, "benchmark"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal data by surrogates; ``n_chars`` follows the new text."""
    return replace_entities(docs, SURROGATE_KEY).selectExpr("doc_id", "text", "lang", "source", "length(text) AS n_chars")


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents that the mix takes words from, with the number of words to take."""
    return mix_documents(docs)


STAGES = [
    ("language", identify_language),
    ("near_copies", drop_near_copies),
    ("benchmark", drop_benchmark_leaks),
    ("personal_data", replace_personal_data),
    ("mix", mix_sources),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents under ``root``."""
    docs = read_table(spark, root, "documents")
    folder = scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
