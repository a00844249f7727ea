"""Every stage and operator takes empty tables, rows of nulls and columns named like its own."""

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

from tablewright.llm import decontaminate, language, licenses, mixing, quality, repeats, rules, simhash, surrogates, urls, warc
from tests.llm.corpus import DOCUMENTS, ODD_TEXTS, documents

LABELS = "doc_id bigint, quality int, toxic int"
BENCHMARK = "item_id string, text string"
PAGES = "page_id bigint, url string, html string"
# Names that operators use for columns of their own.
OWN_NAMES = [
    "fp", "component_id", "fingerprint", "n", "size", "target", "taken", "source_size", "key", "word", "raw", "host",
    "prior", "evidence", "n_words", "labels", "score", "words", "lines", "stratum", "n_entities", "rule", "passages",
]
JOBS = {
    "near_duplicates": simhash.near_duplicates_job,
    "quality_scores": quality.quality_scores_job,
    "source_mix": mixing.source_mix_job,
    "page_languages": language.page_languages_job,
    "quality_rules": rules.quality_rules_job,
    "surrogates": surrogates.surrogate_texts_job,
    "licenses": licenses.license_scan_job,
    "contamination": decontaminate.contamination_job,
    "urls": urls.url_verdicts_job,
    "repeats": repeats.repeated_text_job,
}


def write_tables(spark, root, docs, labels=(), items=(), pages=()):
    docs.write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame(list(labels), LABELS).write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame(list(items), BENCHMARK).write.parquet(f"{root}/benchmark.parquet")
    spark.createDataFrame(list(pages), PAGES).write.parquet(f"{root}/pages.parquet")


@pytest.fixture(scope="module")
def empty_root(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("empty"))
    write_tables(spark, root, spark.createDataFrame([], DOCUMENTS))
    return root


@pytest.fixture(scope="module")
def odd_root(spark, tmp_path_factory):
    """Odd texts, rows of nulls, a repeated row, and extra columns with clashing names."""
    root = str(tmp_path_factory.mktemp("odd"))
    docs = documents(spark, ODD_TEXTS).unionByName(spark.createDataFrame([(None,) * 5] * 2 + [(3, "word", "en", "web", 4)], DOCUMENTS))
    docs = docs.select("*", *[F.lit("own").alias(name) for name in OWN_NAMES])
    write_tables(
        spark, root, docs, [(None, None, None), (3, 1, None), (3, 0, 0), (5, None, 1)],
        [(None, None), ("a", None), (None, "two words"), ("b", ""), ("b", "")], [(None, None, None), (1, "", ""), (1, "", "")],
    )
    return root


@pytest.mark.parametrize("name", JOBS)
def test_empty_tables_give_empty_results(spark, empty_root, name):
    assert JOBS[name](spark, empty_root).collect() == []


@pytest.mark.parametrize("name", JOBS)
def test_odd_rows_all_come_back(spark, odd_root, name):
    rows = JOBS[name](spark, odd_root).collect()
    assert len(rows) == (3 if name in ("page_languages", "urls") else len(ODD_TEXTS) + 3)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_take_odd_tables(spark, empty_root, odd_root, name, stage):
    empty = stage(spark, spark.read.parquet(f"{empty_root}/documents.parquet"), empty_root)
    assert empty.collect() == []
    docs = spark.read.parquet(f"{odd_root}/documents.parquet")
    kept = stage(spark, docs, odd_root)
    assert {"doc_id", "text", "lang", "source", "n_chars"} <= set(kept.columns)
    assert 0 < kept.count() <= docs.count()


def test_audit_of_nothing(spark):
    nothing = spark.createDataFrame([], "file string, offset bigint, length bigint, digest string")
    assert warc.audit_replicas(nothing, nothing).collect() == []
