import random

import numpy as np
from pyspark.sql import functions as F

from tablewright.llm.quality import grow, quality_scores_job
from tests.llm.corpus import ODD_TEXTS, documents, words

LABELS = "doc_id bigint, quality int, toxic int"


def test_trees_learn_what_one_split_cannot():
    rng = np.random.default_rng(0)
    x = rng.random((4000, 4))
    y = ((x[:, 0] > 0.5) ^ (x[:, 2] > 0.3)).astype(float)
    trees = grow(x[:3000], y[:3000])
    assert ((trees.probability(x[3000:]) > 0.5) == y[3000:]).mean() > 0.97


def test_held_out_documents_are_told_apart(spark, tmp_path):
    rng = random.Random(11)
    texts = [" ".join(w + "$%" * (i % 4 == 0) for w in words(rng, rng.randint(20, 90))) for i in range(800)]
    documents(spark, [*texts, *ODD_TEXTS], ids=[*range(801 + 4), None]).write.parquet(f"{tmp_path}/documents.parquet")
    labels = spark.createDataFrame([(i, int(i % 4 > 0), 0) for i in range(800)] + [(None, 1, 0), (801, None, 0)], LABELS)
    labels.withColumn("text", F.lit("own")).write.parquet(f"{tmp_path}/labels.parquet")
    got = quality_scores_job(spark, str(tmp_path)).collect()
    assert len(got) == 806 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in got)
    held = [r for r in got if r.held_out and r.doc_id < 800]
    assert 100 < len(held) < 220
    assert np.mean([r.predicted == (r.doc_id % 4 > 0) for r in held]) > 0.97
    assert sorted(map(str, got)) == sorted(map(str, quality_scores_job(spark, str(tmp_path)).collect()))


def test_without_labels(spark, tmp_path):
    documents(spark, ODD_TEXTS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], LABELS).write.parquet(f"{tmp_path}/labels.parquet")
    assert {r.score for r in quality_scores_job(spark, str(tmp_path)).collect()} == {0.5}
