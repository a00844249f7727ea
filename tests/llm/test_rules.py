import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from tablewright.llm.rules import at_most, judge
from tests.llm.corpus import ODD_TEXTS, documents, words

LABELS = "doc_id bigint, quality int, toxic int"


def slow(text):
    text = text or ""
    found = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(found[i : i + 8]) for i in range(len(found) - 7)]
    times = Counter(windows)
    repeated = {i + j for i, w in enumerate(windows) if times[w] > 1 for j in range(8)}
    failed = len(found) < 20 or 100 * len(repeated) > 30 * len(found)
    return (
        len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)), len(repeated), failed,
    )


def test_statistics_equal_slow_version(spark):
    rng = random.Random(9)
    texts = [*ODD_TEXTS, "same line\nsame line\n \n \nsame line ", "a b c d e f g h " * 2, "a b c d e f g h i " * 3, "x " * 7]
    for _ in range(40):
        some = words(rng, 12)
        texts.append("".join(rng.choice(some) + rng.choice([" ", "\n", " # ", "\t|"]) for _ in range(rng.randint(5, 60))))
    docs = documents(spark, texts).withColumn("n_words", F.lit("own"))
    got = judge(docs, spark.createDataFrame([], LABELS)).orderBy("doc_id").collect()
    assert [tuple(r)[1:7] for r in got] == [slow(t) for t in texts]
    assert all(r.kept != r.base_failed for r in got)  # nothing is proven without labels


def test_binomial_is_exact(spark):
    cases = [(0, 10), (3, 50), (5, 5), (40, 1000)]
    rows = spark.createDataFrame(cases, "k bigint, n bigint").select(at_most(F.col("k"), F.col("n"), 0.05)).collect()
    for (k, n), (got,) in zip(cases, rows):
        assert math.isclose(got, sum(math.comb(n, j) * 0.05**j * 0.95 ** (n - j) for j in range(k + 1)), rel_tol=1e-9)
    # 0.95 ** n alone is zero in floating point here
    assert 0.4 < spark.range(1).select(at_most(F.lit(50_000), F.lit(1_000_000), 0.05)).first()[0] < 0.6


def test_rules_hold_where_labels_prove_them(spark):
    rng = random.Random(10)
    texts, labels = [], []
    for i in range(1600):
        bad = i % 8 == 0
        texts.append(" ".join(w + "###" * bad for w in words(rng, 25)))
        labels.append((i, 0 if bad else 1, 0))
    docs = documents(spark, texts).withColumn("lang", F.when(F.col("doc_id") >= 1560, "xx").otherwise("en"))
    got = {r.doc_id: r.kept for r in judge(docs, spark.createDataFrame([*labels, (None, 1, 0), (3, None, 0)], LABELS)).collect()}
    assert [i for i in range(1560) if not got[i]] == list(range(0, 1560, 8))
    assert all(got[i] for i in range(1560, 1600))  # too few labels there
    assert judge(docs.limit(0), spark.createDataFrame(labels, LABELS)).collect() == []
