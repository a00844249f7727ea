import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tablewright.llm.mixing import mix_documents, source_mix_job, source_targets
from tests.llm.corpus import ODD_TEXTS, documents


def expected_targets(sizes: dict) -> dict:
    """Share by weight; sources above their cap are set aside one by one."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: i % 3 + 1 for i, s in enumerate(order)}
    left, open_, target = float(sum(sizes.values())), set(order), {}
    while open_:
        unit = left / sum(weight[s] for s in open_)
        over = [s for s in open_ if weight[s] * unit > 3 * sizes[s]]
        if not over:
            return target | {s: weight[s] * unit for s in open_}
        for s in over:
            target[s] = 3.0 * sizes[s]
            left -= target[s]
            open_.discard(s)
    return target


def check(rows):
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in rows:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        assert 0 <= r.taken <= 3 * r.size
    want = expected_targets(sizes)
    for r in rows:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(want[r.source])
    for s in sizes:
        assert abs(taken[s] - want[s]) <= 1, s


def mixed(spark, docs, tmp_path):
    docs.write.mode("overwrite").parquet(f"{tmp_path}/documents.parquet")
    result = source_mix_job(spark, str(tmp_path))
    return result.join(docs.select("doc_id", "source"), "doc_id").collect()


def test_sources_meet_their_targets(spark, tmp_path):
    names = ["b", "a", "Z", None, "é", "big", "empty"]
    texts, sources = [], []
    for i in range(600):
        s = names[i % 6] if i % 2 else "big"
        texts.append("w " * (i % 37) if s != "a" else "w " * (i % 3))
        sources.append(s)
    docs = documents(spark, [*texts, "", "x" + " y z"], [*sources, "empty", "one"])
    rows = mixed(spark, docs, tmp_path)
    check(rows)
    assert {r.doc_id: r.size for r in rows} == {
        r.doc_id: len(re.findall(r"[^\x20\x09-\x0D]+", r.text)) for r in docs.collect()
    }
    assert sorted(rows) == sorted(mixed(spark, docs.repartition(3), tmp_path))


def test_odd_rows(spark, tmp_path):
    rows = mixed(spark, documents(spark, ODD_TEXTS, [None, "a", "a", "b", None, "c"]), tmp_path)
    assert len(rows) == len(ODD_TEXTS)
    check(rows)
    assert mixed(spark, documents(spark, ODD_TEXTS).limit(0), tmp_path) == []
    assert [r.taken for r in mixed(spark, documents(spark, [None, ""]), tmp_path)] == [0, 0]


def test_stage_keeps_columns_and_repeated_rows(spark):
    docs = documents(spark, ["a b c", "a b c", "d e", "f"], ["s", "s", "t", "u"], [1, 1, 2, None]).withColumn("size", F.lit("own"))
    got = mix_documents(docs)
    assert set(docs.columns) < set(got.columns)
    assert all(r.taken > 0 for r in got.collect())


def test_excess_is_shared_again(spark):
    rows = spark.createDataFrame([("a", 1, 1), ("b", 100, 1), ("c", 10, 5)], "source string, source_size bigint, weight int")
    assert {r.source: r.target for r in source_targets(rows).collect()} == {"a": 3.0, "b": 78.0, "c": 30.0}
