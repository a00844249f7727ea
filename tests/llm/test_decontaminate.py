import hashlib
import random
import re

from pyspark.sql import functions as F

from tablewright.llm import decontaminate
from tablewright.llm.decontaminate import clean_documents, contamination_job
from tests.llm.corpus import ODD_TEXTS, documents, words

ITEMS = "item_id bigint, text string"


def word_list(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def slow(text, items):
    """Every window of every item at every place."""
    doc, hit, found = word_list(text), set(), set()
    for ident, item in items:
        item = word_list(item)
        n = min(10, len(item))
        for i in range(len(item) - n + 1 if item else 0):
            for at in range(len(doc) - n + 1):
                if doc[at : at + n] == item[i : i + n]:
                    hit |= set(range(at, at + n))
                    found.add(str(ident))
    return len(doc), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)


def test_equals_slow_version(spark, tmp_path, monkeypatch):
    rng = random.Random(4)
    items = [(i, " ".join(words(rng, n))) for i, n in enumerate([30, 12, 10, 25, 3])]
    items += [(5, None), (6, "..."), (12, items[0][1]), (13, "go go go go go go go go go go go go"), (1, items[1][1])]
    texts = list(ODD_TEXTS[:-1]) + ["go, " * 30]
    for _ in range(60):
        parts = [" ".join(words(rng, rng.randint(0, 20)))]
        for _ in range(rng.randint(0, 3)):
            item = (rng.choice(items)[1] or "").split()
            start = rng.randint(0, 5)
            parts += [" - ".join(item[start : start + rng.randint(8, 14)]), *words(rng, 3)]
        texts.append(re.sub("[a-c]", lambda m: m[0].upper(), " ".join(parts)))
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(items, ITEMS).write.parquet(f"{tmp_path}/benchmark.parquet")
    want = [slow(t, items) for t in texts]
    assert sum(w[4] for w in want) > 20
    for block_bytes in (decontaminate.BLOCK_BYTES, 200):  # one block, then several
        monkeypatch.setattr(decontaminate, "BLOCK_BYTES", block_bytes)
        assert [tuple(r)[1:] for r in contamination_job(spark, str(tmp_path)).orderBy("doc_id").collect()] == want


def test_clean_documents_stay_unchanged(spark, monkeypatch):
    item = " ".join(words(random.Random(5), 15))
    docs = documents(spark, [*ODD_TEXTS, item, "clean"]).withColumns({"passages": F.lit(1), "_n": F.lit(2)})
    got = clean_documents(docs, spark.createDataFrame([(1, item)], ITEMS))
    assert got.columns == docs.columns
    assert sorted(got.collect(), key=lambda r: r.doc_id) == sorted(docs.where("doc_id != 6").collect(), key=lambda r: r.doc_id)
    assert clean_documents(docs, spark.createDataFrame([], ITEMS)).count() == docs.count()
    monkeypatch.setattr(decontaminate, "BLOCK_BYTES", 20)  # several blocks
    more = spark.createDataFrame([(i, w) for i, w in enumerate([item, "x " * 12, "y " * 12, "z " * 12])], ITEMS)
    again = clean_documents(docs, more)
    assert again.columns == docs.columns
    assert {r.doc_id for r in again.collect()} == {r.doc_id for r in got.collect()}
    assert clean_documents(docs.limit(0), spark.createDataFrame([(1, item)], ITEMS)).count() == 0
