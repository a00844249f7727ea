import hashlib
import random
import re

import numpy as np
from pyspark.sql import functions as F

from tablewright.llm import repeats
from tablewright.llm.repeats import repeated_text_job, run_hashes, without_repeats
from tests.llm.corpus import ODD_TEXTS, documents, words


def slow(docs, window):
    """Looks every run of words up among all that start before it."""
    seen, result = set(), []
    for ident, text in sorted(docs, key=lambda d: d[0]):
        found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for i in range(len(found) - window + 1):
            run = tuple(found[i : i + window])
            if run in seen:
                gone |= set(range(i, i + window))
            seen.add(run)
        kept = " ".join(w for i, w in enumerate(found) if i not in gone)
        result.append((ident, len(found), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    return result


def texts_with_repeats(rng):
    shared = [words(rng, n) for n in (19, 20, 21, 45, 80)]
    texts = []
    for _ in range(120):
        parts = words(rng, rng.randint(0, 30))
        for _ in range(rng.randint(0, 3)):
            passage = rng.choice(shared)
            parts += passage[rng.choice([0, 0, 5]) :] + words(rng, rng.randint(0, 3))
        texts.append(rng.choice(["  ", "\n", "\t "]).join(parts))
    return texts + texts[:30] + ["a b " * 50, "x " * 100, *ODD_TEXTS]


def test_equals_slow_version(spark, tmp_path, monkeypatch):
    rng = random.Random(12)
    texts = texts_with_repeats(rng)
    ids = rng.sample(range(-500, 10**12), len(texts))
    want = slow(list(zip(ids, texts)), 20)
    assert sum(0 < w[2] < w[1] for w in want) > 50
    documents(spark, texts, ids=ids).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    for group, stretch in (repeats.GROUP_SUFFIXES, repeats.STRETCH_WORDS), (300, 400):  # one group, then many
        monkeypatch.setattr(repeats, "GROUP_SUFFIXES", group)
        monkeypatch.setattr(repeats, "STRETCH_WORDS", stretch)
        assert [tuple(r) for r in repeated_text_job(spark, str(tmp_path)).orderBy("doc_id").collect()] == want


def test_rows_that_share_an_id(spark):
    one, two = " ".join(map(str, range(30))), " ".join(map(str, range(10, 40)))
    docs = documents(spark, [one, one, two, one, one], ids=[5, 5, 5, 7, 8]).withColumns({"starts": F.lit(1), "kept": F.lit("own")})
    docs = docs.withColumn("doc_id", F.expr("if(doc_id = 8, null, doc_id)"))
    rows = without_repeats(docs).collect()
    got = sorted((r.doc_id or 99, r.text == one, r.n_removed) for r in rows)
    # Both copies of row 5 stay whole; its other text starts its shared run earlier, at word 0.
    assert got == [(5, False, 0), (5, True, 20), (5, True, 20), (7, True, 30), (99, True, 30)]
    assert all(r.starts == 1 for r in rows)


def test_hashes_tell_runs_apart():
    rng = np.random.default_rng(1)
    symbols = rng.integers(0, 1 << 64, 50, dtype=np.uint64)[rng.integers(0, 3, 5000)]
    runs = [tuple(symbols[i : i + 6]) for i in range(len(symbols) - 5)]
    assert len(set(runs)) == len(set(zip(runs, run_hashes(symbols, 6).tolist()))) == len(set(run_hashes(symbols, 6).tolist()))
    assert len(run_hashes(symbols[:5], 6)) == 0
