import random
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from tablewright.llm.simhash import keep_one_per_class, near_duplicate_classes, near_duplicates, text_fingerprint
from tests.llm.corpus import ODD_TEXTS, documents, words


def slow_fingerprint(text: str | None) -> int:
    """Bit by bit, with the words found character by character."""
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    found = "".join(" " if c in " \t\n\v\f\r" else c for c in lowered).split(" ")
    found = [w for w in found if w]
    if not found:
        return 0
    shingles = [" ".join(found[i : i + 3]) for i in range(len(found) - 2)] or [" ".join(found)]
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_classes(rows: list[tuple[int, int]], distance: int) -> dict[int, int]:
    """Union-find over all pairs."""
    parent = list(range(len(rows)))

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            if ((rows[i][1] ^ rows[j][1]) & (2**64 - 1)).bit_count() <= distance:
                parent[find(i)] = find(j)
    least = {}
    for i, (ident, _) in enumerate(rows):
        least[find(i)] = min(least.get(find(i), ident), ident)
    return {ident: least[find(i)] for i, (ident, _) in enumerate(rows)}


def test_fingerprint_equals_slow_version():
    rng = random.Random(1)
    for text in [*ODD_TEXTS[:-1], "A B", "Ärger x Y Z y z", *(" ".join(words(rng, n)) for n in (3, 4, 50))]:
        raw = None if text is None else text.encode()
        assert text_fingerprint(raw, 3) & (2**64 - 1) == slow_fingerprint(text)


@pytest.mark.parametrize("distance", [0, 1, 2])
def test_classes_equal_all_pairs(spark, distance):
    rng = random.Random(2)
    values = [0, -1, 2**63 - 1, -(2**63)]
    for _ in range(25):
        value = rng.getrandbits(64)
        for _ in range(12):  # a chain of near copies, each one to three bits from the one before
            values.append(value - 2**64 if value >= 2**63 else value)
            for bit in rng.sample(range(64), rng.randint(1, 3)):
                value ^= 1 << bit
    rows = list(enumerate(values + values[:20]))
    rng.shuffle(rows)
    got = near_duplicate_classes(spark.createDataFrame(rows, "doc_id bigint, fp bigint"), "doc_id", distance)
    assert {r.doc_id: r.component_id for r in got.collect()} == slow_classes(rows, distance)


def test_large_group_of_near_copies_makes_no_pairs(spark):
    """4,096 fingerprints that differ in twelve free bits: one class, found without its eight million pairs."""
    rows = spark.range(4096).select(F.col("id").alias("doc_id"), (F.col("id") * 16 + (77 << 40)).alias("fp"))
    got = near_duplicate_classes(rows, "doc_id").groupBy("component_id").count().collect()
    assert [(r.component_id, r["count"]) for r in got] == [(0, 4096)]


def test_odd_documents(spark):
    docs = documents(spark, [*ODD_TEXTS, "word"], ids=[5, 4, 3, None, 1, 7, 9]).withColumn("fingerprint", F.lit("x"))
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicates(docs).collect()}
    assert [got[i] for i in (3, 4, 5)] == [("0" * 16, 3)] * 3
    assert got[None][1] == got[9][1] == 9
    assert near_duplicates(docs.limit(0)).collect() == []


def test_different_texts_under_one_id(spark):
    texts = ["first text of five", "the other text of five", "the other text of five", "a third one, under nine", "first text of five"]
    docs = documents(spark, texts, ids=[5, 5, 7, 9, 5])
    assert sorted((r.doc_id, r.text) for r in keep_one_per_class(docs).collect()) == [(5, texts[0]), (5, texts[1]), (9, texts[3])]


def test_one_document_of_each_class_stays(spark):
    rng = random.Random(3)
    long = words(rng, 2000)
    near = " ".join([*long[:-1], "other"])
    texts = [" ".join(long), near, " ".join(long), "something else entirely", "null id", "null id", "twice", "twice"]
    docs = documents(spark, texts, ids=[3, 2, 8, 4, None, None, 6, 6])
    kept = keep_one_per_class(docs)
    assert kept.columns == docs.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter([2, 4, 6, None, None])
