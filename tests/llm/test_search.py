import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tablewright.llm import search
from tablewright.llm.search import search_documents
from tests.llm.corpus import ODD_TEXTS, documents, words

ITEMS = "item_id string, text string"


def term_list(text):
    terms = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return [t.translate({i: i + 32 for i in range(65, 91)}) for t in terms]


def slow(docs, items, top):
    """Scores every document for every item."""
    counts = [(ident, Counter(term_list(text))) for ident, text in docs]
    n_docs, n_words = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    held = Counter(t for _, c in counts for t in c)
    asked = defaultdict(set)
    for ident, text in items:
        asked[ident] |= set(term_list(text))
    result = []
    for item, terms in asked.items():
        scores = []
        for ident, tf in counts:
            m = 100 - 90 + 90 * tf.total() * n_docs // n_words
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (10**9 * tf[t] // (1000 * tf[t] + 8 * m))
                for t in terms if tf[t]
            )
            if score > 0:
                scores.append((-score, ident is None, ident or 0, ident))
        result += [(item, i + 1, s[3], -s[0]) for i, s in enumerate(sorted(scores)[:top])]
    return sorted(result, key=str)


@pytest.mark.parametrize("places, block_terms", [(1024, 200_000), (7, 40)])  # second: poor bounds, several blocks
def test_equals_slow_version(spark, monkeypatch, places, block_terms):
    monkeypatch.setattr(search, "PLACES", places)
    monkeypatch.setattr(search, "BLOCK_TERMS", block_terms)
    monkeypatch.setattr(search, "MOST_TERMS", 30)
    rng = random.Random(13)
    vocabulary = [*words(rng, 80), "42", "É"]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(0, 60))).title() for _ in range(150)]
    texts += [texts[3]] * 40 + list(ODD_TEXTS)  # copies tie, and take more than all ranks
    ids = rng.sample(range(1, 10_000), len(texts))
    items = [(f"i{i}", ", ".join(rng.choices(vocabulary, k=rng.randint(1, 15)))) for i in range(15)]
    items += [("copy", texts[3]), ("i1", "word"), ("none", None), (None, "42 text"), ("unknown", "zzz")]
    docs = documents(spark, texts, ids=ids).withColumns({"score": F.lit(1), "rank": F.lit("own")})
    got = search_documents(docs.repartition(4), spark.createDataFrame(items, ITEMS), 10)
    assert sorted(map(tuple, got.collect()), key=str) == slow(list(zip(ids, texts)), items, 10)


def test_documents_without_an_id_rank_last(spark):
    docs = documents(spark, ["a b", "a b", "a c", "d"]).withColumn("doc_id", F.expr("if(doc_id = 0, null, doc_id)"))
    got = search_documents(docs, spark.createDataFrame([("q", "b"), ("q", "b")], ITEMS))
    assert [(r.rank, r.doc_id) for r in got.orderBy("rank").collect()] == [(1, 1), (2, None)]
