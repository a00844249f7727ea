import random
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tablewright.llm import divergence
from tablewright.llm.divergence import source_divergence
from tests.llm.corpus import DOCUMENTS, ODD_TEXTS, words


def slow(rows, least, top):
    """Every term of every group, one by one."""
    counts, held, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        terms = [t.translate({i: i + 32 for i in range(65, 91)}) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        groups[lang].add(source)
        counts[lang, source].update(terms)
        held[lang].update(set(terms))
    result = set()
    for lang, sources in groups.items():
        terms = [t for t, n in held[lang].items() if n >= least]

        def shares(of):
            total = sum(of[t] for t in terms)
            return {t: 1 + 10**9 * (of[t] + 2) // (total + 2 * len(terms)) for t in terms}

        def f(p, q):
            return (p - q) ** 2 // (p + q)

        p = {s: shares(counts[lang, s]) for s in sources}
        q = shares(sum((counts[lang, s] for s in sources), Counter()))
        for s in sources:
            pairs = [(-sum(f(p[s][t], p[o][t]) for t in terms), o.encode()) for o in sources - {s}]
            over = [(-f(p[s][t], q[t]), t.encode()) for t in terms if counts[lang, s][t] and p[s][t] > q[t]]
            for part, items in ("pair", sorted(pairs)), ("term", sorted(over)[:top]):
                result |= {(lang, s, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(items)}
    return result


def test_equals_slow_version(spark, monkeypatch):
    rng = random.Random(11)
    # Few words with even chances, so that many terms share their counts; one source has half of all rows.
    vocabulary = words(rng, 150) + ["é", "日本語", "\U0001F600", "�"]
    rows = []
    for i in range(300):
        text = "".join(w.title() + rng.choice(" ,1-") for w in rng.choices(vocabulary, k=rng.randint(0, 12)))
        rows.append((text, rng.choice(["en", "en", "de"]), "hot" if i % 2 else rng.choice(["a", "B", "é", None, ""])))
    rows += [(t, "en", "odd") for t in ODD_TEXTS] + [("alone", "fr", "x"), (None, "fr", "y"), (None, None, None)] + rows[:5]
    docs = spark.createDataFrame([(i, *r, None) for i, r in enumerate(rows)], DOCUMENTS).withColumns({"n": F.lit(1), "term": F.lit("own")})
    monkeypatch.setattr(divergence, "MOST_COUNTS", 50)
    for least, top in (3, 4), (10, 10):
        got = [tuple(r) for r in source_divergence(docs.repartition(5), least, top).collect()]
        assert len(got) == len(set(got))
        assert set(got) == slow(rows, least, top)


def test_shares_of_large_counts_are_exact(spark):
    count, total, terms = 10**15 + 7, 3 * 10**15 + 1, 10**6 + 3
    got = spark.range(1).select(divergence.share(*[F.lit(x).cast("bigint") for x in (count, total, terms)])).first()[0]
    assert got == 1 + 10**9 * (count + 2) // (total + 2 * terms)
