import random
import time

from pyspark.sql import functions as F

from tablewright.llm import urls
from tablewright.llm.urls import RULES, build_cascade, is_listed, judge_urls


def slow(url):
    host, path = "", ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        end = min([rest.index(c) for c in "/?#" if c in rest], default=len(rest))
        host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:end])
        path = rest[end:].split("?")[0].split("#")[0]
    fits = []
    for rule, verdict in RULES.items():
        of, _, start = rule.partition("/")
        if (host == of or host.endswith("." + of)) and path.startswith("/" + start):
            fits.append((len(rule), rule, verdict))
    return host, path, *(max(fits)[1:] if fits else (None, "allow"))


URLS = [
    None, "", "no address", "://", "http://", "http://com", "http://com/", "HTTP://WWW.Example.COM/en/x?a=/fr/#/es/", "x://example.com/en",
    "http://example.com/en/", "http://notexample.com/en/1", "http://a.net/es/1", "http://a.net/es?x", "http://net/fr/", "http://a.net/EN/",
    "http://a.b.c.www.example.com/en//x/y/", "http://example.com?/en/", "http://example.com#/en/", "a://b://example.com/en/", "http://É.net/fr/é\n/x",
    "http://x.com./en/", "http://" + "a." * 500 + "net/es/" + "b/" * 20,
]


def test_verdicts_equal_slow_version(spark):
    rules = spark.createDataFrame(list(RULES.items()), "key string, verdict string")
    pages = spark.createDataFrame([(i, u) for i, u in enumerate([*URLS, *URLS])], "page_id int, url string").withColumn("host", F.lit("own"))
    for bits in (12, 1):
        got = judge_urls(pages, rules, bits).orderBy("page_id").select("host", "path", "rule", "verdict").collect()
        assert [tuple(r) for r in got] == [slow(u) for u in [*URLS, *URLS]]
    assert judge_urls(pages.limit(0), rules).collect() == []


def test_unlisted_urls_are_allowed_whatever_the_list(spark, monkeypatch):
    """With one bit per key, most lists let any key pass the first filter, also none."""
    monkeypatch.setattr(urls, "MOST_KEYS", 8)  # and lists take several cascades
    for seed in range(4):
        hosts = [f"h{seed}x{i}.org/" for i in range(20)]
        rules = spark.createDataFrame([(h, "block") for h in hosts], "key string, verdict string")
        pages = spark.createDataFrame([(i, f"http://{h}a") for i, h in enumerate([*hosts, "other.net/", "x.org/"])], "page_id int, url string")
        got = [r.verdict for r in judge_urls(pages, rules, 1).orderBy("page_id").collect()]
        assert got == ["block"] * 20 + ["allow"] * 2


def test_long_urls_take_no_longer(spark):
    rules = spark.createDataFrame(list(RULES.items()), "key string, verdict string")
    long = ["http://a.net/es/" + "x/" * 500_000, "http://" + "a." * 500_000 + "net/fr/"]
    pages = spark.createDataFrame(list(enumerate(long)), "page_id int, url string")
    began = time.monotonic()
    assert [r.rule for r in judge_urls(pages, rules).orderBy("page_id").collect()] == ["net/es/", "net/fr/"]
    assert time.monotonic() - began < 60


def test_cascade_is_exact_over_its_keys(spark):
    rng = random.Random(13)
    keys = [f"{rng.getrandbits(40):x}" for _ in range(5000)]
    universe = spark.createDataFrame([(k,) for k in keys], "key string")
    listed = universe.limit(700)
    levels = build_cascade(listed, universe, bits_per_key=3)
    assert len(levels) > 2
    got = {r.key for r in universe.where(is_listed(F.col("key"), levels)).collect()}
    assert got == {r.key for r in listed.collect()}
