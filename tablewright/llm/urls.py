"""URL rules as Bloom filter cascades: exact verdicts without a join.

A rule is a host and a path, such as ``example.com/en/``; it fits the host and all
its subdomains where the URL's path starts with the rule's.  A URL's candidate keys
are thus its host's suffixes, each with its path's beginnings up to a slash.

The first filter holds the listed keys.  Of all candidate keys in the corpus, those
that it takes for listed by mistake go into a second filter, listed keys which that
one takes by mistake into a third, and so on until no mistake is left.  Over these
keys the answer is exact.  Each level is far smaller than the one before, and all
that a task needs is a few bits per listed key.  Long lists are split by hash into
several cascades.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.text import read_table

BITS_PER_KEY, HASHES = 12, 4
#: Listed keys in one cascade.
MOST_KEYS = 50_000_000

RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def url_host(url: Column) -> Column:
    """Between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """From the end of the host to the next ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def candidate_keys(host: Column, path: Column, most_labels: int, most_slashes: int) -> Column:
    """Every rule that could fit: suffixes of the host with beginnings of the path that end in a slash.

    No rule has more labels in its host or slashes in its path than given, so longer
    ones are not built, however long the URL is.
    """
    parts = F.split(path, "/", most_slashes + 1)
    labels = F.split(F.substring_index(host, ".", -most_labels), r"\.")
    suffixes = F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))
    starts = F.transform(
        F.slice(parts, 1, F.size(parts) - 1), lambda _, i: F.concat(F.array_join(F.slice(parts, 1, i + 1), "/"), F.lit("/"))
    )
    return F.flatten(F.transform(suffixes, lambda s: F.transform(starts, lambda p: F.concat(s, p))))


def _positions(key: Column, level: int, bits: int) -> list[Column]:
    return [F.pmod(F.xxhash64(F.lit(level * HASHES + i), key), F.lit(bits)) for i in range(HASHES)]


def _filter_of(keys: DataFrame, level: int, bits_per_key: int) -> bytearray:
    """A Bloom filter of ``key``; tasks send at most a row for each of its bytes."""
    bits = bytearray(keys.count() * bits_per_key // 8 + 1)
    set_bits = keys.select(F.explode(F.array(*_positions(F.col("key"), level, 8 * len(bits)))).alias("at"))
    one = F.expr("shiftleft(1, cast(at % 8 AS int))")
    for row in set_bits.groupBy(F.expr("at div 8").alias("byte")).agg(F.bit_or(one).alias("value")).toLocalIterator():
        bits[row.byte] = row.value
    return bits


def _passes(key: Column, level: int, bits: bytearray) -> Column:
    """Whether all bits of a key are set."""
    found = F.lit(True)
    for at in _positions(key, level, 8 * len(bits)):
        byte = F.conv(F.hex(F.substring(F.lit(bits), (F.floor(at / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
        found = found & (F.getbit(byte, (at % 8).cast("int")) == 1)
    return found


def build_cascade(listed: DataFrame, universe: DataFrame, bits_per_key: int = BITS_PER_KEY) -> list[bytearray]:
    """Filters that together tell ``listed.key`` exactly from the other keys of ``universe.key``."""
    inside = listed.select("key").distinct()
    levels = [_filter_of(inside, 0, bits_per_key)]
    # Only keys that the first filter lets through are ever gathered.
    outside = universe.select("key").where(_passes(F.col("key"), 0, levels[0])).distinct().join(inside, "key", "left_anti")
    while not outside.isEmpty():
        levels.append(_filter_of(outside, len(levels), bits_per_key))
        inside, outside = outside, inside.where(_passes(F.col("key"), len(levels) - 1, levels[-1]))
    return levels


def is_listed(key: Column, levels: list[bytearray]) -> Column:
    """Exact membership of a key of the universe."""
    answer = F.lit(len(levels) % 2 == 1)
    for level in reversed(range(len(levels))):
        answer = F.when(_passes(key, level, levels[level]), answer).otherwise(F.lit(level % 2 == 1))
    return answer


def _part(key: Column, parts: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(-1), key), F.lit(parts))


def build_cascades(listed: DataFrame, universe: DataFrame, bits_per_key: int = BITS_PER_KEY) -> list[list[bytearray]]:
    """As many cascades as the list needs, each for its part of all keys."""
    parts = listed.count() // MOST_KEYS + 1
    ours = lambda keys, i: keys.where(_part(F.col("key"), parts) == i)
    return [build_cascade(ours(listed, i), ours(universe, i), bits_per_key) for i in range(parts)]


def is_listed_in(key: Column, cascades: list[list[bytearray]]) -> Column:
    """Exact membership of a key of the universe; null for a null key."""
    answer = F.lit(None).cast("boolean")
    for i, levels in enumerate(cascades):
        answer = F.when(_part(key, len(cascades)) == i, is_listed(key, levels)).otherwise(answer)
    return F.when(key.isNotNull(), answer)


def judge_urls(pages: DataFrame, rules: DataFrame, bits_per_key: int = BITS_PER_KEY) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to pages with ``url``.

    ``rules`` has ``key`` (host and path, ending in a slash) and ``verdict``
    (``allow`` or ``block``).  The longest rule that fits wins; without one, ``rule``
    is null and the page is allowed.  Columns of these names are replaced.
    """
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    rows = pages.select(*kept, url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    sizes = rules.select(
        F.regexp_count(F.substring_index("key", "/", 1), F.lit(r"\.")).alias("dots"), F.regexp_count("key", F.lit("/")).alias("slashes")
    )
    dots, slashes = sizes.agg(F.coalesce(F.max("dots"), F.lit(0)), F.coalesce(F.max("slashes"), F.lit(0))).first()
    keys = candidate_keys(F.col("host"), F.col("path"), dots + 1, slashes)
    universe = rows.select(F.explode(keys).alias("key"))
    listed = build_cascades(rules, universe, bits_per_key)
    blocked = build_cascades(rules.where("verdict = 'block'"), rules, bits_per_key)
    fits = F.filter(keys, lambda key: is_listed_in(key, listed))
    longest = F.array_max(F.transform(fits, lambda key: F.struct(F.length(key).alias("size"), key.alias("key"))))
    rows = rows.withColumn("rule", longest["key"])
    return rows.withColumn("verdict", F.when(is_listed_in(F.col("rule"), blocked), "block").otherwise("allow"))


def url_verdicts_job(spark: SparkSession, root: str) -> DataFrame:
    """Verdict of the URL rules on every page."""
    rules = spark.createDataFrame(list(RULES.items()), "key string, verdict string")
    pages = read_table(spark, root, "pages").select("page_id", "url")
    return judge_urls(pages, rules).drop("url")
