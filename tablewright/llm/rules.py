"""Quality rules whose cutoffs come with a guarantee.

Each rule compares one statistic of a text with a cutoff.  Per stratum (language),
the cutoff is chosen on labelled documents: of the candidates that provably reject
few good documents, the one that rejects most bad ones.  "Provably" is an exact
binomial test: were the true rate of false rejections above the limit, so few of
the good labelled documents being rejected would have had a probability below the
allowed error, which is split over all candidates tried (Bonferroni).  A stratum
with too few labels for any proof rejects nothing.

All of it is column expressions.  Statistics are computed once per text and only
their few numbers are joined to labels and cutoffs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.llm.text import SPACED_WORD, broadcast_if_small, read_table
from tablewright.session import materialize

WINDOW_WORDS = 8

#: A rule rejects a document whose statistic is above the cutoff.
RULES = {
    "symbols_per_word": ("n_symbols / nullif(n_words, 0)", [0.02, 0.05, 0.1, 0.2, 0.3, 0.5, 1.0, 2.0]),
    "repeated_lines": ("n_dup_lines / nullif(n_lines, 0)", [0.1, 0.2, 0.3, 0.4, 0.5, 0.7]),
    "repeated_words": ("n_repeat_words / nullif(n_words, 0)", [0.05, 0.1, 0.15, 0.2, 0.25]),
    "capitals": ("n_capitals / nullif(word_chars, 0)", [0.1, 0.2, 0.3, 0.5, 0.7]),
    "word_length": ("word_chars / nullif(n_words, 0)", [7.0, 8.0, 9.0, 10.0, 12.0, 15.0]),
}

#: Good documents of a stratum that all rules together may reject, and the chance of being wrong about it.
FALSE_REJECTIONS = 0.05
ERROR = 0.05


def with_statistics(documents: DataFrame) -> DataFrame:
    """Add the statistics that rules use; a null text counts as empty.

    Words are spaced words.  ``n_repeat_words`` counts words in windows of eight
    that occur twice or more in the text, the first occurrence included.
    """
    text = F.coalesce("text", F.lit(""))
    rows = documents.withColumn("words", F.regexp_extract_all(text, F.lit(SPACED_WORD), F.lit(0)))
    rows = rows.withColumn("lines", F.filter(F.split(text, "\n"), lambda line: line.rlike(SPACED_WORD)))
    starts = F.when(F.size("words") >= WINDOW_WORDS, F.sequence(F.lit(1), F.size("words") - WINDOW_WORDS + 1))
    rows = rows.select(
        *documents.columns,
        F.size("words").cast("bigint").alias("n_words"),
        F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
        F.regexp_count(text, F.lit("[A-Z]")).cast("bigint").alias("n_capitals"),
        F.size("lines").cast("bigint").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        F.transform(starts, lambda i: F.xxhash64(F.slice("words", i, WINDOW_WORDS))).alias("windows"),
    )
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    placed = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
    rows = rows.withColumn("placed", F.when(repeats, placed)).drop("windows")
    twice = F.filter(
        "placed",
        lambda w, i: (w["h"] == F.get("placed", i + 1)["h"]) | (w["h"] == F.get("placed", i - 1)["h"]),
    )
    covered = F.aggregate(
        F.sort_array(F.transform(twice, lambda w: w["at"])),
        F.struct(F.lit(0).alias("end"), F.lit(0).alias("words")),
        lambda a, at: F.struct(
            (at + WINDOW_WORDS).alias("end"), (a["words"] + at + WINDOW_WORDS - F.greatest(a["end"], at)).alias("words")
        ),
        lambda a: a["words"],
    )
    return rows.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("bigint")).drop("placed")


def at_most(k: Column, n: Column, rate: float) -> Column:
    """Probability of ``k`` or fewer successes in ``n`` trials of probability ``rate``, exactly.

    Terms are carried as logarithms, so that large ``n`` do not underflow to a
    false zero.
    """
    odds = F.log(F.lit(rate / (1 - rate)))
    none = n * F.log(F.lit(1 - rate))
    return F.aggregate(
        F.when(k > 0, F.sequence(F.lit(1).cast("bigint"), k)).otherwise(F.array().cast("array<bigint>")),
        F.struct(none.alias("log"), F.exp(none).alias("sum")),
        lambda a, j: F.struct(
            (a["log"] + F.log((n - j + 1) / j) + odds).alias("log"),
            (a["sum"] + F.exp(a["log"] + F.log((n - j + 1) / j) + odds)).alias("sum"),
        ),
        lambda a: a["sum"],
    )


def choose_cutoffs(
    labelled: DataFrame, false_rejections: float = FALSE_REJECTIONS, error: float = ERROR
) -> DataFrame:
    """``(stratum, cutoffs)``: for each stratum, a map from the rules that hold there to their cutoffs.

    ``labelled`` has statistics, ``stratum`` and ``quality`` (1 good, 0 bad, else ignored).
    """
    rate = false_rejections / len(RULES)
    # How many cutoffs of each rule a document is above.
    above = [
        F.struct(F.lit(rule).alias("rule"), F.expr(f"size(filter(array{(*cutoffs,)}, c -> {value} > c))").alias("above"))
        for rule, (value, cutoffs) in RULES.items()
    ]
    counts = (
        labelled.where("quality in (0, 1)")
        .select("stratum", "quality", F.explode(F.array(*above)).alias("r"))
        .groupBy("stratum", "r.rule", "r.above")
        .agg(F.sum("quality").cast("bigint").alias("good"), F.sum(1 - F.col("quality")).cast("bigint").alias("bad"))
    )
    all_rows = Window.partitionBy("stratum", "rule")
    higher = all_rows.orderBy(F.col("above").desc())
    tests = sum(len(cutoffs) for _, cutoffs in RULES.values())
    strata = labelled.select("stratum").distinct().count()
    candidates = F.create_map(*[x for rule, (_, cutoffs) in RULES.items() for x in (F.lit(rule), F.array(*map(F.lit, cutoffs)))])
    proven = (
        counts.withColumn("n", F.sum("good").over(all_rows))
        .withColumn("k", F.sum("good").over(higher))
        .withColumn("caught", F.sum("bad").over(higher))
        .where((F.col("above") > 0) & (F.col("caught") > 0) & (F.col("k") < F.col("n") * rate))
        .where(at_most(F.col("k"), F.col("n"), rate) <= error / (tests * max(1, strata)))
        .withColumn("cutoff", F.get(candidates[F.col("rule")], F.col("above") - 1))
    )
    best = proven.groupBy("stratum", "rule").agg(F.max_by("cutoff", F.struct("caught", "cutoff")).alias("cutoff"))
    return best.groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs"))


def judge(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, statistics, ``base_failed`` and ``kept`` for every document.

    ``base_failed`` marks texts of under 20 words or with more than 30% of words in
    repeated windows; they are never kept.  The others are kept unless a rule of
    their language rejects them.  Repeated labels of a document count once, with
    the lower quality.
    """
    rows = materialize(with_statistics(documents.select("doc_id", "text", F.coalesce("lang", F.lit("")).alias("stratum"))).drop("text"))
    quality = labels.groupBy("doc_id").agg(F.min("quality").alias("quality"))
    cutoffs = broadcast_if_small(materialize(choose_cutoffs(rows.join(quality, "doc_id"))))
    broken = [F.coalesce(F.expr(value) > F.col("cutoffs")[rule], F.lit(False)) for rule, (value, _) in RULES.items()]
    failed = F.expr("n_words < 20 or 100 * n_repeat_words > 30 * n_words")
    rejected = F.array_contains(F.array(*broken), True)
    return rows.join(cutoffs, "stratum", "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & ~rejected).alias("kept"),
    )


def quality_rules_job(spark: SparkSession, root: str) -> DataFrame:
    """Statistics and verdict of the quality rules for all documents."""
    return judge(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
