"""Language identification by Bayesian fusion of text, markup and address.

Four pieces of evidence are multiplied: how likely the text's byte trigrams are in
each language; how often pages of a language declare what this one declares; and
what the languages of its host say, smoothed by those of its domain, its address
suffix and of all pages, in turn.  A host with few pages thus speaks with the voice
of its domain, a busy one with its own.

The text model is fitted on a bounded sample of labelled texts.  Everything about
declarations and addresses is aggregated over all rows.

A text can also be in none of the languages.  How well texts of the *other* languages
score in a language shows what a foreign text looks like there.  A text most of which
looks foreign in every language has no evidence and stays undetermined, whatever its
markup and address say.  It is judged by passages, as a page may mix languages.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.text import as_bytes, bare_words, broadcast_if_small, read_table
from tablewright.session import materialize

LANGUAGES = ("de", "en", "es", "fr")
UNDETERMINED = "und"

#: Labelled texts that the text model is fitted on, about.
SAMPLE_DOCUMENTS = 20_000
#: Pages that the level above counts for, when a host, domain or suffix is smoothed.
PRIOR_PAGES = 5.0

#: Where a language begins, on the way from the score of foreign texts (0) to that of its own (1).
OWN_SHARE = 1 / 3
#: Trigrams of a passage.
PASSAGE = 100

_BUCKETS = 1 << 16


def trigram_buckets(raw: bytes | None) -> np.ndarray:
    """Hashed byte trigrams of a text's bare words, each with a space around it.

    Those with digits are left out: numbers and tokens are in no language.
    """
    words = bare_words(raw)
    if not words:
        return np.empty(0, np.uint32)
    codes = np.frombuffer(b" %s " % b" ".join(words), np.uint8).astype(np.uint32)
    digit = (codes >= 48) & (codes <= 57)
    codes = ((codes[:-2] << 16) | (codes[1:-1] << 8) | codes[2:])[~(digit[:-2] | digit[1:-1] | digit[2:])]
    return (codes * np.uint32(2654435761)) >> np.uint32(16)


class TextModel(NamedTuple):
    """Per language: log-likelihood of each trigram bucket, the least mean of a passage, and the spread of single trigrams."""

    logs: np.ndarray
    least: np.ndarray
    spread: np.ndarray


def _model(counts: np.ndarray) -> TextModel:
    """The model for the number of trigrams per bucket and language."""
    smooth = counts + 1.0
    logs = np.log(smooth / smooth.sum(axis=0))
    known = counts.sum(axis=0) > 0
    shares = counts / np.maximum(counts.sum(axis=0), 1)
    means = shares.T @ logs  # texts of the row's language in the column's
    own = means.diagonal().copy()
    means[~known] = -np.log(_BUCKETS)
    np.fill_diagonal(means, -np.log(_BUCKETS))
    foreign = means.max(axis=0)
    least = np.where(known, foreign + OWN_SHARE * (own - foreign), np.inf)
    return TextModel(logs.astype(np.float32), least, np.sqrt((shares * (logs - own) ** 2).sum(axis=0)))


def fit_text_model(documents: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> TextModel:
    """Model of byte trigrams in each of ``LANGUAGES``, from labelled documents.

    Of documents with ``text`` and ``lang``, about ``sample`` are taken by the
    hash of their text.  Other languages and null texts are left out.
    """
    labelled = documents.where(F.col("lang").isin(*LANGUAGES) & F.col("text").isNotNull())
    share = min(1.0, sample / max(1, labelled.count()))
    chosen = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros((len(LANGUAGES), _BUCKETS), np.int64)
        for batch in batches:
            for lang, raw in zip(batch["lang"], batch["raw"]):
                counts[LANGUAGES.index(lang)] += np.bincount(trigram_buckets(raw), minlength=_BUCKETS)
        lang, bucket = counts.nonzero()
        yield pd.DataFrame({"lang": lang, "bucket": bucket, "n": counts[lang, bucket]})

    counts = chosen.select("lang", as_bytes(F.col("text")).alias("raw")).mapInPandas(
        count, "lang int, bucket int, n bigint"
    )
    total = np.zeros((_BUCKETS, len(LANGUAGES)))
    rows = counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()  # a row per language and bucket
    total[rows["bucket"], rows["lang"]] += rows["n"]
    return _model(total)


def in_known_language(logs: np.ndarray, model: TextModel) -> bool:
    """Whether at least half of a text is in some of ``LANGUAGES``, from the log-likelihoods of its trigrams.

    Short passages vary more, so each may miss the least mean by two standard errors.
    """
    starts = np.arange(0, len(logs), PASSAGE)
    sizes = np.diff(starts, append=len(logs))
    means = np.add.reduceat(logs, starts, axis=0) / sizes[:, None]
    inside = (means + 2 * model.spread / np.sqrt(sizes / 3)[:, None] >= model.least).any(axis=1)
    return 2 * sizes[inside].sum() >= len(logs)


def text_evidence(text: Column, model: TextModel) -> Column:
    """Log-likelihood of a text in each of ``LANGUAGES``; null for a text without words or in none of them.

    Neighbouring trigrams share two of their three bytes, so a text counts a third.
    """

    @F.pandas_udf("array<double>")
    def likelihood(texts: pd.Series) -> pd.Series:
        rows = []
        for raw in texts:
            logs = model.logs[trigram_buckets(raw)]
            known = len(logs) and in_known_language(logs, model)
            rows.append(logs.sum(axis=0, dtype=np.float64) / 3 if known else None)
        return pd.Series(rows)

    return likelihood(as_bytes(text))


def _normal(logs: Column) -> Column:
    """Probabilities from an array of logarithms."""
    top = F.array_max(logs)
    raised = F.transform(logs, lambda x: F.exp(x - top))
    total = F.aggregate(raised, F.lit(0.0), lambda a, x: a + x)
    return F.transform(raised, lambda x: x / total)


def _each(make) -> list[Column]:
    return [make(i) for i in range(len(LANGUAGES))]


def _declaration(declared: Column) -> Column:
    """The declared language's main part, if it is one of ``LANGUAGES``; else ``other``, or ``none``."""
    main = F.regexp_extract(F.lower(F.trim(declared)), "^[a-z]+", 0)
    return F.when(main.isin(*LANGUAGES), main).when(F.coalesce(main, F.lit("")) == "", "none").otherwise("other")


def declaration_evidence(pages: DataFrame) -> dict[str, list[float]]:
    """Log-probability of each declaration in each language, from ``declared`` and ``evidence``."""
    counts = (
        pages.where("evidence is not null")
        .select(_declaration(F.col("declared")).alias("declared"), _normal(F.col("evidence")).alias("p"))
        .groupBy("declared")
        .agg(F.array(*_each(lambda i: F.sum(F.col("p")[i]))).alias("n"))
        .collect()  # at most a row per language and two more
    )
    table = {kind: np.full(len(LANGUAGES), 0.5) for kind in (*LANGUAGES, "other", "none")}
    for row in counts:
        table[row.declared] = table[row.declared] + row.n
    total = sum(table.values())
    return {kind: np.log(n / total).tolist() for kind, n in table.items()}


def host_priors(pages: DataFrame) -> DataFrame:
    """``(host, prior)``: log-probability of each language per host, from ``host`` and ``evidence``.

    Hosts are smoothed by their domain (last two labels), domains by their suffix
    (last label) and suffixes by all pages.  A null host counts as an empty one.
    """
    sums = F.array(*_each(lambda i: F.coalesce(F.sum(F.col("n")[i]), F.lit(0.0))))
    hosts = (
        pages.select(F.coalesce("host", F.lit("")).alias("host"), _normal(F.col("evidence")).alias("n"))
        .groupBy("host")
        .agg(sums.alias("n"))
        .withColumn("domain", F.substring_index("host", ".", -2))
        .withColumn("suffix", F.substring_index("host", ".", -1))
    )
    hosts = materialize(hosts)
    domains = hosts.groupBy("domain", "suffix").agg(sums.alias("n"))
    suffixes = hosts.groupBy("suffix").agg(sums.alias("n"))
    everywhere = np.array(hosts.agg(sums.alias("n")).first()[0]) + 1.0

    def smoothed(above: Column) -> Column:
        size = F.aggregate("n", F.lit(0.0), lambda a, x: a + x)
        return F.zip_with("n", above, lambda n, p: (n + p * PRIOR_PAGES) / (size + PRIOR_PAGES))

    top = F.array(*[F.lit(float(x)) for x in everywhere / everywhere.sum()])
    suffixes = suffixes.select("suffix", smoothed(top).alias("p"))
    domains = domains.join(suffixes, "suffix").select("domain", smoothed(F.col("p")).alias("p"))
    return hosts.join(domains, "domain").select(
        "host", F.transform(smoothed(F.col("p")), lambda p: F.log(p)).alias("prior")
    )


def fused(evidence: Column, declared: Column, prior: Column, declarations: dict[str, list[float]]) -> Column:
    """Probability of each of ``LANGUAGES``; nulls for a text without evidence."""
    kind = _declaration(declared)
    told = reduce(
        lambda otherwise, item: F.when(kind == item[0], F.array(*map(F.lit, item[1]))).otherwise(otherwise),
        declarations.items(),
        F.array(*_each(lambda i: F.lit(0.0))),
    )
    return _normal(F.array(*_each(lambda i: evidence[i] + told[i] + prior[i])))


def best_language(probabilities: Column) -> Column:
    """The likeliest of ``LANGUAGES``, or ``und`` for null; ties go to the first by name."""
    names = F.array(*map(F.lit, LANGUAGES))
    place = F.array_position(probabilities, F.array_max(probabilities)).cast("int")
    return F.coalesce(F.get(names, place - 1), F.lit(UNDETERMINED))


def identified_documents(documents: DataFrame, least: float = 0.5) -> DataFrame:
    """Documents whose language is found with probability ``least`` or more, with ``lang`` set to it.

    A document's ``lang`` is what it declares, its ``source`` is its host.
    Documents without words, or in none of ``LANGUAGES``, are rejected.  Texts are not shuffled unless there are
    very many sources.
    """
    evidence = text_evidence(F.col("text"), fit_text_model(documents))
    pages = materialize(
        documents.select(F.col("source").alias("host"), F.col("lang").alias("declared"), evidence.alias("evidence"))
    )
    declarations = declaration_evidence(pages)
    priors = broadcast_if_small(materialize(host_priors(pages.where("evidence is not null"))))
    priors = priors.select(F.col("host").alias("_host"), F.col("prior").alias("_prior"))
    host = F.coalesce(documents["source"], F.lit(""))
    known = documents.join(priors, host == F.col("_host")).withColumn("_evidence", evidence)
    known = known.withColumn("_p", fused(F.col("_evidence"), F.col("lang"), F.col("_prior"), declarations))
    known = known.where(F.array_max("_p") >= least)
    return known.withColumn("lang", best_language(F.col("_p"))).select(documents.columns)


def page_text(html: Column) -> Column:
    """The visible text of a page: no scripts, styles, comments, tags or entities."""
    bare = F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>", " ")
    return F.regexp_replace(bare, r"&#?\w+;", " ")


def page_languages_job(spark: SparkSession, root: str) -> DataFrame:
    """Language of every page with its probability, what the page declares, and what its text alone says."""
    model = fit_text_model(read_table(spark, root, "documents"))
    pages = read_table(spark, root, "pages")
    host = F.lower(F.regexp_extract("url", r"^[^:]*://([^/?#]*)", 1))
    declared = F.regexp_extract("html", r"(?i)<html[^>]*?\slang\s*=\s*[\"']?([\w-]+)", 1)
    found = materialize(
        pages.select(
            "page_id",
            F.coalesce(host, F.lit("")).alias("host"),
            declared.alias("declared"),
            text_evidence(page_text(F.col("html")), model).alias("evidence"),
        )
    )
    declarations = declaration_evidence(found)
    priors = broadcast_if_small(materialize(host_priors(found.where("evidence is not null"))))
    probability = fused(F.col("evidence"), F.col("declared"), F.col("prior"), declarations)
    return found.join(priors, "host", "left").withColumn("p", probability).select(
        "page_id",
        "host",
        F.nullif("declared", F.lit("")).alias("declared"),
        best_language(F.col("evidence")).alias("text_lang"),
        best_language(F.col("p")).alias("lang"),
        F.array_max("p").alias("probability"),
    )
