import random

import numpy as np
from pyspark.sql import functions as F

from tablewright.llm.language import (
    LANGUAGES, best_language, declaration_evidence, fused, host_priors, identified_documents, page_languages_job, page_text,
)
from tests.llm.corpus import ODD_TEXTS, documents

VOCABULARY = {
    "en": "the of and to in is that it was for with".split(),
    "fr": "le la les des une est que dans pour avec être".split(),
    "de": "der die das und ist nicht für mit auf über ein".split(),
    "es": "el los una que para con por año está niño muy".split(),
}


def sentence(rng, lang, n=30):
    return " ".join(rng.choices(VOCABULARY[lang], k=n))


#: Texts in none of the languages; the last one is made-up random text.
FOREIGN = [
    "La mattina dopo il treno arrivava alla stazione con due ore di ritardo e nessuno sapeva spiegare il motivo.",
    "На следующее утро поезд прибыл на станцию с двухчасовым опозданием, и никто не знал почему.",
    "Następnego ranka pociąg przyjechał na stację z dwugodzinnym opóźnieniem i nikt nie wiedział dlaczego.",
    "翌朝、列車は二時間遅れで駅に到着し、誰もその理由を説明できなかった。",
    "xq7 zkfw pqzj vvkx 9jwq hgtz bnmq wrtp lkjh zxcv qwrt",
]


def corpus(spark, rng, n=40):
    langs = [lang for lang in LANGUAGES for _ in range(n)]
    docs = documents(spark, [sentence(rng, lang) for lang in langs])
    names = F.array(*map(F.lit, LANGUAGES))
    return docs.withColumn("lang", F.get(names, (F.col("doc_id") / n).cast("int")))


def test_documents_get_their_language(spark):
    rng = random.Random(6)
    docs = corpus(spark, rng)
    odd = documents(spark, [*ODD_TEXTS, sentence(rng, "fr")], [None, "a", "b", None, "c", "d", "e"], [None, 1, 2, 3, 4, 5, 1000])
    got = identified_documents(docs.unionByName(odd))
    assert got.columns == docs.columns
    found = {r.doc_id: r.lang for r in got.where("doc_id >= 6 or doc_id is null").collect()}
    assert found.pop(1000) == "fr"  # it declares English
    assert {i: found[i] for i in range(6, 160)} == {i: LANGUAGES[i // 40] for i in range(6, 160)}
    assert None not in found  # a null text
    assert identified_documents(docs.limit(0)).collect() == []


def test_texts_in_other_languages_are_rejected(spark):
    docs = corpus(spark, random.Random(9))
    foreign = documents(spark, FOREIGN, ids=list(range(1000, 1000 + len(FOREIGN))))
    got = {r.doc_id for r in identified_documents(docs.unionByName(foreign.withColumn("lang", F.lit("it")))).collect()}
    assert got == set(range(160))


def test_pages(spark, tmp_path):
    rng = random.Random(7)
    corpus(spark, rng).write.parquet(f"{tmp_path}/documents.parquet")
    rows = [
        (i, f"http://www.{lang}.example.org/x", f'<html lang="{lang.upper()}-XX"><script>the the</script><p>{sentence(rng, lang)}&amp;</html>')
        for i, lang in enumerate(LANGUAGES * 10)
    ]
    # no word of its own in the text: host and declaration do not make up for it
    rows += [(100, "http://www.de.example.org/", "<html lang=de></html>"), (101, None, None), (None, "no address", "<p>der die das")]
    rows += [(200 + i, "http://www.es.example.org/", f"<html lang=es><p>{text}</html>") for i, text in enumerate(FOREIGN)]
    spark.createDataFrame(rows, "page_id int, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    got = {r.page_id: r for r in page_languages_job(spark, str(tmp_path)).collect()}
    assert len(got) == len(rows)
    assert all(got[i].lang == LANGUAGES[i % 4] == got[i].declared.lower()[:2] for i in range(40))
    assert {got[200 + i].lang for i in range(len(FOREIGN))} == {"und"}
    assert got[100].lang == got[101].lang == "und" and got[None].lang == "de"


def test_address_and_declaration_decide_between_equal_texts(spark):
    sure, unsure = [0.0, -9.0, -9.0, -9.0], [0.0, 0.0, 0.0, 0.0]
    rows = [("a.example.de", "de", sure)] * 30 + [("b.example.fr", "fr", sure[::-1])] * 30 + [("new.example.de", None, unsure)]
    pages = spark.createDataFrame(rows, "host string, declared string, evidence array<double>")
    declarations = declaration_evidence(pages)
    priors = {r.host: np.exp(r.prior) for r in host_priors(pages).collect()}
    assert all(abs(p.sum() - 1) < 1e-9 for p in priors.values())
    assert priors["new.example.de"].argmax() == 0  # a new host speaks with the voice of its domain
    one = spark.createDataFrame([(unsure, "de-AT"), (unsure, "fr"), (None, "fr")], "e array<double>, d string")
    flat = F.array(*[F.lit(0.0)] * 4)
    assert [r[0] for r in one.select(best_language(fused(F.col("e"), F.col("d"), flat, declarations))).collect()] == ["de", "fr", "und"]


def test_page_text(spark):
    html = "<!-- a --><style>b</style><h1 class='x'>Title</h1>one<br>two&nbsp;three"
    assert spark.range(1).select(page_text(F.lit(html))).first()[0].split() == ["Title", "one", "two", "three"]
