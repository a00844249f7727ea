import random

import corpus_pipeline
from tests.llm.corpus import ODD_TEXTS, documents, words


def test_stages_take_effect_and_keep_clean_documents(spark, tmp_path):
    rng = random.Random(8)
    clean = [" ".join(words(rng, 200)) for _ in range(30)]
    item = " ".join(words(rng, 20))
    texts = [*clean, clean[0], clean[1] + " end", f"{clean[2][:300]} {item} more", "mail una@mail7.example.com " + clean[3][:400], *ODD_TEXTS]
    sources = [f"s{i % 3}" for i in range(len(texts))]
    docs = documents(spark, texts, sources)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id int, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, str(tmp_path))
        assert set(after.columns) == set(docs.columns), name
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert not set(got) & {30, 32}  # the exact copy, the benchmark leak
    assert "una@mail7" not in "".join(r.text for r in got.values())
    assert all(got[i].text == clean[i] for i in set(got) & set(range(2, 30)))
    taken, size = sum(r.taken for r in got.values()), sum(r.size for r in got.values())
    assert size > 0 and taken > 0
