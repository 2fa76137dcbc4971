"""The stages one after another on small made-up documents."""

import random

import pytest

import corpus_pipeline


@pytest.fixture()
def root(spark, tmp_path):
    rnd = random.Random(1)
    words = lambda n: " ".join("".join(rnd.choice("abdeilmnorst") for _ in range(5)) for _ in range(n))
    texts = [words(60) + (" zogfrump" if i % 5 == 0 else "") for i in range(200)]  # an insult made up for the test
    passage = words(20)
    texts += [texts[1], texts[1], words(30) + " " + passage, "write to me@mail.example.com " + words(30), None]
    docs = [(i, t, "en", "ab"[i % 2], len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(200)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_every_decision_takes_effect(spark, root):
    docs, left = spark.read.parquet(f"{root}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES:
        columns = docs.columns
        docs = stage(spark, docs, root).cache()
        assert docs.columns == columns
        left.append({r.doc_id for r in docs.collect()})
    clean = {i for i in range(200) if i % 5} | {200, 201, 202, 203, 204}
    assert left[:4] == [clean, clean - {200, 201}, clean - {200, 201, 202}, clean - {200, 201, 202}]
    texts = {r.doc_id: (r.text, r.n_chars) for r in docs.collect()}
    assert all("@" not in (t or "") and n == (len(t) if t is not None else None) for t, n in texts.values())


def test_run_writes_every_stage(spark, root):
    assert corpus_pipeline.run(spark, root).count() > 100
