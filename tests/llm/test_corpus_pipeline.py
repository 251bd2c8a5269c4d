"""The corpus pipeline: every stage keeps the documents' columns and its decisions take effect."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages_on_sample_documents(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = corpus_pipeline.stored(stage(spark, docs, sf0001), "test-stage")
        assert out.schema == docs.schema, name
        if name == "exact dedup":
            assert out.count() == docs.select("text").distinct().count()
        docs = out
    assert 0.5 * before < docs.select("doc_id").distinct().count() < before


def test_extra_columns_keep_their_values(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").limit(60)
    extra = ["digest", "rated", "key", "copies", "copy", "id", "doc"]
    docs = docs.selectExpr("*", *[f"concat('{c}', doc_id) as {c}" for c in extra])
    for rows in (docs, docs.limit(0)):
        for name, stage in corpus_pipeline.STAGES[:-1]:
            out = stage(spark, rows, sf0001)
            assert out.columns == docs.columns, name
            for r in out.collect():
                assert [r[c] for c in extra] == [f"{c}{r.doc_id}" for c in extra], name


def test_run_on_odd_documents(spark, odd):
    out = corpus_pipeline.run(spark, odd)
    assert out.groupBy("sequence_id").sum("length").agg({"sum(length)": "max"}).first()[0] <= 1024


def test_documents_without_id_stay(spark, sf0001):
    rng = random.Random(6)
    texts = [" ".join(str(rng.randrange(10**6)) for _ in range(80)) for _ in range(6)]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[1]), (None, texts[2]), (None, f"{texts[2]} end"), (7, texts[3]), (None, texts[3]), (8, texts[4]), (None, f"{texts[4]} end"), (9, texts[5])]
    docs = spark.createDataFrame([(*r, "web") for r in rows], "doc_id long, text string, source string")
    for stage in (corpus_pipeline.drop_copies, corpus_pipeline.drop_near_copies, corpus_pipeline.mix_sources):
        docs = corpus_pipeline.stored(stage(spark, docs, sf0001), "test-stage")
    got = {(r.doc_id, r.text.removesuffix(" end")) for r in docs.collect()}
    assert got == {(None, texts[0]), (None, texts[1]), (None, texts[2]), (7, texts[3]), (8, texts[4]), (9, texts[5])}
    assert docs.select("text").distinct().count() == 6
