"""Ordinal grades: held-out accuracy and odd rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from capsight.llm.quality import document_grades, good_documents


def test_held_out_documents(spark, sf001):
    folder = sf001.removesuffix("sf0.01") + "sf0.1"
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    held = F.pmod(F.hash("doc_id"), F.lit(4)) == 0
    rated = good_documents(docs, labels.where(~held)).join(labels.where(held), "doc_id")
    r = rated.select(
        F.avg(F.when((F.col("quality") == 1) & (F.col("toxic") == 0), F.col("kept").cast("int"))).alias("good"),
        F.avg(F.when(F.col("toxic") == 1, F.col("kept").cast("int"))).alias("toxic"),
        F.avg(F.when(F.col("quality") == 0, F.col("kept").cast("int"))).alias("poor"),
    ).first()
    assert r.good > 0.97 and r.toxic < 0.25 and r.poor < 0.1


def test_odd_rows(spark, odd):
    assert document_grades(spark, odd).count() == spark.read.parquet(f"{odd}/documents.parquet").count()
    docs = spark.createDataFrame([(1, None, 0), (1, "", 1), (None, "a b", 2), (4, "= " * 90_000, 0)], "doc_id long, text string, kept int")
    labels = spark.createDataFrame([(1, None, 0), (4, 1, None)], "doc_id long, quality int, toxic int")
    assert [r.kept for r in good_documents(docs, labels).collect()] == [True] * 4
    assert good_documents(docs.limit(0), labels).count() == 0
