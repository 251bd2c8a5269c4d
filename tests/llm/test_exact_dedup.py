"""Exact deduplication: classes of equal texts, checked on full bytes."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from capsight.llm.exact_dedup import document_copies, exact_duplicates

SCHEMA = "doc_id long, text string, digest string, file int"


def by_hand(rows):
    groups = defaultdict(list)
    for i, text, *_ in rows:
        groups[text or ""].append(i)
    return sorted((i, max(groups[text or ""]), len(groups[text or ""])) for i, text, *_ in rows)


def found(df):
    return sorted(tuple(r) for r in df.select("doc_id", "keep_id", "group_size").collect())


def test_groups_of_equal_texts(spark):
    long = "wörter " * 50_000
    rows = [(1, "a", "x", 1), (2, "a ", "x", None), (3, "a", None, 1), (4, None, "y", 2), (5, "", "y", 2), (6, long, "", 0), (7, long, "", 0), (8, "A", "", 0)]
    got = exact_duplicates(spark.createDataFrame(rows, SCHEMA))
    assert found(got) == by_hand(rows)
    assert {r.doc_id for r in got.where("kept").collect()} == {2, 3, 5, 7, 8}


def test_texts_that_share_a_digest_stay_apart(spark):
    rows = [(1, "ab", "", 0), (2, "ac", "", 0), (3, "ab", "", 0), (4, "b", "", 0)]
    got = exact_duplicates(spark.createDataFrame(rows, SCHEMA), digest=lambda text: F.substring(text, 1, 1))
    assert found(got) == by_hand(rows)


def test_empty_table(spark):
    assert exact_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_sample_and_odd_documents(spark, sf0001, odd):
    for folder in (sf0001, odd):
        rows = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
        assert found(document_copies(spark, folder)) == by_hand(rows)
