"""Prepare a training corpus: grade, deduplicate, mix and pack the documents of a folder.

Each stage is a function ``(spark, docs, folder) -> DataFrame``. All but the last return the columns of
``documents``; ``run`` writes every stage's rows and reads them again, so that a lost
executor never costs more than the stage at work. Nulls are handled as the operators say, documents without an id
stay, extra columns keep their values, and an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from capsight.llm import exact_dedup, mixing, ngram_join, packing, quality
from capsight.llm.tables import corpus_table, stored


def whole(docs: DataFrame, **added: Column | str) -> DataFrame:
    """Each document as a struct ``doc`` next to the ``added`` columns, so that none of its own can clash with them."""
    return docs.select(F.struct("*").alias("doc"), *[F.col(c).alias(n) if isinstance(c, str) else c.alias(n) for n, c in added.items()])


def key() -> Column:
    """The document's id or, without one, a number made from its text that is larger than usual ids."""
    own = F.xxhash64(F.coalesce("text", F.lit(""))).bitwiseAND(F.lit((1 << 62) - 1)).bitwiseOR(F.lit(1 << 62))
    return F.coalesce("doc_id", own)


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the grading model, fitted on the folder's labels, finds toxic or poor."""
    model = quality.fit_grades(docs, corpus_table(spark, folder, "labels"))
    return quality.graded(whole(docs, text="text"), model).where(F.col("rated.good_probability") >= quality.LEAST).select("doc.*")


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents with equal text only the one with the largest id stays, once."""
    kept = exact_dedup.exact_duplicates(docs).where("kept").select(F.col("doc_id").alias("kept_id"), F.col("digest").alias("kept_digest")).distinct()
    named = whole(docs, id="doc_id", digest=exact_dedup.sha256_hex(F.coalesce("text", F.lit(""))))
    same = (F.col("digest") == F.col("kept_digest")) & F.col("id").eqNullSafe(F.col("kept_id"))
    return named.join(kept, same, "left_semi").dropDuplicates(["id", "digest"]).select("doc.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents linked by shared word sequences only the one with the smallest id stays."""
    groups = ngram_join.similarity_groups(docs.withColumn("doc_id", key()))
    kept = groups.where("doc_id = component_id").select(F.col("doc_id").alias("key")).distinct()
    return whole(docs, key=key()).join(kept, "key", "left_semi").select("doc.*")


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each source's share; a document that is taken twice has two rows."""
    mixed = mixing.mixed_sources(docs.withColumn("doc_id", key())).where("copies > 0")
    copies = mixed.groupBy(F.col("doc_id").alias("key")).agg(F.max("copies").alias("copies"))
    return whole(docs, key=key()).join(copies, "key").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc.*")


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place the documents' tokens in sequences."""
    return packing.packed(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", drop_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("source mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; returns the packed pieces."""
    docs = corpus_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"corpus-{name.replace(' ', '-').lower()}")
    return docs
