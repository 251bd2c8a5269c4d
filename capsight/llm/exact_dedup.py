"""Exact deduplication of documents with durable stream state.

Every document's digest arrives on a stream. The stream keeps one state entry per
digest, on disk (RocksDB) and without expiry: how many documents had it, the largest
document id and the file that holds that document. Entries hit more than once are
then checked on the full bytes of the texts, so two texts that merely share a digest
are never merged.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from capsight.llm.tables import corpus_table, store, stored
from capsight.session import scratch_path

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def sha256_hex(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]):
    """Apply session settings for the time of one block."""
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def digest_state(arrivals: DataFrame, state_folder: str) -> DataFrame:
    """Run the stream of (digest, doc_id, file) rows to its end and return its state.

    The state is keyed by digest and kept in ``state_folder``; a stream started again on
    the same folder goes on where the last one stopped. Columns: digest, keep_id,
    keep_file, group_size.
    """
    spark = arrivals.sparkSession
    per_digest = arrivals.groupBy("digest").agg(F.max(F.struct("doc_id", "file")).alias("keep"), F.count(F.lit(1)).alias("n"))
    with session_settings(spark, STATE_SETTINGS):
        run = per_digest.writeStream.format("noop").outputMode("update").option("checkpointLocation", state_folder).trigger(availableNow=True).start()
        run.awaitTermination()
        state = spark.read.format("statestore").load(state_folder)
    kept, count = (f"value.`{field.name}`" for field in state.schema["value"].dataType)
    return state.select("key.digest", F.col(f"{kept}.doc_id").alias("keep_id"), F.col(f"{kept}.file").alias("keep_file"), F.col(count).alias("group_size"))


def exact_duplicates(docs: DataFrame, digest: Callable[[Column], Column] = sha256_hex) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, keep_id, keep_file, group_size, kept, digest.

    Texts are equal when their bytes are; null counts as the empty text. Of equal texts
    the largest doc_id stays; where that id itself is repeated with the same text, each of
    its rows counts as kept. An empty table gives an empty result. Other columns are ignored.
    """
    spark = docs.sparkSession
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.input_file_name().alias("file")).withColumn("digest", digest(F.col("text")))
    prints = rows.select("digest", "doc_id", "file")
    landing = store(prints, "document-digests")
    arrivals = spark.read.schema(prints.schema).parquet(landing)
    groups = stored(digest_state(spark.readStream.schema(prints.schema).parquet(landing), scratch_path(spark, "digest-state")), "digest-groups")
    hits = groups.where("group_size > 1").select("digest")
    texts = rows.drop("file").join(hits, "digest", "left_semi").groupBy("digest", "text").agg(F.count(F.lit(1)).alias("n"))
    clashes = stored(texts.groupBy("digest").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1").select("digest"), "digest-clashes")
    found = arrivals.drop("file").join(groups, "digest")
    if not clashes.isEmpty():
        own = rows.join(clashes, "digest", "left_semi")
        each = own.groupBy("digest", "text").agg(F.max(F.struct("doc_id", "file")).alias("keep"), F.count(F.lit(1)).alias("group_size"))
        apart = own.select("digest", "text", "doc_id").join(each, ["digest", "text"]).select("digest", "doc_id", F.col("keep.doc_id").alias("keep_id"), F.col("keep.file").alias("keep_file"), "group_size")
        found = found.join(clashes, "digest", "left_anti").unionByName(apart)
    return found.select("doc_id", "keep_id", "keep_file", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest")


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the equal document that stays in its place (doc_id, keep_id, group_size, kept, text_sha256)."""
    found = exact_duplicates(corpus_table(spark, folder, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"), "keep_file")
