"""Find passages that repeat within or across documents, by content-defined chunks.

A gear rolling hash over the last 32 bytes cuts a text wherever it falls under a bound, so that a text
inserted before a passage doesn't move the cuts within it. Chunks with equal digests are
repeats; long enough runs of neighbouring ones are passages. A passage is divided where the place
at which its text stands first changes, so that every part can be dropped for a text that stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from capsight.llm.tables import corpus_table, stored

MEAN_CHUNK = 32  # bytes
LEAST_WORDS = 20  # of whole repeated chunks; the ends of a passage up to the next cut are not among them
WINDOW = 32  # bytes that decide on a cut
PIECE = 1 << 20  # bytes hashed at once
_random = np.random.default_rng(64)
GEAR = _random.integers(0, 1 << 32, 256, np.uint32)
BYTE = _random.integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
STEP = np.uint64(0x9E3779B97F4A7C15)
CHUNKS = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("end", pa.int64()), ("words", pa.int32()), ("digest", pa.int64())])


def cuts(data: np.ndarray) -> np.ndarray:
    """Ends of the chunks of a text's bytes; the last is the end of the text."""
    found = []
    for start in range(0, len(data), PIECE):
        before = min(start, 31)
        h = GEAR[data[start - before : start + PIECE]]
        for width in (1, 2, 4, 8, 16):  # sums over 2, 4, ... 32 bytes, each byte shifted by its age
            h[width:] += h[:-width] << np.uint32(width)
        found.append(np.flatnonzero(h[before:] < (1 << 32) // MEAN_CHUNK) + start + 1)
    return np.unique(np.r_[*found, len(data)].astype(np.int64)) if len(data) else np.empty(0, np.int64)


def chunks(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, end, number of words begun and digest of each chunk.

    The digest covers the window before the chunk too: it is the same wherever the chunk's first cut comes from the
    same text, and a chunk of a few letters doesn't equal others by chance.
    """
    ends = cuts(data)
    starts = np.r_[0, ends[:-1]].astype(np.int64)
    blank = (data == 32) | (data >= 9) & (data <= 13)
    begun = np.cumsum(~blank & np.r_[True, blank[:-1]])
    words = np.diff(np.r_[0, begun[ends - 1]])
    age = np.arange(len(data)) - np.repeat(starts, ends - starts)
    powers = np.cumprod(np.full(int(age.max(initial=0)) + 1, STEP))
    before = np.zeros(len(starts), np.uint64)
    for back in range(1, WINDOW + 1):
        before = before * STEP + np.where(starts >= back, BYTE[data[np.maximum(starts - back, 0)]], np.uint64(0))
    digest = (np.add.reduceat(BYTE[data] * powers[age], starts) + (before ^ before >> np.uint64(31)) * BYTE[0]) * STEP
    return starts, ends, words, digest ^ digest >> np.uint64(29)


def cut_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
            data = np.frombuffer((text.as_py() or "").encode(), np.uint8)
            if len(data):
                start, end, words, digest = chunks(data)
                yield pa.RecordBatch.from_arrays([pa.array([doc_id] * len(start), pa.int64()), pa.array(start), pa.array(end), pa.array(words.astype(np.int32)), pa.array(digest.astype(np.int64))], schema=CHUNKS)


def merged(batches: Iterator[pa.RecordBatch], rows: int = 100_000) -> Iterator[pa.RecordBatch]:
    """Fewer, larger batches of the same rows."""
    held, n = [], 0
    for batch in batches:
        held.append(batch)
        n += batch.num_rows
        if n >= rows:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches()
            held, n = [], 0
    if held:
        yield from pa.Table.from_batches(held).combine_chunks().to_batches()


def repeated_passages(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """``doc_id, start, end, words, first_doc_id, first`` for every repeated passage of ``docs`` (doc_id, text).

    start and end are byte offsets in the UTF-8 text. All of a row's text stands first, by document and offset, in one piece in
    ``first_doc_id``; ``first`` says whether this is that place. All other rows can be dropped and every text is still there once.
    ``least_words`` holds for a whole run of repeated text, which may have several rows. Documents without repeats, null and
    empty texts give no rows; other columns are ignored.
    """
    cut = stored(docs.select("doc_id", "text").mapInArrow(lambda b: merged(cut_documents(b)), from_arrow_schema(CHUNKS)), "text-chunks")
    often = cut.groupBy("digest").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("digest")
    order = Window.partitionBy("doc_id").orderBy("start", "end")
    follows = F.lag("end").over(order) == F.col("start")
    runs = cut.join(often, "digest", "left_semi").withColumn("begins", F.when(follows, 0).otherwise(1)).withColumn("run", F.sum("begins").over(order))
    long_ = runs.withColumn("all_words", F.sum("words").over(Window.partitionBy("doc_id", "run"))).where(F.col("all_words") >= least_words)
    again = stored(long_.select(CHUNKS.names), "repeated-chunks")
    firsts = again.groupBy("digest").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("doc_id", "start")).alias("at")).where("n > 1")
    placed = again.join(firsts, "digest").select("doc_id", "start", "end", "words", F.col("at.doc_id").alias("first_doc_id"), (F.col("at.start") - F.col("start")).alias("shift"))
    goes_on = follows & F.lag("first_doc_id").over(order).eqNullSafe(F.col("first_doc_id")) & (F.lag("shift").over(order) == F.col("shift"))
    parts = placed.withColumn("begins", F.when(goes_on, 0).otherwise(1)).withColumn("part", F.sum("begins").over(order))
    spans = parts.groupBy("doc_id", "part").agg(F.min("start").alias("start"), F.max("end").alias("end"), F.sum("words").alias("words"), F.min("first_doc_id").alias("first_doc_id"), F.min("shift").alias("shift"))
    first = F.col("first_doc_id").eqNullSafe(F.col("doc_id")) & (F.col("shift") == 0)
    return spans.withColumn("first", first).drop("part", "shift")


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every passage that repeats in the documents."""
    return repeated_passages(corpus_table(spark, folder, "documents"))
