"""Pack tokenised documents into as few sequences of fixed size as possible, by minimum bin slack.

Only the number of pieces of each length decides the packing, and there are no more lengths than
tokens in a sequence. So the combinations are found on that small histogram: start a sequence with the
longest length left, find by subset sums over the available lengths what fills the rest best, and
take that combination as often as the counts allow. Spark then numbers the pieces of each length
and gives every number its place.
"""

from __future__ import annotations

import base64
import json
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from capsight.llm.tables import corpus_table, stored

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""  # word pattern of the byte-level vocabulary
RANKS = "byte_bpe_50k.tiktoken"
END = 2  # id that closes every document
SALT_ROWS = 1 << 16  # pieces of one length that one task numbers
PIECES = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())])


@lru_cache(maxsize=2)
def encoder(ranks: bytes, added: tuple[tuple[str, int], ...]) -> tiktoken.Encoding:
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=table, special_tokens=dict(added))


def token_pieces(ranks: bytes, added: tuple[tuple[str, int], ...], size: int):
    """Map documents (doc_id, text) to their token pieces; all but the first have ``size`` tokens."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(ranks, added).encode_to_numpy
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = np.append(encode(text.as_py() or "", allowed_special="all"), END).astype("<u4")
                first = (len(ids) - 1) % size + 1
                cuts = [0, *range(first, len(ids) + 1, size)]
                rows += [(doc_id, k, a, b - a, zlib.crc32(ids[a:b].tobytes())) for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:]))]
            yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*rows), PIECES)] if rows else [pa.array([], t.type) for t in PIECES], schema=PIECES)

    return run


def fullest(counts: dict[int, int], room: int) -> list[int]:
    """Lengths, each at most as often as ``counts`` has it, whose sum comes nearest to ``room`` from below.

    ``sums`` is a bit set of the sums that can be reached. Long lengths are tried first, so that short ones are left for later.
    """
    sums, all_ = 1, (1 << room + 1) - 1
    by: dict[int, int] = {}
    for length in sorted((n for n in counts if n <= room), reverse=True):
        for _ in range(min(counts[length], room // length)):
            new = (sums << length) & all_ & ~sums
            if not new:
                break
            sums |= new
            while new:
                low = new & -new
                by[low.bit_length() - 1] = length
                new ^= low
        if sums >> room:
            break
    at, taken = sums.bit_length() - 1, []
    while at:
        taken.append(by[at])
        at -= by[at]
    return taken


def places(counts: dict[int, int], size: int) -> dict[int, np.ndarray]:
    """For each length, where its pieces go: rows (first number, pieces a sequence, first sequence, offset), by first number."""
    left = {n: c for n, c in counts.items() if c}
    used = dict.fromkeys(left, 0)
    out: dict[int, list] = {n: [] for n in left}
    sequence = 0
    while left:
        longest = max(left)
        rest = dict(left)
        rest[longest] -= 1
        combination = sorted([longest, *fullest({n: c for n, c in rest.items() if c}, size - longest)], reverse=True)
        need = {n: combination.count(n) for n in combination}
        times = min(left[n] // k for n, k in need.items())
        offset = 0
        for n, k in need.items():
            out[n].append((used[n], k, sequence, offset))
            used[n] += k * times
            left[n] -= k * times
            if not left[n]:
                del left[n]
            offset += n * k
        sequence += times
    return {n: np.array(rows, np.int64) for n, rows in out.items()}


def put(where: dict[int, np.ndarray]):
    """Map numbered pieces to their sequence and offset."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, number = batch.column("length").to_numpy(), batch.column("number").to_numpy()
            sequence, offset = np.empty_like(length), np.empty_like(length)
            for n in np.unique(length):
                mine = length == n
                first, k, start, at = where[int(n)][np.searchsorted(where[int(n)][:, 0], number[mine], "right") - 1].T
                sequence[mine] = start + (number[mine] - first) // k
                offset[mine] = at + (number[mine] - first) % k * n
            yield pa.RecordBatch.from_arrays([*batch.select(PIECES.names).columns, pa.array(sequence), pa.array(offset)], schema=PLACED)

    return run


PLACED = pa.schema([*PIECES, ("sequence_id", pa.int64()), ("offset", pa.int64())])


def packed(docs: DataFrame, size: int = 1024, ranks_file: str | None = None) -> DataFrame:
    """One row per piece of every document (doc_id, text): doc_id, piece, start, length, ids_crc32, sequence_id, offset.

    A document is its byte-level BPE ids and a closing id; null counts as empty text. Only documents longer than a
    sequence are cut, and only their first piece may be shorter than one. Sequences hold pieces without gaps
    from 0. ``ranks_file`` is the vocabulary's rank file, by default in the folder TOKENIZER_DIR; the JSON file of the same name
    beside it names the tokens added to the vocabulary, which have one id wherever a text holds them. Both are read on the
    driver and sent to the tasks. No documents give no rows; other columns are ignored.
    """
    ranks_file = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], RANKS)
    with open(ranks_file, "rb") as f:
        ranks = f.read()
    with open(f"{os.path.splitext(ranks_file)[0]}.json", encoding="utf-8") as f:
        added = tuple((t["content"], t["id"]) for t in json.load(f)["added_tokens"])
    pieces = stored(docs.select("doc_id", "text").mapInArrow(token_pieces(ranks, added, size), from_arrow_schema(PIECES)), "token-pieces")
    counts = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most ``size`` rows
    salts = -(-max(counts.values(), default=1) // SALT_ROWS)
    salted = pieces.withColumn("salt", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(salts)))
    before = Window.partitionBy("length").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    starts = salted.groupBy("length", "salt").count().select("length", "salt", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("base"))
    rank = F.row_number().over(Window.partitionBy("length", "salt").orderBy("doc_id", "piece", "ids_crc32"))
    numbered = salted.withColumn("rank", rank).join(starts, ["length", "salt"]).withColumn("number", F.col("base") + F.col("rank") - 1)
    return numbered.select(*PIECES.names, "number").mapInArrow(put(places(counts, size)), from_arrow_schema(PLACED))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return packed(corpus_table(spark, folder, "documents"))
