"""Similarity join of documents on the Jaccard similarity of their word n-gram sets.

The global order of n-grams (by hash) is cut into fragments. Partial counts are made in each
fragment on its own and summed, first per document, then per pair:

1. Per document, count the n-grams that any other document has. A document that shares
   less than the wanted part of its set with all others together can't be linked with any
   of them, which settles most documents without looking at a pair.
2. Of the rest, rarest n-grams first, the head of each set must meet the head of any similar set.
   Each document is compared with the most typical one it meets there, which joins large
   groups of near copies by one link a document.
3. What still lies in different components and meets in a head is compared pair by pair.

Documents with the same set are one node throughout.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from capsight.llm.components import connected_components
from capsight.llm.tables import corpus_table, stored

PIECE_BYTES = 8 << 20  # text whose n-grams are held at once
PIECE_ROWS = 0xFFFF  # so that a row of a piece fits 16 bits
NO_OWNER = 0xFFFF
SEGMENTS = 16  # fragments of a set when pairs are compared
FILTER_BITS = 1 << 23  # 1 MB, whatever the number of documents


def gram_set(text: str | None, words: int) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct word n-grams; a shorter text is one n-gram, no words give none."""
    tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()  # on bytes both cover ASCII only
    if not tokens:
        return np.empty(0, np.uint64)
    hashes = pd.util.hash_array(np.array(tokens, dtype=object), categorize=False)
    width = min(words, len(tokens))
    grams = np.full(len(tokens) - width + 1, width, np.uint64)
    for i in range(width):
        grams = (grams ^ hashes[i : i + len(grams)]) * np.uint64(0x9E3779B97F4A7C15)
        grams ^= grams >> np.uint64(32)
    return np.unique(grams)


def set_key(grams: np.ndarray) -> bytes:
    return hashlib.blake2b(grams.tobytes(), digest_size=16).digest()


def pieces(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that no piece but a single very long row holds more than PIECE_BYTES of text."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < batch.num_rows:
        limit = (sizes[start - 1] if start else 0) + PIECE_BYTES
        end = min(max(start + 1, int(np.searchsorted(sizes, limit, "right"))), start + PIECE_ROWS)
        yield batch.slice(start, end - start)
        start = end


KNOWN = [("base", pa.int64()), ("owners", pa.binary()), ("doc_ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int32())), ("keys", pa.list_(pa.binary())), ("met", pa.list_(pa.int32()))]
CUT = pa.schema([("fragment", pa.int32()), ("grams", pa.binary()), *KNOWN])
PARTIAL = pa.schema([*KNOWN, ("counts", pa.binary())])
COUNTED = pa.schema([("row", pa.int64()), ("doc_id", pa.int64()), ("n", pa.int32()), ("set_key", pa.binary()), ("shared", pa.int32())])


def cut_sets(words: int, fragments: int):
    """Map documents to postings by fragment: the low half of each n-gram's hash and the row that has it.

    An n-gram that several sets of one piece have counts for them at once and is sent
    on only as a mark without owner, so that a very common one stays small.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base = TaskContext.get().partitionId() << 36
        for batch in batches:
            for piece in pieces(batch):
                sets = [gram_set(t.as_py(), words) for t in piece.column("text")]
                keys = [set_key(s) for s in sets]
                first = {k: i for i, k in reversed(list(enumerate(keys)))}
                own = sorted(first.values())
                grams = np.concatenate([sets[i] for i in own])
                owners = np.repeat(np.array(own, np.uint16), [len(sets[i]) for i in own])
                order = np.argsort(grams)
                grams, owners = grams[order], owners[order]
                same = np.r_[False, grams[1:] == grams[:-1], False]
                again, many = same[:-1], same[:-1] | same[1:]
                met = np.bincount(owners[many], minlength=len(sets))
                sent = ~again
                owners = np.where(many, np.uint16(NO_OWNER), owners)[sent]
                grams = grams[sent]
                place = ((grams >> np.uint64(32)) * np.uint64(fragments) >> np.uint64(32)).astype(np.int64)
                ends = np.searchsorted(place, np.arange(fragments + 1))
                low = grams.astype(np.uint32)
                rows = [(f, low[a:b].tobytes(), base, owners[a:b].tobytes(), None, None, None, None) for f, (a, b) in enumerate(zip(ends[:-1], ends[1:])) if b > a]
                home = (base >> 16) % fragments  # any fragment will do for what is known of the rows
                rows.append((home, None, base, None, piece.column("doc_id").to_pylist(), [len(s) for s in sets], keys, met.tolist()))
                yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*rows), CUT)], schema=CUT)
                base += 1 << 16

    return run


def count_shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Within one fragment, count for each row the n-grams that another row has too, piece by piece; pass on what is known of the rows."""
    bases, owners, grams = [], [], []
    for batch in batches:
        known = pc.is_null(batch.column("grams"))
        rest = batch.filter(known).drop_columns(["fragment", "grams"])
        yield pa.RecordBatch.from_arrays([*rest.columns, pa.nulls(rest.num_rows, pa.binary())], schema=PARTIAL)
        for r in batch.filter(pc.invert(known)).select(["base", "owners", "grams"]).to_pylist():
            owners.append(np.frombuffer(r["owners"], np.uint16))
            grams.append(np.frombuffer(r["grams"], np.uint32))
            bases.append(r["base"])
    if not bases:
        return
    piece = np.repeat(np.argsort(np.argsort(bases)), [len(o) for o in owners])
    row, gram = (piece << 16) + np.concatenate(owners), np.concatenate(grams)
    order = np.argsort(gram)
    row, gram = row[order], gram[order]
    same = np.r_[False, gram[1:] == gram[:-1], False]
    row, n = np.unique(row[(same[:-1] | same[1:]) & (row & 0xFFFF != NO_OWNER)], return_counts=True)
    ends = np.searchsorted(row >> 16, np.arange(len(bases) + 1))
    found = [(base, (row[a:b] & 0xFFFF).astype(np.uint16).tobytes(), None, None, None, None, n[a:b].astype(np.int32).tobytes()) for base, a, b in zip(sorted(bases), ends[:-1], ends[1:]) if b > a]
    if found:
        yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*found), PARTIAL)], schema=PARTIAL)


def sum_shared(parts: pa.Table) -> pa.Table:
    """Add up the fragments' counts for the rows of one piece."""
    parts = parts.to_pylist()
    known = next(r for r in parts if r["owners"] is None)
    shared = np.array(known["met"], np.int32)
    for r in parts:
        if r["owners"] is not None:
            shared[np.frombuffer(r["owners"], np.uint16)] += np.frombuffer(r["counts"], np.int32)
    row = np.arange(len(shared)) + known["base"]
    return pa.table([pa.array(row), pa.array(known["doc_ids"], pa.int64()), pa.array(known["sizes"], pa.int32()), pa.array(known["keys"], pa.binary()), pa.array(shared)], schema=COUNTED)


def segments(words: int):
    """Map documents (text, node, set_key) to their n-gram sets, cut into segments by hash.

    ``sketch`` has 32 bits; each n-gram turns one of them over. Sets whose sketches differ in k bits differ in k n-grams at least.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                node, part, grams, sketch = [], [], [], []
                for t, n, k in zip(piece.column("text"), piece.column("node").to_pylist(), piece.column("set_key").to_pylist()):
                    found = gram_set(t.as_py(), words)
                    if set_key(found) == k:
                        ends = np.searchsorted(found >> np.uint64(60), np.arange(SEGMENTS + 1))
                        for s, (a, b) in enumerate(zip(ends[:-1], ends[1:])):
                            if b > a:
                                node.append(n)
                                part.append(s)
                                grams.append(found[a:b].astype(np.int64))
                                sketch.append(int(np.bitwise_xor.reduce(np.uint64(1) << (found[a:b] >> np.uint64(55) & np.uint64(31)))))
                yield pa.RecordBatch.from_arrays([pa.array(node, pa.int64()), pa.array(part, pa.int32()), pa.array(grams, pa.list_(pa.int64())), pa.array(sketch, pa.int64())], names=["node", "segment", "grams", "sketch"])

    return run


def similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Of pairs (a, b, n_a, n_b), those whose overlap, counted by segment and summed, reaches the similarity.

    Each set is sent once to every ``b`` it is compared with; a ``b`` itself comes along as its own partner.
    """
    alone = pairs.select(F.col("b").alias("a"), "b", F.lit(0).alias("n_a"), F.lit(0).alias("n_b")).distinct()
    sent = sets.select(F.col("node").alias("a"), "segment", "grams").join(pairs.unionByName(alone), "a")
    own = sent.where("a = b").select("b", "segment", F.col("grams").alias("grams_b"))
    both = F.size(F.array_intersect("grams", "grams_b"))
    partial = sent.where("a != b").join(own, ["b", "segment"]).select("a", "b", "n_a", "n_b", both.alias("both"))
    return partial.groupBy("a", "b", "n_a", "n_b").agg(F.sum("both").alias("both")).where(F.col("both") * 100 >= (F.col("n_a") + F.col("n_b") - F.col("both")) * percent)


def perhaps_in(rows: DataFrame, column: str, keys: DataFrame, key: str) -> DataFrame:
    """``rows`` without most of those whose ``column`` is not among ``keys``, so that a join after it moves less text.

    Hashes of the keys set bits in maps of FILTER_BITS bits in all, which bounds what is broadcast. Very many
    keys fill them, and then all rows pass.
    """

    def place(name: str) -> Column:
        return F.pmod(F.xxhash64(name), F.lit(FILTER_BITS)) + 1

    maps = keys.groupBy(F.bitmap_bucket_number(place(key)).alias("_map")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place(key))).alias("_bits"))
    found = rows.withColumns({"_map": F.bitmap_bucket_number(place(column)), "_at": F.bitmap_bit_position(place(column))}).join(F.broadcast(maps), "_map")
    byte = "conv(hex(substring(_bits, cast(_at div 8 as int) + 1, 1)), 16, 10)"
    return found.where(F.expr(f"shiftright(cast({byte} as int), cast(_at % 8 as int)) & 1 = 1")).select(*rows.columns)


def similarity_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs`` (doc_id, text).

    Words are runs of anything but ASCII white space, with A-Z in lower case. Two documents are linked when
    100 * |A and B| >= percent * |A or B| for their sets of distinct word n-grams; the
    component is the smallest doc_id reachable by links. A text with fewer words is one n-gram; one without
    words, or null, is linked with nothing. All rows and whole texts count; other columns are ignored.
    """
    spark = docs.sparkSession
    fragments = int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select("doc_id", "text")
    cut = docs.mapInArrow(cut_sets(words, fragments), from_arrow_schema(CUT)).repartitionById(fragments, F.col("fragment"))
    counted = stored(cut.mapInArrow(count_shared, from_arrow_schema(PARTIAL)).groupBy("base").applyInArrow(sum_shared, from_arrow_schema(COUNTED)), "documents-counted")

    rows = counted.where("n > 0").groupBy("set_key", "doc_id").agg(F.min("row").alias("row"), F.max("n").alias("n"), F.max("shared").alias("shared"), F.count(F.lit(1)).alias("copies"))
    classes = rows.groupBy("set_key").agg(F.min(F.struct("row", "doc_id", "copies")).alias("first"), F.max("n").alias("n"), F.max("shared").alias("shared"))
    open_ = stored(classes.where(F.col("shared") * 100 >= F.col("n") * percent).select(F.col("first.row").alias("node"), F.col("first.doc_id").alias("id"), "set_key", "first.copies"), "open-sets")
    texts = perhaps_in(docs, "doc_id", open_, "id").join(open_, F.col("doc_id").eqNullSafe(F.col("id"))).select("text", "node", "set_key", "copies")

    def cut_open(of: DataFrame) -> DataFrame:
        return of.select("text", "node", "set_key").mapInArrow(segments(words), "node long, segment int, grams array<long>, sketch long")

    # Only sets whose document is there several times need their repeats removed.
    sets = stored(cut_open(texts.where("copies = 1")).unionByName(cut_open(texts.where("copies > 1")).dropDuplicates(["node", "segment"])), "open-segments")
    links = _links(sets, percent)

    labels = connected_components(links).withColumnRenamed("node", "row").join(counted.select("row", "set_key"), "row").select("set_key", "component")
    member = counted.where("n > 0").join(labels, "set_key", "left").withColumn("component", F.coalesce(F.col("component").cast("string"), F.hex("set_key")))
    lowest = member.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    whole = member.join(lowest, "component").select("doc_id", "n", "component_id").unionByName(counted.where("n = 0").select("doc_id", "n", F.col("doc_id").alias("component_id")))
    return whole.select("doc_id", F.col("n").cast("long").alias("n_shingles"), "component_id")


def _links(sets: DataFrame, percent: int) -> DataFrame:
    """Links between different sets that give the same components as all links would."""
    grams = sets.select("node", F.explode("grams").alias("gram"))
    common = grams.groupBy("gram").agg(F.count(F.lit(1)).alias("df")).where("df > 1")
    sizes = sets.groupBy("node").agg(F.sum(F.size("grams")).cast("int").alias("n"))
    ranked = grams.join(common, "gram").groupBy("node").agg(F.sort_array(F.collect_list(F.struct("df", "gram"))).alias("met"))
    # An overlap can't exceed the n-grams that a set shares with any other: those it has alone fill the head first.
    head = F.expr(f"n - (n * {percent} + 99) div 100 + 1 - (n - size(met))").cast("int")
    heads = ranked.join(sizes, "node").withColumn("head", head).where("head > 0").select("node", "n", F.size("met").alias("u"), F.explode(F.slice("met", 1, F.col("head"))).alias("m"))
    heads = stored(heads.select("node", "n", "u", F.col("m.gram").alias("gram")), "set-heads")

    typical = heads.groupBy("gram").agg(F.max(F.struct((F.col("u") / F.col("n")).alias("part"), (-F.col("node")).alias("minus"), F.col("n").alias("n_b"), F.col("u").alias("u_b"))).alias("t"))
    reach = f"least(u, u_b) * 100 >= (n + n_b - least(u, u_b)) * {percent}"
    near = heads.join(typical, "gram").select("node", "n", "u", "t.*").where(f"node != -minus and {reach}")
    star = near.groupBy("node", "n").agg(F.max(F.struct("part", "minus", "n_b")).alias("t")).select(F.col("node").alias("a"), (-F.col("t.minus")).alias("b"), F.col("n").alias("n_a"), F.col("t.n_b").alias("n_b"))
    star = stored(star, "typical-pairs")  # its size decides how it is joined
    first = stored(similar(star, sets, percent).select("a", "b"), "first-links")

    placed = heads.join(connected_components(first), "node", "left").withColumn("component", F.coalesce("component", "node"))
    placed = stored(placed, "set-heads-placed")
    mixed = placed.groupBy("gram").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("gram")
    pairs = range(SEGMENTS // 2)
    sketches = sets.groupBy("node").agg(*(F.bit_xor(F.expr(f"if(segment div 2 = {k}, shiftleft(sketch, 32 * (segment % 2)), 0L)")).alias(f"s{k}") for k in pairs))
    left = placed.join(mixed, "gram", "left_semi").join(sketches, "node")
    right = left.select("gram", F.col("node").alias("b"), F.col("n").alias("n_b"), F.col("u").alias("u_b"), F.col("component").alias("other"), *(F.col(f"s{k}").alias(f"t{k}") for k in pairs))
    apart = " + ".join(f"bit_count(s{k} ^ t{k})" for k in pairs)
    close = f"({apart}) * {100 + percent} <= (n + n_b) * {100 - percent}"
    rest = left.join(right, "gram").where(f"component < other and {reach} and {close}").select(F.col("node").alias("a"), "b", F.col("n").alias("n_a"), "n_b").distinct()
    rest = stored(rest, "remaining-pairs")
    return first.unionByName(similar(rest, sets, percent).select("a", "b"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word sequences, over all documents."""
    return similarity_groups(corpus_table(spark, folder, "documents"), words=4, percent=85)
