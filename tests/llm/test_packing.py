"""Packing: exact round trip of every token, no gaps, and few sequences."""

from __future__ import annotations

import math
import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from capsight.llm.packing import fullest, packed, packed_documents, places


def check(df, docs, size):
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = {i: np.array(whole.encode(t or "", add_special_tokens=False).ids + [2], "<u4") for i, t in docs}
    rows = df.collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
        assert zlib.crc32(ids[r.doc_id][r.start : r.start + r.length].tobytes()) == r.ids_crc32
    assert by_doc.keys() == ids.keys()
    for i, parts in by_doc.items():
        parts.sort(key=lambda r: r.piece)
        assert [p.piece for p in parts] == list(range(len(parts)))
        assert [p.start for p in parts] == [sum(q.length for q in parts[:k]) for k in range(len(parts))]
        assert sum(p.length for p in parts) == len(ids[i]) and all(p.length == size for p in parts[1:])
    for parts in by_sequence.values():
        parts.sort(key=lambda r: r.offset)
        assert [p.offset for p in parts] == [sum(q.length for q in parts[:k]) for k in range(len(parts))]
        assert sum(p.length for p in parts) <= size
    return len(by_sequence), math.ceil(sum(map(len, ids.values())) / size)


def test_fullest_combination_against_all_subsets():
    rng = random.Random(2)
    for _ in range(200):
        items = [rng.randrange(1, 30) for _ in range(rng.randrange(0, 9))]
        room = rng.randrange(0, 60)
        best = max(s for k in range(1 << len(items)) if (s := sum(x for i, x in enumerate(items) if k >> i & 1)) <= room)
        got = fullest({x: items.count(x) for x in items}, room)
        assert sum(got) == best and all(got.count(x) <= items.count(x) for x in got)


def test_places_use_every_piece_once():
    counts = {700: 5, 324: 9, 100: 40, 1024: 3, 1: 2}
    where = places(counts, 1024)
    assert where.keys() == counts.keys() and all(w[0][0] == 0 for w in where.values())


def test_sample_documents(spark, sf001):
    docs = [tuple(r) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()]
    used, least = check(packed_documents(spark, sf001), docs, 1024)
    assert used <= 1.01 * least


def test_odd_texts(spark):
    docs = [(1, None), (2, ""), (3, " \n\n  x's <|endoftext|> ÄÖ　漢字 12"), (4, "word " * 60_000), (5, "a" * 50_000), (6, " " * 50_000), (7, "word"), (8, "word")]
    df = spark.createDataFrame([(*d, 0, 0) for d in docs], "doc_id long, text string, length int, salt int")
    rows = packed(df).count()
    assert rows > 60
    check(packed(df, size=64), docs, 64)
    assert packed(df.limit(0)).count() == 0
