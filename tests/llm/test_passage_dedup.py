"""Repeated passages: planted ones are found wherever they stand, clean texts are left alone."""

from __future__ import annotations

import random

import numpy as np

from capsight.llm.passage_dedup import chunks, document_passages, repeated_passages


def test_planted_passages(spark):
    rng = random.Random(4)
    prose = lambda n: " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randrange(2, 9))) for _ in range(n))
    passages = [prose(60) for _ in range(40)]
    rows = [(i, f"{prose(rng.randrange(5, 200))} {passages[i % 40]} {prose(30)}") for i in range(120)]
    rows += [(i, prose(150)) for i in range(200, 260)] + [(300, None), (301, ""), (302, "x" * 100_000)]
    got = repeated_passages(spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, start int")).collect()
    found = {r.doc_id for r in got}
    assert len(found & set(range(120))) >= 116 and not found & set(range(200, 303))
    text = dict(rows)
    for r in got:
        # a chunk of a few letters beside the passage may repeat by chance
        assert text[r.doc_id].encode()[r.start + 12 : r.end - 12].decode() in passages[r.doc_id % 40]
    assert repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_every_text_stays_once(spark):
    rng = random.Random(5)
    prose = lambda n: " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randrange(2, 9))) for _ in range(n))
    a, b, c = prose(150), prose(150), prose(150)
    docs = {3: f"{a} {prose(9)}", 10: f"{prose(20)} {a} {b}", 20: f"{prose(30)} {a} {b}", 30: f"{c} {prose(40)} {c} {prose(5)} {c}"}
    left = {i: t.encode() for i, t in docs.items()}
    for r in sorted(repeated_passages(spark.createDataFrame(list(docs.items()), "doc_id long, text string")).collect(), key=lambda r: -r.start):
        passage = docs[r.doc_id].encode()[r.start : r.end]
        assert passage in docs[r.first_doc_id].encode()
        if not r.first:
            left[r.doc_id] = left[r.doc_id][: r.start] + left[r.doc_id][r.end :]
    kept = b"\n".join(left.values()).decode()
    for text in (a, b, c):
        middle = text.split()[40:-40]
        assert all(kept.count(f" {x} {y} {z} ") == 1 for x, y, z in zip(middle, middle[1:], middle[2:]))


def test_chunks_cover_a_text_and_follow_its_content():
    data = np.random.default_rng(3).integers(97, 123, 5000).astype(np.uint8)
    start, end, _, digest = chunks(data)
    assert start[0] == 0 and end[-1] == 5000 and (start[1:] == end[:-1]).all()
    shifted = chunks(np.r_[data[:700], np.uint8(65), data[700:]])[3]
    assert len(set(digest) - set(shifted)) <= 3


def test_odd_documents(spark, odd):
    assert document_passages(spark, odd).count() > 0
