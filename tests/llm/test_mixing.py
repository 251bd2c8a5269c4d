"""Balanced sampling of sources: targets by hand, balance of each source, repeatable draws."""

from __future__ import annotations

import re

import numpy as np
import pytest

from capsight.llm import mixing
from capsight.llm.mixing import flight, mixed_sources, source_mixture


def targets_by_hand(sizes):
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    full, total = set(), 1.5 * sum(sizes.values())
    while True:
        left = total - sum(2 * sizes[s] for s in full)
        share = {s: left * weight[s] / sum(weight[t] for t in names if t not in full) for s in names if s not in full}
        over = {s for s in share if share[s] > 2 * sizes[s]}
        if not over:
            return share | {s: 2.0 * sizes[s] for s in full}
        full |= over


def check(df, docs):
    rows = df.collect()
    assert sorted(r.doc_id for r in rows) == sorted(d[0] for d in docs)
    count = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t, _ in docs}
    source = {i: s for i, _, s in docs}
    sizes, taken = {}, {}
    for i in count:
        sizes[source[i]] = sizes.get(source[i], 0) + count[i]
    want = targets_by_hand(sizes)
    for r in rows:
        assert r.size == count[r.doc_id] and r.source_size == sizes[source[r.doc_id]]
        assert r.target == pytest.approx(want[source[r.doc_id]])
        assert 0 <= r.taken <= 2 * r.size and r.taken == r.copies * r.size
        taken[source[r.doc_id]] = taken.get(source[r.doc_id], 0) + r.taken
    return taken, want, sizes


def test_flight_keeps_both_totals():
    rng = np.random.default_rng(1)
    size = rng.integers(0, 5000, 3000)
    p = np.full(3000, 0.37)
    out = flight(p, size, rng, 12)
    assert ((out > 0) & (out < 1)).sum() <= 12
    assert out.sum() == pytest.approx(p.sum()) and out @ size == pytest.approx(p @ size)


def test_sample_documents_come_near_their_targets(spark, sf001):
    docs = [tuple(r) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", "source").collect()]
    taken, want, sizes = check(source_mixture(spark, sf001), docs)
    for s in want:
        assert taken[s] == pytest.approx(want[s], rel=0.02)


def test_blocks_and_reruns(spark, monkeypatch):
    rng = np.random.default_rng(5)
    docs = [(i, "w " * int(rng.integers(0, 300)), "abc"[min(2, int(rng.exponential()))]) for i in range(3000)]
    monkeypatch.setattr(mixing, "BLOCK", 256)
    df = spark.createDataFrame(docs, "doc_id long, text string, source string")
    first = {r.doc_id: r.copies for r in mixed_sources(df).collect()}
    assert first == {r.doc_id: r.copies for r in mixed_sources(df.repartition(7)).collect()}
    words = {s: sum(len(t.split()) * first[i] for i, t, q in docs if q == s) for s in "abc"}
    want = targets_by_hand({s: sum(len(t.split()) for _, t, q in docs if q == s) for s in "abc"})
    assert words == pytest.approx(want, rel=0.005)


def test_odd_rows(spark, odd):
    docs = [(1, None, None), (2, "", "a"), (3, "x y", None), (4, "x", "b"), (5, "x " * 90_000, "b"), (5, "again", "b")]
    df = spark.createDataFrame([(*d, 1, 2.0) for d in docs], "doc_id long, text string, source string, n int, p double")
    assert {r.source: r.copies for r in mixed_sources(df).where("size = 0").collect()}.keys() == {None, "a"}
    assert mixed_sources(df).count() == len(docs)
    assert mixed_sources(df.limit(0)).count() == 0
    assert source_mixture(spark, odd).count() == spark.read.parquet(f"{odd}/documents.parquet").count()
