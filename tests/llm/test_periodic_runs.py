"""Periodic runs against a search over all starts and periods."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from capsight.llm.periodic_runs import next_in_range, periodic_runs, repeated_stretches, stretch_summary


def plain_runs(words):
    n, runs = len(words), set()
    for q in range(1, n // 4 + 1):
        start = 0
        while start + q < n:
            end = start + q
            while end < n and words[end] == words[end - q]:
                end += 1
            stretch = words[start:end]
            smallest = not any(all(stretch[i] == stretch[i - p] for i in range(p, len(stretch))) for p in range(1, q))
            if end - start >= max(6, 4 * q) and smallest:
                runs.add((start, end - start, q))
            start = max(start + 1, end - q + 1)
    return sorted(runs)


def test_runs_equal_plain_search():
    rng = random.Random(3)
    texts = [[], ["a"], ["a"] * 6, ["a"] * 5, list("abababab"), list("xabcabcabcabcabcy"), list("aabaabaabaabaab" * 2)]
    for _ in range(400):
        text = rng.choices("abc", k=rng.randrange(30))
        text += (rng.choices("abcd", k=rng.randrange(1, 12)) * 9)[: rng.randrange(60)] + rng.choices("abc", k=rng.randrange(20))
        texts.append(text + (rng.choices("ab", k=rng.randrange(1, 5)) * 6)[: rng.randrange(24)])
    found = periodic_runs(texts)
    assert [plain_runs(t) for t in texts] == found
    assert sum(map(len, found)) > 400
    assert periodic_runs(texts[50:51]) == found[50:51]


def test_next_value_of_a_range():
    rng = np.random.default_rng(5)
    for n in (1, 2, 7, 64, 100):
        values = rng.permutation(n)
        low = rng.integers(0, n, 200)
        high, after = low + rng.integers(0, n - low + 1), rng.integers(0, n, 200)
        want = [min((v for v in values[a:b] if v > x), default=-1) for a, b, x in zip(low, high, after)]
        assert next_in_range(values, low, high, after).tolist() == want


def test_rows_of_documents(spark):
    texts = [None, "", "one two three", "so " + "buy it now " * 5 + "end", "ha " * 300_000, "é\x0b漢 " * 4 + "é", "a  b\n" * 3]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate([*texts, texts[3]])], "doc_id long, text string, length int")
    rows = {r.doc_id: r for r in stretch_summary(docs).collect()}
    empty = hashlib.sha256(b"").hexdigest()
    assert tuple(rows[0]) == (0, 0, None, None, None, None, empty, empty)
    assert tuple(rows[1])[1:] == tuple(rows[0])[1:]
    assert rows[2].collapsed_sha256 == hashlib.sha256(b"one two three").hexdigest()
    assert tuple(rows[3])[1:6] == (1, 1, 15, 3, 5000)
    assert rows[3].runs_sha256 == hashlib.sha256(b"1,15,3\n").hexdigest()
    assert rows[3].collapsed_sha256 == hashlib.sha256(b"so buy it now end").hexdigest()
    assert tuple(rows[4])[1:6] == (1, 0, 300_000, 1, 300_000_000)
    assert tuple(rows[5])[1:6] == (1, 0, 9, 2, 4500)
    assert rows[6].n_runs == 0 and tuple(rows[7])[1:] == tuple(rows[3])[1:]
    first = repeated_stretches(docs.where("doc_id = 3")).first()
    assert (first.runs[0].start, first.runs[0].length, first.runs[0].period, first.collapsed) == (1, 15, 3, b"so buy it now end")
    assert stretch_summary(docs.limit(0)).count() == 0
