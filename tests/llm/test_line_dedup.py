"""Line deduplication against a plain count of every line."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

from capsight.llm.line_dedup import document_lines, without_common_lines


def by_hand(rows, common):
    key = lambda s: re.sub("[A-Z]", lambda m: m[0].lower(), s.strip(" \t\n\x0b\f\r"))
    split = [(i, (t or "").split("\n")) for i, t in rows]
    n = Counter(k for _, lines in split for k in {key(s) for s in lines})
    out = []
    for i, lines in split:
        kept = [s for s in lines if not key(s) or n[key(s)] < common]
        out.append((i, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out)


def test_made_up_lines(spark):
    rows = [(i, f"Same line\n own {i} \n\n\tsame LINE\x0b\nÄ {i % 7}\n") for i in range(30)]
    rows += [(40, None), (41, ""), (42, "\n"), (43, "same line"), (44, "\u00a0same line"), (45, "own 3\n" * 20_000), (46, "ä 1"), (46, "ä 1")]
    df = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, n int, lines string").repartition(3)
    for common in (2, 5, 10):
        assert sorted(map(tuple, without_common_lines(df, common).collect())) == by_hand(rows, common)
    assert without_common_lines(df.limit(0)).count() == 0


def test_sample_and_odd_documents(spark, sf001, odd):
    for folder in (sf001, odd):
        rows = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
        want = [(i, a, b, hashlib.sha256(t.encode()).hexdigest()) for i, a, b, t in by_hand(rows, 10)]
        assert sorted(map(tuple, document_lines(spark, folder).collect())) == sorted(want)
