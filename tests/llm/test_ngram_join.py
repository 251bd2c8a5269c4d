"""Similarity join on word n-grams against a brute-force comparison of all pairs."""

from __future__ import annotations

import random
import re

from capsight.llm.components import connected_components
from capsight.llm.ngram_join import perhaps_in, similar_documents, similarity_groups


def by_hand(rows, words, percent):
    sets = {}
    for i, text in rows:
        tokens = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(tokens[k : k + words]) for k in range(max(1, len(tokens) - words + 1))} if tokens else set()
    root = {i: i for i in sets}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    by_gram = {}
    for i in ids:
        for g in sets[i]:
            by_gram.setdefault(g, []).append(i)
    for i in ids:
        for j in {j for g in sets[i] for j in by_gram[g] if j < i}:
            both = len(sets[i] & sets[j])
            if 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both):
                a, b = top(i), top(j)
                root[max(a, b)] = min(a, b)
    return sorted((i, len(sets[i]), top(i)) for i in ids)


def test_near_copies_and_odd_rows(spark):
    rng = random.Random(3)
    words = [f"w{k}" for k in range(400)]
    base = [rng.choice(words) for _ in range(120)]
    rows = []
    for i in range(160):  # made-up texts: near copies with more and more words exchanged
        text = list(base)
        for _ in range(rng.randrange(0, 9)):
            text[rng.randrange(len(text))] = rng.choice(words)
        rows.append((i, " ".join(text)))
    shared = " ".join(base[:60])
    rows += [(200 + i, f"{shared} " + " ".join(rng.choice(words) for _ in range(60))) for i in range(60)]
    rows += [(300, None), (301, ""), (302, " \n"), (303, "One two"), (304, "one TWO"), (305, "one two three"), (306, "ÄB c d e f"), (307, "äb c d e f")]
    rows += [(308, "x " * 30_000), (309, "x " * 20_000)]
    rng.shuffle(rows)
    docs = spark.createDataFrame([(i, t, 1, "n") for i, t in rows], "doc_id long, text string, node int, gram string").repartition(5)
    for words_, percent in ((4, 85), (5, 80), (1, 50)):
        assert sorted(map(tuple, similarity_groups(docs, words_, percent).collect())) == by_hand(rows, words_, percent)


def test_filter_keeps_all_keys_and_few_others(spark):
    rows = spark.range(20_000).selectExpr("nullif(id, 7) as i", "'t' as text")
    kept = perhaps_in(rows, "i", rows.where("i % 50 = 3 or i is null").selectExpr("i as k"), "k")
    ids = {r.i for r in kept.collect()}
    assert {None, *range(3, 20_000, 50)} <= ids and len(ids) < 500 and kept.columns == ["i", "text"]


def test_repeated_rows_count_once(spark):
    # Made-up texts: two similar documents, each stored several times.
    a, b = (" ".join(f"w{k}" for k in range(60)) + end for end in (" x", " y"))
    docs = spark.createDataFrame([(5, a)] * 3 + [(9, b)] * 4 + [(9, "other text here")] * 2, "doc_id long, text string").repartition(4)
    got = sorted(map(tuple, similarity_groups(docs, 4, 85).collect()))
    assert got == [(5, 58, 5)] * 3 + [(9, 1, 9)] * 2 + [(9, 58, 5)] * 4


def test_empty_table(spark):
    assert similarity_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_sample_documents(spark, sf001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()]
    assert sorted(map(tuple, similar_documents(spark, sf001).collect())) == by_hand(rows, 4, 85)


def test_components_of_a_long_chain_and_a_hub(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)}
