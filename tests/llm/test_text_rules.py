"""Text rules: counts against a plain version, verdicts that no order changes, and the order itself."""

from __future__ import annotations

import random
import re
import time

from capsight.llm.text_rules import RULES, Cascade, Text, document_rules, most_rejected_per_second, rule_verdicts


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    twice = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    repeated = sum(line in lines[:i] for i, line in enumerate(lines))
    return len(words), sum(map(len, words)), symbols, repeated, len(twice), len(words) < 50 or 100 * len(twice) > 50 * len(words)


def test_counts_equal_plain_version(spark):
    rng = random.Random(4)
    parts = ["a", "bé", "漢字", "x|y", "#", "word", " ", "\n", "\t", "\x0b", " ", " ", "\x85"]
    texts = [None, "", " \n ", "a b a b a b a b", *["".join(rng.choice(parts) + rng.choice(["", " ", "\n"]) for _ in range(rng.randrange(200))) for _ in range(60)]]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")
    rows = {r.doc_id: r for r in rule_verdicts(docs.union(docs.limit(3))).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        assert tuple(rows[i])[1:7] == plain_counts(text), text
        assert not (rows[i].base_failed and rows[i].kept)
    assert rule_verdicts(docs.limit(0)).count() == 0
    assert rule_verdicts(docs.limit(3).selectExpr("cast(null as long) doc_id", "text")).count() == 3


def test_rules_reject_what_they_describe():
    rng = random.Random(1)
    prose = [" ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randrange(2, 9))) for _ in range(12)) + "." for _ in range(30)]
    kept = "\n".join(prose)
    cases = {
        "odd_word_length": " ".join("".join(rng.choices("abcdefgh", k=40)) for _ in range(80)),
        "many_symbols": " | ".join(kept.split()),
        "repeated_lines": "\n".join(prose + ["Share this"] * 30),
        "few_letters": " ".join(str(rng.random()) for _ in range(100)),
        "broken_off_lines": "\n".join(line + ".." for line in prose),
        "bullet_list": "\n".join("- " + line for line in prose),
        "one_pair_of_words": kept + " buy now" * 200,
        "hardly_any_content": kept + "z" * 100_000,
    }
    assert not any(rule(Text(kept.encode())) for rule in RULES)
    for rule in RULES:
        assert rule(Text(cases[rule.__name__].encode())), rule.__name__


def test_order_saves_work_and_changes_no_verdict():
    ran = []

    def slow(text):
        ran.append("slow")
        time.sleep(0.001)
        return len(text.words) % 7 == 0

    def quick(text):
        return len(text.words) % 2 == 0

    def never(text):
        return False

    cascade = Cascade((never, slow, quick), sample=20, every=1000)
    texts = [Text(b"w " * n) for n in range(1, 401)]
    assert [cascade.passes(t) for t in texts] == [not (slow(t) or quick(t)) for t in texts]
    assert cascade.order[0] is quick
    assert ran.count("slow") < 400 + 20 + 200
    hits = [frozenset("ab"), frozenset("ab"), frozenset("c")]
    assert most_rejected_per_second({"a": 1.0, "b": 1.1, "c": 1.0}, hits) == ["a", "c", "b"]


def test_sample_documents(spark, sf001):
    rows = document_rules(spark, sf001).collect()
    passed = [r for r in rows if not r.base_failed]
    assert len(rows) == spark.read.parquet(f"{sf001}/documents.parquet").count()
    assert 0.9 * len(passed) < sum(r.kept for r in passed) < len(rows)
