"""URL rules by hand, and what the language models make of URLs no rule covers."""

from __future__ import annotations

import random

from capsight.llm.url_filter import judged, page_verdicts

CASES = {
    "http://a.example.net/en/1": ("a.example.net", "/en/1", "example.net/en/", "allow"),
    "http://example.net/de?x": ("example.net", "/de", "net/", "block"),
    "https://EXAMPLE.com/de/x#y": ("example.com", "/de/x", "example.com/de/", "block"),
    "https://x.org/fr/": ("x.org", "/fr/", "org/fr/", "allow"),
    "https://planet/": ("planet", "/", None, None),
    "https://net": ("net", "", None, None),
    "no scheme.net/": ("", "", None, None),
    "a://b.net/://c.org/fr/": ("b.net", "/://c.org/fr/", "net/", "block"),
}


def test_rules_by_hand(spark):
    rows = [(i, u, 0, "s") for i, u in enumerate([*CASES, None, ""])]
    got = {r.url: r for r in judged(spark.createDataFrame(rows, "page_id long, url string, score int, gram string")).collect()}
    for url, (host, path, rule, verdict) in CASES.items():
        r = got[url]
        assert (r.host, r.path, r.rule) == (host, path, rule) and r.verdict == (verdict or r.verdict)
    assert got[None].host == "" and got[None].verdict == "allow" and len(got) == len(rows)
    assert judged(spark.createDataFrame([], "page_id long, url string")).count() == 0


def test_models_tell_unknown_hosts_apart(spark):
    rng = random.Random(1)  # made-up addresses
    bad = lambda: f"http://{rng.choice(['casino', 'pills', 'bets'])}-{rng.choice(['win', 'cheap', 'free'])}{rng.randrange(99)}"
    good = lambda: f"http://{rng.choice(['library', 'museum', 'school'])}.{rng.choice(['city', 'town', 'land'])}{rng.randrange(99)}"
    rows = [f"{bad()}.bad/{i}" for i in range(300)] + [f"{good()}.good/{i}" for i in range(300)]
    new = {f"{bad()}.new/{i}": "block" for i in range(50)} | {f"{good()}.new/{i}": "allow" for i in range(50)}
    df = spark.createDataFrame(list(enumerate([*rows, *new])), "page_id long, url string")
    got = {r.url: r.verdict for r in judged(df, {"bad/": "block", "good/": "allow"}).collect()}
    assert sum(got[u] == v for u, v in new.items()) >= 95


def test_odd_pages(spark, odd):
    assert page_verdicts(spark, odd).count() == spark.read.parquet(f"{odd}/pages.parquet").count()
