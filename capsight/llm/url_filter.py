"""Judge URLs by host rules and, where none fits, by two character language models.

The URLs that rules accept and reject train one model each: a smoothed Markov model of variable order that
backs off from three characters of context to none. A URL's score is the mean difference of the
log-likelihoods of its characters; the cut is set on labelled URLs that the models haven't seen.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from capsight.llm.tables import corpus_table, stored

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
ORDER = 4  # characters of a gram: up to three of context and the one they predict
PRIOR = 2.0  # weight of the next shorter context
ALPHABET = 43  # a-z, one sign for digits, 14 marks, one for all else and one for the start
CLASSES = ("allow", "block")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of a URL; both empty where it is null or has no ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(url, parts, 1), string.ascii_uppercase, string.ascii_lowercase), F.regexp_extract(url, parts, 2)


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule whose host is the URL's or a parent of it and whose path begins the URL's; else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        at = rule.index("/")
        fits = ((host == rule[:at]) | host.endswith("." + rule[:at])) & path.startswith(rule[at:])
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def grams(url: Column) -> Column:
    """Every character of a URL with the three before it, in an alphabet of fixed size."""
    plain = F.regexp_replace(F.regexp_replace(F.lower(url), r"[0-9]+", "0"), r"[^a-z0./:?&=_#%+,;@-]", "~")
    padded = F.concat(F.lit("^" * (ORDER - 1)), plain)
    return F.transform(F.sequence(F.lit(1), F.greatest(F.length(plain), F.lit(1))), lambda i: F.substring(padded, i, F.lit(ORDER)))


def gram_scores(urls: DataFrame) -> DataFrame:
    """``gram, score`` for every gram of ``urls`` (url, label): log P(allow) - log P(block) of its last character.

    The number of grams is bounded by the alphabet, whatever the number of URLs.
    """
    counts = urls.select("label", F.explode(grams(F.col("url"))).alias("gram")).groupBy("gram").agg(*(F.count_if(F.col("label") == c).cast("double").alias(c) for c in CLASSES))
    counts = stored(counts, "url-grams")
    for c in CLASSES:
        p = F.lit(1.0 / ALPHABET)
        for k in range(ORDER):
            # occurrences of the last k characters of context with and without the character they predict
            end = Window.partitionBy(F.substring("gram", ORDER - k, k + 1))
            context = Window.partitionBy(F.substring("gram", ORDER - k, k)) if k else Window.partitionBy(F.lit(0))
            counts = counts.withColumn(f"p_{c}", (F.sum(c).over(end) + PRIOR * p) / (F.sum(c).over(context) + PRIOR))
            p = F.col(f"p_{c}")
    return counts.select("gram", F.log(F.col("p_allow") / F.col("p_block")).alias("score"))


def url_scores(urls: DataFrame, scores: DataFrame) -> DataFrame:
    """Mean score of the characters of each distinct URL."""
    each = urls.select("url").distinct().select("url", F.explode(grams(F.col("url"))).alias("gram"))
    return each.join(F.broadcast(scores), "gram").groupBy("url").agg(F.avg("score").alias("score"))


def calibrated_cut(scored: DataFrame) -> float:
    """The score that separates labelled URLs (score, label) with the smallest sum of both error rates, halfway to the next score above."""
    bins = scored.groupBy(F.round("score", 2).alias("at")).agg(*(F.count_if(F.col("label") == c).alias(c) for c in CLASSES))
    below, all_ = Window.orderBy("at"), Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    wrong = F.sum("allow").over(below) / F.greatest(F.sum("allow").over(all_), F.lit(1)) - F.sum("block").over(below) / F.greatest(F.sum("block").over(all_), F.lit(1))
    half = (F.col("at") + F.coalesce(F.lead("at").over(below), F.col("at"))) / 2
    best = bins.where("at is not null").select(half.alias("at"), wrong.alias("wrong")).orderBy("wrong", F.abs("at")).first()
    return best["at"] if best and best["wrong"] < 0 else -math.inf


def judged(pages: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """``page_id, url, host, path, rule, verdict, score`` for every row of ``pages`` (page_id, url).

    Where no rule fits, a URL is blocked when its score is at or under the calibrated cut. Without rejected URLs to learn from, a null URL
    and an empty one are allowed. Rules are few and part of the query; other columns are ignored.
    """
    host, path = host_and_path(F.col("url"))
    named = pages.select("page_id", "url", host.alias("host"), path.alias("path")).withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    label = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        label = F.when(F.col("rule") == rule, verdict).otherwise(label)
    named = named.withColumn("label", label)
    held = F.pmod(F.xxhash64("url"), F.lit(5)) == 0
    urls = named.select("url", "label").where("url != ''").distinct()
    first = gram_scores(urls.withColumn("label", F.when(~held, F.col("label"))))
    seen = urls.where(held & F.col("label").isNotNull())
    cut = calibrated_cut(url_scores(seen, first).join(seen, "url"))
    scored = url_scores(urls, stored(gram_scores(urls), "url-gram-scores"))
    found = named.join(scored, "url", "left")
    verdict = F.coalesce("label", F.when(F.col("score") <= cut, "block").otherwise("allow"))
    return found.select("page_id", "url", "host", "path", "rule", verdict.alias("verdict"), "score")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to keep each page, by its URL."""
    return judged(corpus_table(spark, folder, "pages")).select("page_id", "host", "path", "rule", "verdict", "score")
