"""Drop lines that many documents share, with line counts kept in levelled sorted runs.

Documents come in batches. A batch counts its line keys, leaves out those that the runs
already know to be common (an anti-join) and adds the rest as a sorted run of its own. When a level
has several runs they are merged into one of the next level, so each count is rewritten only a few times.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from capsight.llm.tables import corpus_table, stored

BATCHES = 4
RUNS_PER_LEVEL = 2
BLANKS = " \t\n\x0b\f\r"
KEY = ["k1", "k2"]


def line_key(line: Column) -> Column:
    """A line without ASCII white space at its ends and with A-Z in lower case."""
    return F.translate(F.trim(line, F.lit(BLANKS)), string.ascii_uppercase, string.ascii_lowercase)


def _hashed(line: Column) -> Column:
    key = line_key(line)
    return F.struct(F.xxhash64(key).alias("k1"), F.xxhash64(F.lit(1), key).alias("k2"), F.length(key).alias("size"))


class LineRuns:
    """Counts of documents by line key in sorted runs, by level."""

    def __init__(self, common: int):
        self.common = common
        self.levels: list[list[DataFrame]] = []

    def runs(self) -> list[DataFrame]:
        return [run for level in self.levels for run in level]

    def known_common(self) -> DataFrame | None:
        parts = [run.where(F.col("n") >= self.common).select(KEY) for run in self.runs()]
        return reduce(DataFrame.union, parts) if parts else None

    def add(self, counts: DataFrame) -> None:
        """Add one batch of (k1, k2, n), each key once."""
        common = self.known_common()
        fresh = counts if common is None else counts.join(common, KEY, "left_anti")
        self._put(0, stored(fresh.orderBy(KEY), "line-run"))

    def _put(self, level: int, run: DataFrame) -> None:
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(run)
        if len(self.levels[level]) > RUNS_PER_LEVEL:
            merged, self.levels[level] = self._merged(self.levels[level]), []
            self._put(level + 1, stored(merged.orderBy(KEY), "line-run"))

    def _merged(self, runs: list[DataFrame]) -> DataFrame:
        return reduce(DataFrame.union, runs).groupBy(KEY).agg(F.sum("n").alias("n"))

    def all_common(self) -> DataFrame:
        return self._merged(self.runs()).where(F.col("n") >= self.common).select(KEY)


def without_common_lines(docs: DataFrame, common: int = 10, shortest: int = 1) -> DataFrame:
    """``doc_id, n_lines, n_dropped, text`` for every row of ``docs`` (doc_id, text).

    Lines are split at line feeds; null is one empty line. A key of ``shortest`` code points or more that ``common`` rows
    have loses its lines everywhere; the others stay in order. A text that loses all is empty. Every row counts as a document,
    repeated ones too; other columns are ignored.
    """
    lines = F.split(F.coalesce("text", F.lit("")), "\n", -1)
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("of"))
    keyed = docs.select("doc_id", "of", F.transform(lines, _hashed).alias("keys"))
    keyed = stored(keyed.withColumn("batch", F.pmod(F.xxhash64("doc_id", F.lit("batch")), F.lit(BATCHES))), "line-keys")
    runs = LineRuns(common)
    for batch in range(BATCHES):
        once = keyed.where(F.col("batch") == batch).select(F.explode(F.array_distinct("keys")).alias("key")).select("key.*")
        runs.add(once.where(F.col("size") >= shortest).groupBy(KEY).agg(F.count(F.lit(1)).alias("n")))
    every = keyed.select("doc_id", "of", F.posexplode("keys").alias("line", "key")).select("doc_id", "of", "line", "key.k1", "key.k2")
    dropped = every.join(stored(runs.all_common(), "common-lines"), KEY, "left_semi")
    places = dropped.groupBy("doc_id", "of").agg(F.collect_set("line").alias("lines"))
    found = docs.join(places.withColumnsRenamed({"doc_id": "id", "of": "hash"}), F.col("doc_id").eqNullSafe(F.col("id")) & F.col("of").eqNullSafe(F.col("hash")), "left")
    split = found.select("doc_id", lines.alias("all"), F.coalesce("lines", F.array().cast("array<int>")).alias("lines"))
    every_place = F.sequence(F.lit(0), F.size("all") - 1)
    kept = split.withColumn("kept", F.array_except(every_place, "lines"))
    text = F.array_join(F.transform("kept", lambda i: F.get("all", i)), "\n")
    return kept.select("doc_id", F.size("all").cast("long").alias("n_lines"), F.size("lines").cast("long").alias("n_dropped"), text.alias("text"))


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that ten or more documents have: counts and the digest of what stays."""
    kept = without_common_lines(corpus_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
