"""Mix documents of several sources to target sizes by balanced sampling (the cube method).

Each document has an expected number of copies: its source's target over its source's
size. The whole part is taken; what is left is a probability. Within blocks of a
source, probabilities are moved along directions that change neither the expected number
of documents nor the expected number of words, until all but a few are 0 or 1. The
few that remain in each block meet in blocks of their own, and so on, until one small landing
problem a source remains, which is settled by trying its combinations.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from capsight.llm.tables import corpus_table, stored

WEIGHTS = (5, 2, 1)
BLOCK = 8192  # documents of a source that are balanced together
LANDING = 12  # documents of a block whose decision is left open
EDGE = 1e-9


def word_count(text: Column) -> Column:
    """Number of runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Add ``target`` to one row per source (source, source_size, n).

    Sources in code point order, null last, take the weights in turn and share ``share`` times the
    total size by them. No target exceeds ``most`` times its source's size; the excess goes to the others by weight.
    Works on one row per source, whose number doesn't grow with the documents of a source.
    """
    cycle = F.array(*(F.lit(float(w)) for w in weights))
    ranked = sizes.withColumn("weight", F.element_at(cycle, ((F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights) + 1).cast("int")))
    # Sources reach their bound in the order of bound over weight; the rest share what the full ones leave.
    order = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) * share - most * F.coalesce(F.sum("source_size").over(before), F.lit(0))
    # The level per unit of weight rises while sources that are over their bound are cut to it, and falls after.
    level = ranked.withColumn("level", left / F.sum("weight").over(after)).withColumn("level", F.max("level").over(everything))
    return level.withColumn("target", F.least(F.col("source_size") * most, F.col("level") * F.col("weight"))).drop("weight", "level")


def flight(p: np.ndarray, size: np.ndarray, rng: np.random.Generator, stop: int) -> np.ndarray:
    """Move probabilities until at most ``stop`` (2 at least) lie between 0 and 1, keeping the sums of p and of p * size."""
    p = p.copy()
    waiting = [int(i) for i in np.flatnonzero((p > EDGE) & (p < 1 - EDGE))][::-1]
    chance = rng.random(len(waiting))
    held: list[int] = []
    while len(held) + len(waiting) > max(stop, 2):
        while len(held) < 3:
            held.append(waiting.pop())
        a, b, c = held
        u = [float(size[c] - size[b]), float(size[a] - size[c]), float(size[b] - size[a])]
        if not any(u):
            u = [1.0, -1.0, 0.0]
        at = [float(p[i]) for i in held]
        up = min((1 - x if s > 0 else x) / abs(s) for x, s in zip(at, u) if s)
        down = min((x if s > 0 else 1 - x) / abs(s) for x, s in zip(at, u) if s)
        step = up if chance[len(waiting)] * (up + down) < down else -down
        for i, x, s in zip(held, at, u):
            x += step * s
            p[i] = 0.0 if x < EDGE else 1.0 if x > 1 - EDGE else x
        held = [i for i in held if 0 < p[i] < 1]
    return p


def land(p: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Settle the last documents: of all combinations, the one nearest to the expected words, then to the expected number."""
    open_ = np.flatnonzero((p > 0) & (p < 1))
    if len(open_):
        choice = np.arange(1 << len(open_))[:, None] >> np.arange(len(open_)) & 1
        words = np.abs(choice @ size[open_] - p[open_] @ size[open_])
        number = np.abs(choice.sum(1) - p[open_].sum())
        p[open_] = choice[np.lexsort((number, words))[0]]
    return p


def balance(last: bool, seed: int):
    """Balance one block of a source; in the last pass also land it."""

    def run(block: pa.Table) -> pa.Table:
        block = block.sort_by([("size", "ascending"), ("doc_id", "ascending")])
        size = block.column("size").to_numpy()
        p = block.column("p").to_numpy()
        rng = np.random.default_rng([seed, len(p), int(size.sum())])
        order = rng.permutation(len(p))
        moved = flight(p[order], size[order], rng, LANDING)
        p = np.empty_like(p)
        p[order] = land(moved, size[order]) if last else moved
        return block.set_column(block.schema.get_field_index("p"), "p", pa.array(p))

    return run


def mixture(docs: DataFrame, targets: DataFrame, seed: int = 7) -> DataFrame:
    """``copies`` for every row of ``docs`` (doc_id, source, size), given ``targets`` (source, source_size, n, target).

    A source's words, counted with copies, come near its target, and no document has more copies than its
    source's target over its size, rounded up. Rows with the same doc_id are drawn as rows of their own. The
    result depends on the rows and the seed, not on how they are spread over tasks. Null is a source like any other.
    """
    ratio = F.coalesce(F.col("target") / F.nullif(F.col("source_size"), F.lit(0)), F.lit(0.0))
    whole = F.floor(ratio + EDGE)
    rows = docs.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
    rows = rows.withColumn("whole", whole.cast("int")).withColumn("p", F.greatest(ratio - F.col("whole"), F.lit(0.0)))
    columns = ["doc_id", "source", "size", "source_size", "target", "whole", "p", "n"]
    open_, done = rows.select(columns), []
    most = targets.agg(F.max("n")).first()[0] or 0
    level = 0
    while True:
        last = most <= BLOCK
        blocks = F.lit(0) if last else F.pmod(F.xxhash64("doc_id", "size", F.lit(level)), F.ceil(F.col("n") / BLOCK))
        moved = open_.withColumn("block", blocks.cast("long")).groupBy("source", "block").applyInArrow(_without_block(balance(last, seed + level)), open_.schema)
        moved = stored(moved, "mixture")
        fixed = (F.col("p") <= 0) | (F.col("p") >= 1)
        done.append(moved.where(fixed))
        if last:
            break
        # each block leaves LANDING documents at most
        open_ = moved.where(~fixed).withColumn("n", (F.ceil(F.col("n") / BLOCK) * LANDING).cast("long"))
        most = -(-most // BLOCK) * LANDING
        level += 1
    out = done[0]
    for part in done[1:]:
        out = out.unionByName(part)
    return out.select("doc_id", "source", "size", "source_size", "target", (F.col("whole") + F.round("p").cast("int")).alias("copies"))


def _without_block(fn):
    def run(block: pa.Table) -> pa.Table:
        return fn(block.drop_columns(["block"]))

    return run


def mixed_sources(docs: DataFrame) -> DataFrame:
    """Mix documents (doc_id, text, source) by the standing source weights; see ``mixture`` and ``source_targets``.

    An empty table gives an empty result; a null text has size 0 and no words to take.
    """
    sized = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "document-sizes")
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n"))
    return mixture(sized, stored(source_targets(sizes), "source-targets"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes of every document, with its source's size and target."""
    mixed = mixed_sources(corpus_table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")
