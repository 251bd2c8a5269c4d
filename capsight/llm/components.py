"""Connected components of links too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from capsight.llm.tables import stored


def _downward(links: DataFrame) -> DataFrame:
    """Each link once, from the larger to the smaller end; loops are dropped."""
    return links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _print(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (long columns a, b); the component is its smallest node.

    Alternates two steps until nothing changes: every node hands its larger neighbours to
    the smallest node it knows, then every node hands its smaller neighbours to the smallest
    of them. Each step is a combinable minimum and a join, so a node with very many links
    is spread over tasks. Null ends are not allowed; no links give no rows.
    """
    links = stored(_downward(links), "links")
    before = _print(links)
    while before[0]:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        raised = _downward(both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")))
        low = raised.groupBy("a").agg(F.min("b").alias("low"))
        joined = raised.join(low, "a").select(F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("low").alias("b"))
        links = stored(_downward(joined), "links")
        after = _print(links)
        if after == before:
            break
        before = after
    roots = links.select(F.col("b").alias("node")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots.withColumn("component", F.col("node")))
