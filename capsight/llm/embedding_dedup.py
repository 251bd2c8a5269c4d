"""Group near-equal embeddings: random-hyperplane hashing in several tables, exact cosines, connected components."""


import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from capsight.llm.components import connected_components
from capsight.llm.tables import corpus_table, stored

BLOCK = 2048  # vectors of a bucket that one task compares with as many others
BUCKET = 256  # vectors that a bucket should hold
MISSED = 0.005  # chance that a pair right at the threshold meets in no table


def hash_shape(vectors: int, cosine: float) -> tuple[int, int]:
    """Signs a table and number of tables for so many vectors."""
    bits = min(max(round(math.log2(max(vectors, 1) / BUCKET)), 2), 24)
    meet = (1 - math.acos(cosine) / math.pi) ** bits
    return bits, math.ceil(math.log(MISSED) / math.log(1 - meet))


@F.pandas_udf(ArrayType(DoubleType()))
def unit_length(vectors: pd.Series) -> pd.Series:
    """Each vector at length one; null where it has no direction. Equal vectors stay equal, as the exact sum has one order."""
    out = []
    for vector in vectors:
        x = np.asarray([] if vector is None else vector, float)
        scale = np.abs(x).max(initial=0)
        x = x / scale if 0 < scale < math.inf else None
        out.append(None if x is None else x / math.sqrt(math.fsum(x * x)))
    return pd.Series(out)


def sign_codes(bits: int, tables: int, seed: int = 11):
    """Pandas function: the code of each vector in every table."""

    @F.pandas_udf("array<int>")
    def codes(vectors: pd.Series) -> pd.Series:
        out = [None] * len(vectors)
        sizes = vectors.map(len).to_numpy()
        for size in np.unique(sizes):
            at = np.flatnonzero(sizes == size)
            planes = np.random.default_rng([seed, int(size)]).standard_normal((int(size), bits * tables))
            signs = (np.stack(vectors.iloc[at].to_numpy()) @ planes > 0).reshape(len(at), tables, bits)
            for i, row in zip(at, signs @ (1 << np.arange(bits))):
                out[i] = row.astype(np.int32)
        return pd.Series(out)

    return codes


def compare(cosine: float):
    """Compare two blocks of one bucket (or one with itself): links of each vector and the smallest one it hangs together with.

    A pair that already met in an earlier table isn't counted again.
    """

    def run(block: pa.Table) -> pa.Table:
        ids, side = block.column("vec_id").to_numpy(), block.column("side").to_numpy()
        weight, table = block.column("copies").to_numpy(), block.column("table")[0].as_py()
        x = np.stack(block.column("unit").to_numpy())
        codes = np.stack(block.column("codes").to_numpy())
        left, right = np.flatnonzero(side == 0), np.flatnonzero(side == 1)
        own = not len(right)
        right = left if own else right
        links, label = np.zeros(len(ids), np.int64), ids.copy()
        pairs = []
        for start in range(0, len(left), 256):
            i, j = np.nonzero(x[left[start : start + 256]] @ x[right].T >= cosine)
            i, j = left[i + start], right[j]
            keep = ~(codes[i, :table] == codes[j, :table]).any(axis=1) & ((i < j) if own else True)
            i, j = i[keep], j[keep]
            np.add.at(links, i, weight[j])
            np.add.at(links, j, weight[i])
            pairs.append((i, j))
        while pairs:
            before = label.copy()
            for i, j in pairs:
                np.minimum.at(label, i, label[j])
                np.minimum.at(label, j, label[i])
            if (label == before).all():
                break
        met = links > 0
        return pa.table({"vec_id": ids[met], "links": links[met], "label": label[met]})

    return run


def near_vectors(vectors: DataFrame, cosine: float = 0.9) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors`` (vec_id, embedding).

    Vectors are linked when their cosine is ``cosine`` or more, in double precision. Equal vectors are compared once and counted as often as they
    occur. A vector that is null, empty, zero or holds null or non-finite numbers is linked with nothing. The smallest vec_id of a
    component is kept. Of pairs right at the threshold, about MISSED are not found; closer ones hardly ever.
    """
    rows = stored(vectors.select("vec_id", unit_length("embedding").alias("unit")), "unit-vectors")
    sound = rows.where("unit is not null")
    classes = stored(sound.groupBy("unit").agg(F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("copies")), "distinct-vectors")
    bits, tables = hash_shape(classes.count(), cosine)
    coded = stored(classes.select(F.col("first").alias("vec_id"), "copies", "unit", sign_codes(bits, tables)("unit").alias("codes")), "coded-vectors")
    posted = coded.select("*", F.posexplode("codes").alias("table", "code"))
    blocks = posted.groupBy("table", "code").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    placed = posted.join(blocks, ["table", "code"]).withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    task = placed.select("vec_id", "copies", "unit", "codes", "table", "code", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), (F.col("block") > F.col("other")).cast("int").alias("side"))
    found = stored(task.groupBy("table", "code", "low", "high").applyInArrow(compare(cosine), "vec_id long, links long, label long"), "vector-links")
    labels = connected_components(found.select(F.col("vec_id").alias("a"), F.col("label").alias("b")))
    linked = classes.join(found.groupBy(F.col("vec_id").alias("first")).agg(F.sum("links").alias("links")), "first", "left").join(labels.withColumnRenamed("node", "first"), "first", "left")
    each = linked.select("unit", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first").alias("component_id"))
    out = sound.join(each, "unit").select("vec_id", "n_links", "component_id")
    alone = rows.where("unit is null").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return out.unionByName(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def near_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.9 or more."""
    return near_vectors(corpus_table(spark, folder, "embeddings"))
