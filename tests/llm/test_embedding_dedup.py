"""Near-equal embeddings against all cosines."""

from __future__ import annotations

import math

import numpy as np

from capsight.llm.embedding_dedup import near_embeddings, near_vectors


def test_against_all_pairs(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/embeddings.parquet").select("vec_id", "embedding").collect()
    ids, x = np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows], float)
    x /= np.linalg.norm(x, axis=1)[:, None]
    near = x @ x.T >= 0.9
    got = {r.vec_id: r for r in near_embeddings(spark, sf001).collect()}
    want = near.sum(1) - 1
    assert len(got) == len(ids) and all(got[i].n_links <= n for i, n in zip(ids, want))
    assert sum(r.n_links for r in got.values()) >= 0.97 * want.sum()


def test_odd_vectors(spark, odd):
    odd_rows = [None, [], [0.0, 0.0], [1.0, None], [math.nan, 1.0], [math.inf, 1.0], [1.0, 0.0], [2.0, 0.0], [1.0, 0.0], [0.0, 1.0], [1e300, 1e300]]
    df = spark.createDataFrame([(i, v, 1) for i, v in enumerate(odd_rows)], "vec_id long, embedding array<double>, copies int")
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors(df).collect()}
    assert got == {i: (0, i) for i in range(11)} | {i: (2, 6) for i in (6, 7, 8)}
    assert near_vectors(df.limit(0)).count() == 0
    assert near_embeddings(spark, odd).count() == spark.read.parquet(f"{odd}/embeddings.parquet").count()
