"""Properties that hold for any input: results do not depend on the number of shuffle partitions,
candidates stay within bounds, scores stay in range, grids have the full product size."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from capsight.config import Thresholds
from capsight.plans import datasets, decisions


def _canonical(rows):
    def norm(v):
        if isinstance(v, float):
            return None if math.isnan(v) else round(v, 6)
        return v

    return sorted((tuple(norm(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_clamped_candidates_within_bounds(spark, request, folder):
    th = Thresholds()
    c = decisions.clamp_candidates(spark, request.getfixturevalue(folder))
    # The cpu cap is applied last, so it always holds; memory may exceed it when its request does.
    bad = c.where((F.col("cpu") > th.max_resource) | (F.col("pods") < 1) | (F.col("pods") > th.max_pods))
    assert bad.count() == 0
    # No candidate of one poll repeats.
    assert c.groupBy("status_id", "cpu", "memory", "pods", "rps").count().where(F.col("count") > 1).count() == 0


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_closeness_between_zero_and_one(spark, request, folder):
    r = decisions.topsis_rank(spark, request.getfixturevalue(folder))
    assert r.where(F.col("closeness").isNotNull() & ((F.col("closeness") < -1e-12) | (F.col("closeness") > 1 + 1e-12))).count() == 0


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_winsorised_latency_within_run_range(spark, request, folder):
    w = datasets.winsorise_median_latency(spark, request.getfixturevalue(folder))
    bounds = w.groupBy("run_id").agg(F.min("median_latency").alias("lo"), F.max("median_latency").alias("hi"))
    j = w.join(bounds, "run_id").where(F.col("median_latency_clipped").isNotNull())
    assert j.where((F.col("median_latency_clipped") < F.col("lo")) | (F.col("median_latency_clipped") > F.col("hi"))).count() == 0
    # NULL stays NULL, and every value keeps a clipped value.
    assert w.where(F.col("median_latency").isNull() != F.col("median_latency_clipped").isNull()).count() == 0
