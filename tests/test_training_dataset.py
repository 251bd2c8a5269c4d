"""The per-iteration training rows and the text export of a small made-up run, worked out by hand."""

from __future__ import annotations

import pytest

from capsight.plans import datasets
from capsight.sources.schemas import SCHEMAS


@pytest.fixture
def run(spark):
    # Two iterations of shop-webui; another workload's cpu must not count.
    derived = []
    for i, latency in ((1, 10.0), (2, 20.0)):
        derived += [("r1", i, 100, m, None, None, v) for m, v in (("rps", 8.0), ("response_time", 50.0 * i), ("median_latency", latency))]
        derived += [("r1", i, 100, "cpu", None, "shop-webui-a-b", 30.0), ("r1", i, 100, "cpu", None, "shop-db-a-b", 90.0)]
    frame = lambda rows, table: spark.createDataFrame(rows, SCHEMAS[table])
    return {
        "derived": frame(derived, "derived_metrics"),
        "grid": frame([("r1", "shop-webui_variation.csv", i, 100 * i, 200, 1, 10.0) for i in (1, 2)], "experiment_grid"),
        "runs": frame([("r1", "dataset", "shop", "shop-webui", "p", None, None, 2, 50, None)], "test_runs"),
    }


def test_ratio_uses_clipped_latency(spark, run):
    samples = spark.createDataFrame([], SCHEMAS["telemetry_samples"])
    rows = datasets.training_dataset(run["derived"], samples, run["grid"], run["runs"]).orderBy("iteration").collect()
    # Clipped at the 10th percentile (11), then at the 90th of the clipped values (19.1); load is 20 % below plan.
    assert [r.median_latency for r in rows] == pytest.approx([11.0, 19.1])
    assert [r.ratio_response_time for r in rows] == pytest.approx([13.2, 22.92])
    assert [r.cpu_usage for r in rows] == [30.0, 30.0]
