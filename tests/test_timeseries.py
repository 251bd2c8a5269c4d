"""Time-series jobs against per-series SQL windows, and the time-bucket halo against no buckets."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from capsight.operators import series as ts_ops
from capsight.sources.schemas import SERIES_KEY
from capsight.sources.tables import Tables
from capsight.testing import spark_rows


def test_small_buckets_give_the_same_rates(spark, sf0001):
    """Two-minute buckets put many windows across a bucket edge; the halo must make that invisible."""
    s = Tables(spark, sf0001).telemetry_samples
    a = ts_ops.counter_rates(s).select(*SERIES_KEY, "ts", "rate", "irate")
    b = ts_ops.counter_rates(s, bucket_s=120).select(*SERIES_KEY, "ts", "rate", "irate")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_small_buckets_give_the_same_latest_sums(spark, sf0001):
    s = Tables(spark, sf0001).telemetry_samples.where(F.col("metric_name") == "response_latency_ms_count")
    pts = ts_ops.series_points(s, keys=["run_id", "deployment", "pod"])
    a = ts_ops.sum_of_latest(pts, ["run_id", "deployment"], "pod")
    b = ts_ops.sum_of_latest(pts, ["run_id", "deployment"], "pod", bucket_s=120)
    ra, rb = sorted(spark_rows(a)[1], key=str), sorted(spark_rows(b)[1], key=str)
    assert len(ra) == len(rb)
    for x, y in zip(ra, rb):
        assert x[:3] == y[:3] and abs(x[3] - y[3]) <= 1e-6 * max(1.0, abs(x[3]))


def test_bucket_quantile_interpolates(spark):
    df = spark.createDataFrame(
        [([(1.0, 10.0), (5.0, 30.0), (float("inf"), 40.0)],)], "b array<struct<bound double, c double>>"
    )
    r = ts_ops.with_bucket_quantiles(df, "b", {"m": 0.5, "p": 0.95}).first()
    # rank 20 falls in (1, 5] holding counts 10..30: 1 + 4 * (20 - 10) / 20 = 3; rank 38 is in the +Inf bucket.
    assert r.m == pytest.approx(3.0) and r.p == pytest.approx(5.0)


def test_bucket_quantile_edges(spark):
    df = spark.createDataFrame(
        [
            (1, [(float("inf"), 0.0), (1.0, 0.0)]),
            (2, [(1.0, 4.0), (2.0, 8.0)]),
            (3, [(2.0, 8.0), (1.0, 4.0), (float("inf"), 8.0)]),
            (4, None),
        ],
        "k int, b array<struct<bound double, c double>>",
    )
    r = {row.k: row.m for row in ts_ops.with_bucket_quantiles(df, "b", {"m": 0.5}).collect()}
    # Total 0 and a missing +Inf bucket give no quantile; rank 4 is reached by the first bucket (0..1].
    assert r[1] is None and r[2] is None and r[4] is None
    assert r[3] == pytest.approx(1.0)


def test_sum_of_latest_at_other_times(spark):
    # One pod, seen at 10 s; asked at 5 s (nothing yet), 40 s (still known) and 70 s (a minute old: gone).
    at = lambda *t: spark.createDataFrame([("g", float(x)) for x in t], "g string, s double").select("g", F.timestamp_seconds("s").alias("ts"))
    pts = at(10).withColumns({"pod": F.lit("p"), "value": F.lit(3.0)})
    got = ts_ops.sum_of_latest(pts, ["g"], "pod", also_at=at(5, 40, 70)).orderBy("ts").collect()
    assert [r.total for r in got] == [None, 3.0, 3.0, None]


MIB = 1048576
MADE_UP_SAMPLES = [  # metric, extra labels, (second, value) pairs: one pod of the service under test
    ("container_cpu_usage_seconds_total", {}, [(0, 5), (10, 9)]),
    ("container_spec_cpu_quota", {}, [(0, 50_000)]),
    ("container_spec_cpu_period", {}, [(0, 100_000)]),
    ("container_memory_usage_bytes", {}, [(0, 150 * MIB), (10, 100 * MIB)]),
    ("kube_pod_container_resource_limits_memory_bytes", {}, [(0, 200 * MIB)]),
    ("kube_pod_container_resource_limits_cpu_cores", {}, [(0, 0.5)]),
    ("kube_deployment_spec_replicas", {"pod": None, "container": None, "deployment": "shop-webui"}, [(0, 2)]),
    ("request_total", {"deployment": "shop-webui", "direction": "inbound"}, [(0, 0), (10, 30)]),
    ("request_total", {"deployment": "shop-webui", "direction": "outbound"}, [(0, 0), (10, 999)]),
    ("response_latency_ms_sum", {"deployment": "shop-webui", "direction": "inbound"}, [(0, 0), (10, 600)]),
    ("response_latency_ms_count", {"deployment": "shop-webui", "direction": "inbound"}, [(0, 0), (10, 30)]),
    ("response_latency_ms_bucket", {"deployment": "shop-webui", "direction": "inbound", "replicaset": "x", "le": "10"}, [(0, 0), (10, 15)]),
    ("response_latency_ms_bucket", {"deployment": "shop-webui", "direction": "inbound", "replicaset": "x", "le": "+Inf"}, [(0, 0), (10, 30)]),
]


def made_up_telemetry(spark, first_second=0):
    from datetime import datetime, timedelta, timezone

    from capsight.sources.schemas import SCHEMAS

    schema = SCHEMAS["telemetry_samples"]
    rows = []
    for metric, labels, points in MADE_UP_SAMPLES:
        for second, value in points:
            at = datetime(2026, 3, 2, tzinfo=timezone.utc) + timedelta(seconds=first_second + second)
            row = {"run_id": "r", "iteration": 4, "namespace": "shop", "pod": "shop-webui-a", "container": "webui", "metric_name": metric, "ts": at, "value": float(value)}
            rows.append({f.name: None for f in schema.fields} | row | labels)
    return spark.createDataFrame([[row[f.name] for f in schema.fields] for row in rows], schema)


@pytest.fixture
def samples_in_small_tasks(spark, sf0001, monkeypatch):
    """A table of samples for which the row limit of a task asks for 20 tasks."""
    samples = Tables(spark, sf0001).telemetry_samples
    monkeypatch.setattr(ts_ops, "ROWS_PER_TASK", -(-samples.count() // 20))
    return samples


def test_steps_spread_over_more_tasks_as_samples_grow(samples_in_small_tasks):
    assert ts_ops.latest_per_step(samples_in_small_tasks, 10).rdd.getNumPartitions() == 20


def test_irates_spread_over_more_tasks_as_samples_grow(samples_in_small_tasks):
    assert ts_ops.counter_rates(samples_in_small_tasks).select("ts", "irate").rdd.getNumPartitions() == 20


def test_rates_spread_over_more_tasks_as_samples_grow(samples_in_small_tasks):
    assert ts_ops.counter_rates(samples_in_small_tasks).select("ts", "rate").rdd.getNumPartitions() == 20


def test_step_grid_spreads_over_more_tasks_as_samples_grow(samples_in_small_tasks):
    assert ts_ops.step_grid_eval(samples_in_small_tasks).rdd.getNumPartitions() == 20


@pytest.fixture
def samples_in_tiny_tasks(spark, sf0001, monkeypatch):
    """A table of samples for which the row limit of a task asks for 1000 tasks."""
    samples = Tables(spark, sf0001).telemetry_samples
    monkeypatch.setattr(ts_ops, "ROWS_PER_TASK", samples.count() // 1000)
    return samples


def assert_sorts_once_in_200_tasks(df):
    """No more partitions than Spark writes without sorting what it reads, and no hash table of all points."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" not in plan and plan.count(" Sort [") == 1
    assert df.rdd.getNumPartitions() == 200


def test_steps_sort_once(samples_in_tiny_tasks):
    assert_sorts_once_in_200_tasks(ts_ops.latest_per_step(samples_in_tiny_tasks, 60))


def test_rates_sort_once(samples_in_tiny_tasks):
    assert_sorts_once_in_200_tasks(ts_ops.counter_rates(samples_in_tiny_tasks))
