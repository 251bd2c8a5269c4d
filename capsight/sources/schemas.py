"""Explicit schemas of the benchmark tables.

Reading with a declared schema keeps the column set and types stable whatever
the files contain and lets Spark prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, I, L, D, T, B = StringType(), IntegerType(), LongType(), DoubleType(), TimestampType(), BooleanType()

TEST_RUNS = _schema(
    ("run_id", S), ("kind", S), ("namespace", S), ("deployment", S), ("load_plan", S),
    ("started_at", T), ("ended_at", T), ("iterations", I), ("step", I), ("notes", S),
)

EXPERIMENT_GRID = _schema(
    ("run_id", S), ("file_name", S), ("iteration", I), ("cpu", I), ("memory", I), ("pods", I), ("rps", D),
)

TELEMETRY_SAMPLES = _schema(
    ("run_id", S), ("iteration", I), ("ts", T), ("metric_name", S), ("namespace", S), ("pod", S),
    ("container", S), ("deployment", S), ("replicaset", S), ("direction", S), ("le", S), ("value", D),
    ("received_at", T),
)

DERIVED_METRICS = _schema(
    ("run_id", S), ("iteration", I), ("timestamp", L), ("metric", S), ("container", S), ("pod", S), ("value", D),
)

REQUEST_LOG = _schema(
    ("run_id", S), ("time_stamp", L), ("elapsed", L), ("label", S), ("response_code", S),
    ("response_message", S), ("thread_name", S), ("success", B), ("failure_message", S), ("bytes", L),
    ("sent_bytes", L), ("grp_threads", I), ("all_threads", I), ("url", S), ("latency", L), ("idle_time", L),
    ("connect", L),
)

SERVICE_STATUS = _schema(
    ("status_id", L), ("namespace", S), ("service", S), ("polled_at", T), ("cpu_limit_m", I),
    ("memory_limit_mi", I), ("pods", I), ("rps", D), ("cpu_pct", D), ("memory_pct", D), ("response_ms", D),
    ("received_at", T),
)

RANGE_RESPONSES = _schema(
    ("response_id", L), ("run_id", S), ("iteration", I), ("query_name", S), ("fetched_at", T),
    ("http_status", I), ("body", S),
)

RESOURCE_REQUESTS = _schema(("deployment", S), ("namespace", S), ("cpu", S), ("memory", S))

LOAD_PLANS = _schema(
    ("plan_id", S), ("seq", I), ("kind", S), ("duration_s", I), ("users", I), ("spawn_rate", D),
    ("start_rps", D), ("end_rps", D),
)

CATALOG_PAYLOADS = _schema(("payload_id", L), ("namespace", S), ("entity", S), ("body", S))

RUN_FILES = _schema(("run_id", S), ("file_name", S), ("content", S))

INSTANT_RESPONSES = _schema(
    ("response_id", L), ("namespace", S), ("query_name", S), ("asked_at", T), ("http_status", I), ("body", S),
)

SCHEMAS: dict[str, StructType] = {
    "test_runs": TEST_RUNS,
    "experiment_grid": EXPERIMENT_GRID,
    "telemetry_samples": TELEMETRY_SAMPLES,
    "derived_metrics": DERIVED_METRICS,
    "request_log": REQUEST_LOG,
    "service_status": SERVICE_STATUS,
    "range_responses": RANGE_RESPONSES,
    "resource_requests": RESOURCE_REQUESTS,
    "load_plans": LOAD_PLANS,
    "catalog_payloads": CATALOG_PAYLOADS,
    "run_files": RUN_FILES,
    "instant_responses": INSTANT_RESPONSES,
}

# Label columns that, with run_id and metric_name, identify one raw metric series.
SERIES_LABELS = ["namespace", "pod", "container", "deployment", "replicaset", "direction", "le"]
SERIES_KEY = ["run_id", "metric_name", *SERIES_LABELS]

# The six derived metric series, in their canonical column order.
DERIVED_METRIC_NAMES = ["cpu", "memory", "rps", "response_time", "median_latency", "latency95"]
