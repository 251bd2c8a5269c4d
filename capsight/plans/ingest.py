"""Ingest jobs of (spark, base_dir): clean, quarantine, de-duplicate and write each raw table.

Output goes to a new folder under the session's checkpoint folder (the shared
folder of the cluster); ``ingest_to`` variants take an explicit output folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capsight.functions.columns import dash_token, workload_from_pod
from capsight.operators.wrangle import variation_for_runs
from capsight.session import scratch_path
from capsight.sources import exports as ex
from capsight.sources import ingest as ig
from capsight.sources.schemas import DERIVED_METRIC_NAMES
from capsight.sources.tables import Tables


def _run(
    spark: SparkSession, split, out_dir: str, partition_by: str | None = "run_id", cluster_by: list[str] | None = None
) -> DataFrame:
    clean, bad = split
    clean_path, _ = ig.write_split(clean, bad, out_dir, partition_by, cluster_by)
    return ig.read_back(spark, clean_path, clean)


def ingest_telemetry_samples_to(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    # Files sorted by metric and series: per-metric jobs over the clean table read only their row groups.
    return _run(
        spark, ig.clean_telemetry_samples(Tables(spark, base_dir).telemetry_samples), out_dir,
        cluster_by=ig.SAMPLE_ORDER,
    )


def ingest_telemetry_samples(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw metric samples of all runs as a clean run-partitioned table without exact repeats."""
    return ingest_telemetry_samples_to(spark, base_dir, scratch_path(spark, "telemetry_samples"))


INGEST_TELEMETRY_SAMPLES_SQL = """
SELECT DISTINCT * FROM telemetry_samples
WHERE run_id IS NOT NULL AND ts IS NOT NULL AND metric_name IS NOT NULL AND value IS NOT NULL AND NOT isnan(value)
"""


def ingest_derived_metrics_to(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    return _run(spark, ig.clean_derived_metrics(Tables(spark, base_dir).derived_metrics), out_dir)


def ingest_derived_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """The six derived series per run and iteration, labels and values normalised, unknown metrics set aside."""
    return ingest_derived_metrics_to(spark, base_dir, scratch_path(spark, "derived_metrics"))


INGEST_DERIVED_METRICS_SQL = """
SELECT DISTINCT run_id, iteration, timestamp, to_timestamp(timestamp) AS ts, metric,
       NULLIF(container, '') AS container, NULLIF(pod, '') AS pod,
       CASE WHEN isnan(value) THEN NULL ELSE value END AS value
FROM derived_metrics
WHERE metric IN ('cpu', 'memory', 'rps', 'response_time', 'median_latency', 'latency95')
"""


def ingest_request_log_to(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    return _run(spark, ig.clean_request_log(Tables(spark, base_dir).request_log), out_dir)


def ingest_request_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-request load-test logs with typed times and exact repeats removed."""
    return ingest_request_log_to(spark, base_dir, scratch_path(spark, "request_log"))


INGEST_REQUEST_LOG_SQL = """
SELECT run_id, make_timestamp(time_stamp * 1000) AS ts, elapsed, label, response_code, success, bytes, sent_bytes,
       all_threads, url, latency, connect
FROM (SELECT DISTINCT * FROM request_log)
WHERE run_id IS NOT NULL AND time_stamp IS NOT NULL AND elapsed IS NOT NULL AND elapsed >= 0
"""


def ingest_range_responses_to(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    return _run(spark, ig.flatten_range_responses(Tables(spark, base_dir).range_responses), out_dir)


def ingest_range_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored range-query answers flattened to (labels, time, value) rows; bad answers quarantined."""
    return ingest_range_responses_to(spark, base_dir, scratch_path(spark, "range_responses"))


INGEST_RANGE_RESPONSES_SQL = """
WITH good AS (
  SELECT response_id, run_id, iteration, query_name, TRY_CAST(body AS JSON) AS j FROM range_responses
  WHERE http_status = 200 AND json_valid(body)
    AND json_extract_string(TRY_CAST(body AS JSON), '$.status') = 'success'
    AND json_type(TRY_CAST(body AS JSON), '$.data.result') = 'ARRAY'
),
series AS (
  SELECT response_id, run_id, iteration, query_name, unnest(json_extract(j, '$.data.result[*]')) AS s FROM good
),
pts AS (
  SELECT response_id, run_id, iteration, query_name,
         json_extract_string(s, '$.metric.namespace') AS namespace, json_extract_string(s, '$.metric.pod') AS pod,
         json_extract_string(s, '$.metric.container') AS container,
         unnest(json_extract(s, '$.values[*]')) AS v
  FROM series
)
SELECT response_id, run_id, iteration, query_name, namespace, pod, container,
       TRY_CAST(json_extract_string(v, '$[0]') AS DOUBLE) AS sample_ts,
       CASE WHEN isnan(TRY_CAST(json_extract_string(v, '$[1]') AS DOUBLE)) THEN NULL
            ELSE TRY_CAST(json_extract_string(v, '$[1]') AS DOUBLE) END AS value
FROM pts
"""


def scan_run_files_to(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    return ig.write_tagged(ex.run_file_samples(Tables(spark, base_dir).run_files), out_dir, ["file_name", "fields", "reason"])


def scan_run_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Samples of every run's per-iteration metric files in one typed table; unreadable lines quarantined."""
    return scan_run_files_to(spark, base_dir, scratch_path(spark, "run_files"))


def variation_files_to(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    return ig.write_tagged(ex.run_file_grids(Tables(spark, base_dir).run_files), out_dir, ["fields", "reason"])


def variation_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Experiment grids of every run's variation files in one typed table; unreadable lines quarantined."""
    return variation_files_to(spark, base_dir, scratch_path(spark, "variation_files"))


def scan_loadtest_stats_to(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    return ig.write_tagged(ex.run_file_requests(Tables(spark, base_dir).run_files), out_dir, ["file_name", "fields", "reason"])


def scan_loadtest_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests, failures and response times of every run, iteration and request from the load generator's files."""
    return scan_loadtest_stats_to(spark, base_dir, scratch_path(spark, "loadtest_stats"))


def iterations_to_repeat(spark: SparkSession, base_dir: str) -> DataFrame:
    """Planned iterations whose exported files lack data that training needs, with their settings and what is missing.

    The plan comes from the runs' own variation files. An iteration needs a reading of each of the six derived
    series for the workload under test, and one of any resource gauge of that workload.
    """
    tables = Tables(spark, base_dir)
    runs = tables.test_runs
    plan = variation_for_runs(variation_files(spark, base_dir), runs)
    tested = runs.select("run_id", dash_token(F.col("deployment"), 1).alias("_tested"), F.col("namespace").alias("_namespace"))
    readings = scan_run_files(spark, base_dir).where("value is not null").join(tested, "run_id")
    own = workload_from_pod(F.col("pod")) == F.col("_tested")
    derived = (F.col("source") == "custom_metrics") & (F.col("pod").isNull() | own)
    needed = {m: derived & (F.col("metric") == m) for m in DERIVED_METRIC_NAMES}
    needed["resources"] = (F.col("source") == "metrics") & (F.col("namespace") == F.col("_namespace")) & own
    found = readings.groupBy("run_id", "iteration").agg(*[F.bool_or(has).alias(f"_{name}") for name, has in needed.items()])
    missing = F.array_compact(F.array(*[F.when(~F.coalesce(F.col(f"_{name}"), F.lit(False)), name) for name in sorted(needed)]))
    lacking = plan.join(found, ["run_id", "iteration"], "left").withColumn("missing", missing).where(F.size("missing") > 0)
    return lacking.select("run_id", "iteration", "cpu", "memory", "pods", "rps", "missing")


def parse_instant_vector_to(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    return _run(spark, ex.instant_vector(Tables(spark, base_dir).instant_responses), out_dir, partition_by=None)


def parse_instant_vector(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored instant-query answers as one row of labels and value per series; other answers quarantined."""
    return parse_instant_vector_to(spark, base_dir, scratch_path(spark, "instant_responses"))


PARSE_INSTANT_VECTOR_SQL = """
WITH good AS (
  SELECT response_id, query_name, TRY_CAST(body AS JSON) AS j FROM instant_responses
  WHERE http_status = 200 AND json_valid(body)
    AND json_extract_string(TRY_CAST(body AS JSON), '$.status') = 'success'
    AND json_extract_string(TRY_CAST(body AS JSON), '$.data.resultType') = 'vector'
    AND json_type(TRY_CAST(body AS JSON), '$.data.result') = 'ARRAY'
),
series AS (SELECT response_id, query_name, unnest(json_extract(j, '$.data.result[*]')) AS s FROM good)
SELECT response_id, query_name, json_extract_string(s, '$.metric.__name__') AS metric_name,
       json_extract_string(s, '$.metric.namespace') AS namespace, json_extract_string(s, '$.metric.deployment') AS deployment,
       json_extract_string(s, '$.metric.pod') AS pod, json_extract_string(s, '$.metric.container') AS container,
       TRY_CAST(json_extract_string(s, '$.value[0]') AS DOUBLE) AS sample_ts,
       CASE json_extract_string(s, '$.value[1]') WHEN 'NaN' THEN NULL WHEN '+Inf' THEN 'Infinity'::DOUBLE
            WHEN '-Inf' THEN '-Infinity'::DOUBLE ELSE TRY_CAST(json_extract_string(s, '$.value[1]') AS DOUBLE) END AS value
FROM series
"""
