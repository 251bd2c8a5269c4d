"""Dataset-building jobs: from derived metrics, raw gauges and experiment grids to per-iteration rows.

Each job takes ``(spark, base_dir)`` (the folder holding the tables) and returns
a DataFrame. The ``*_SQL`` constants state the same results in DuckDB SQL over
the tables registered as views; the tests compare both.
"""

from __future__ import annotations

import bisect

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capsight.operators import wrangle as wr
from capsight.sources.tables import Tables

# --- shared DuckDB fragments -------------------------------------------------------------

_CLEAN_DERIVED = """
    SELECT run_id, iteration, timestamp, metric,
           NULLIF(container, '') AS container, NULLIF(pod, '') AS pod,
           CASE WHEN isnan(value) THEN NULL ELSE value END AS value
    FROM derived_metrics
"""

_WORKLOAD_DERIVED = f"""
    SELECT d.*,
           CASE WHEN d.pod IS NULL THEN
                  CASE WHEN strpos(r.deployment, '-') > 0 THEN split_part(r.deployment, '-', 2) END
                WHEN strpos(d.pod, '-') > 0 THEN split_part(d.pod, '-', 2) END AS workload
    FROM ({_CLEAN_DERIVED}) d LEFT JOIN test_runs r USING (run_id)
"""

_MEANS = f"""
    SELECT run_id, iteration, workload,
           avg(value) FILTER (WHERE metric = 'cpu') AS cpu,
           avg(value) FILTER (WHERE metric = 'memory') AS memory,
           avg(value) FILTER (WHERE metric = 'rps') AS rps,
           avg(value) FILTER (WHERE metric = 'response_time') AS response_time,
           avg(value) FILTER (WHERE metric = 'median_latency') AS median_latency,
           avg(value) FILTER (WHERE metric = 'latency95') AS latency95
    FROM ({_WORKLOAD_DERIVED}) WHERE workload IS NOT NULL
    GROUP BY run_id, iteration, workload
"""

_VARIATION = """
    SELECT run_id, iteration,
           CASE WHEN strpos(file_name, '-') > 0 THEN regexp_extract(file_name, '^[^-]*-([^_]*)_', 1) END AS workload,
           cpu, memory, pods, rps
    FROM (
      SELECT g.*, row_number() OVER (PARTITION BY g.run_id, g.iteration
                                     ORDER BY cpu NULLS LAST, memory NULLS LAST, pods NULLS LAST, rps NULLS LAST) AS rn
      FROM (SELECT DISTINCT * FROM experiment_grid) g
      JOIN test_runs r ON g.run_id = r.run_id AND g.file_name = r.deployment || '_variation.csv'
    ) WHERE rn = 1
"""

# --- jobs --------------------------------------------------------------------------------


def mean_per_iteration_workload(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean of each derived metric per run, iteration and workload, as one wide row."""
    t = Tables(spark, base_dir)
    return wr.mean_per_iteration_workload(t.derived_metrics, t.test_runs)


MEAN_PER_ITERATION_WORKLOAD_SQL = _MEANS


def winsorise_median_latency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run, clip the per-iteration mean median latency at its q10, then at q90 of the clipped values."""
    t = Tables(spark, base_dir)
    means = wr.mean_per_iteration_workload(t.derived_metrics, t.test_runs)
    return wr.winsorise(means.select("run_id", "iteration", "workload", "median_latency"), "median_latency", ["run_id"])


WINSORISE_MEDIAN_LATENCY_SQL = f"""
WITH m AS ({_MEANS}),
q1 AS (SELECT run_id, quantile_cont(median_latency, 0.1) AS q10 FROM m GROUP BY run_id),
s1 AS (SELECT m.run_id, iteration, workload, median_latency,
              CASE WHEN median_latency IS NOT NULL THEN greatest(median_latency, q10) END AS x1
       FROM m JOIN q1 USING (run_id)),
q2 AS (SELECT run_id, quantile_cont(x1, 0.9) AS q90 FROM s1 GROUP BY run_id)
SELECT run_id, iteration, workload, median_latency,
       CASE WHEN x1 IS NOT NULL THEN least(x1, q90) END AS median_latency_clipped
FROM s1 JOIN q2 USING (run_id)
"""


def variation_for_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every run's experiment grid from the variation file of its own deployment."""
    t = Tables(spark, base_dir)
    return wr.variation_for_runs(t.experiment_grid, t.test_runs)


VARIATION_FOR_RUNS_SQL = _VARIATION


def load_normalise(spark: SparkSession, base_dir: str) -> DataFrame:
    """Observed vs planned load per iteration and workload, with load-scaled latency and usage."""
    t = Tables(spark, base_dir)
    means = wr.mean_per_iteration_workload(t.derived_metrics, t.test_runs)
    return wr.load_normalise(means, wr.variation_for_runs(t.experiment_grid, t.test_runs))


LOAD_NORMALISE_SQL = f"""
WITH m AS ({_MEANS}), v AS ({_VARIATION}),
j AS (SELECT m.*, v.rps AS planned,
             CASE WHEN v.rps <> 0 THEN (m.rps - v.rps) / v.rps END AS rps_delta
      FROM m LEFT JOIN v USING (run_id, iteration))
SELECT run_id, iteration, workload, rps_delta,
       median_latency * (1 - rps_delta) AS ratio_response_time,
       cpu * (1 - rps_delta) AS ratio_cpu_usage,
       memory * (1 - rps_delta) AS ratio_memory_usage
FROM j
"""


def resource_settings_per_iteration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run, iteration and pod: cpu/memory limits, throttled cpu and replicas from resource gauges."""
    t = Tables(spark, base_dir)
    return wr.resource_settings_per_iteration(t.telemetry_samples, t.test_runs)


RESOURCE_SETTINGS_PER_ITERATION_SQL = """
WITH s AS (
  SELECT t.* FROM telemetry_samples t JOIN test_runs r ON t.run_id = r.run_id AND t.namespace = r.namespace
  WHERE metric_name IN ('kube_pod_container_resource_limits_cpu_cores',
                        'kube_pod_container_resource_limits_memory_bytes',
                        'container_cpu_cfs_throttled_seconds_total', 'kube_deployment_spec_replicas')
),
p AS (
  SELECT run_id, iteration, pod,
    avg(value * 1000.0) FILTER (WHERE metric_name = 'kube_pod_container_resource_limits_cpu_cores') AS cpu_limit_m,
    avg(value / 1048576.0) FILTER (WHERE metric_name = 'kube_pod_container_resource_limits_memory_bytes') AS memory_limit_mi,
    avg(value) FILTER (WHERE metric_name = 'container_cpu_cfs_throttled_seconds_total') AS throttled
  FROM s WHERE pod IS NOT NULL AND metric_name <> 'kube_deployment_spec_replicas'
  GROUP BY run_id, iteration, pod
),
d AS (
  SELECT run_id, iteration, deployment, avg(value) AS replicas FROM s
  WHERE metric_name = 'kube_deployment_spec_replicas' AND deployment IS NOT NULL
  GROUP BY run_id, iteration, deployment
),
pods AS (SELECT DISTINCT run_id, iteration, pod FROM s WHERE pod IS NOT NULL),
rp AS (
  SELECT pods.run_id, pods.iteration, pods.pod, avg(d.replicas) AS replicas
  FROM pods JOIN d ON pods.run_id = d.run_id AND pods.iteration = d.iteration AND starts_with(pods.pod, d.deployment || '-')
  GROUP BY ALL
)
SELECT COALESCE(p.run_id, rp.run_id) AS run_id, COALESCE(p.iteration, rp.iteration) AS iteration,
       COALESCE(p.pod, rp.pod) AS pod, cpu_limit_m, memory_limit_mi, throttled, replicas
FROM p FULL JOIN rp ON p.run_id = rp.run_id AND p.iteration = rp.iteration AND p.pod = rp.pod
WHERE cpu_limit_m IS NOT NULL OR memory_limit_mi IS NOT NULL OR throttled IS NOT NULL OR replicas IS NOT NULL
"""


def select_series_union(
    spark: SparkSession, base_dir: str, namespace: str = "shop", service: str = "webui", application: str = "shop"
) -> DataFrame:
    """A service's samples: its deployment's rows plus its pods' rows (rows in both appear twice)."""
    t = Tables(spark, base_dir)
    return wr.select_series_union(t.telemetry_samples, namespace, service, application)


SELECT_SERIES_UNION_SQL = """
SELECT run_id, ts, metric_name, pod, deployment, value FROM telemetry_samples
WHERE namespace = 'shop' AND deployment = 'shop-webui'
UNION ALL
SELECT run_id, ts, metric_name, pod, deployment, value FROM telemetry_samples
WHERE namespace = 'shop' AND strpos(pod, '-') > 0 AND split_part(pod, '-', 2) = 'webui'
"""


def relative_minutes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each sample's time as minutes since the first sample of its run in the run's namespace."""
    t = Tables(spark, base_dir)
    return wr.relative_minutes(t.telemetry_samples, t.test_runs)


RELATIVE_MINUTES_SQL = """
WITH s AS (SELECT t.* FROM telemetry_samples t JOIN test_runs r ON t.run_id = r.run_id AND t.namespace = r.namespace),
t0 AS (SELECT run_id, min(ts) AS t0 FROM s GROUP BY run_id)
SELECT run_id, ts, metric_name, pod, value, (epoch_us(ts) - epoch_us(t0)) / 60000000.0 AS minutes
FROM s JOIN t0 USING (run_id)
"""


def pivot_by_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """One wide row per (run_id, timestamp) with the mean of each derived metric."""
    return wr.pivot_by_time(Tables(spark, base_dir).derived_metrics)


PIVOT_BY_TIME_SQL = f"""
SELECT run_id, timestamp,
       avg(value) FILTER (WHERE metric = 'cpu') AS cpu,
       avg(value) FILTER (WHERE metric = 'memory') AS memory,
       avg(value) FILTER (WHERE metric = 'rps') AS rps,
       avg(value) FILTER (WHERE metric = 'response_time') AS response_time,
       avg(value) FILTER (WHERE metric = 'median_latency') AS median_latency,
       avg(value) FILTER (WHERE metric = 'latency95') AS latency95
FROM ({_CLEAN_DERIVED}) GROUP BY run_id, timestamp
"""


def datapoint_number(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number derived samples 1, 2, 3 in time order within each run and iteration."""
    return wr.datapoint_number(Tables(spark, base_dir).derived_metrics)


DATAPOINT_NUMBER_SQL = """
SELECT run_id, iteration, timestamp, metric, pod, value,
       row_number() OVER (PARTITION BY run_id, iteration
                          ORDER BY timestamp, metric, pod NULLS FIRST, value NULLS FIRST) AS datapoint
FROM derived_metrics
"""


def run_ordinal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ordinal 1, 2, 3 of the dataset runs by run identifier."""
    return wr.run_ordinal(Tables(spark, base_dir).test_runs)


RUN_ORDINAL_SQL = """
SELECT run_id, CAST(dense_rank() OVER (ORDER BY run_id) AS INTEGER) AS run
FROM (SELECT DISTINCT run_id FROM test_runs WHERE kind = 'dataset')
"""


def run_range_prune(spark: SparkSession, base_dir: str, first: str | None = None, last: str | None = None) -> DataFrame:
    """Runs whose start identifier lies in [first, last]; defaults select the whole table."""
    return wr.run_range_prune(Tables(spark, base_dir).test_runs, first, last)


RUN_RANGE_PRUNE_SQL = """
SELECT run_id, kind, CAST(replace(substr(run_id, 1, 15), '-', '') AS BIGINT) AS run_number FROM test_runs
"""


def combine_runs_median(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact median over dataset runs of the per-run iteration/workload/metric means."""
    t = Tables(spark, base_dir)
    return wr.combine_runs_median(t.derived_metrics, t.test_runs)


COMBINE_RUNS_MEDIAN_SQL = """
WITH d AS (
  SELECT run_id, iteration, metric, CASE WHEN isnan(value) THEN NULL ELSE value END AS value,
         CASE WHEN NULLIF(pod, '') IS NULL THEN
                CASE WHEN strpos(deployment, '-') > 0 THEN split_part(deployment, '-', 2) END
              WHEN strpos(pod, '-') > 0 THEN split_part(pod, '-', 2) END AS workload
  FROM (SELECT DISTINCT * FROM derived_metrics) x JOIN test_runs r USING (run_id)
  WHERE r.kind = 'dataset'
),
m AS (SELECT run_id, iteration, workload, metric, avg(value) AS mean_value FROM d
      WHERE workload IS NOT NULL GROUP BY ALL)
SELECT iteration, workload, metric, median(mean_value) AS median_value, count(*) AS runs
FROM m WHERE mean_value IS NOT NULL GROUP BY iteration, workload, metric
"""


def extremum_slice(spark: SparkSession, base_dir: str) -> DataFrame:
    """Grid rows whose memory (and/or cpu) equals the column's minimum, median or maximum, for every such choice."""
    return wr.extremum_slices(Tables(spark, base_dir).experiment_grid)


EXTREMUM_SLICE_SQL = """
WITH g AS (SELECT DISTINCT * FROM experiment_grid),
v AS (SELECT 'min' AS fn, min(memory) AS m, min(cpu) AS c FROM g
      UNION ALL SELECT 'median', median(memory), median(cpu) FROM g
      UNION ALL SELECT 'max', max(memory), max(cpu) FROM g)
SELECT fn, mode, run_id, file_name, iteration, cpu, memory, pods, rps
FROM g, v, (VALUES ('memory'), ('cpu'), ('both')) AS t(mode)
WHERE (mode = 'cpu' OR memory = m) AND (mode = 'memory' OR cpu = c)
"""


def training_dataset(derived: DataFrame, samples: DataFrame, grid: DataFrame, runs: DataFrame) -> DataFrame:
    """One load-normalised row per (run, iteration, workload) of the run's own workload, joined with its grid row.

    Derived-metric means (median latency winsorised per run), throttled cpu from
    the resource gauges (mean over the workload's pods), the planned setting of the
    iteration and the load-normalised ratios.
    """
    means = wr.mean_per_iteration_workload(derived, runs)
    winsorised = wr.winsorise(means, "median_latency", ["run_id"])
    clipped = winsorised.withColumnsRenamed(
        {"cpu": "cpu_usage", "memory": "memory_usage", "rps": "average_rps"}
    )
    variation = wr.variation_for_runs(grid, runs)
    res = wr.resource_settings_per_iteration(samples, runs)
    throttled = res.groupBy("run_id", "iteration", wr.workload_from_pod(F.col("pod")).alias("workload")).agg(
        F.avg("throttled").alias("cpu_throttled")
    )
    norm = wr.load_normalise(winsorised.withColumn("median_latency", F.col("median_latency_clipped")), variation)
    own = runs.select("run_id", wr.dash_token(F.col("deployment"), 1).alias("workload"))
    j = (
        clipped.join(own, ["run_id", "workload"], "inner")
        .join(variation.drop("workload"), ["run_id", "iteration"], "inner")
        .join(throttled, ["run_id", "iteration", "workload"], "left")
        .join(norm, ["run_id", "iteration", "workload"], "left")
    )
    return j.select(
        "run_id",
        "iteration",
        "workload",
        F.col("cpu").alias("cpu_limit"),
        F.col("memory").alias("memory_limit"),
        F.col("pods").alias("number_of_pods"),
        F.col("rps").alias("planned_rps"),
        F.col("cpu_usage"),
        F.col("memory_usage"),
        F.col("average_rps"),
        F.col("response_time").alias("average_response_time"),
        F.col("median_latency_clipped").alias("median_latency"),
        "latency95",
        "cpu_throttled",
        "rps_delta",
        "ratio_response_time",
        "ratio_cpu_usage",
        "ratio_memory_usage",
    )


def _unbeaten(settings: pd.DataFrame) -> pd.DataFrame:
    """Rows that no other row matches or undercuts in all three costs while being lower in one."""
    costs = list(zip(settings["cpu"] * settings["pods"], settings["memory"] * settings["pods"], settings["response_ms"]))
    unbeaten = set()
    memories, responses = [], []  # of unbeaten settings so far: memory ascending, response time descending
    for cost in sorted(set(costs)):  # whatever beats a setting sorts before it
        _, memory, response = cost
        at = bisect.bisect_right(memories, memory)
        if at and responses[at - 1] <= response:
            continue
        unbeaten.add(cost)
        end = at
        while end < len(responses) and responses[end] >= response:
            end += 1
        memories[at:end], responses[at:end] = [memory], [response]
    return settings[[c in unbeaten for c in costs]]


def efficient_settings_from(derived: DataFrame, grid: DataFrame, runs: DataFrame) -> DataFrame:
    """Measured settings of each deployment and planned load that no other beats on response time, cpu and memory.

    The last step sees one row per distinct setting of the benchmark grid, so its groups
    grow with the grid and not with the measurements.
    """
    runs = runs.where(F.col("kind") == "dataset")
    own = runs.select("run_id", "namespace", "deployment", wr.dash_token(F.col("deployment"), 1).alias("workload"))
    measured = (
        wr.mean_per_iteration_workload(derived.join(own.select("run_id"), "run_id", "left_semi"), runs)
        .select("run_id", "iteration", "workload", "response_time")
        .join(own, ["run_id", "workload"])
        .join(wr.variation_for_runs(grid, runs).drop("workload"), ["run_id", "iteration"])
        .where(F.col("response_time").isNotNull() & F.col("rps").isNotNull())
    )
    settings = measured.groupBy("namespace", "deployment", "rps", "cpu", "memory", "pods").agg(
        F.count("*").alias("iterations"), F.median("response_time").alias("response_ms")
    )
    return settings.groupBy("namespace", "deployment", "rps").applyInPandas(_unbeaten, settings.schema)


def efficient_settings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The settings worth choosing from: measured ones that are not beaten on speed, cpu and memory together."""
    t = Tables(spark, base_dir)
    return efficient_settings_from(t.derived_metrics, t.experiment_grid, t.test_runs)


EFFICIENT_SETTINGS_SQL = f"""
WITH m AS ({MEAN_PER_ITERATION_WORKLOAD_SQL}), v AS ({VARIATION_FOR_RUNS_SQL}),
s AS (
  SELECT r.namespace, r.deployment, v.rps, v.cpu, v.memory, v.pods, count(*) AS iterations, median(m.response_time) AS response_ms
  FROM test_runs r JOIN m ON m.run_id = r.run_id AND m.workload = split_part(r.deployment, '-', 2)
  JOIN v ON v.run_id = m.run_id AND v.iteration = m.iteration
  WHERE r.kind = 'dataset' AND m.response_time IS NOT NULL AND v.rps IS NOT NULL GROUP BY ALL
)
SELECT * FROM s WHERE NOT EXISTS (
  SELECT 1 FROM s o WHERE o.namespace = s.namespace AND o.deployment = s.deployment AND o.rps = s.rps
    AND o.response_ms <= s.response_ms AND o.cpu * o.pods <= s.cpu * s.pods AND o.memory * o.pods <= s.memory * s.pods
    AND (o.response_ms < s.response_ms OR o.cpu * o.pods < s.cpu * s.pods OR o.memory * o.pods < s.memory * s.pods))
"""


def build_training_dataset(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run, one load-normalised row per iteration of the workload under test, joined with the experiment grid."""
    t = Tables(spark, base_dir)
    return training_dataset(t.derived_metrics, t.telemetry_samples, t.experiment_grid, t.test_runs)
