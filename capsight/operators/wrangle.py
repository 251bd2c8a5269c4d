"""Shaping derived and resource metrics into per-iteration datasets.

All operators take DataFrames and return DataFrames; metric pivots use an
explicit value list as conditional aggregates (one pass, partial aggregation
before the shuffle, static schema).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from capsight.functions.columns import dash_token, empty_to_null, join_nullsafe, nan_to_null, workload_from_pod
from capsight.sources.schemas import DERIVED_METRIC_NAMES


def clean_derived(derived: DataFrame) -> DataFrame:
    """Empty pod/container -> NULL, NaN value -> NULL."""
    return derived.withColumns(
        {
            "pod": empty_to_null(F.col("pod")),
            "container": empty_to_null(F.col("container")),
            "value": nan_to_null(F.col("value")),
        }
    )


def with_workload(derived: DataFrame, runs: DataFrame) -> DataFrame:
    """Tag derived samples with their workload.

    Workload is the second dash token of the pod; rows without a pod (cluster-wide
    series) take the workload of the run's deployment. Pods without a dash get
    NULL and are dropped.
    """
    dep = runs.select("run_id", F.col("deployment").alias("_run_deployment"))
    d = clean_derived(derived).join(dep, "run_id", "left")
    wl = F.when(F.col("pod").isNull(), dash_token(F.col("_run_deployment"), 1)).otherwise(
        workload_from_pod(F.col("pod"))
    )
    return d.withColumn("workload", wl).where(F.col("workload").isNotNull()).drop("_run_deployment")


def metric_means(df: DataFrame, keys: list[str], metrics: list[str] = DERIVED_METRIC_NAMES) -> DataFrame:
    """Wide row per key: mean of non-null values of each metric (exact, case-sensitive names)."""
    aggs = [F.avg(F.when(F.col("metric") == m, F.col("value"))).alias(m) for m in metrics]
    return df.groupBy(*keys).agg(*aggs)


def mean_per_iteration_workload(derived: DataFrame, runs: DataFrame) -> DataFrame:
    """Mean of each derived metric per (run_id, iteration, workload) as one wide row."""
    return metric_means(with_workload(derived, runs), ["run_id", "iteration", "workload"])


def winsorise(means: DataFrame, column: str, group: list[str], lower: float = 0.1, upper: float = 0.9) -> DataFrame:
    """Clip ``column`` at its lower quantile per group, then at the upper quantile of the clipped values.

    Both quantiles are exact and linearly interpolated, over every row of the group;
    NULL stays NULL. The second quantile is taken after the first clip, which matters
    for small groups.
    """
    q_lo = means.groupBy(*group).agg(F.percentile(F.col(column), lower).alias("_q_lo"))
    step1 = means.join(q_lo, group, "left").withColumn(
        "_x1", F.when(F.col(column).isNotNull(), F.greatest(F.col(column), F.col("_q_lo")))
    )
    q_hi = step1.groupBy(*group).agg(F.percentile(F.col("_x1"), upper).alias("_q_hi"))
    step2 = step1.join(q_hi, group, "left").withColumn(
        f"{column}_clipped", F.when(F.col("_x1").isNotNull(), F.least(F.col("_x1"), F.col("_q_hi")))
    )
    return step2.drop("_q_lo", "_x1", "_q_hi")


def variation_for_runs(grid: DataFrame, runs: DataFrame) -> DataFrame:
    """Each run's experiment grid, read only from the variation file of its own deployment.

    Exact repeated lines are dropped; when an iteration still has several lines the
    smallest (cpu, memory, pods, rps) with NULL rps last wins. The workload is the
    text between the first '-' and the first '_' of the file name.
    """
    own = grid.join(
        runs.select("run_id", F.concat(F.col("deployment"), F.lit("_variation.csv")).alias("file_name")),
        ["run_id", "file_name"],
        "inner",
    ).distinct()
    w = Window.partitionBy("run_id", "iteration").orderBy(
        F.col("cpu").asc_nulls_last(),
        F.col("memory").asc_nulls_last(),
        F.col("pods").asc_nulls_last(),
        F.col("rps").asc_nulls_last(),
    )
    workload = F.regexp_extract(F.col("file_name"), r"^[^-]*-([^_]*)_", 1)
    return (
        own.withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .select(
            "run_id",
            "iteration",
            F.when(F.col("file_name").contains("-"), workload).alias("workload"),
            "cpu",
            "memory",
            "pods",
            "rps",
        )
    )


def load_normalise(means: DataFrame, variation: DataFrame) -> DataFrame:
    """Relate observed rps to the planned RPS and scale median latency, cpu and memory by the deviation."""
    planned = variation.select("run_id", "iteration", F.col("rps").alias("_planned_rps"))
    j = means.join(planned, ["run_id", "iteration"], "left")
    delta = F.try_divide(F.col("rps") - F.col("_planned_rps"), F.col("_planned_rps"))
    j = j.withColumn("rps_delta", F.when(F.col("_planned_rps") != 0, delta))
    factor = F.lit(1.0) - F.col("rps_delta")
    return j.select(
        "run_id",
        "iteration",
        "workload",
        "rps_delta",
        (F.col("median_latency") * factor).alias("ratio_response_time"),
        (F.col("cpu") * factor).alias("ratio_cpu_usage"),
        (F.col("memory") * factor).alias("ratio_memory_usage"),
    )


RESOURCE_GAUGES = {
    "cpu_limit_m": ("kube_pod_container_resource_limits_cpu_cores", 1000.0),
    "memory_limit_mi": ("kube_pod_container_resource_limits_memory_bytes", 1.0 / 1048576.0),
    "throttled": ("container_cpu_cfs_throttled_seconds_total", 1.0),
}


def resource_settings_per_iteration(samples: DataFrame, runs: DataFrame) -> DataFrame:
    """Per (run_id, iteration, pod): mean cpu and memory limits (millicores, MiB), throttled cpu, replicas.

    Only samples of the run's own namespace are used. Replicas come from the
    deployment gauge of the same iteration, attached to pods named ``<deployment>-...``.
    """
    ns = runs.select("run_id", F.col("namespace").alias("_run_ns"))
    names = [m for m, _ in RESOURCE_GAUGES.values()] + ["kube_deployment_spec_replicas"]
    s = (
        samples.where(F.col("metric_name").isin(names))
        .join(ns, "run_id", "inner")
        .where(F.col("namespace") == F.col("_run_ns"))
        .drop("_run_ns")
    )
    pod_aggs = [
        F.avg(F.when(F.col("metric_name") == name, F.col("value") * scale)).alias(col)
        for col, (name, scale) in RESOURCE_GAUGES.items()
    ]
    per_pod = (
        s.where(F.col("pod").isNotNull() & (F.col("metric_name") != "kube_deployment_spec_replicas"))
        .groupBy("run_id", "iteration", "pod")
        .agg(*pod_aggs)
    )
    replicas = (
        s.where((F.col("metric_name") == "kube_deployment_spec_replicas") & F.col("deployment").isNotNull())
        .groupBy("run_id", "iteration", "deployment")
        .agg(F.avg("value").alias("replicas"))
    )
    # A pod belongs to deployment D when its name starts with "D-". Each pod name is
    # expanded into its few dash prefixes, so the match is an equi-join on
    # (run_id, iteration, prefix) instead of pairing every pod with every deployment.
    parts = F.split(F.col("pod"), "-")
    prefixes = F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(parts) - 1, F.lit(1))),
        lambda i: F.array_join(F.slice(parts, 1, i), "-"),
    )
    pods_all = (
        s.where(F.col("pod").isNotNull() & F.col("pod").contains("-"))
        .select("run_id", "iteration", "pod")
        .distinct()
        .withColumn("deployment", F.explode(prefixes))
    )
    rep = (
        pods_all.join(replicas, ["run_id", "iteration", "deployment"], "inner")
        .groupBy("run_id", "iteration", "pod")
        .agg(F.avg("replicas").alias("replicas"))
    )
    out = per_pod.join(rep, ["run_id", "iteration", "pod"], "full")
    keep = F.coalesce(
        F.col("cpu_limit_m").isNotNull() | F.col("memory_limit_mi").isNotNull() | F.col("throttled").isNotNull(),
        F.lit(False),
    ) | F.col("replicas").isNotNull()
    return out.where(keep).select("run_id", "iteration", "pod", "cpu_limit_m", "memory_limit_mi", "throttled", "replicas")


def select_series_union(samples: DataFrame, namespace: str, service: str, application: str) -> DataFrame:
    """Rows of deployment ``<application>-<service>`` UNION ALL rows whose pod's workload is ``service``.

    A row in both sets appears twice (kept deliberately: the later means weight it twice).
    """
    cols = ["run_id", "ts", "metric_name", "pod", "deployment", "value"]
    in_ns = samples.where(F.col("namespace") == namespace)
    by_dep = in_ns.where(F.col("deployment") == f"{application}-{service}").select(*cols)
    by_pod = in_ns.where(workload_from_pod(F.col("pod")) == service).select(*cols)
    return by_dep.unionByName(by_pod)


def relative_minutes(samples: DataFrame, runs: DataFrame) -> DataFrame:
    """Minutes since the first sample of the run within the run's namespace."""
    ns = runs.select("run_id", F.col("namespace").alias("_run_ns"))
    s = samples.join(ns, "run_id", "inner").where(F.col("namespace") == F.col("_run_ns"))
    t0 = s.groupBy("run_id").agg(F.min("ts").alias("_t0"))
    return s.join(t0, "run_id", "inner").select(
        "run_id",
        "ts",
        "metric_name",
        "pod",
        "value",
        ((F.unix_micros("ts") - F.unix_micros("_t0")) / F.lit(60_000_000.0)).alias("minutes"),
    )


def pivot_by_time(derived: DataFrame) -> DataFrame:
    """One wide row per (run_id, timestamp): mean of each metric over all pods and rows."""
    return metric_means(clean_derived(derived), ["run_id", "timestamp"])


def datapoint_number(derived: DataFrame, slice_s: int = 600) -> DataFrame:
    """1-based position of each derived sample within (run_id, iteration) in time order.

    Samples are numbered within slices of time, and a running sum over the slices' counts adds those before. So a task holds one
    slice, however long a run lasts.
    """
    slice_ = F.coalesce(F.floor(F.col("timestamp") / slice_s), F.lit(-(1 << 62)))
    rows = derived.select("run_id", "iteration", "timestamp", "metric", "pod", "value", slice_.alias("_slice"))
    keys = ["run_id", "iteration", "_slice"]
    earlier = Window.partitionBy("run_id", "iteration").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(*keys).count().select(*keys, F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"))
    w = Window.partitionBy(*keys).orderBy("timestamp", "metric", "pod", "value")
    numbered = join_nullsafe(rows.withColumn("_number", F.row_number().over(w)), starts, keys)
    return numbered.select("run_id", "iteration", "timestamp", "metric", "pod", "value", (F.col("_before") + F.col("_number")).alias("datapoint"))


def run_ordinal(runs: DataFrame, kind: str = "dataset") -> DataFrame:
    """Dense rank of run_id (string order) over runs of one kind; run tables are small (one row per run)."""
    sel = runs.where(F.col("kind") == kind).select("run_id").distinct()
    return sel.select("run_id", F.dense_rank().over(Window.orderBy("run_id")).cast("int").alias("run"))


def run_number(run_id) -> object:
    """Numeric start identifier: first 15 characters of the run id with the dash removed."""
    return F.replace(F.substring(run_id, 1, 15), F.lit("-"), F.lit("")).cast("bigint")


def run_range_prune(runs: DataFrame, first: str | None = None, last: str | None = None) -> DataFrame:
    """Runs whose numeric start identifier lies in [first, last] (inclusive; None = open)."""
    out = runs.select("run_id", "kind", run_number(F.col("run_id")).alias("run_number"))
    if first is not None:
        out = out.where(F.col("run_number") >= int(first[:15].replace("-", "")))
    if last is not None:
        out = out.where(F.col("run_number") <= int(last[:15].replace("-", "")))
    return out


def combine_runs_median(derived: DataFrame, runs: DataFrame) -> DataFrame:
    """Exact median over dataset runs of the per-run (iteration, workload, metric) means."""
    ds = runs.where(F.col("kind") == "dataset").select("run_id", "deployment")
    d = with_workload(derived.distinct().join(ds.select("run_id"), "run_id", "left_semi"), ds)
    per_run = (
        d.groupBy("run_id", "iteration", "workload", "metric")
        .agg(F.avg("value").alias("mean_value"))
        .where(F.col("mean_value").isNotNull())
    )
    return per_run.groupBy("iteration", "workload", "metric").agg(
        F.median("mean_value").alias("median_value"), F.count("*").alias("runs")
    )


def extremum_slices(grid: DataFrame) -> DataFrame:
    """Grid rows whose memory, cpu or both equal the column's min, median or max over the whole table.

    A row is returned once for each of the nine (fn, mode) slices that it belongs to.
    """
    g = grid.distinct()
    fns, modes = {"min": F.min, "median": F.median, "max": F.max}, {"memory": ["memory"], "cpu": ["cpu"], "both": ["memory", "cpu"]}
    stats = g.agg(*[fn(c).cast("double").alias(f"_{name}_{c}") for name, fn in fns.items() for c in modes["both"]])
    # The statistics side is a global aggregate: exactly one row, so broadcasting it is bounded.
    j = g.withColumn("_k", F.lit(0)).join(F.broadcast(stats.withColumn("_k", F.lit(0))), "_k", "inner")
    slices = []
    for fn in fns:
        at = {c: F.col(c).cast("double") == F.col(f"_{fn}_{c}") for c in modes["both"]}
        for mode, cols in modes.items():
            held = at[cols[0]] & at[cols[-1]]
            slices.append(F.when(held, F.struct(F.lit(fn).alias("fn"), F.lit(mode).alias("mode"))))
    j = j.withColumn("_s", F.explode(F.array_compact(F.array(*slices))))
    return j.select("_s.fn", "_s.mode", "run_id", "file_name", "iteration", "cpu", "memory", "pods", "rps")
