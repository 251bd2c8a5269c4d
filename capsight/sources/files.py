"""Scans of benchmark run folders as they are exported to disk.

A run folder (named by the run id, ``yyyyMMdd-HHmmss``) holds one CSV file per
iteration for each kind of output plus the variation file of the deployment
under test::

    <root>/<run_id>/custom_metrics_<i>.csv     derived series (timestamp, metric, container, pod, value)
    <root>/<run_id>/metrics_<i>.csv            raw range-query samples (timestamp, __name__, labels..., value)
    <root>/<run_id>/locust_<i>_stats.csv       load-test statistics per request type (history files excluded)
    <root>/<run_id>/<deployment>_variation.csv experiment grid: unnamed iteration column, CPU, Memory, Pods, RPS
    <root>/<run_id>/<name>.jtl                 per-request load-test log (CSV with header)

Every reader scans all run folders matching ``runs`` (a glob, default every
folder) in one distributed read; run id and iteration come from the file path
through the ``_metadata`` column, so nothing is listed or looped on the driver.
Results have the same columns as the corresponding tables, so every job runs on
them unchanged.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from capsight.functions.columns import empty_to_null, nan_to_null
from capsight.sources.csv_files import csv_rows, finite_number
from capsight.sources.schemas import REQUEST_LOG


def _path() -> Column:
    return F.col("_metadata.file_path")


def _run_id(file_name_pattern: str) -> Column:
    """Run id: the folder holding a file whose name matches ``file_name_pattern``."""
    return F.regexp_extract(_path(), rf"([^/]+)/{file_name_pattern}$", 1)


def _iteration(file_name_pattern: str) -> Column:
    """Iteration: the first number group of the file name pattern."""
    return F.regexp_extract(_path(), rf"/{file_name_pattern}$", 1).cast("int")


def read_derived_metric_files(spark: SparkSession, root: str, runs: str = "*") -> DataFrame:
    """``custom_metrics_<i>.csv`` of every run folder as derived_metrics rows; empty labels and NaN become NULL."""
    name = r"custom_metrics_(\d+)\.csv"
    raw = (
        spark.read.schema("timestamp bigint, metric string, container string, pod string, value double")
        .option("header", True)
        .option("mode", "PERMISSIVE")
        .csv(os.path.join(root, runs, "custom_metrics_*.csv"))
    )
    return raw.select(
        _run_id(name).alias("run_id"),
        _iteration(name).alias("iteration"),
        "timestamp",
        "metric",
        empty_to_null(F.col("container")).alias("container"),
        empty_to_null(F.col("pod")).alias("pod"),
        nan_to_null(F.col("value")).alias("value"),
    )


def read_metric_sample_files(spark: SparkSession, root: str, runs: str = "*") -> DataFrame:
    """``metrics_<i>.csv`` (raw samples) of every run folder, in the column layout of telemetry_samples.

    The label columns of a range answer depend on the query, so each file's own header
    decides where its labels are; labels a file lacks are NULL. ``custom_metrics_*`` files
    are not matched (their names do not start with ``metrics_``).
    """
    name = r"metrics_(\d+)\.csv"
    files = spark.read.text(os.path.join(root, runs, "metrics_*.csv"), wholetext=True)
    labels = ["namespace", "pod", "container", "deployment", "replicaset", "direction", "le"]
    lines = csv_rows(
        files.select(_run_id(name).alias("run_id"), _iteration(name).alias("iteration"), F.col("value").alias("content")),
        {"ts": "timestamp", "metric_name": "__name__", **{c: c for c in labels}, "value": "value"},
    )
    return lines.select(
        "run_id",
        "iteration",
        F.timestamp_micros((finite_number(F.col("ts")) * 1_000_000).cast("long")).alias("ts"),
        "metric_name",
        *[empty_to_null(F.col(c)).alias(c) for c in labels],
        finite_number(F.col("value")).alias("value"),
    )


def read_loadtest_stats_files(spark: SparkSession, root: str, runs: str = "*") -> DataFrame:
    """``locust_<i>_stats.csv`` of every run folder (history files excluded), columns as in the file plus run and iteration."""
    name = r"locust_(\d+)_stats\.csv"
    raw = spark.read.option("header", True).option("inferSchema", False).csv(os.path.join(root, runs, "locust_*_stats.csv"))
    return raw.select(_run_id(name).alias("run_id"), _iteration(name).alias("iteration"), *[F.col(f"`{c}`") for c in raw.columns])


def read_variation_files(spark: SparkSession, root: str, deployment: str, runs: str = "*") -> DataFrame:
    """``<deployment>_variation.csv`` of every run folder as experiment_grid rows.

    Only the file of the named deployment is read (``_variation_old.csv`` copies and
    files of other deployments are not matched). The unnamed first column is the
    iteration.
    """
    file_name = f"{deployment}_variation.csv"
    raw = (
        spark.read.schema("iteration int, cpu int, memory int, pods int, rps double")
        .option("header", True)
        .csv(os.path.join(root, runs, file_name))
    )
    return raw.select(
        _run_id(re.escape(file_name)).alias("run_id"),
        F.lit(file_name).alias("file_name"),
        "iteration",
        "cpu",
        "memory",
        "pods",
        "rps",
    )


REQUEST_LOG_CSV_SCHEMA = (
    "timeStamp bigint, elapsed bigint, label string, responseCode string, responseMessage string, "
    "threadName string, dataType string, success boolean, failureMessage string, bytes bigint, sentBytes bigint, "
    "grpThreads int, allThreads int, URL string, Latency bigint, IdleTime bigint, Connect bigint"
)


def read_request_log_files(spark: SparkSession, root: str, runs: str = "*", pattern: str = "*.jtl") -> DataFrame:
    """Per-request load-test logs (CSV with the standard header) of every run folder as request_log rows.

    Quoted fields may hold commas and line breaks (long non-HTTP messages), so the
    reader parses multi-line records.
    """
    raw = (
        spark.read.schema(REQUEST_LOG_CSV_SCHEMA)
        .option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .csv(os.path.join(root, runs, pattern))
    )
    renamed = {
        "time_stamp": "timeStamp", "elapsed": "elapsed", "label": "label", "response_code": "responseCode",
        "response_message": "responseMessage", "thread_name": "threadName", "success": "success",
        "failure_message": "failureMessage", "bytes": "bytes", "sent_bytes": "sentBytes", "grp_threads": "grpThreads",
        "all_threads": "allThreads", "url": "URL", "latency": "Latency", "idle_time": "IdleTime", "connect": "Connect",
    }
    run_id = F.regexp_extract(_path(), r"([^/]+)/[^/]+$", 1)
    cols = [run_id.alias("run_id")] + [F.col(renamed[f.name]).cast(f.dataType).alias(f.name) for f in REQUEST_LOG.fields[1:]]
    return raw.select(*cols)
