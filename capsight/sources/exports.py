"""Parsers of stored raw exports: the CSV files of a run and the answers of instant metric queries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from capsight.functions.columns import empty_to_null, nan_to_null
from capsight.sources.csv_files import csv_rows, finite_number, whole_number
from capsight.sources.ingest import split_by_reason

LABELS = ("namespace", "deployment", "pod", "container", "node")
PLANNED = ("iteration", "cpu", "memory", "pods")


def with_reason(lines: DataFrame, reason: Column) -> DataFrame:
    """Lines tagged with the ``reason`` to reject them; only rejected ones keep their ``fields``."""
    tagged = lines.withColumn("reason", F.when(~F.col("complete"), "field count differs from the header").otherwise(reason))
    return tagged.withColumn("fields", F.when(F.col("reason").isNotNull(), F.col("fields"))).drop("complete")


def run_file_samples(files: DataFrame) -> DataFrame:
    """Samples in the per-iteration metric files of every run; lines that cannot be read have a ``reason`` and their ``fields``.

    ``files`` has run_id, file_name and content. Only ``metrics_<i>.csv`` and ``custom_metrics_<i>.csv`` are
    read. Columns are found by their header, as order and number differ between files. A line needs as
    many fields as its header and a finite timestamp.
    """
    name = r"^(metrics|custom_metrics)_([0-9]+)\.csv\z"
    wanted = files.where(F.col("file_name").rlike(name)).select("run_id", "file_name", "content")
    text = csv_rows(wanted, {"timestamp": "timestamp", "name": "__name__", "metric": "metric", **{c: c for c in LABELS}, "value": "value"})
    lines = text.withColumn("timestamp", finite_number(F.col("timestamp")))
    source = F.regexp_extract("file_name", name, 1)
    return with_reason(lines, F.when(F.col("timestamp").isNull(), "no finite timestamp")).select(
        "run_id",
        source.alias("source"),
        F.regexp_extract("file_name", name, 2).try_cast("int").alias("iteration"),
        "timestamp",
        F.when(source == "metrics", F.col("name")).otherwise(F.col("metric")).alias("metric"),
        *[empty_to_null(F.col(c)).alias(c) for c in LABELS],
        finite_number(F.col("value")).alias("value"),
        "file_name",
        "fields",
        "reason",
    )


def run_file_grids(files: DataFrame) -> DataFrame:
    """Experiment grids in the variation files of every run, as experiment_grid rows; unreadable lines as in ``run_file_samples``.

    Every ``*_variation.csv`` is read, whatever deployment it is for. The iteration's column has no name. Lines without
    any setting are skipped; the others need whole numbers for iteration, cpu, memory and pods.
    """
    wanted = files.where(F.col("file_name").endswith("_variation.csv")).select("run_id", "file_name", "content")
    text = csv_rows(wanted, {"iteration": "", "cpu": "CPU", "memory": "Memory", "pods": "Pods", "rps": "RPS"})
    empty = F.concat(*[F.coalesce(F.col(c), F.lit("")) for c in ("cpu", "memory", "pods", "rps")]) == ""
    lines = text.where(~F.col("complete") | ~empty).withColumns({c: whole_number(F.col(c)) for c in PLANNED})
    lacking = F.greatest(*[F.col(c).isNull() for c in PLANNED])
    rows = with_reason(lines, F.when(lacking, "no whole number")).withColumn("rps", finite_number(F.col("rps")))
    return rows.select("run_id", "file_name", *PLANNED, "rps", "fields", "reason")


def run_file_requests(files: DataFrame) -> DataFrame:
    """Load-test statistics of every run and iteration, one row per request; unreadable lines as in ``run_file_samples``.

    Only ``locust_<i>_stats.csv`` is read, not the history beside it. A line needs whole numbers of requests and failures.
    """
    name = r"^locust_([0-9]+)_stats\.csv\z"
    wanted = files.where(F.col("file_name").rlike(name)).select("run_id", "file_name", "content")
    headers = {"type": "Type", "name": "Name", "requests": "Request Count", "failures": "Failure Count", "p50_ms": "50%", "p90_ms": "90%"}
    lines = csv_rows(wanted, headers).withColumns({c: whole_number(F.col(c), "bigint") for c in ("requests", "failures")})
    return with_reason(lines, F.when(F.col("requests").isNull() | F.col("failures").isNull(), "no whole number")).select(
        "run_id",
        F.regexp_extract("file_name", name, 1).try_cast("int").alias("iteration"),
        empty_to_null(F.col("type")).alias("type"),
        empty_to_null(F.col("name")).alias("name"),
        "requests",
        "failures",
        finite_number(F.col("p50_ms")).alias("p50_ms"),
        finite_number(F.col("p90_ms")).alias("p90_ms"),
        "file_name",
        "fields",
        "reason",
    )


INSTANT_BODY = "status string, data struct<resultType string, result array<struct<metric map<string,string>, value array<string>>>>"


def instant_vector(answers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Stored instant-query answers as one row per series, and the answers that hold no vector.

    ``answers`` has response_id, query_name, http_status and body. A value of ``"NaN"``
    becomes NULL; infinities are kept. An empty vector gives no rows and is no error.
    """
    parsed = answers.withColumn("_body", F.from_json("body", INSTANT_BODY, {"mode": "PERMISSIVE"}))
    reason = (
        F.when(F.col("http_status").isNull() | (F.col("http_status") != 200), "error answer")
        .when(F.col("_body.status").isNull(), "unreadable body")
        .when(F.col("_body.status") != "success", "status not success")
        .when(F.col("_body.data.resultType").isNull() | (F.col("_body.data.resultType") != "vector"), "not a vector")
        .when(F.col("_body.data.result").isNull(), "result is not a list")
    )
    good, bad = split_by_reason(parsed, reason)
    series = good.select("response_id", "query_name", F.explode("_body.data.result").alias("_s"))

    def label(name: str) -> Column:
        return F.try_element_at(F.col("_s.metric"), F.lit(name))

    flat = series.select(
        "response_id",
        "query_name",
        label("__name__").alias("metric_name"),
        *[label(c).alias(c) for c in ("namespace", "deployment", "pod", "container")],
        F.get("_s.value", F.lit(0)).try_cast("double").alias("sample_ts"),
        nan_to_null(F.get("_s.value", F.lit(1)).try_cast("double")).alias("value"),
    )
    return flat, bad.select("response_id", "http_status", "reason")
