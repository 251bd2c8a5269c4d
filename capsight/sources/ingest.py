"""Ingest jobs: read a raw table with its explicit schema, set aside unusable rows, drop exact
repeats and write a clean table partitioned by run.

Each job writes two folders below its output folder: ``clean`` (partitioned by
``run_id``) and ``quarantine`` (the rejected rows with a reason). The written
clean table is returned, read back with its schema, so later stages start from
files rather than from the raw lineage.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from capsight.functions.columns import empty_to_null, nan_to_null
from capsight.operators.series import tasks_for
from capsight.sources.schemas import DERIVED_METRIC_NAMES


def arranged(clean: DataFrame, partition_by: str | None, cluster_by: list[str] | None) -> DataFrame:
    """The clean rows, placed so that each run gets few, evenly sized files.

    Rows mostly arrive hashed by whole row (the de-duplication shuffle), so every
    task would hold every run and write one small file per run. A rebalance on the
    partition column prevents that: adaptive execution splits a large run over
    several tasks and merges small ones.
    ``cluster_by`` is for rows that arrive in ranges of the partition column and
    these columns, which need no other shuffle. It sorts the rows of each file, so
    that Parquet row-group statistics let later scans that filter on those columns
    (one metric, one series) skip the row groups of every other value.
    """
    if cluster_by:
        # The partition column leads, so the writer's own required order is already met.
        return clean.sortWithinPartitions(*([partition_by] if partition_by else []), *cluster_by)
    return clean.hint("rebalance", partition_by) if partition_by else clean


def write_split(
    clean: DataFrame,
    quarantine: DataFrame,
    out_dir: str,
    partition_by: str | None = "run_id",
    cluster_by: list[str] | None = None,
) -> tuple[str, str]:
    """Write the clean rows (partitioned) and the quarantined rows; refuse to overwrite."""
    clean_path, quarantine_path = os.path.join(out_dir, "clean"), os.path.join(out_dir, "quarantine")
    writer = arranged(clean, partition_by, cluster_by).write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(clean_path)
    quarantine.write.mode("errorifexists").parquet(quarantine_path)
    return clean_path, quarantine_path


def write_tagged(rows: DataFrame, out_dir: str, rejected: list[str]) -> DataFrame:
    """Write rows tagged with a ``reason`` in one pass, by whether they are rejected and by run; returns the clean ones.

    Folder ``rejected=false`` below ``out_dir`` is the clean table, ``rejected=true`` the quarantine with its ``rejected`` columns.
    Use this instead of ``write_split`` where telling the two apart is the expensive part.
    """
    split = rows.withColumn("rejected", F.col("reason").isNotNull())
    split.hint("rebalance", "rejected", "run_id").write.mode("errorifexists").partitionBy("rejected", "run_id").parquet(out_dir)
    return read_back(rows.sparkSession, os.path.join(out_dir, "rejected=false"), rows.drop(*rejected))


def read_back(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Read a written table with the schema of the frame that produced it (partition column included)."""
    return spark.read.schema(like.schema).parquet(path).select(*like.columns)


def split_by_reason(df: DataFrame, reason: Column) -> tuple[DataFrame, DataFrame]:
    """Rows without a ``reason`` to reject them, and the rejected rows with theirs."""
    tagged = df.withColumn("_reason", reason)
    clean = tagged.where(F.col("_reason").isNull()).drop("_reason")
    bad = tagged.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    return clean, bad


# --- telemetry samples ---------------------------------------------------------------------


SAMPLE_ORDER = ["metric_name", "pod", "ts"]  # of the rows of one run in the clean table


def clean_telemetry_samples(samples: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Usable rows (key fields and a real value present), exact repeats dropped; and the rejects.

    The usable rows come in ranges of run and ``SAMPLE_ORDER``. Equal rows fall into the same range, and the sort that brings
    them together is also the order of the files, so the rows are shuffled and sorted once and no task keeps them in a hash table.
    """
    reason = (
        F.when(F.col("run_id").isNull(), "null run_id")
        .when(F.col("ts").isNull(), "null ts")
        .when(F.col("metric_name").isNull(), "null metric_name")
        .when(F.col("value").isNull(), "null value")
        .when(F.isnan("value"), "NaN value")
    )
    clean, bad = split_by_reason(samples, reason)
    order = ["run_id", *SAMPLE_ORDER]
    copies = Window.partitionBy(*order, *[c for c in samples.columns if c not in order]).orderBy("ts")
    ranges = clean.withColumn("value", F.col("value") + 0.0).repartitionByRange(tasks_for(samples), *order)  # -0.0 becomes 0.0
    return ranges.withColumn("_copy", F.row_number().over(copies)).where("_copy = 1").drop("_copy"), bad


# --- derived metrics -----------------------------------------------------------------------


def clean_derived_metrics(derived: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Empty labels and NaN become NULL; unknown metric names are rejected; exact repeats dropped."""
    norm = derived.select(
        "run_id",
        "iteration",
        "timestamp",
        F.timestamp_seconds("timestamp").alias("ts"),
        "metric",
        empty_to_null(F.col("container")).alias("container"),
        empty_to_null(F.col("pod")).alias("pod"),
        nan_to_null(F.col("value")).alias("value"),
    )
    reason = F.when(~F.coalesce(F.col("metric").isin(DERIVED_METRIC_NAMES), F.lit(False)), "unknown metric")
    clean, bad = split_by_reason(norm, reason)
    return clean.distinct(), bad


# --- request log ---------------------------------------------------------------------------

REQUEST_COLUMNS = [
    "run_id", "ts", "elapsed", "label", "response_code", "success", "bytes", "sent_bytes", "all_threads", "url",
    "latency", "connect",
]


def clean_request_log(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct requests with a typed time; rows missing run, time or elapsed, or with negative elapsed, rejected."""
    reason = (
        F.when(F.col("run_id").isNull(), "null run_id")
        .when(F.col("time_stamp").isNull(), "null time_stamp")
        .when(F.col("elapsed").isNull(), "null elapsed")
        .when(F.col("elapsed") < 0, "negative elapsed")
    )
    clean, bad = split_by_reason(log.distinct(), reason)
    return clean.withColumn("ts", F.timestamp_millis("time_stamp")).select(*REQUEST_COLUMNS), bad


# --- range responses -----------------------------------------------------------------------

RANGE_BODY_SCHEMA = StructType(
    [
        StructField("status", StringType()),
        StructField(
            "data",
            StructType(
                [
                    StructField("resultType", StringType()),
                    StructField(
                        "result",
                        ArrayType(
                            StructType(
                                [
                                    StructField("metric", MapType(StringType(), StringType())),
                                    StructField("values", ArrayType(ArrayType(StringType()))),
                                ]
                            )
                        ),
                    ),
                ]
            ),
        ),
    ]
)


def flatten_range_responses(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Good answers flattened to one row per (series, [t, v]) pair; bad answers quarantined by id.

    A body is good when the HTTP status is 200, it parses as JSON with status
    "success" and ``data.result`` is a list. ``"NaN"`` values become NULL.
    """
    parsed = responses.withColumn("_body", F.from_json("body", RANGE_BODY_SCHEMA, {"mode": "PERMISSIVE"}))
    reason = (
        F.when(F.col("http_status") != 200, F.concat(F.lit("http "), F.col("http_status").cast("string")))
        .when(F.col("_body").isNull() | F.col("_body.status").isNull(), "unparsable body")
        .when(F.col("_body.status") != "success", "status not success")
        .when(F.col("_body.data.result").isNull(), "result is not a list")
    )
    good, bad = split_by_reason(parsed, reason)
    series = good.select(
        "response_id", "run_id", "iteration", "query_name", F.explode("_body.data.result").alias("_s")
    )
    points = series.select(
        "response_id",
        "run_id",
        "iteration",
        "query_name",
        *[F.try_element_at(F.col("_s.metric"), F.lit(k)).alias(k) for k in ("namespace", "pod", "container")],
        F.explode("_s.values").alias("_v"),
    )
    flat = points.select(
        "response_id",
        "run_id",
        "iteration",
        "query_name",
        "namespace",
        "pod",
        "container",
        F.try_element_at(F.col("_v"), F.lit(1)).try_cast(DoubleType()).alias("sample_ts"),
        nan_to_null(F.try_element_at(F.col("_v"), F.lit(2)).try_cast(DoubleType())).alias("value"),
    )
    return flat, bad.select("response_id", "run_id", "http_status", "reason")
