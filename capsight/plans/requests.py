"""Load-test request-log analytics: summaries, apdex, percentile curves, distributions, time series.

Exact repeated log rows are counted once (a request logged twice is still one
request). Percentiles use Spark's exact ``percentile``, whose aggregation buffer
holds one counter per distinct value, not per row: elapsed times are whole
milliseconds, so a hot label with billions of requests still needs only a
bounded buffer, and the aggregate is combined map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from capsight.sources.tables import Tables

APDEX_SATISFIED_MS = 500
APDEX_TOLERATED_MS = 1500
TOTAL_LABEL = "_total_"


def distinct_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """The request log without exact repeats, with the ``second`` of each request. A second of a run is in one partition.

    Rows are repeats if 128 bits of hash over all their columns agree; for two different requests the chance of that is
    3 in 10^39. So a job shuffles and sorts only these hashes and the columns that it uses, not whole rows.
    """
    log = Tables(spark, base_dir).request_log
    values = [*log.columns, *[F.isnull(c) for c in log.columns]]  # hashes skip NULLs, so they also take where these are
    hashed = log.withColumns({
        "second": F.floor(F.col("time_stamp") / 1000),
        "_hash": F.xxhash64(*values),
        "_hash2": F.xxhash64(F.lit(1), *values),
    })
    copies = Window.partitionBy("run_id", "second", "_hash", "_hash2").orderBy("second")
    numbered = hashed.repartition("run_id", "second").withColumn("_copy", F.row_number().over(copies))
    return numbered.where("_copy = 1").drop("_hash", "_hash2", "_copy")


def _summary(df: DataFrame, keys: list[str]) -> DataFrame:
    failures = F.count_if(~F.col("success"))
    return df.groupBy(*keys).agg(
        F.count("*").alias("n"),
        failures.alias("failures"),
        (F.lit(100.0) * (F.count("*") - failures) / F.count("*")).alias("success_pct"),
        F.avg("elapsed").alias("avg_elapsed"),
        F.min("elapsed").alias("min_elapsed"),
        F.max("elapsed").alias("max_elapsed"),
    )


def request_overall_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run: requests, failures, success share and elapsed-time statistics."""
    return _summary(distinct_requests(spark, base_dir), ["run_id"])


def request_label_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run and request label: requests, failures, success share and elapsed-time statistics."""
    return _summary(distinct_requests(spark, base_dir), ["run_id", "label"])


_SUMMARY_COLS = """count(*) AS n, count(*) FILTER (WHERE NOT success) AS failures,
  100.0 * (count(*) - count(*) FILTER (WHERE NOT success)) / count(*) AS success_pct,
  avg(elapsed) AS avg_elapsed, min(elapsed) AS min_elapsed, max(elapsed) AS max_elapsed"""

REQUEST_OVERALL_SUMMARY_SQL = f"SELECT run_id, {_SUMMARY_COLS} FROM (SELECT DISTINCT * FROM request_log) GROUP BY run_id"
REQUEST_LABEL_SUMMARY_SQL = (
    f"SELECT run_id, label, {_SUMMARY_COLS} FROM (SELECT DISTINCT * FROM request_log) GROUP BY run_id, label"
)


def apdex(spark: SparkSession, base_dir: str) -> DataFrame:
    """Application performance index per run and label, plus a whole-run row labelled '_total_'.

    One rollup pass gives both levels; the grand-total level is dropped.
    """
    r = distinct_requests(spark, base_dir)
    satisfied = F.count_if(F.col("success") & (F.col("elapsed") <= APDEX_SATISFIED_MS))
    tolerated = F.count_if(
        F.col("success") & (F.col("elapsed") > APDEX_SATISFIED_MS) & (F.col("elapsed") <= APDEX_TOLERATED_MS)
    )
    g = r.rollup("run_id", "label").agg(
        F.count("*").alias("n"),
        ((satisfied + tolerated / 2.0) / F.count("*")).alias("apdex"),
        F.grouping_id().alias("_level"),
    )
    return g.where(F.col("_level") < 3).select(
        "run_id", F.when(F.col("_level") == 1, F.lit(TOTAL_LABEL)).otherwise(F.col("label")).alias("label"), "n", "apdex"
    )


APDEX_SQL = """
WITH r AS (SELECT DISTINCT * FROM request_log),
g AS (
  SELECT run_id, label, count(*) AS n,
    (count(*) FILTER (WHERE success AND elapsed <= 500)
     + count(*) FILTER (WHERE success AND elapsed > 500 AND elapsed <= 1500) / 2.0) / count(*) AS apdex
  FROM r GROUP BY run_id, label
  UNION ALL
  SELECT run_id, '_total_' AS label, count(*) AS n,
    (count(*) FILTER (WHERE success AND elapsed <= 500)
     + count(*) FILTER (WHERE success AND elapsed > 500 AND elapsed <= 1500) / 2.0) / count(*) AS apdex
  FROM r GROUP BY run_id
)
SELECT * FROM g
"""


def response_time_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Elapsed-time percentile curve p = 0..100 per run and label (linear interpolation)."""
    r = distinct_requests(spark, base_dir)
    ps = F.array(*[F.lit(p / 100.0) for p in range(101)])
    g = r.groupBy("run_id", "label").agg(F.percentile(F.col("elapsed"), ps).alias("_curve"))
    return g.select("run_id", "label", F.posexplode("_curve").alias("p", "elapsed")).select(
        "run_id", "label", F.col("p").cast("int").alias("p"), "elapsed"
    )


RESPONSE_TIME_PERCENTILES_SQL = """
WITH r AS (SELECT DISTINCT * FROM request_log),
c AS (SELECT run_id, label, quantile_cont(elapsed, [""" + ", ".join(str(p / 100.0) for p in range(101)) + """]) AS q
      FROM r GROUP BY run_id, label)
SELECT run_id, label, CAST(p AS INTEGER) AS p, q[p + 1] AS elapsed FROM c, range(101) t(p)
"""


def response_time_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests per 100 ms band of elapsed time, per run and label."""
    r = distinct_requests(spark, base_dir)
    band = (F.floor(F.col("elapsed") / 100) * 100).cast("bigint")
    return r.groupBy("run_id", "label", band.alias("band")).agg(F.count("*").alias("count"))


RESPONSE_TIME_DISTRIBUTION_SQL = """
SELECT run_id, label, CAST(floor(elapsed / 100) * 100 AS BIGINT) AS band, count(*) AS count
FROM (SELECT DISTINCT * FROM request_log) GROUP BY ALL
"""


def _minute(col: str = "time_stamp"):
    return F.timestamp_millis(F.floor(F.col(col) / 60000) * 60000)


def request_time_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run and minute: hits, failures, mean times, p90 of successes, bytes per second, active threads."""
    r = distinct_requests(spark, base_dir)
    return r.groupBy("run_id", _minute().alias("minute")).agg(
        F.count("*").alias("hits"),
        F.count_if(~F.col("success")).alias("failures"),
        F.avg("elapsed").alias("mean_elapsed"),
        F.avg("latency").alias("mean_latency"),
        F.avg("connect").alias("mean_connect"),
        F.percentile(F.when(F.col("success"), F.col("elapsed")), 0.9).alias("p90_success"),
        (F.sum("bytes") / 60.0).alias("bytes_per_s"),
        (F.sum("sent_bytes") / 60.0).alias("sent_per_s"),
        F.max("all_threads").alias("threads"),
    )


REQUEST_TIME_SERIES_SQL = """
SELECT run_id, make_timestamp(CAST(floor(time_stamp / 60000) * 60000 AS BIGINT) * 1000) AS minute,
  count(*) AS hits, count(*) FILTER (WHERE NOT success) AS failures, avg(elapsed) AS mean_elapsed,
  avg(latency) AS mean_latency, avg(connect) AS mean_connect,
  quantile_cont(elapsed, 0.9) FILTER (WHERE success) AS p90_success,
  sum(bytes) / 60.0 AS bytes_per_s, sum(sent_bytes) / 60.0 AS sent_per_s, max(all_threads) AS threads
FROM (SELECT DISTINCT * FROM request_log) GROUP BY 1, 2
"""


def codes_per_second(spark: SparkSession, base_dir: str) -> DataFrame:
    """Responses per second by response code and minute, per run."""
    r = distinct_requests(spark, base_dir)
    return r.groupBy("run_id", _minute().alias("minute"), "response_code").agg((F.count("*") / 60.0).alias("per_s"))


CODES_PER_SECOND_SQL = """
SELECT run_id, make_timestamp(CAST(floor(time_stamp / 60000) * 60000 AS BIGINT) * 1000) AS minute, response_code,
       count(*) / 60.0 AS per_s
FROM (SELECT DISTINCT * FROM request_log) GROUP BY 1, 2, 3
"""


def time_vs_threads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean elapsed time per number of active threads, per run and label."""
    r = distinct_requests(spark, base_dir)
    return r.groupBy("run_id", "label", "all_threads").agg(F.count("*").alias("n"), F.avg("elapsed").alias("mean_elapsed"))


TIME_VS_THREADS_SQL = """
SELECT run_id, label, all_threads, count(*) AS n, avg(elapsed) AS mean_elapsed
FROM (SELECT DISTINCT * FROM request_log) GROUP BY ALL
"""


def response_vs_throughput(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median elapsed and latency against the number of requests per second, per run.

    The per-second request rate is a window count over (run, second), a partition
    bounded by one second of traffic; the medians then group by (run, rate).
    Each second of a group has as many requests as the rate says, so the number of
    seconds follows from the number of requests, without a group for every second.
    """
    r = distinct_requests(spark, base_dir)
    r = r.withColumn("rate", F.count("*").over(Window.partitionBy("run_id", "second")))
    return r.groupBy("run_id", "rate").agg(
        (F.count("second") / F.col("rate")).cast("bigint").alias("seconds"),
        F.median("elapsed").alias("median_elapsed"),
        F.median("latency").alias("median_latency"),
    )


RESPONSE_VS_THROUGHPUT_SQL = """
WITH r AS (SELECT *, floor(time_stamp / 1000) AS second FROM (SELECT DISTINCT * FROM request_log)),
s AS (SELECT r.*, count(*) OVER (PARTITION BY run_id, second) AS rate FROM r)
SELECT run_id, rate, count(DISTINCT second) AS seconds, median(elapsed) AS median_elapsed,
       median(latency) AS median_latency
FROM s GROUP BY run_id, rate
"""
