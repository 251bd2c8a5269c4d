"""Time-series operators over raw metric samples: counter rates, trailing maxima, latest values,
step-grid evaluation and histogram quantiles.

Trailing windows ``(t - width, t]`` are window functions ordered by event time.
A window partition per series alone would put a whole series (one pod of an
ingress gateway may carry a large share of all rows) into one task, so
partitions are (series, time bucket): rows of the last ``width`` seconds of a
bucket are copied into the next bucket as a read-only halo, which gives every
row of a bucket its complete lookback while partitions stay bounded by the
bucket length. Halo copies are dropped from the output. The copy factor is
``1 + width / bucket`` (1.7 % for one-minute windows in one-hour buckets).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from capsight.sources.schemas import SERIES_KEY

US = 1_000_000
BUCKET_SECONDS = 3600
ROWS_PER_TASK = 300_000  # hash tables and sorts of one task take about 1 kB for each of its samples
COUNTER_SUFFIXES = ("_total", "_sum", "_count", "_bucket")


def is_counter(name: Column) -> Column:
    cond = F.lit(False)
    for suffix in COUNTER_SUFFIXES:
        cond = cond | name.endswith(suffix)
    return cond


def tasks_for(samples: DataFrame) -> int:
    """How many tasks to spread ``samples`` over: one a core, or more so that none gets many more than ``ROWS_PER_TASK`` rows.

    There are no more than ``spark.shuffle.sort.bypassMergeThreshold`` (200) tasks, unless there are more cores: to write a
    shuffle into more partitions, Spark sorts in memory all that a task reads from the table, which is far more than one of
    200 parts. Pass a stored table: its rows are counted at once, which reads no column.
    """
    context = samples.sparkSession.sparkContext
    unsorted = int(context.getConf().get("spark.shuffle.sort.bypassMergeThreshold", "200"))
    return max(context.defaultParallelism, min(unsorted, -(-samples.count() // ROWS_PER_TASK)))


def largest_in_order(value: str) -> Column:
    """The largest ``value`` of a group, found in sorted rows.

    Spark keeps plain numbers of all groups in a hash table, but sorts the rows by group to compare structs. Windows that
    follow in the same order need no other sort, so a task holds its rows once.
    """
    return F.max(F.struct(value))[value].alias(value)


def series_points(samples: DataFrame, where: Column | None = None, keys: list[str] = SERIES_KEY) -> DataFrame:
    """One point per (series, ts): NULL values skipped, exact repeats and equal times resolved by the largest value."""
    s = samples.where(F.col("value").isNotNull() & ~F.isnan("value"))
    if where is not None:
        s = s.where(where)
    return s.groupBy(*keys, "ts").agg(F.max("value").alias("value"))


def with_buckets(df: DataFrame, width_s: float, bucket_s: int = BUCKET_SECONDS, halo: Column | None = None) -> DataFrame:
    """Add ``_us`` (epoch microseconds), ``_bucket`` and ``_halo``; rows near a bucket end are copied forward.

    ``halo`` optionally restricts which rows need a copy (rows only looked back at).
    """
    bucket_us, width_us = int(bucket_s * US), int(width_s * US)
    us = F.unix_micros("ts")
    tail = F.pmod(us, F.lit(bucket_us)) >= bucket_us - width_us
    if halo is not None:
        tail = tail & halo
    offsets = F.when(tail, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    return (
        df.withColumn("_us", us)
        .withColumn("_off", F.explode(offsets))
        .withColumn("_bucket", F.floor(us / F.lit(bucket_us)) + F.col("_off"))
        .withColumn("_halo", F.col("_off") == 1)
        .drop("_off")
    )


def bucketed_points(
    samples: DataFrame,
    where: Column | None,
    width_s: float,
    bucket_s: int = BUCKET_SECONDS,
    keys: list[str] = SERIES_KEY,
    partition_keys: list[str] | None = None,
) -> DataFrame:
    """One point per (series, ts) with its time bucket (and halo copy), from a single shuffle.

    Rows are bucketed first and repartitioned by ``partition_keys`` (default: the
    series) plus the bucket; de-duplication of equal times (largest value) and the
    later per-bucket windows all run on that partitioning, so no second exchange is
    needed.
    """
    s = samples.where(F.col("value").isNotNull() & ~F.isnan("value"))
    if where is not None:
        s = s.where(where)
    b = with_buckets(s.select(*keys, "ts", "value"), width_s, bucket_s)
    b = b.repartition(tasks_for(samples), *(partition_keys or keys), "_bucket")
    return b.groupBy(*keys, "_bucket", "_us", "ts", "_halo").agg(largest_in_order("value"))


def trailing(keys: list[str], width_s: float, order: str = "_us", scale: int = 1) -> Window:
    """Window over (keys, bucket) with the frame (t - width, t] on a microsecond order key."""
    width_us = int(width_s * US) * scale
    return Window.partitionBy(*keys, "_bucket").orderBy(order).rangeBetween(-(width_us - 1), 0)


def with_rates(pts: DataFrame, width_s: float) -> DataFrame:
    """Add the reset-aware ``rate`` and ``irate`` of each point of a series (see ``counter_rates``)."""
    seq = Window.partitionBy(*SERIES_KEY, "_bucket").orderBy("_us")
    prev_v, prev_us = F.lag("value").over(seq), F.lag("_us").over(seq)
    pts = pts.withColumns({"_prev_v": prev_v, "_prev_us": prev_us})
    delta = F.when(F.col("_prev_v").isNull(), F.lit(None).cast("double")).when(
        F.col("value") >= F.col("_prev_v"), F.col("value") - F.col("_prev_v")
    ).otherwise(F.col("value"))
    pts = pts.withColumn("_delta", delta)
    w = trailing(SERIES_KEY, width_s)
    span = (F.col("_us") - F.min("_us").over(w)) / F.lit(float(US))
    increase = F.sum("_delta").over(w) - F.coalesce(F.first("_delta").over(w), F.lit(0.0))
    rate = F.when(F.count("*").over(w) >= 2, F.try_divide(increase, span))
    in_window = F.col("_prev_us") > F.col("_us") - int(width_s * US)
    irate = F.when(in_window, F.try_divide(F.col("_delta"), (F.col("_us") - F.col("_prev_us")) / F.lit(float(US))))
    return pts.withColumns({"rate": rate, "irate": irate})


def counter_rates(
    samples: DataFrame, width_s: float = 60.0, where: Column | None = None, bucket_s: int = BUCKET_SECONDS
) -> DataFrame:
    """Reset-aware ``rate`` and ``irate`` per counter series and distinct sample time.

    rate: sum of consecutive reset-aware deltas inside (t - width, t] divided by the
    time between the first and last sample of the window (NULL with < 2 samples).
    irate: the last two samples of the window, delta / time between them.
    """
    cond = is_counter(F.col("metric_name"))
    if where is not None:
        cond = cond & where
    pts = bucketed_points(samples, cond, width_s, bucket_s)
    pts = with_rates(pts, width_s)
    out = pts.select(*SERIES_KEY, "ts", "value", "_halo", "rate", "irate")
    return out.where(~F.col("_halo")).drop("_halo")


def latest_per_step(
    samples: DataFrame, step_s: int, width_s: int = 60, bucket_s: int = BUCKET_SECONDS, tasks: int | None = None
) -> DataFrame:
    """State of every series at the end of every step, from its latest sample of the past ``width_s`` seconds.

    ``samples`` has the series labels, iteration, ts and value. One row per series and ``step`` (epoch second at which the step
    begins): the sample's iteration, ``value``, ``rate``, ``irate`` and ``peak`` (largest value of the minute before it), and
    ``fresh`` when it lies in the step itself. All metrics go through one shuffle by series and hour; a sample fills steps
    until the series' next one, so gaps need no join. ``tasks`` is the number of partitions (default: ``tasks_for`` the samples).
    """
    s = samples.where(F.col("value").isNotNull() & ~F.isnan("value")).select(*SERIES_KEY, "iteration", "ts", "value")
    # A step may use a sample of the minute before the hour, whose own rate needs another minute.
    b = with_buckets(s, 2 * width_s, bucket_s).repartition(tasks or tasks_for(samples), *SERIES_KEY, "_bucket")
    pts = b.groupBy(*SERIES_KEY, "_bucket", "_us").agg(largest_in_order("value"), F.max("iteration").alias("iteration"))
    pts = with_rates(pts, width_s).withColumns(
        {
            "peak": F.max("value").over(trailing(SERIES_KEY, width_s)),
            "_next_us": F.lead("_us").over(Window.partitionBy(*SERIES_KEY, "_bucket").orderBy("_us")),
        }
    )

    def step_of(us: Column) -> Column:
        return F.floor(us / F.lit(step_s * US))

    steps_a_bucket = bucket_s // step_s
    first = F.greatest(step_of(F.col("_us")), F.col("_bucket") * steps_a_bucket)
    last = F.least(
        step_of(F.col("_us") + width_s * US) - 1,
        step_of(F.col("_next_us")) - 1,  # NULL for the last sample; least() skips it
        (F.col("_bucket") + 1) * steps_a_bucket - 1,
    )
    filled = pts.withColumns({"_first": first, "_last": last}).where("_first <= _last")
    filled = filled.withColumn("_step", F.explode(F.sequence("_first", "_last")))
    fresh = F.col("_step") == step_of(F.col("_us"))
    return filled.select(*SERIES_KEY, "iteration", (F.col("_step") * step_s).alias("step"), "value", "rate", "irate", "peak", fresh.alias("fresh"))


def max_over_time(samples: DataFrame, metric: str, width_s: float = 60.0, bucket_s: int = BUCKET_SECONDS) -> DataFrame:
    """Largest value per series in (t - width, t] at each distinct sample time of the series."""
    pts = bucketed_points(samples, F.col("metric_name") == metric, width_s, bucket_s)
    w = trailing(SERIES_KEY, width_s)
    out = pts.select(*SERIES_KEY, "ts", "_halo", F.max("value").over(w).alias("max_value"))
    return out.where(~F.col("_halo")).drop("_halo")


def step_grid_eval(samples: DataFrame, step_s: int = 10, lookback_s: int = 60) -> DataFrame:
    """Latest raw value of each series at every step of its iteration's grid, within the lookback.

    Steps start at the first sample time of the (run, iteration), floored to whole
    seconds, and repeat every ``step_s`` up to its last sample. A sample is the
    latest for the steps from its own time until the next sample of the series, and
    at most ``lookback`` after it; each sample emits exactly those steps, so the
    result comes from one shuffle by series (no join between steps and samples and
    no re-aggregation of candidate rows). The bounds, one row for all samples of an
    iteration, are broadcast, so that series keep their partitions. A window partition is one series within
    one iteration, bounded by the iteration's length.
    """
    pts = samples.where(F.col("value").isNotNull() & ~F.isnan("value"))
    keys = ["run_id", "iteration"]
    series = [k for k in SERIES_KEY if k != "run_id"]
    part = [*keys, *series]
    bounds = pts.groupBy(*keys).agg(
        (F.floor(F.unix_micros(F.min("ts")) / US) * US).alias("_t0"), F.unix_micros(F.max("ts")).alias("_t1")
    )
    # One point per series and time (equal times keep the largest value), partitioned by series.
    points = pts.select(*part, F.unix_micros("ts").alias("_us"), "value").repartition(tasks_for(samples), *part)
    points = points.groupBy(*part, "_us").agg(largest_in_order("value"))
    step_us, look_us = step_s * US, lookback_s * US
    j = points.join(F.broadcast(bounds), keys, "inner")
    j = j.withColumn("_next_us", F.lead("_us").over(Window.partitionBy(*part).orderBy("_us")))

    def first_step(us: Column) -> Column:
        return F.ceil((us - F.col("_t0")) / F.lit(float(step_us)))

    k_min = first_step(F.col("_us"))
    k_max = F.least(
        F.ceil((F.col("_us") + look_us - F.col("_t0")) / F.lit(float(step_us))) - 1,
        F.floor((F.col("_t1") - F.col("_t0")) / F.lit(float(step_us))),
        first_step(F.col("_next_us")) - 1,  # NULL for the last sample; least() skips it
    )
    j = j.withColumns({"_k_min": k_min, "_k_max": k_max}).where(F.col("_k_min") <= F.col("_k_max"))
    j = j.withColumn("_k", F.explode(F.sequence("_k_min", "_k_max")))
    return j.select(
        "run_id",
        "iteration",
        *series,
        F.timestamp_micros(F.col("_t0") + F.col("_k") * step_us).alias("step_ts"),
        "value",
    )


def instant_latest(samples: DataFrame, at_us: int, lookback_s: int = 300) -> DataFrame:
    """Latest value of every series in (T - lookback, T]; equal times take the largest value.

    T is a literal, so the time filter is pushed into the scan.
    """
    lo = F.timestamp_micros(F.lit(at_us - lookback_s * US))
    hi = F.timestamp_micros(F.lit(at_us))
    pts = samples.where((F.col("ts") > lo) & (F.col("ts") <= hi) & F.col("value").isNotNull() & ~F.isnan("value"))
    g = pts.groupBy(*SERIES_KEY).agg(F.max(F.struct("ts", "value")).alias("_l"))
    return g.select(*SERIES_KEY, F.col("_l.ts").alias("ts"), F.col("_l.value").alias("value"))


def asof_latest(
    left: DataFrame, right: DataFrame, keys: list[str], value: str, width_s: float = 60.0, bucket_s: int = BUCKET_SECONDS
) -> DataFrame:
    """For each left row (keys, ts), the latest right ``value`` of the same keys in (ts - width, ts].

    Both sides are unioned and ordered by ``2 * micros + side`` so that right rows at
    the same instant precede the left row; right rows alone get halo copies.
    """
    r = right.groupBy(*keys, "ts").agg(F.max(value).alias("_v")).withColumn("_side", F.lit(0))
    left_rows = left.select(*keys, "ts").distinct().withColumn("_v", F.lit(None).cast("double")).withColumn("_side", F.lit(1))
    u = with_buckets(r.unionByName(left_rows), width_s, bucket_s, halo=F.col("_side") == 0)
    u = u.withColumn("_k", F.col("_us") * 2 + F.col("_side"))
    w = Window.partitionBy(*keys, "_bucket").orderBy("_k").rangeBetween(-(2 * int(width_s * US) - 1), 0)
    out = u.select(*keys, "ts", "_side", "_halo", F.last("_v", ignorenulls=True).over(w).alias(value))
    return out.where((F.col("_side") == 1) & ~F.col("_halo")).select(*keys, "ts", value)


def sum_of_latest(
    points: DataFrame,
    group: list[str],
    member: str,
    width_s: float = 60.0,
    bucket_s: int = BUCKET_SECONDS,
    also_at: DataFrame | None = None,
) -> DataFrame:
    """Per group and distinct sample time t: sum over members of each member's latest value in (t - width, t].

    A sweep over change events: a sample adds its value when it arrives, and its
    value leaves when the member's next sample replaces it or when it falls out of
    the window. The running sum of events (per group and time bucket) at t is the
    answer. ``points`` has group + member + ts + value (NULL values already removed);
    equal times of a member keep the largest value. Bucketing, de-duplication and
    both windows share one shuffle by (group, bucket). ``also_at`` (group + ts) names more
    times to answer for; the sum is NULL where no member has a value in the window.
    """
    width_us = int(width_s * US)
    points = points.select(*group, member, "ts", "value", F.lit(1).alias("_n"))
    if also_at is not None:  # rows that add neither a value nor a member
        marks = also_at.select(*group, F.lit("\x00").alias(member), "ts", F.lit(0.0).alias("value"), F.lit(0).alias("_n"))
        points = points.unionByName(marks)
    pts = with_buckets(points, width_s, bucket_s)
    pts = pts.repartition(*[F.col(k) for k in group], F.col("_bucket"))
    pts = pts.groupBy(*group, member, "_bucket", "ts", "_us", "_halo", "_n").agg(F.max("value").alias("value"))
    seq = Window.partitionBy(*group, member, "_bucket").orderBy("_us")
    pts = pts.withColumns(
        {
            "_prev_us": F.lag("_us").over(seq),
            "_prev_v": F.lag("value").over(seq),
            "_next_us": F.lead("_us").over(seq),
        }
    )
    replaced = F.col("_prev_us").isNotNull() & (F.col("_us") - F.col("_prev_us") < width_us)
    expires = F.col("_next_us").isNull() | (F.col("_next_us") - F.col("_us") >= width_us)
    events = F.array(
        F.struct(F.col("_us").alias("t"), (F.col("value") - F.when(replaced, F.col("_prev_v")).otherwise(0.0)).alias("d"),
                 F.when(replaced, 0).otherwise(F.col("_n")).alias("dn"), F.lit(True).alias("eval")),
        F.struct((F.col("_us") + width_us).alias("t"), F.when(expires, -F.col("value")).otherwise(0.0).alias("d"),
                 F.when(expires, -F.col("_n")).otherwise(0).alias("dn"), F.lit(False).alias("eval")),
    )
    ev = pts.select(*group, "_bucket", "_halo", F.inline(events))
    run = Window.partitionBy(*group, "_bucket").orderBy("t").rangeBetween(Window.unboundedPreceding, 0)
    ev = ev.withColumn("total", F.when(F.sum("dn").over(run) > 0, F.sum("d").over(run)))
    out = ev.where(F.col("eval") & ~F.col("_halo")).select(*group, F.timestamp_micros("t").alias("ts"), "total")
    return out.distinct()


# --- histogram quantiles --------------------------------------------------------------------


def with_bucket_quantiles(df: DataFrame, buckets: str, phis: dict[str, float]) -> DataFrame:
    """Add one quantile column per ``{name: phi}`` from cumulative bucket counts in column ``buckets``
    (``array<struct<bound double, c double>>``, +Inf as infinity).

    rank = phi * total (the +Inf bucket's count); the first bucket with c >= rank is
    interpolated linearly between its lower bound (the previous bound, 0 for the
    first) and its upper bound; a +Inf bucket gives the largest finite bound. No +Inf
    bucket, total 0 or no bucket reaching the rank gives NULL.

    The steps are separate projections (sort once, locate the bucket once per phi),
    so no array expression is evaluated more than once per row.
    """
    srt = df.withColumn("_srt", F.array_sort(F.col(buckets)))
    srt = srt.withColumns(
        {
            "_total": F.try_element_at(F.filter("_srt", lambda x: x["bound"] == float("inf")), F.lit(1))["c"],
            "_max_finite": F.array_max(F.transform(F.filter("_srt", lambda x: x["bound"] != float("inf")), lambda x: x["bound"])),
        }
    )
    helpers = ["_srt", "_total", "_max_finite"]
    for name, phi in phis.items():
        rank = F.col("_total") * F.lit(phi)
        pos = F.array_position(F.transform("_srt", lambda x: x["c"] >= rank), True)
        srt = srt.withColumn(f"_{name}_pos", pos)
        p = F.col(f"_{name}_pos")
        srt = srt.withColumns(
            {
                f"_{name}_hit": F.when(p > 0, F.try_element_at("_srt", p.cast("int"))),
                f"_{name}_prev": F.when(p > 1, F.try_element_at("_srt", (p - 1).cast("int"))),
            }
        )
        hit, prev = F.col(f"_{name}_hit"), F.col(f"_{name}_prev")
        lo = F.coalesce(prev["bound"], F.lit(0.0))
        cb = F.coalesce(prev["c"], F.lit(0.0))
        interp = lo + (hit["bound"] - lo) * F.try_divide(rank - cb, hit["c"] - cb)
        q = F.when(hit["bound"] == float("inf"), F.col("_max_finite")).otherwise(interp)
        srt = srt.withColumn(name, F.when(F.col("_total").isNotNull() & (F.col("_total") > 0) & hit.isNotNull(), q))
        helpers += [f"_{name}_pos", f"_{name}_hit", f"_{name}_prev"]
    return srt.drop(*helpers)


def le_bound(le: Column) -> Column:
    return F.when(le == "+Inf", F.lit(float("inf"))).otherwise(le.try_cast("double"))
