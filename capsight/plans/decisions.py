"""Capacity-decision jobs over the service status polls.

Each job takes ``(spark, base_dir)``. Polls are judged, unhealthy ones get
candidate settings (proportional to how far each target is from its goal, or a
grid around the current setting), candidates are clamped to resource bounds,
predicted with the closed-form model and ranked. All per-poll work is row-local
(see ``capsight.operators.decide``); the only join is the broadcast of the
fixed-size resource-requests table.

The ``*_SQL`` constants state the same results in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from capsight.config import WEIGHT_PRESETS, Thresholds
from capsight.functions.formula import formula_sql, predictions
from capsight.operators import decide as dc
from capsight.sources.tables import Tables

UNHEALTHY_STATES = ["response", "cpu", "memory"]


# --- shared steps --------------------------------------------------------------------------


def _status(spark: SparkSession, base_dir: str) -> DataFrame:
    return Tables(spark, base_dir).service_status


def _requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return dc.resource_requests_dim(Tables(spark, base_dir).resource_requests)


def unhealthy_polls(status: DataFrame, th: Thresholds = Thresholds()) -> DataFrame:
    return status.withColumn("state", dc.health_state(th)).where(F.col("state").isin(UNHEALTHY_STATES))


def with_candidates(polls: DataFrame, requests_dim: DataFrame, th: Thresholds = Thresholds(), kind: str = "proportional") -> DataFrame:
    """Polls with ``cands``: their clamped, de-duplicated candidates in idx order."""
    polls = dc.with_requests(polls, requests_dim)
    lists = dc.window_lists(th) if kind == "window" else dc.proportional_lists(th, horizontal=(kind == "horizontal"))
    return polls.withColumn("cands", dc.clamp_dedupe(dc.candidate_array(lists), th))


def clamped_polls(
    status: DataFrame, requests_dim: DataFrame, th: Thresholds = Thresholds(), kind: str = "proportional"
) -> DataFrame:
    """Unhealthy polls with their candidates."""
    return with_candidates(unhealthy_polls(status, th), requests_dim, th, kind)


def predicted_polls(status: DataFrame, requests_dim: DataFrame, th: Thresholds = Thresholds()) -> DataFrame:
    """Unhealthy polls with ``scored``: clamped proportional candidates with model predictions."""
    polls = clamped_polls(status, requests_dim, th)
    return polls.withColumn("scored", dc.with_predictions(F.col("cands"), F.col("rps")))


def _explode_candidates(df: DataFrame, arr: str, extra: list[str]) -> DataFrame:
    return df.select("status_id", *extra, F.posexplode(arr).alias("idx", "_c")).select(
        "status_id", F.col("idx").cast("int").alias("idx"), "_c.cpu", "_c.memory", "_c.pods", *extra
    )


# --- jobs ----------------------------------------------------------------------------------


def target_health(spark: SparkSession, base_dir: str) -> DataFrame:
    """Health state of every poll with the first failing reason."""
    return dc.target_health(_status(spark, base_dir))


def hpa_replicas(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replica count each poll needs to meet its cpu, memory and response targets."""
    return dc.hpa_replicas(_status(spark, base_dir))


def performance_formula(spark: SparkSession, base_dir: str) -> DataFrame:
    """Closed-form response time, cpu % and memory % predictions of each poll's current setting."""
    s = _status(spark, base_dir)
    preds = predictions(F.col("cpu_limit_m"), F.col("memory_limit_mi"), F.col("pods"), F.col("rps"))
    return s.select("status_id", *[v.alias(k) for k, v in preds.items()])


def resource_requests_dim(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parsed resource requests per (namespace, deployment)."""
    return _requests(spark, base_dir)


def proportional_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Twelve candidate settings per unhealthy poll, scaled by each target's distance from its goal."""
    polls = unhealthy_polls(_status(spark, base_dir))
    cands = dc.candidate_array(dc.proportional_lists())
    return polls.select("status_id", F.inline(cands)).select(
        "status_id", F.col("cand").cast("int").alias("cand"), "cpu", "memory", "pods"
    )


def clamp_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Proportional candidates clamped to resource bounds, duplicates removed in first-occurrence order."""
    polls = clamped_polls(_status(spark, base_dir), _requests(spark, base_dir))
    return _explode_candidates(polls, "cands", ["rps"])


def horizontal_only_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Candidates that keep the current cpu and memory and vary the pod count only."""
    polls = clamped_polls(_status(spark, base_dir), _requests(spark, base_dir), kind="horizontal")
    return _explode_candidates(polls, "cands", [])


def window_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clamped grid of nearby cpu, memory and pod settings around each unhealthy poll's setting."""
    polls = clamped_polls(_status(spark, base_dir), _requests(spark, base_dir), kind="window")
    polls = polls.withColumn("rps", F.floor("rps").cast("double"))
    return _explode_candidates(polls, "cands", ["rps"])


def topsis_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """Closeness of every clamped candidate to the ideal, for every weight preset."""
    ranked = dc.topsis(predicted_polls(_status(spark, base_dir), _requests(spark, base_dir)))
    return dc.ranked_rows(ranked, "status_id", "preset").select("status_id", "preset", F.col("idx").cast("int").alias("idx"), "closeness")


SETTING = ("cpu", "memory", "pods")
PREDICTED = ("pred_response_ms", "pred_cpu_pct", "pred_memory_pct")


def best_settings(
    polls: DataFrame, arr: str = "scored", keep: tuple[str, ...] = SETTING + PREDICTED, key: str = "status_id", every_poll: bool = False
) -> DataFrame:
    """Per poll the candidate closest to the ideal under default weights, with its ``keep`` columns.

    ``key`` may be a struct, to carry more columns of the poll. With ``every_poll``, polls without candidates stay, with NULLs.
    """
    polls = polls if every_poll else polls.where(F.size(arr) > 0)
    ranked = dc.topsis(polls, arr, {"default": WEIGHT_PRESETS["default"]}, key=key, keep=keep)
    return dc.pick_best(ranked, "closeness", key).withColumn("idx", F.col("idx").cast("int"))


def best_alternative(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per poll and weight preset, the candidate with the highest closeness."""
    best = dc.pick_best(dc.topsis(predicted_polls(_status(spark, base_dir), _requests(spark, base_dir))), "closeness")
    return best.select(
        "status_id", "preset", F.col("idx").cast("int").alias("idx"), "cpu", "memory", "pods", "closeness"
    )


def best_parameters_hpa(spark: SparkSession, base_dir: str) -> DataFrame:
    """Best setting with its predictions per unhealthy poll (default weights)."""
    return best_parameters_hpa_from(_status(spark, base_dir), _requests(spark, base_dir))


def best_parameters_hpa_from(status: DataFrame, requests_dim: DataFrame) -> DataFrame:
    """Best setting with its predictions per unhealthy poll of ``status`` (default weights)."""
    return best_settings(predicted_polls(status, requests_dim)).select("status_id", *SETTING, *PREDICTED)


def weighted_sum_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alternative ranking by weighted sum of sum-normalised criteria, with the winner flagged."""
    scores = dc.weighted_sum(predicted_polls(_status(spark, base_dir), _requests(spark, base_dir)))
    return dc.flag_best(scores, "score").select("status_id", "preset", F.col("idx").cast("int").alias("idx"), "score", "best")


def non_scalable_override(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replica decisions with databases and brokers pinned to one replica."""
    return _status(spark, base_dir).select("status_id", "service", dc.replicas_or_one().alias("replicas"))


def suppress_no_change(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replica decisions that change a service's replica count."""
    return dc.changed_replicas(_status(spark, base_dir))


def _bias_corrected(status: DataFrame, requests_dim: DataFrame, th: Thresholds = Thresholds()) -> DataFrame:
    """Window candidates of each unhealthy poll with bias-corrected predictions, slower ones removed."""
    polls = clamped_polls(status, requests_dim, th, kind="window")
    cur = predictions(F.col("cpu_limit_m"), F.col("memory_limit_mi"), F.col("pods"), F.col("rps"))
    observed = {"pred_response_ms": "response_ms", "pred_cpu_pct": "cpu_pct", "pred_memory_pct": "memory_pct"}
    polls = polls.withColumns({f"_diff_{k}": F.col(v) - cur[k] for k, v in observed.items()})
    cand_rps = F.floor(F.col("rps")).cast("double")
    scored = dc.with_predictions(F.col("cands"), cand_rps)
    corrected = F.transform(
        scored,
        lambda x: F.struct(
            x["idx"].alias("idx"),
            x["cpu"].alias("cpu"),
            x["memory"].alias("memory"),
            x["pods"].alias("pods"),
            (x["pred_response_ms"] + F.col("_diff_pred_response_ms")).alias("pred_response_ms"),
            (x["pred_cpu_pct"] + F.col("_diff_pred_cpu_pct")).alias("pred_cpu_pct"),
            (x["pred_memory_pct"] + F.col("_diff_pred_memory_pct")).alias("pred_memory_pct"),
        ),
    )
    kept = F.filter(
        corrected,
        lambda x: x["pred_response_ms"].isNotNull()
        & x["pred_cpu_pct"].isNotNull()
        & x["pred_memory_pct"].isNotNull()
        & (x["pred_response_ms"] <= F.col("response_ms")),
    )
    return polls.withColumn("valid", kept)


def bias_correct_validate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Window candidates shifted by the observed-minus-predicted gap, keeping those not slower than now."""
    polls = _bias_corrected(_status(spark, base_dir), _requests(spark, base_dir))
    return polls.select("status_id", F.inline("valid")).select(
        "status_id",
        F.col("idx").cast("int").alias("idx"),
        F.col("pred_response_ms").alias("corrected_response_ms"),
        F.col("pred_cpu_pct").alias("corrected_cpu_pct"),
        F.col("pred_memory_pct").alias("corrected_memory_pct"),
    )


def best_parameters_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """Best bias-corrected nearby setting per unhealthy poll (default weights)."""
    polls = _bias_corrected(_status(spark, base_dir), _requests(spark, base_dir))
    return best_settings(polls, "valid", SETTING).select("status_id", "idx", *SETTING, "closeness")


def scaling_round(spark: SparkSession, base_dir: str) -> DataFrame:
    """One scaling round over every poll: health state and, for unhealthy polls, the best setting."""
    return scaling_round_from(_status(spark, base_dir), _requests(spark, base_dir))


def scaling_round_from(s: DataFrame, requests_dim: DataFrame) -> DataFrame:
    """Scaling round over the polls of ``s`` with the parsed resource requests ``requests_dim``; all within each poll's row."""
    polls = with_candidates(s.withColumn("state", dc.health_state()), requests_dim)
    unhealthy = F.when(F.col("state").isin(UNHEALTHY_STATES), dc.with_predictions(F.col("cands"), F.col("rps")))
    poll = F.struct("status_id", "namespace", "service", "polled_at", "state", "cpu_limit_m", "memory_limit_mi", F.col("pods").alias("current_pods"))
    best = best_settings(polls.select(poll.alias("poll"), unhealthy.alias("scored")), key="poll", every_poll=True)
    return best.select("poll.*", *SETTING, *PREDICTED).select(
        "status_id",
        "namespace",
        "service",
        "polled_at",
        "state",
        F.col("state").isin("ok", "no_data").alias("healthy"),
        F.col("cpu_limit_m").alias("current_cpu"),
        F.col("memory_limit_mi").alias("current_memory"),
        "current_pods",
        F.col("cpu").alias("new_cpu"),
        F.col("memory").alias("new_memory"),
        F.col("pods").alias("new_pods"),
        *PREDICTED,
    )


def autoscaler_comparison_from(status: DataFrame, requests_dim: DataFrame) -> DataFrame:
    """Per service, what the best setting and the replica rule reserve on average, and how fast each is by the formula."""
    known = F.col("cpu_limit_m").isNotNull() & F.col("memory_limit_mi").isNotNull() & F.col("pods").isNotNull()
    unhealthy = predicted_polls(status.where(known), requests_dim)
    poll = F.struct("namespace", "service", "cpu_limit_m", "memory_limit_mi", "pods", "rps", dc.replicas_needed().alias("_replicas"))
    best = best_settings(unhealthy.select(poll.alias("poll"), "scored"), key="poll")
    polls = best.select("poll.*", F.col("cpu").alias("_cpu"), F.col("memory").alias("_memory"), F.col("pods").alias("_pods"), "pred_response_ms")
    own = F.col("cpu_limit_m"), F.col("memory_limit_mi")
    settings = {
        "now": (*own, F.col("pods"), None),
        "hybrid": (F.col("_cpu"), F.col("_memory"), F.col("_pods"), F.col("pred_response_ms")),
        "horizontal": (*own, F.col("_replicas"), None),
    }
    means = []
    for name, (cpu, memory, pods, response) in settings.items():
        if response is None:
            response = predictions(cpu, memory, pods, F.col("rps"))["pred_response_ms"]
        means += [
            F.avg(cpu * pods).alias(f"{name}_cpu_m"),
            F.avg(memory * pods).alias(f"{name}_memory_mi"),
            F.avg(response).alias(f"{name}_response_ms"),
        ]
    return polls.groupBy("namespace", "service").agg(F.count("*").alias("polls"), *means)


def autoscaler_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Compare, per service, the current settings, the best settings and the horizontal replica rule."""
    return autoscaler_comparison_from(_status(spark, base_dir), _requests(spark, base_dir))


def regression_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean squared error and R2 of the closed-form response-time model against observed polls."""
    s = _status(spark, base_dir)
    yhat = predictions(F.col("cpu_limit_m"), F.col("memory_limit_mi"), F.col("pods"), F.col("rps"))["pred_response_ms"]
    rows = s.select("namespace", "service", F.col("response_ms").alias("y"), yhat.alias("yhat")).where(
        F.col("y").isNotNull() & (F.col("y") > 0) & F.col("yhat").isNotNull()
    )
    err = (F.col("y") - F.col("yhat")) * (F.col("y") - F.col("yhat"))
    g = rows.groupBy("namespace", "service").agg(
        F.count("*").alias("n"), F.avg(err).alias("mse"), F.sum(err).alias("_sse"), F.var_pop("y").alias("_var")
    )
    r2 = F.when((F.col("n") >= 2) & (F.col("_var") > 0), F.lit(1.0) - F.col("_sse") / (F.col("_var") * F.col("n")))
    return g.select("namespace", "service", "n", "mse", r2.alias("r2"))


def unhealthy_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    """Periods in which a service kept missing its targets: first bad time, first good time after it, how slow it got.

    Polls are first reduced to one row per service and time, so the window over a service holds as many rows as there
    are polling times, however many polls it has. A period ends with the good time that follows it.
    """
    judged = _status(spark, base_dir).withColumn("state", dc.health_state()).where("state <> 'no_data'")
    bad = F.col("state").isin(UNHEALTHY_STATES)
    times = judged.groupBy("namespace", "service", "polled_at").agg(F.bool_or(bad).alias("bad"), F.max(F.when(bad, F.col("response_ms"))).alias("worst"))
    before = Window.partitionBy("namespace", "service").orderBy("polled_at").rowsBetween(Window.unboundedPreceding, -1)
    periods = times.withColumn("period", F.coalesce(F.count_if(~F.col("bad")).over(before), F.lit(0)))
    found = periods.groupBy("namespace", "service", "period").agg(
        F.min(F.when(F.col("bad"), F.col("polled_at"))).alias("started_at"),
        F.max(F.when(~F.col("bad"), F.col("polled_at"))).alias("ended_at"),
        F.count_if("bad").alias("bad_times"),
        F.max("worst").alias("worst_response_ms"),
    )
    return found.where("bad_times > 0").drop("period")


# --- reference SQL -------------------------------------------------------------------------

_STATE_SQL = """CASE WHEN cpu_pct IS NULL OR memory_pct IS NULL OR response_ms IS NULL
                  OR cpu_pct = 0 OR memory_pct = 0 OR response_ms = 0 THEN 'no_data'
             WHEN response_ms > 500 THEN 'response'
             WHEN NOT (cpu_pct > 40 AND cpu_pct < 80) THEN 'cpu'
             WHEN NOT (memory_pct > 40 AND memory_pct < 80) THEN 'memory'
             ELSE 'ok' END"""

_REQ_SQL = r"""
SELECT namespace, deployment,
  CAST(CASE WHEN regexp_full_match(cpu, '[0-9]+m') THEN CAST(rtrim(cpu, 'm') AS BIGINT)
            WHEN regexp_full_match(cpu, '[0-9]+(\.[0-9]+)?|\.[0-9]+') THEN CAST(floor(CAST(cpu AS DECIMAL(38,9)) * 1000) AS BIGINT)
       END AS INTEGER) AS cpu_m,
  CAST(CASE WHEN regexp_full_match(memory, '[0-9]+Mi') THEN CAST(regexp_extract(memory, '^([0-9]+)', 1) AS BIGINT)
            WHEN regexp_full_match(memory, '[0-9]+Gi') THEN CAST(regexp_extract(memory, '^([0-9]+)', 1) AS BIGINT) * 1024
            WHEN regexp_full_match(memory, '[0-9]+M') THEN CAST(regexp_extract(memory, '^([0-9]+)', 1) AS BIGINT) * 1000000 // 1048576
       END AS INTEGER) AS memory_mi
FROM resource_requests
"""

RESOURCE_REQUESTS_DIM_SQL = _REQ_SQL

UNHEALTHY_PERIODS_SQL = f"""
WITH p AS (SELECT namespace, service, polled_at, response_ms, {_STATE_SQL} AS state FROM service_status),
t AS (SELECT namespace, service, polled_at, bool_or(state <> 'ok') AS bad, max(response_ms) FILTER (WHERE state <> 'ok') AS worst
      FROM p WHERE state <> 'no_data' GROUP BY ALL),
good AS (SELECT * FROM t WHERE NOT bad),
b AS (SELECT t.*, (SELECT min(g.polled_at) FROM good g WHERE g.namespace IS NOT DISTINCT FROM t.namespace
                     AND g.service IS NOT DISTINCT FROM t.service AND g.polled_at > t.polled_at) AS ended_at
      FROM t WHERE bad)
SELECT namespace, service, min(polled_at) AS started_at, ended_at, count(*) AS bad_times, max(worst) AS worst_response_ms
FROM b GROUP BY namespace, service, ended_at
"""

TARGET_HEALTH_SQL = f"""
SELECT status_id, {_STATE_SQL} AS state, ({_STATE_SQL}) IN ('ok', 'no_data') AS healthy FROM service_status
"""

_HPA_SQL = """
SELECT status_id,
  CAST(CASE WHEN pods IS NOT NULL AND cpu_pct IS NOT NULL AND memory_pct IS NOT NULL AND response_ms IS NOT NULL
       THEN least(5, greatest(ceil(pods * cpu_pct / 60.0), ceil(pods * memory_pct / 60.0), ceil(pods * response_ms / 500.0)))
       END AS INTEGER) AS replicas,
  pods, service, namespace, polled_at
FROM service_status
"""

HPA_REPLICAS_SQL = f"SELECT status_id, replicas, replicas <> pods AS changed FROM ({_HPA_SQL})"

_OVERRIDE_SQL = f"""
SELECT status_id, service, namespace, polled_at, pods,
  CASE WHEN contains(service, 'mysql') OR contains(service, 'mongodb') OR contains(service, 'redis')
            OR contains(service, 'rabbitmq') THEN 1 ELSE replicas END AS replicas
FROM ({_HPA_SQL})
"""

NON_SCALABLE_OVERRIDE_SQL = f"SELECT status_id, service, replicas FROM ({_OVERRIDE_SQL})"

SUPPRESS_NO_CHANGE_SQL = f"""
SELECT status_id, namespace, service, polled_at, pods, replicas FROM ({_OVERRIDE_SQL})
WHERE replicas IS NOT NULL AND (pods IS NULL OR replicas <> pods)
"""

_F = formula_sql("cpu_limit_m", "memory_limit_mi", "pods", "rps")
PERFORMANCE_FORMULA_SQL = f"""
SELECT status_id, {_F['pred_response_ms']} AS pred_response_ms, {_F['pred_cpu_pct']} AS pred_cpu_pct,
       {_F['pred_memory_pct']} AS pred_memory_pct
FROM service_status
"""

REGRESSION_METRICS_SQL = f"""
WITH p AS (SELECT namespace, service, response_ms AS y, {_F['pred_response_ms']} AS yhat FROM service_status),
q AS (SELECT * FROM p WHERE y IS NOT NULL AND y > 0 AND yhat IS NOT NULL)
SELECT namespace, service, count(*) AS n, avg((y - yhat) * (y - yhat)) AS mse,
  CASE WHEN count(*) >= 2 AND var_pop(y) > 0 THEN 1 - sum((y - yhat) * (y - yhat)) / (var_pop(y) * count(*)) END AS r2
FROM q GROUP BY namespace, service
"""

_POLLS_SQL = f"""
req AS (SELECT DISTINCT * FROM ({_REQ_SQL})),
polls AS (
  SELECT s.*, {_STATE_SQL} AS state,
         COALESCE(r.cpu_m, 0) AS req_cpu, COALESCE(r.memory_mi, 0) AS req_memory,
         COALESCE(s.cpu_limit_m, 400) AS c0, COALESCE(s.memory_limit_mi, 400) AS m0, COALESCE(s.pods, 1) AS p0
  FROM service_status s LEFT JOIN req r ON r.namespace = s.namespace AND r.deployment = s.namespace || '-' || s.service
),
unhealthy AS (SELECT * FROM polls WHERE state IN ('response', 'cpu', 'memory'))
"""


def _lists_sql(kind: str) -> str:
    pods = """[CAST(ceil(p0 * (response_ms / 500.0)) AS INTEGER), CAST(ceil(p0 * (cpu_pct / 60.0)) AS INTEGER),
               CAST(ceil(p0 * (memory_pct / 60.0)) AS INTEGER)]"""
    if kind == "window":
        return """SELECT *, range(c0 - 100, c0 + 100, 50) AS cl, range(m0 - 100, m0 + 100, 50) AS ml,
                         range(p0 - 2, p0 + 3) AS pl, CAST(floor(rps) AS DOUBLE) AS cand_rps FROM unhealthy"""
    if kind == "horizontal":
        return f"SELECT *, [c0] AS cl, [m0] AS ml, {pods} AS pl, rps AS cand_rps FROM unhealthy"
    return f"""SELECT *,
          [CAST(ceil(c0 * (response_ms / 500.0)) AS INTEGER), CAST(ceil(c0 * (cpu_pct / 60.0)) AS INTEGER)] AS cl,
          [CAST(ceil(m0 * (response_ms / 500.0)) AS INTEGER), CAST(ceil(m0 * (memory_pct / 60.0)) AS INTEGER)] AS ml,
          {pods} AS pl, rps AS cand_rps FROM unhealthy"""


def _candidates_sql(kind: str) -> str:
    """CTE chain ending in ``clamped(status_id, idx, cpu, memory, pods, rps)`` for one candidate kind."""
    return f"""
{_POLLS_SQL},
lists AS ({_lists_sql(kind)}),
cands AS (
  SELECT l.status_id, l.cand_rps AS rps, l.req_cpu, l.req_memory,
         CAST(i * len(l.ml) * len(l.pl) + j * len(l.pl) + k AS INTEGER) AS cand,
         CAST(l.cl[i + 1] AS INTEGER) AS cpu, CAST(l.ml[j + 1] AS INTEGER) AS memory, CAST(l.pl[k + 1] AS INTEGER) AS pods
  FROM lists l, range(len(l.cl)) a(i), range(len(l.ml)) b(j), range(len(l.pl)) c(k)
),
cl AS (
  SELECT status_id, rps, cand, least(greatest(cpu, req_cpu), 700) AS cpu,
         greatest(least(memory, 700), req_memory) AS memory, least(greatest(pods, 1), 5) AS pods
  FROM cands
),
dd AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY status_id, cpu, memory, pods ORDER BY cand) AS rn FROM cl)
       WHERE rn = 1),
clamped AS (SELECT status_id, CAST(row_number() OVER (PARTITION BY status_id ORDER BY cand) - 1 AS INTEGER) AS idx,
                   cpu, memory, pods, rps FROM dd)
"""


PROPORTIONAL_CANDIDATES_SQL = f"""
WITH {_POLLS_SQL}, lists AS ({_lists_sql('proportional')})
SELECT l.status_id, CAST(i * 6 + j * 3 + k AS INTEGER) AS cand,
       l.cl[i + 1] AS cpu, l.ml[j + 1] AS memory, l.pl[k + 1] AS pods
FROM lists l, range(2) a(i), range(2) b(j), range(3) c(k)
"""

CLAMP_CANDIDATES_SQL = f"WITH {_candidates_sql('proportional')} SELECT status_id, idx, cpu, memory, pods, rps FROM clamped"
HORIZONTAL_ONLY_CANDIDATES_SQL = f"WITH {_candidates_sql('horizontal')} SELECT status_id, idx, cpu, memory, pods FROM clamped"
WINDOW_CANDIDATES_SQL = f"WITH {_candidates_sql('window')} SELECT status_id, idx, cpu, memory, pods, rps FROM clamped"

_PRESETS_SQL = "presets AS (SELECT * FROM (VALUES " + ", ".join(
    "('" + name + "', " + ", ".join(repr(w) for w in ws) + ")" for name, ws in WEIGHT_PRESETS.items()
) + ") p(preset, w1, w2, w3, w4, w5, w6))"

_CF = formula_sql("cpu", "memory", "pods", "rps")


def _topsis_sql(source: str, presets_cte: str = _PRESETS_SQL) -> str:
    """CTEs from ``source(status_id, idx, cpu, memory, pods, r1, r2, r3)`` to ``closeness(status_id, preset, idx, closeness)``."""
    return f"""
{presets_cte},
nrm AS (
  SELECT status_id, idx,
    r1 / NULLIF(sqrt(sum(r1 * r1) OVER w), 0) AS n1, r2 / NULLIF(sqrt(sum(r2 * r2) OVER w), 0) AS n2,
    r3 / NULLIF(sqrt(sum(r3 * r3) OVER w), 0) AS n3, cpu / NULLIF(sqrt(sum(cpu * cpu) OVER w), 0) AS n4,
    memory / NULLIF(sqrt(sum(memory * memory) OVER w), 0) AS n5, pods / NULLIF(sqrt(sum(pods * pods) OVER w), 0) AS n6
  FROM {source} WINDOW w AS (PARTITION BY status_id)
),
bnd AS (
  SELECT *, min(n1) OVER w AS b1, max(n2) OVER w AS b2, max(n3) OVER w AS b3, min(n4) OVER w AS b4,
            min(n5) OVER w AS b5, min(n6) OVER w AS b6,
            max(n1) OVER w AS a1, min(n2) OVER w AS a2, min(n3) OVER w AS a3, max(n4) OVER w AS a4,
            max(n5) OVER w AS a5, max(n6) OVER w AS a6
  FROM nrm WINDOW w AS (PARTITION BY status_id)
),
dst AS (
  SELECT status_id, idx, preset,
    sqrt(pow(w1 * (n1 - b1), 2) + pow(w2 * (n2 - b2), 2) + pow(w3 * (n3 - b3), 2) + pow(w4 * (n4 - b4), 2)
         + pow(w5 * (n5 - b5), 2) + pow(w6 * (n6 - b6), 2)) AS dplus,
    sqrt(pow(w1 * (n1 - a1), 2) + pow(w2 * (n2 - a2), 2) + pow(w3 * (n3 - a3), 2) + pow(w4 * (n4 - a4), 2)
         + pow(w5 * (n5 - a5), 2) + pow(w6 * (n6 - a6), 2)) AS dminus
  FROM bnd, presets
),
closeness AS (
  SELECT status_id, preset, idx, CASE WHEN dplus + dminus <> 0 THEN dminus / (dplus + dminus) END AS closeness FROM dst
)
"""


_PRED_SQL = f"""
pred AS (SELECT c.*, {_CF['pred_response_ms']} AS r1, {_CF['pred_cpu_pct']} AS r2, {_CF['pred_memory_pct']} AS r3
         FROM clamped c)
"""

TOPSIS_RANK_SQL = f"""
WITH {_candidates_sql('proportional')}, {_PRED_SQL}, {_topsis_sql('pred')}
SELECT status_id, preset, idx, closeness FROM closeness
"""

_BEST_SQL = """
best AS (
  SELECT * FROM (
    SELECT c.*, row_number() OVER (PARTITION BY status_id, preset ORDER BY round(closeness, 9) DESC NULLS LAST, idx) AS rn
    FROM closeness c) WHERE rn = 1
)
"""

BEST_ALTERNATIVE_SQL = f"""
WITH {_candidates_sql('proportional')}, {_PRED_SQL}, {_topsis_sql('pred')}, {_BEST_SQL}
SELECT b.status_id, b.preset, b.idx, p.cpu, p.memory, p.pods, b.closeness
FROM best b JOIN pred p ON p.status_id = b.status_id AND p.idx = b.idx
"""

BEST_PARAMETERS_HPA_SQL = f"""
WITH {_candidates_sql('proportional')}, {_PRED_SQL}, {_topsis_sql('pred')}, {_BEST_SQL}
SELECT b.status_id, p.cpu, p.memory, p.pods, p.r1 AS pred_response_ms, p.r2 AS pred_cpu_pct, p.r3 AS pred_memory_pct
FROM best b JOIN pred p ON p.status_id = b.status_id AND p.idx = b.idx WHERE b.preset = 'default'
"""

WEIGHTED_SUM_RANK_SQL = f"""
WITH {_candidates_sql('proportional')}, {_PRED_SQL}, {_PRESETS_SQL},
v AS (SELECT status_id, idx, 1.0 / NULLIF(r1, 0) AS v1, r2 AS v2, r3 AS v3, 1.0 / NULLIF(cpu, 0) AS v4,
             1.0 / NULLIF(memory, 0) AS v5, 1.0 / NULLIF(pods, 0) AS v6 FROM pred),
s AS (SELECT status_id, idx,
        v1 / NULLIF(sum(v1) OVER w, 0) AS s1, v2 / NULLIF(sum(v2) OVER w, 0) AS s2, v3 / NULLIF(sum(v3) OVER w, 0) AS s3,
        v4 / NULLIF(sum(v4) OVER w, 0) AS s4, v5 / NULLIF(sum(v5) OVER w, 0) AS s5, v6 / NULLIF(sum(v6) OVER w, 0) AS s6
      FROM v WINDOW w AS (PARTITION BY status_id)),
sc AS (SELECT status_id, idx, preset,
         w1 * COALESCE(s1, 0) + w2 * COALESCE(s2, 0) + w3 * COALESCE(s3, 0) + w4 * COALESCE(s4, 0)
         + w5 * COALESCE(s5, 0) + w6 * COALESCE(s6, 0) AS score FROM s, presets)
SELECT status_id, preset, idx, score,
  row_number() OVER (PARTITION BY status_id, preset ORDER BY round(score, 9) DESC NULLS LAST, idx) = 1 AS best
FROM sc
"""

_CUR = formula_sql("cpu_limit_m", "memory_limit_mi", "pods", "rps")
_BIAS_SQL = f"""
{_candidates_sql('window')},
diff AS (SELECT status_id, response_ms AS observed,
           response_ms - ({_CUR['pred_response_ms']}) AS d1, cpu_pct - ({_CUR['pred_cpu_pct']}) AS d2,
           memory_pct - ({_CUR['pred_memory_pct']}) AS d3 FROM unhealthy),
corr AS (SELECT c.status_id, c.idx, c.cpu, c.memory, c.pods, observed,
           {_CF['pred_response_ms']} + d1 AS r1, {_CF['pred_cpu_pct']} + d2 AS r2, {_CF['pred_memory_pct']} + d3 AS r3
         FROM clamped c JOIN diff USING (status_id)),
valid AS (SELECT * FROM corr WHERE r1 IS NOT NULL AND r2 IS NOT NULL AND r3 IS NOT NULL AND r1 <= observed)
"""

BIAS_CORRECT_VALIDATE_SQL = f"""
WITH {_BIAS_SQL}
SELECT status_id, idx, r1 AS corrected_response_ms, r2 AS corrected_cpu_pct, r3 AS corrected_memory_pct FROM valid
"""

BEST_PARAMETERS_WINDOW_SQL = f"""
WITH {_BIAS_SQL}, {_topsis_sql('valid', "presets AS (SELECT 'default' AS preset, 0.5 AS w1, 0.1 AS w2, 0.1 AS w3, 0.1 AS w4, 0.1 AS w5, 0.1 AS w6)")},
{_BEST_SQL}
SELECT b.status_id, b.idx, v.cpu, v.memory, v.pods, b.closeness
FROM best b JOIN valid v ON v.status_id = b.status_id AND v.idx = b.idx
"""

_NOW_MS = formula_sql("s.cpu_limit_m", "s.memory_limit_mi", "s.pods", "s.rps")["pred_response_ms"]
_HORIZONTAL_MS = formula_sql("s.cpu_limit_m", "s.memory_limit_mi", "h.replicas", "s.rps")["pred_response_ms"]

AUTOSCALER_COMPARISON_SQL = f"""
WITH b AS ({BEST_PARAMETERS_HPA_SQL}), h AS ({HPA_REPLICAS_SQL}), t AS ({TARGET_HEALTH_SQL})
SELECT s.namespace, s.service, count(*) AS polls,
  avg(s.cpu_limit_m * s.pods) AS now_cpu_m, avg(s.memory_limit_mi * s.pods) AS now_memory_mi, avg({_NOW_MS}) AS now_response_ms,
  avg(b.cpu * b.pods) AS hybrid_cpu_m, avg(b.memory * b.pods) AS hybrid_memory_mi, avg(b.pred_response_ms) AS hybrid_response_ms,
  avg(s.cpu_limit_m * h.replicas) AS horizontal_cpu_m, avg(s.memory_limit_mi * h.replicas) AS horizontal_memory_mi,
  avg({_HORIZONTAL_MS}) AS horizontal_response_ms
FROM service_status s JOIN t USING (status_id) JOIN h USING (status_id) JOIN b USING (status_id)
WHERE t.state IN ('response', 'cpu', 'memory')
  AND s.cpu_limit_m IS NOT NULL AND s.memory_limit_mi IS NOT NULL AND s.pods IS NOT NULL
GROUP BY s.namespace, s.service
"""
