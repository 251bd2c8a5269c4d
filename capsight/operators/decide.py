"""Capacity decisions for many status polls at once.

Every poll is independent. Its candidate settings (12 proportional candidates,
at most 80 window candidates) are built as a bounded array column of the poll's
own row: generating, clamping, de-duplicating, predicting and ranking them are higher-order
array expressions. Neither polls nor candidates are shuffled, however skewed the services are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from capsight.config import CRITERIA, WEIGHT_PRESETS, Thresholds
from capsight.functions.columns import cpu_millicores, memory_mebibytes
from capsight.functions.formula import predictions

# Service names marking stateful databases or brokers that must not be scaled out.
NON_SCALABLE_MARKERS = ["mysql", "mongodb", "redis", "rabbitmq"]

CAND_FIELDS = ["cpu", "memory", "pods"]


# --- health and replica rules --------------------------------------------------------------


def health_state(th: Thresholds = Thresholds()) -> Column:
    """First failing rule of a poll: no_data, response, cpu, memory, else ok."""
    cpu, mem, resp = F.col("cpu_pct"), F.col("memory_pct"), F.col("response_ms")
    missing = F.lit(False)
    for c in (cpu, mem, resp):
        missing = missing | c.isNull() | (c == 0)
    def inside(c: Column) -> Column:
        return (c > th.min_usage) & (c < th.max_usage)

    return (
        F.when(missing, "no_data")
        .when(resp > th.target_response_ms, "response")
        .when(~inside(cpu), "cpu")
        .when(~inside(mem), "memory")
        .otherwise("ok")
    )


def target_health(status: DataFrame, th: Thresholds = Thresholds()) -> DataFrame:
    state = health_state(th)
    return status.select(
        "status_id", state.alias("state"), state.isin("ok", "no_data").alias("healthy")
    )


def replicas_needed(th: Thresholds = Thresholds()) -> Column:
    """Replicas so that cpu, memory and response time reach their targets, capped at max_pods; NULL on missing input."""
    p = F.col("pods")
    parts = [
        F.ceil(p * F.col("cpu_pct") / th.avg_usage),
        F.ceil(p * F.col("memory_pct") / th.avg_usage),
        F.ceil(p * F.col("response_ms") / th.target_response_ms),
    ]
    all_present = p.isNotNull() & F.col("cpu_pct").isNotNull() & F.col("memory_pct").isNotNull() & F.col(
        "response_ms"
    ).isNotNull()
    return F.when(all_present, F.least(F.lit(th.max_pods), F.greatest(*parts))).cast("int")


def non_scalable(service: Column) -> Column:
    marked = F.lit(False)
    for m in NON_SCALABLE_MARKERS:
        marked = marked | service.contains(m)
    return marked


def hpa_replicas(status: DataFrame, th: Thresholds = Thresholds()) -> DataFrame:
    """Replicas needed so that cpu, memory and response time reach their targets, capped at max_pods."""
    replicas = replicas_needed(th)
    return status.select("status_id", replicas.alias("replicas"), (replicas != F.col("pods")).alias("changed"))


def replicas_or_one(th: Thresholds = Thresholds()) -> Column:
    """Replicas needed, but always one for services whose name marks a database or broker (case-sensitive)."""
    return F.when(non_scalable(F.col("service")), F.lit(1)).otherwise(replicas_needed(th)).cast("int")


def changed_replicas(status: DataFrame, th: Thresholds = Thresholds()) -> DataFrame:
    """Polls whose decision changes the replica count (a poll without pods counts as changed)."""
    decided = status.select("status_id", "namespace", "service", "polled_at", "pods", replicas_or_one(th).alias("replicas"))
    return decided.where(F.col("replicas").isNotNull() & ~F.col("replicas").eqNullSafe(F.col("pods")))


# --- resource requests ---------------------------------------------------------------------


def resource_requests_dim(requests: DataFrame) -> DataFrame:
    """Parsed requests per (namespace, deployment): cpu in millicores, memory in MiB."""
    return requests.select(
        "namespace", "deployment", cpu_millicores(F.col("cpu")).alias("cpu_m"), memory_mebibytes(F.col("memory")).alias("memory_mi")
    )


def with_requests(status: DataFrame, requests_dim: DataFrame) -> DataFrame:
    """Attach each poll's parsed requests (0 when missing).

    The requests table holds one row per deployment and does not grow with the
    telemetry, so it is broadcast; copies of a row are removed first.
    """
    dim = requests_dim.distinct().select(
        F.col("namespace").alias("_req_ns"), F.col("deployment").alias("_req_dep"), "cpu_m", "memory_mi"
    )
    j = status.join(
        F.broadcast(dim),
        (F.col("namespace") == F.col("_req_ns"))
        & (F.concat(F.col("namespace"), F.lit("-"), F.col("service")) == F.col("_req_dep")),
        "left",
    )
    return j.withColumns(
        {"req_cpu": F.coalesce(F.col("cpu_m"), F.lit(0)), "req_memory": F.coalesce(F.col("memory_mi"), F.lit(0))}
    ).drop("_req_ns", "_req_dep", "cpu_m", "memory_mi")


# --- candidate arrays ----------------------------------------------------------------------


def _current(th: Thresholds) -> dict[str, Column]:
    return {
        "cpu": F.coalesce(F.col("cpu_limit_m"), F.lit(th.default_cpu)),
        "memory": F.coalesce(F.col("memory_limit_mi"), F.lit(th.default_memory)),
        "pods": F.coalesce(F.col("pods"), F.lit(th.default_pods)),
    }


def _ceil_int(c: Column) -> Column:
    return F.ceil(c).cast("int")


def _cross(cpu_list: Column, mem_list: Column, pod_list: Column) -> Column:
    """All (cpu, memory, pods) combinations in nested order, tagged with their position ``cand``."""
    n_mem, n_pod = F.size(mem_list), F.size(pod_list)
    return F.flatten(
        F.transform(
            cpu_list,
            lambda x, i: F.flatten(
                F.transform(
                    mem_list,
                    lambda y, j: F.transform(
                        pod_list,
                        lambda z, k: F.struct(
                            (i * n_mem * n_pod + j * n_pod + k).alias("cand"),
                            x.alias("cpu"),
                            y.alias("memory"),
                            z.alias("pods"),
                        ),
                    ),
                )
            ),
        )
    )


def proportional_lists(th: Thresholds = Thresholds(), horizontal: bool = False) -> dict[str, Column]:
    cur = _current(th)
    a = F.col("response_ms") / th.target_response_ms
    b = F.col("cpu_pct") / th.avg_usage
    g = F.col("memory_pct") / th.avg_usage
    pods = F.array(_ceil_int(cur["pods"] * a), _ceil_int(cur["pods"] * b), _ceil_int(cur["pods"] * g))
    if horizontal:
        return {"cpu": F.array(cur["cpu"]), "memory": F.array(cur["memory"]), "pods": pods}
    return {
        "cpu": F.array(_ceil_int(cur["cpu"] * a), _ceil_int(cur["cpu"] * b)),
        "memory": F.array(_ceil_int(cur["memory"] * a), _ceil_int(cur["memory"] * g)),
        "pods": pods,
    }


def window_lists(th: Thresholds = Thresholds()) -> dict[str, Column]:
    cur = _current(th)
    w, s = th.window, th.step
    return {
        "cpu": F.sequence(cur["cpu"] - w * s, cur["cpu"] + (w - 1) * s, F.lit(s)),
        "memory": F.sequence(cur["memory"] - w * s, cur["memory"] + (w - 1) * s, F.lit(s)),
        "pods": F.sequence(cur["pods"] - w, cur["pods"] + w, F.lit(1)),
    }


def candidate_array(lists: dict[str, Column]) -> Column:
    return _cross(lists["cpu"], lists["memory"], lists["pods"])


def clamp_dedupe(cands: Column, th: Thresholds = Thresholds()) -> Column:
    """Clamp candidates into resource bounds, then drop repeats keeping first-occurrence order.

    cpu is raised to its request, then capped; memory is capped, then raised to its
    request; pods stay within [1, max_pods]. ``array_distinct`` keeps the first
    occurrence of each (cpu, memory, pods), so the position in the result is ``idx``.
    """
    clamped = F.transform(
        cands,
        lambda x: F.struct(
            F.least(F.greatest(x["cpu"], F.col("req_cpu")), F.lit(th.max_resource)).alias("cpu"),
            F.greatest(F.least(x["memory"], F.lit(th.max_resource)), F.col("req_memory")).alias("memory"),
            F.least(F.greatest(x["pods"], F.lit(1)), F.lit(th.max_pods)).alias("pods"),
        ),
    )
    return F.array_distinct(clamped)


def with_predictions(cands: Column, rps: Column) -> Column:
    """Attach closed-form predictions and the position ``idx`` to each candidate."""
    return F.transform(
        cands,
        lambda x, i: F.struct(
            i.alias("idx"),
            x["cpu"].alias("cpu"),
            x["memory"].alias("memory"),
            x["pods"].alias("pods"),
            *[v.alias(k) for k, v in predictions(x["cpu"], x["memory"], x["pods"], rps).items()],
        ),
    )


# --- ranking -------------------------------------------------------------------------------
#
# A ranking turns the array of a poll's candidates into one array per weight preset, whose elements also have
# their score. Norms, bounds and scores are separate projections, so each is computed once per poll.


def candidate_arrays(rows: DataFrame, key: str = "status_id") -> DataFrame:
    """Candidates that were scored as rows, back in one array ``scored`` per poll."""
    fields = [c for c in rows.columns if c != key]
    return rows.groupBy(key).agg(F.array_sort(F.collect_list(F.struct("idx", *[c for c in fields if c != "idx"]))).alias("scored"))


def _preset_rows(presets: dict[str, list[float]]) -> Column:
    """Literal array of (preset, weights) structs; exploding it repeats each poll once per preset."""
    return F.array(
        *[
            F.struct(F.lit(name).alias("preset"), F.array(*[F.lit(float(w)) for w in ws]).alias("weights"))
            for name, ws in presets.items()
        ]
    )


def _values(arr: str, field: str) -> Column:
    return F.transform(arr, lambda x: x[field].cast("double"))


def topsis(
    polls: DataFrame,
    arr: str = "scored",
    presets: dict[str, list[float]] = WEIGHT_PRESETS,
    criteria=CRITERIA,
    key: str = "status_id",
    keep: tuple[str, ...] = ("cpu", "memory", "pods"),
) -> DataFrame:
    """Closeness of every candidate in ``arr`` to the ideal, per weight preset (TOPSIS, vector normalisation).

    Each criterion is divided by the Euclidean norm of its values over the poll's
    candidates and weighted; the ideal (anti-ideal) takes the best (worst) weighted
    value of each criterion; closeness = d- / (d+ + d-), NULL for 0/0.
    Returns (key, preset, ranked); ``ranked`` has each candidate's idx, ``keep`` fields and closeness.
    """
    values = {c: _values(arr, c) for c, _ in criteria}
    p = polls.select(key, F.col(arr).alias("_c"), *[v.alias(f"_v_{c}") for c, v in values.items()])
    # The explode also keeps Spark from moving these into the lambdas below, where they would run once per candidate.
    scalars = [F.sqrt(F.aggregate(f"_v_{c}", F.lit(0.0), lambda s, x: s + F.coalesce(x * x, F.lit(0.0)))).alias(f"_n_{c}") for c in values]
    for c, larger_better in criteria:
        hi, lo = F.array_max(f"_v_{c}"), F.array_min(f"_v_{c}")
        scalars += [(hi if larger_better else lo).alias(f"_best_{c}"), (lo if larger_better else hi).alias(f"_worst_{c}")]
    p = p.select("*", *scalars).select("*", F.explode(_preset_rows(presets)).alias("_p"))

    def dist(which: str, i: Column) -> Column:
        sq = F.lit(0.0)
        for k, c in enumerate(values):
            d = F.col("_p.weights")[k] * F.try_divide(F.get(f"_v_{c}", i) - F.col(f"_{which}_{c}"), F.col(f"_n_{c}"))
            sq = sq + d * d
        return F.sqrt(sq)

    apart = F.transform("_c", lambda x, i: F.struct(dist("best", i).alias("best"), dist("worst", i).alias("worst")))
    p = p.select(key, F.col("_p.preset").alias("preset"), "_c", apart.alias("_d"))

    def ranked(x: Column, i: Column) -> Column:
        d = F.get("_d", i)
        return F.struct(x["idx"].alias("idx"), *[x[k].alias(k) for k in keep], F.try_divide(d["worst"], d["best"] + d["worst"]).alias("closeness"))

    return p.select(key, "preset", F.transform("_c", ranked).alias("ranked"))


def weighted_sum(
    polls: DataFrame, arr: str = "scored", presets: dict[str, list[float]] = WEIGHT_PRESETS, criteria=CRITERIA, key: str = "status_id"
) -> DataFrame:
    """Weighted sum of sum-normalised criteria per candidate and preset.

    Minimised criteria enter as 1/x (x = 0 gives NULL); each criterion is divided by
    its sum over the poll's candidates; NULL terms count 0. Returns (key, preset, ranked) with idx and score.
    """
    values = {c: _values(arr, c) if larger_better else F.transform(_values(arr, c), lambda x: F.try_divide(F.lit(1.0), x)) for c, larger_better in criteria}
    p = polls.select(key, F.col(arr).alias("_c"), *[v.alias(f"_v_{c}") for c, v in values.items()])
    sums = {c: F.aggregate(f"_v_{c}", F.lit(0.0), lambda s, x: s + F.coalesce(x, F.lit(0.0))) for c in values}
    p = p.select("*", *[s.alias(f"_s_{c}") for c, s in sums.items()], F.explode(_preset_rows(presets)).alias("_p"))

    def ranked(x: Column, i: Column) -> Column:
        score = F.lit(0.0)
        for k, c in enumerate(values):
            score = score + F.col("_p.weights")[k] * F.coalesce(F.try_divide(F.get(f"_v_{c}", i), F.col(f"_s_{c}")), F.lit(0.0))
        return F.struct(x["idx"].alias("idx"), score.alias("score"))

    return p.select(key, F.col("_p.preset").alias("preset"), F.transform("_c", ranked).alias("ranked"))


def _best(score: str) -> Column:
    """The candidate of ``ranked`` with the highest score rounded to 9 decimals, then the lowest idx; NULL scores come last."""
    keyed = F.transform("ranked", lambda x: F.struct(F.coalesce(F.round(x[score], 9), F.lit(-1.0e300)).alias("k"), (-x["idx"]).alias("i"), x.alias("x")))
    return F.array_max(keyed)["x"]


def pick_best(ranked: DataFrame, score: str, key: str = "status_id") -> DataFrame:
    """The highest-scored candidate per (key, preset), with its fields as columns; NULLs for polls without candidates."""
    return ranked.select(key, "preset", _best(score).alias("_b")).select(key, "preset", "_b.*")


def ranked_rows(ranked: DataFrame, *columns: str) -> DataFrame:
    """One row per candidate: the named columns of ``ranked`` and the candidate's fields.

    An outer generator, since Spark puts a filter on the array's size before any other one and would rank twice.
    """
    return ranked.select(*columns, F.inline_outer("ranked"))


def flag_best(ranked: DataFrame, score: str, key: str = "status_id") -> DataFrame:
    """One row per candidate with its fields and ``best``: whether it has the highest score of its (key, preset)."""
    rows = ranked_rows(ranked.select(key, "preset", _best(score)["idx"].alias("_best"), "ranked"), key, "preset", "_best")
    return rows.withColumn("best", F.col("idx") == F.col("_best")).drop("_best")
