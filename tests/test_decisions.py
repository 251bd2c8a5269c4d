"""Capacity-decision jobs against their reference SQL, plus hand-computed examples."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from capsight.config import Thresholds
from capsight.operators import decide as dc
from capsight.plans import decisions as dj
from capsight.testing import assert_same_rows

CASES = [
    (dj.target_health, dj.TARGET_HEALTH_SQL),
    (dj.hpa_replicas, dj.HPA_REPLICAS_SQL),
    (dj.performance_formula, dj.PERFORMANCE_FORMULA_SQL),
    (dj.resource_requests_dim, dj.RESOURCE_REQUESTS_DIM_SQL),
    (dj.non_scalable_override, dj.NON_SCALABLE_OVERRIDE_SQL),
    (dj.suppress_no_change, dj.SUPPRESS_NO_CHANGE_SQL),
    (dj.regression_metrics, dj.REGRESSION_METRICS_SQL),
    (dj.proportional_candidates, dj.PROPORTIONAL_CANDIDATES_SQL),
    (dj.clamp_candidates, dj.CLAMP_CANDIDATES_SQL),
    (dj.horizontal_only_candidates, dj.HORIZONTAL_ONLY_CANDIDATES_SQL),
    (dj.window_candidates, dj.WINDOW_CANDIDATES_SQL),
    (dj.topsis_rank, dj.TOPSIS_RANK_SQL),
    (dj.best_alternative, dj.BEST_ALTERNATIVE_SQL),
    (dj.best_parameters_hpa, dj.BEST_PARAMETERS_HPA_SQL),
    (dj.weighted_sum_rank, dj.WEIGHTED_SUM_RANK_SQL),
    (dj.bias_correct_validate, dj.BIAS_CORRECT_VALIDATE_SQL),
    (dj.best_parameters_window, dj.BEST_PARAMETERS_WINDOW_SQL),
    (dj.unhealthy_periods, dj.UNHEALTHY_PERIODS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    base = request.getfixturevalue(folder)
    assert_same_rows(job(spark, base), sql, base)


def _poll(spark, **kw):
    row = dict(status_id=1, namespace="shop", service="webui", cpu_limit_m=400, memory_limit_mi=400, pods=1,
               rps=40.0, cpu_pct=95.0, memory_pct=60.0, response_ms=900.0)
    row.update(kw)
    schema = ("status_id bigint, namespace string, service string, cpu_limit_m int, memory_limit_mi int, pods int, "
              "rps double, cpu_pct double, memory_pct double, response_ms double")
    return spark.createDataFrame([tuple(row.values())], schema)


def _requests(spark, cpu="100m", memory="200Mi"):
    return dc.resource_requests_dim(
        spark.createDataFrame([("shop-webui", "shop", cpu, memory)], "deployment string, namespace string, cpu string, memory string")
    )


def test_clamped_candidates_example(spark):
    th = Thresholds(max_usage=80.0)
    polls = dj.clamped_polls(_poll(spark), _requests(spark), th)
    got = [(r.cpu, r.memory, r.pods) for r in polls.select(F.inline("cands")).collect()]
    assert got == [(700, 700, 2), (700, 700, 1), (700, 400, 2), (700, 400, 1),
                   (634, 700, 2), (634, 700, 1), (634, 400, 2), (634, 400, 1)]


def test_topsis_example(spark):
    polls = dj.predicted_polls(_poll(spark), _requests(spark))
    ranked = dc.topsis(polls, presets={"default": [0.5, 0.1, 0.1, 0.1, 0.1, 0.1]})
    closeness = [round(r.closeness, 6) for r in ranked.select(F.inline("ranked")).orderBy("idx").collect()]
    assert closeness == [0.747797, 0.39618, 0.779611, 0.358001, 0.641999, 0.220389, 0.60382, 0.252203]
    assert dc.pick_best(ranked, "closeness").first().idx == 2


def test_scaling_round_example(spark):
    polls = _poll(spark).union(_poll(spark, status_id=2, cpu_pct=60.0, response_ms=200.0)).union(_poll(spark, status_id=3, memory_pct=None))
    polls = polls.union(_poll(spark, status_id=4, service="db", memory_pct=95.0, rps=0.0)).withColumn("polled_at", F.current_timestamp())
    rows = {r.status_id: r for r in dj.scaling_round_from(polls, _requests(spark)).collect()}
    assert {i: (r.state, r.healthy) for i, r in rows.items()} == {1: ("response", False), 2: ("ok", True), 3: ("no_data", True), 4: ("response", False)}
    r = rows[1]
    assert (r.current_cpu, r.current_memory, r.current_pods) == (400, 400, 1) and (r.new_cpu, r.new_memory, r.new_pods) == (700, 400, 2)
    formula = dj.predictions(F.lit(700), F.lit(400), F.lit(2), F.lit(40.0))
    assert spark.range(1).select(*formula.values()).first() == (r.pred_response_ms, r.pred_cpu_pct, r.pred_memory_pct)
    assert all(rows[i].new_pods is None and rows[i].pred_cpu_pct is None for i in (2, 3))
    # Without load the formula has no answer: every candidate ranks last, and the first one stands.
    assert rows[4].new_pods is not None and rows[4].pred_cpu_pct is None


@pytest.mark.parametrize("job", [dj.topsis_rank, dj.best_alternative, dj.weighted_sum_rank, dj.scaling_round, dj.best_parameters_window, dj.suppress_no_change])
def test_polls_are_not_shuffled(spark, sf0001, job):
    # The only exchange left removes repeated rows of the small requests table.
    plan = job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert all("status_id" not in line and "deployment" in line for line in shuffles)


def test_formula_example(spark):
    from capsight.functions.formula import predictions

    df = spark.createDataFrame([(400, 400, 1, 40.0), (500, 450, 2, 40.0)], "c int, m int, p int, r double")
    got = df.select(*[v.alias(k) for k, v in predictions(F.col("c"), F.col("m"), F.col("p"), F.col("r")).items()]).collect()
    assert [round(x, 6) for x in got[0]] == [4489.875898, 75.867637, 82.657088]
    assert [round(x, 6) for x in got[1]] == [2769.052684, 54.857827, 69.396915]


def test_hpa_example(spark):
    th = Thresholds(max_usage=80.0, max_pods=4)
    r = dc.hpa_replicas(_poll(spark, pods=2, cpu_pct=95.0, memory_pct=60.0, response_ms=900.0), th).first()
    assert r.replicas == 4 and r.changed


def test_quantity_parsing(spark):
    rows = [("a", "n", "150m", "300Mi"), ("b", "n", "1", "1Gi"), ("c", "n", "0.25", "300M"),
            ("d", "n", " 1", None), ("e", "n", "1.5x", "12Ki")]
    df = spark.createDataFrame(rows, "deployment string, namespace string, cpu string, memory string")
    got = {r.deployment: (r.cpu_m, r.memory_mi) for r in dc.resource_requests_dim(df).collect()}
    assert got == {"a": (150, 300), "b": (1000, 1024), "c": (250, 286), "d": (None, None), "e": (None, None)}
