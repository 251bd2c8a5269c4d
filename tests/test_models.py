"""Model jobs: statistics-based fits against brute-force numpy fits on the same rows, and job smoke runs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from capsight.operators import models as md
from capsight.plans import modelling as mj


def _numpy_rows(spark, sf001):
    rows = mj.dataset_rows(spark, sf001)
    return rows.toPandas()


def test_split_is_repeatable_and_near_75(spark, sf001):
    a = mj.train_test_split(spark, sf001)
    b = mj.train_test_split(spark, sf001).repartition(3)
    assert a.exceptAll(b).count() == 0
    # Hash split of many synthetic keys: share of train within 2 points of 75 %.
    keys = spark.range(5000).select(F.col("id").cast("string").alias("run_id"), F.lit(1).alias("iteration"), F.lit("w").alias("workload"))
    share = keys.select(md.split_column(["run_id", "iteration", "workload"], 1).alias("s")).where("s = 'train'").count() / 5000
    assert abs(share - 0.75) <= 0.02


def test_least_squares_matches_numpy(spark, sf001):
    pdf = _numpy_rows(spark, sf001)
    fitted = {m.target: m for m, _ in mj.fit_linear(mj.dataset_rows(spark, sf001), "least_squares")}
    train = pdf[pdf.split == "train"]
    for target, ycol in md.TARGETS.items():
        d = train.dropna(subset=md.FEATURES + [ycol])
        cols = md.FEATURES + [ycol]
        lo = train[cols].min()
        span = train[cols].max() - lo
        x = ((d[md.FEATURES] - lo[md.FEATURES]) / span[md.FEATURES].replace(0, np.inf)).to_numpy()
        y = ((d[ycol] - lo[ycol]) / (span[ycol] or 1)).to_numpy()
        xa = np.hstack([np.ones((len(x), 1)), x])
        beta, *_ = np.linalg.lstsq(xa, y, rcond=None)
        pred_np = xa @ beta
        pred_sp = xa @ fitted[target].beta
        assert np.allclose(pred_np, pred_sp, atol=1e-6)


def test_bayesian_ridge_batch_equals_single(spark, sf001):
    rows = mj.dataset_rows(spark, sf001)
    fitted = mj.fit_linear(rows, "bayesian_ridge")
    assert all(np.isfinite(m.beta).all() for m, _ in fitted)
    m = md.Moments(10.0, np.eye(5) * 10 + 1, np.arange(5.0), 30.0)
    single = md.fit_bayesian_ridge(m, 1.0, 0.1, 1024.0, 4.0)
    batch = md.fit_bayesian_ridge_batch(m, np.array([1.0]), np.array([0.1]), np.array([1024.0]), np.array([4.0]))[0]
    assert np.allclose(single, batch, atol=1e-6)


def test_model_jobs_run(spark, sf001):
    for job in (mj.least_squares_fit, mj.bayesian_ridge_fit, mj.kernel_regression_fit, mj.minmax_scale,
                mj.model_store, mj.score_all_targets, mj.periodic_retrain, mj.train_all_targets):
        assert job(spark, sf001).count() > 0, job.__name__


def test_scaled_values_in_unit_range_on_train(spark, sf001):
    df = mj.minmax_scale(spark, sf001).where("split = 'train'")
    for c in md.FEATURES:
        lo, hi = df.agg(F.min(c), F.max(c)).first()
        assert lo >= -1e-12 and hi <= 1 + 1e-12


def test_small_grid_search(spark, sf001):
    grid = {"lambda_1": [1.0, 1024.0], "lambda_2": [4.0], "alpha_1": [1.0], "alpha_2": [0.1]}
    df = mj.ridge_search(spark, sf001, grid=grid)
    assert df.count() == 2 * 3


def test_grid_search_keeps_every_setting(spark, sf0001):
    grid = {"lambda_1": [1.0, 4.0, 1024.0], "lambda_2": [1.0, 2.0, 4.0], "alpha_1": [1.0, 2.0], "alpha_2": [0.1]}
    assert mj.ridge_search(spark, sf0001, grid=grid).count() == 18 * 3


def test_search_covers_every_family(spark, sf001):
    rows = mj.grid_search_cv(spark, sf001).collect()
    settings = {a: {str(r.parameters) for r in rows if r.algorithm == a} for a in ("bayesian_ridge", "kernel", "neural")}
    assert [len(s) for s in settings.values()] == [16_900, 10, 20]
    for a in settings:
        best = [r for r in rows if r.algorithm == a and r.rank == 1]
        assert len(best) == 3 and all(r.mean_r2 is not None for r in best)


def _made_up_rows(spark, n=400):
    """Rows of a made-up curved target that a straight line cannot follow."""
    x = np.random.default_rng(3).uniform(0, 1, (n, 4))
    y = 0.5 + 0.5 * np.sin(5 * x[:, 0]) * x[:, 1]
    rows = [("cpu", "train" if i % 4 else "test", "r", i, [*map(float, x[i]), float(y[i])]) for i in range(n)]
    return spark.createDataFrame(rows, "target string, split string, run_id string, iteration int, scaled array<double>")


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_split_and_bounds_are_stored(spark, request, folder):
    base = request.getfixturevalue(folder)
    rows = mj.split_store(spark, base).toPandas()
    assert not rows.duplicated(["target", "run_id", "iteration"]).any()
    expected = {(r.run_id, r.iteration, r.workload): r.split for r in mj.train_test_split(spark, base).collect()}
    assert {(r.run_id, r.iteration, r.split) for r in rows.itertuples()} <= {(k[0], k[1], v) for k, v in expected.items()}
    bounds = mj.scaler_store(spark, base).toPandas().set_index(["target", "column_name"])
    for target, part in rows.groupby("target"):
        train = part[part.split == "train"]
        for i, c in enumerate(mj.STORED_COLUMNS):
            lo, hi = bounds.loc[(target, c)]
            assert (lo, hi) == (train[c].min(), train[c].max())
            assert np.allclose(part["scaled"].str[i] * ((hi - lo) or 1.0) + lo, part[c])


def test_all_families_are_compared(spark, sf001):
    got = mj.compare_models(spark, sf001).toPandas()
    assert len(got) == 12 and got.groupby("target")["train_rows"].nunique().eq(1).all()
    assert got.groupby("target")["best"].sum().eq(1).all() and (got.r2 <= 1).all()
    r2 = got.pivot(index="target", columns="algorithm", values="r2")
    for target, row in r2.iterrows():
        assert row["least_squares"] <= 0.5 or row.min() > 0, r2.to_string()


def test_model_decisions_follow_the_models(spark):
    # Made-up models: response time falls with pods alone, so the setting with most pods wins.
    unit = lambda y: md.Scaler({c: 0.0 for c in [*md.FEATURES, y]}, {c: 1.0 for c in [*md.FEATURES, y]})
    slopes = {"response_time": [900.0, 0, 0, -200.0, 0], "cpu": [50.0, 0, 0, 0, 0], "memory": [50.0, 0, 0, 0, 0]}
    models = [md.Model("least_squares", t, np.array(b), unit(md.TARGETS[t]), y_column=md.TARGETS[t]) for t, b in slopes.items()]
    cands = [(i, 400, 400, p) for i, p in enumerate((1, 4, 2))]
    polls = spark.createDataFrame([(7, 10.0, cands)], "status_id long, rps double, cands array<struct<idx int, cpu int, memory int, pods int>>")
    row = mj.model_decisions(polls, models).first()
    assert (row.status_id, row.pods, row.pred_response_ms) == (7, 4, 100.0)
