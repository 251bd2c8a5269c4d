"""Forecasts for new runs and closed-form models against plain least squares."""

from __future__ import annotations

import numpy as np
import pytest

from capsight.plans import forecasts as fc
from capsight.plans import modelling as mj
from capsight.sources.tables import Tables


def made_up_rows(spark):
    """Five runs of six iterations; only from the third run on do all earlier settings vary."""
    rng, rows = np.random.default_rng(3), []
    for run in range(5):
        for i in range(6):
            cpu, memory, pods = int(rng.choice([100, 200, 400])), int(rng.choice([300, 500])) if run else 300, int(rng.choice([1, 2, 3]))
            rows.append(("cpu", f"run{run}", cpu, memory, pods, float(rng.uniform(5, 50)), float(90 - cpu / 10 + rng.normal())))
    return spark.createDataFrame(rows, "target string, run_id string, cpu_limit int, memory_limit int, pods int, rps double, value double")


@pytest.mark.parametrize("folder", ["sf001", "odd", None])
def test_errors_on_new_runs_match_plain_fits(spark, request, folder):
    if folder:
        t = Tables(spark, request.getfixturevalue(folder))
        rows = mj.split_rows(t.derived_metrics, t.experiment_grid, t.test_runs)
    else:
        rows = made_up_rows(spark)
    all_rows = rows.toPandas()
    got = {(r.target, r.run_id): r for r in fc.errors_on_new_runs_from(rows).collect()}
    assert len(got) == len(all_rows.groupby(["target", "run_id"])) > 3
    unique = 0
    for (target, run_id), new in all_rows.groupby(["target", "run_id"]):
        old = all_rows[(all_rows.target == target) & (all_rows.run_id < run_id)]
        r = got[target, run_id]
        assert (r.train_rows, r.test_rows) == (len(old), len(new))
        x, z = (np.c_[np.ones(len(d)), d[fc.SETTINGS].to_numpy(float)] for d in (old, new))
        if len(old):
            assert r.baseline_mse == pytest.approx(((new.value - old.value.mean()) ** 2).mean())
        else:
            assert r.baseline_mse is None
        scaled = x / np.maximum(np.abs(x).max(axis=0, initial=0), 1)
        if len(old) and np.linalg.matrix_rank(scaled) == 5:
            beta = np.linalg.lstsq(x, old.value.to_numpy(), rcond=None)[0]
            assert r.mse == pytest.approx(((new.value - z @ beta) ** 2).mean(), rel=1e-5)
            unique += 1
        else:
            assert r.mse is None
    assert unique == (0 if folder else 3)


def test_best_formula_matches_leaving_each_iteration_out(spark, monkeypatch):
    monkeypatch.setattr(fc, "CHUNK_ROWS", 7)  # several chunks for one deployment
    rng = np.random.default_rng(8)
    settings = np.c_[rng.choice([100, 200, 300, 500], 24), rng.choice([200, 400, 600], 24), np.ones(24), rng.choice([10, 20, 40, 80], 24)].astype(float)
    value = 900 - 70 * np.log2(settings[:, 0]) + 5 * np.log2(settings[:, 3]) ** 2 + rng.normal(0, 0.5, 24)
    rows = [("n", "n-a", "cpu", float(v), *map(float, s)) for v, s in zip(value, settings)]
    rows += [("n", "n-b", "cpu", 1.0, 2.0, 2.0, 2.0, 2.0), ("n", "n-b", "cpu", 3.0, 2.0, 4.0, 2.0, 2.0), ("n", "n-c", "cpu", 1.0, 2.0, 2.0, 2.0, 2.0)]
    df = spark.createDataFrame(rows, "namespace string, deployment string, target string, value double, cpu double, memory double, pods double, rps double")
    got = {r.deployment: r for r in fc.best_formulas(df).collect()}

    def left_out(terms):
        x = np.c_[np.ones(24), *[np.log2(settings[:, fc.PARAMETERS.index(p)]) ** e for p, e in terms]]
        errors = []
        for i in range(24):
            rest = np.arange(24) != i
            if np.linalg.matrix_rank(x[rest]) < x.shape[1]:
                return np.inf
            errors.append((value[i] - x[i] @ np.linalg.lstsq(x[rest], value[rest], rcond=None)[0]) ** 2)
        return np.mean(errors)

    errors = {tuple(fc.TERMS[t] for t in f): left_out([fc.TERMS[t] for t in f]) for f in fc.formulas()}
    assert len(errors) == 256
    r = got["n-a"]
    assert r.error == pytest.approx(min(errors.values()), rel=1e-6) and r.iterations == 24
    used = tuple((p, r[f"{p}_exponent"]) for p in fc.PARAMETERS if r[f"{p}_exponent"] is not None)
    assert errors[used] == pytest.approx(r.error, rel=1e-6) and r.pods_factor is None and r.cpu_factor < 0
    # Two iterations leave only the constant: each is predicted by the other one.
    assert (got["n-b"].error, got["n-b"].constant, got["n-b"].memory_factor) == (4.0, 2.0, None) and "n-c" not in got
