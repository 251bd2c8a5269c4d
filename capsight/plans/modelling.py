"""Model jobs: split, scaling, least squares, evidence-maximising ridge, kernel and neural regression,
cross-validated search, training of all targets, model store, scoring and periodic refits.

Training rows are the per-iteration dataset rows of dataset runs (features cpu
limit, memory limit, pods, observed rps; targets response time, cpu %,
memory %). Each job reads the tables and returns a DataFrame.
"""

from __future__ import annotations

import itertools
import logging
import os

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from capsight.operators import decide as dc
from capsight.operators import models as md
from capsight.operators import regressors as rg
from capsight.operators import wrangle as wr
from capsight.plans.datasets import training_dataset
from capsight.plans.decisions import PREDICTED, SETTING, _requests, _status, best_settings, clamped_polls
from capsight.session import checkpoint_dir, path_exists, scratch_path
from capsight.sources.tables import Tables

log = logging.getLogger(__name__)

KEYS = ["run_id", "iteration", "workload"]
Y_COLUMNS = list(md.TARGETS.values())
RESULT_SCHEMA = (
    "algorithm string, target string, n_train bigint, n_test bigint, coefficients array<double>, "
    "train_mse double, train_r2 double, test_mse double, test_r2 double"
)


def dataset_rows(spark: SparkSession, base_dir: str, seed: int = 1) -> DataFrame:
    """Training rows of dataset runs with their repeatable train/test split."""
    t = Tables(spark, base_dir)
    runs = t.test_runs.where(F.col("kind") == "dataset")
    rows = training_dataset(t.derived_metrics, t.telemetry_samples, t.experiment_grid, runs)
    return rows.select(*KEYS, md.split_column(KEYS, seed).alias("split"), *md.FEATURES, *Y_COLUMNS)


def checkpointed_rows(spark: SparkSession, base_dir: str, seed: int = 1) -> DataFrame:
    """Dataset rows written once to the session's checkpoint folder.

    Fits that read the rows many times (per target, per epoch, per fold, for test
    scores) start from this small written table instead of re-running the dataset
    build over the raw tables for every action; a lost executor recomputes nothing
    upstream of it.
    """
    checkpoint_dir(spark)
    return dataset_rows(spark, base_dir, seed).checkpoint(eager=True)


# --- split and scaling ---------------------------------------------------------------------


def train_test_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """75/25 split of the per-(run, iteration, workload) rows of dataset runs by a seeded hash of the key."""
    t = Tables(spark, base_dir)
    runs = t.test_runs.where(F.col("kind") == "dataset")
    derived = t.derived_metrics.join(runs.select("run_id"), "run_id", "left_semi")
    rows = wr.mean_per_iteration_workload(derived, runs).select(*KEYS)
    return rows.withColumn("split", md.split_column(KEYS, 1))


def _scaler(rows: DataFrame, columns: list[str]) -> md.Scaler:
    row = rows.where(F.col("split") == "train").agg(*md.scaler_aggs(columns)).first().asDict()
    return md.Scaler.from_row(row, columns)


def minmax_scale(spark: SparkSession, base_dir: str) -> DataFrame:
    """Features and targets scaled to [0, 1] with bounds fitted on the training rows only."""
    rows = dataset_rows(spark, base_dir)
    cols = md.FEATURES + Y_COLUMNS
    bounds = rows.where(F.col("split") == "train").agg(*md.scaler_aggs(cols)).withColumn("_k", F.lit(0))
    # The bounds are one global row: a bounded broadcast.
    j = rows.withColumn("_k", F.lit(0)).join(F.broadcast(bounds), "_k")

    def scaled(c: str):
        lo, hi = F.col(f"{c}__min"), F.col(f"{c}__max")
        return F.when(hi == lo, F.lit(0.0)).otherwise((F.col(c).cast("double") - lo) / (hi - lo)).alias(c)

    return j.select(*KEYS, "split", *[scaled(c) for c in cols])


# --- linear fits from sufficient statistics ------------------------------------------------


def fit_linear(rows: DataFrame, algorithm: str = "bayesian_ridge", params: dict | None = None) -> list[tuple[md.Model, dict]]:
    """Fit one linear model per target from one aggregate pass (train and test statistics together)."""
    if algorithm not in ("least_squares", "bayesian_ridge"):
        raise ValueError(f"{algorithm!r} is not a linear model; choose least_squares or bayesian_ridge")
    cols = md.FEATURES + Y_COLUMNS
    stats = rows.groupBy("split").agg(*md.scaler_aggs(cols), *md.moment_aggs(md.FEATURES, Y_COLUMNS)).collect()
    by_split = {r["split"]: r.asDict() for r in stats}
    train, test = by_split.get("train", {}), by_split.get("test", {})
    scaler = md.Scaler.from_row(train, cols)
    p = len(md.FEATURES)
    x_lo = np.array([scaler.lo[f] for f in md.FEATURES])
    x_span = np.array([scaler.span[f] for f in md.FEATURES])
    out = []
    for target, ycol in md.TARGETS.items():
        m_tr = md.Moments.from_row(train, ycol, p).scaled(x_lo, x_span, scaler.lo[ycol], scaler.span[ycol])
        m_te = md.Moments.from_row(test, ycol, p).scaled(x_lo, x_span, scaler.lo[ycol], scaler.span[ycol])
        if algorithm == "least_squares":
            beta = md.fit_least_squares(m_tr)
        else:
            beta = md.fit_bayesian_ridge(m_tr, **(params or md.BAYES_PRIORS))
        tr_mse, tr_r2 = md.metrics(m_tr, beta, scaler.span[ycol])
        te_mse, te_r2 = md.metrics(m_te, beta, scaler.span[ycol])
        model = md.Model(algorithm, target, beta, scaler, list(md.FEATURES), ycol)
        out.append((model, dict(n_train=int(m_tr.n), n_test=int(m_te.n), train_mse=tr_mse, train_r2=tr_r2,
                                test_mse=te_mse, test_r2=te_r2)))
    return out


def _results(spark: SparkSession, fitted: list[tuple[md.Model, dict]]) -> DataFrame:
    rows = [
        (m.algorithm, m.target, s["n_train"], s["n_test"], [float(b) for b in m.beta], s["train_mse"], s["train_r2"],
         s["test_mse"], s["test_r2"])
        for m, s in fitted
    ]
    return spark.createDataFrame(rows, RESULT_SCHEMA)


def least_squares_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ordinary least squares with intercept per target (scaled features), with train and test MSE and R2."""
    return _results(spark, fit_linear(dataset_rows(spark, base_dir), "least_squares"))


def bayesian_ridge_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Evidence-maximising ridge per target with priors alpha (1, 0.1) and lambda (1024, 4)."""
    return _results(spark, fit_linear(dataset_rows(spark, base_dir), "bayesian_ridge"))


# --- stored split, bounds and model families ---------------------------------------------------

STORED_COLUMNS = ["cpu_limit", "memory_limit", "pods", "rps", "value"]
SPLIT_SCHEMA = (
    "target string, split string, run_id string, iteration int, cpu_limit int, memory_limit int, pods int, rps double, "
    "value double, scaled array<double>"
)
BOUNDS_SCHEMA = "target string, column_name string, min_value double, max_value double"


def split_rows(derived: DataFrame, grid: DataFrame, runs: DataFrame) -> DataFrame:
    """One row per target and iteration of the dataset runs: setting, observed load, value and train or test."""
    runs = runs.where(F.col("kind") == "dataset")
    own = runs.select("run_id", wr.dash_token(F.col("deployment"), 1).alias("workload"))
    means = wr.mean_per_iteration_workload(derived.join(own.select("run_id"), "run_id", "left_semi"), runs)
    targets = F.array(*[F.struct(F.lit(t).alias("target"), F.col(t).alias("value")) for t in md.TARGETS])
    measured = means.join(own, ["run_id", "workload"]).select(
        "run_id", "iteration", md.split_column(KEYS, 1).alias("split"), "rps", targets.alias("_targets")
    )
    settings = wr.variation_for_runs(grid, runs).select(
        "run_id", "iteration", F.col("cpu").alias("cpu_limit"), F.col("memory").alias("memory_limit"), "pods"
    )
    rows = measured.join(settings, ["run_id", "iteration"])
    return rows.select(*[c for c in rows.columns if c != "_targets"], F.inline("_targets")).dropna(subset=STORED_COLUMNS)


def training_bounds(rows: DataFrame) -> DataFrame:
    """Smallest and largest feature and target values over each target's training rows."""
    columns = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in STORED_COLUMNS])
    values = rows.where("split = 'train'").select("target", F.inline(columns))
    return values.groupBy("target", "column_name").agg(F.min("v").alias("min_value"), F.max("v").alias("max_value"))


def write_split_store(spark: SparkSession, base_dir: str, store: str) -> None:
    """Write ``rows`` (by target and split, scaled) and ``scalers`` (the bounds) below ``store``."""
    t = Tables(spark, base_dir)
    checkpoint_dir(spark)
    rows = split_rows(t.derived_metrics, t.experiment_grid, t.test_runs).checkpoint()
    training_bounds(rows).write.parquet(os.path.join(store, "scalers"))
    # At most five bounds for each of the three targets: safe to broadcast.
    bounds = read_bounds(spark, store).groupBy("target").agg(
        F.map_from_entries(F.collect_list(F.struct("column_name", F.struct("min_value", "max_value")))).alias("_b")
    )

    def scaled(c: str):
        lo, hi = F.col("_b")[c]["min_value"], F.col("_b")[c]["max_value"]
        return (F.col(c).cast("double") - lo) / F.when(hi > lo, hi - lo).otherwise(1.0)

    scaled_rows = rows.join(F.broadcast(bounds), "target", "left").withColumn(
        "scaled", F.when(F.col("_b").isNotNull(), F.array(*[scaled(c) for c in STORED_COLUMNS]))
    )
    scaled_rows.drop("_b").write.partitionBy("target", "split").parquet(os.path.join(store, "rows"))


def read_split(spark: SparkSession, store: str) -> DataFrame:
    columns = [c.split()[0] for c in SPLIT_SCHEMA.split(", ")]
    return spark.read.schema(SPLIT_SCHEMA).parquet(os.path.join(store, "rows")).select(*columns)


def read_bounds(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.schema(BOUNDS_SCHEMA).parquet(os.path.join(store, "scalers"))


def split_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store each target's rows with their 75/25 split, so that later training and scoring use the same rows."""
    store = scratch_path(spark, "models")
    write_split_store(spark, base_dir, store)
    return read_split(spark, store)


def scaler_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the bounds that scale each target's features and values next to its fitted models."""
    store = scratch_path(spark, "models")
    write_split_store(spark, base_dir, store)
    store_families(spark, store, {"least_squares": rg.fit_family(read_split(spark, store), "least_squares")})
    return read_bounds(spark, store)


def store_families(spark: SparkSession, store: str, fitted: dict[str, dict[str, np.ndarray]]) -> None:
    """Save fitted weights as models, each with the stored bounds of its target."""
    bounds = {(r["target"], r["column_name"]): r for r in read_bounds(spark, store).collect()}
    models = []
    for algorithm, targets in fitted.items():
        for target, weights in targets.items():
            names = [*md.FEATURES, md.TARGETS[target]]
            known = {n: bounds[target, c] for n, c in zip(names, STORED_COLUMNS)}
            lo = {n: b["min_value"] for n, b in known.items()}
            span = {n: (b["max_value"] - b["min_value"]) or 1.0 for n, b in known.items()}
            models.append(md.Model(algorithm, target, weights, md.Scaler(lo, span), list(md.FEATURES), names[-1]))
    save_models(spark, models, os.path.join(store, "models"))


def _compared(spark: SparkSession, store: str) -> tuple[dict[str, dict[str, np.ndarray]], list[dict]]:
    """Every family fitted on the stored training rows, and one result per family and target."""
    rows = read_split(spark, store)
    fitted = {a: rg.fit_family(rows, a) for a in rg.FAMILIES}
    scores = {(r["algorithm"], r["target"]): r for r in rg.errors(rows.where("split = 'test'"), fitted).collect()}
    sizes = {(r["target"], r["split"]): r["count"] for r in rows.groupBy("target", "split").count().collect()}
    results = []
    for target in md.TARGETS:
        found = []
        for a in sorted(rg.FAMILIES):
            s = scores.get((a, target))
            found.append(dict(
                algorithm=a, target=target, train_rows=sizes.get((target, "train"), 0), test_rows=sizes.get((target, "test"), 0),
                mse=s and s["mse"], r2=s and s["r2"], best=False,
            ))
        ranked = [f for f in found if f["r2"] is not None]
        if ranked:
            max(ranked, key=lambda f: f["r2"])["best"] = True  # the first of equals
        results += found
    return fitted, results


def compare_models(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train every model family on the same rows and compare their errors on the rows held out."""
    store = scratch_path(spark, "models")
    write_split_store(spark, base_dir, store)
    schema = "algorithm string, target string, train_rows bigint, test_rows bigint, mse double, r2 double, best boolean"
    return spark.createDataFrame(_compared(spark, store)[1], schema)


def model_scaling_decisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Best setting of every unhealthy poll, judged by the family that predicts each target best on held-out rows."""
    store = scratch_path(spark, "models")
    write_split_store(spark, base_dir, store)
    fitted, results = _compared(spark, store)
    store_families(spark, store, fitted)
    best = {r["target"]: r["algorithm"] for r in results if r["best"]}
    models = []
    for target in md.TARGETS:
        models += load_models(spark, os.path.join(store, "models"), best.get(target, "least_squares"), (target,))
    return model_decisions(clamped_polls(_status(spark, base_dir), _requests(spark, base_dir)), models)


def model_decisions(polls: DataFrame, models: list[md.Model]) -> DataFrame:
    """The candidate of each poll that is closest to the ideal by the models' predictions (none: NULL)."""
    rows = score_candidates(polls, models)
    for c in PREDICTED:
        if c not in rows.columns:
            rows = rows.withColumn(c, F.lit(None).cast("double"))
    return best_settings(dc.candidate_arrays(rows.select("status_id", "idx", *SETTING, *PREDICTED))).select("status_id", *SETTING, *PREDICTED, "closeness")


def _family_fit(spark: SparkSession, base_dir: str, algorithm: str) -> DataFrame:
    store = scratch_path(spark, "models")
    write_split_store(spark, base_dir, store)
    rows = read_split(spark, store)
    fitted = rg.fit_family(rows, algorithm)
    store_families(spark, store, {algorithm: fitted})
    weights = spark.createDataFrame([(t, w.tolist()) for t, w in fitted.items()], "target string, coefficients array<double>")
    scores = rg.errors(rows, {algorithm: fitted}).groupBy("algorithm", "target").agg(*[
        F.max(F.when(F.col("split") == part, F.col(c))).alias(name)
        for part in ("train", "test") for c, name in (("n", f"n_{part}"), ("mse", f"{part}_mse"), ("r2", f"{part}_r2"))
    ])
    return scores.join(weights, "target")


def kernel_regression_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Epsilon-insensitive RBF kernel regression per target, with its errors in scaled units."""
    return _family_fit(spark, base_dir, "kernel")


def neural_regression_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-hidden-layer tanh network per target, with its errors in scaled units."""
    return _family_fit(spark, base_dir, "neural")


# --- cross-validated search ----------------------------------------------------------------

# Search grid of the ridge priors: lambda_1 and lambda_2 are 2^-2 .. 2^10 (13 values),
# alpha_1 and alpha_2 are 0.1 .. 1.0 in steps of 0.1 (10 values).
RIDGE_GRID = {
    "lambda_1": [2.0 ** e for e in range(-2, 11)],
    "lambda_2": [2.0 ** e for e in range(-2, 11)],
    "alpha_1": [round(0.1 * i, 1) for i in range(1, 11)],
    "alpha_2": [round(0.1 * i, 1) for i in range(1, 11)],
}


def grid_search_cv(spark: SparkSession, base_dir: str, folds: int = 5) -> DataFrame:
    """Cross-validated search of the settings of the ridge, kernel and neural families per target, scored by mean R2.

    ``rank`` orders the settings of a family and target; those that a second heat trained longer (``effort``) come first.
    """
    store = scratch_path(spark, "models")
    write_split_store(spark, base_dir, store)
    train = read_split(spark, store).where("split = 'train'").withColumn("fold", md.fold_column(["run_id", "iteration"], folds))
    found = [r for algorithm in rg.SEARCHED for r in rg.search_family(train, algorithm, folds)]
    schema = "algorithm string, target string, parameters map<string,double>, mean_r2 double, folds long, effort int"
    columns = [c.split()[0] for c in schema.split(", ")]
    searched = spark.createDataFrame([tuple(r[c] for c in columns) for r in found], schema)
    ridge = ridge_search(spark, base_dir, folds)
    names = F.create_map(*[x for k in RIDGE_GRID for x in (F.lit(k), F.col(k))])
    both = ridge.select(F.lit("bayesian_ridge").alias("algorithm"), "target", names.alias("parameters"), "mean_r2", F.col("folds").cast("long"), F.lit(1).alias("effort"))
    order = Window.partitionBy("algorithm", "target").orderBy(F.desc("effort"), F.col("mean_r2").desc_nulls_last(), F.map_values("parameters"))
    return both.unionByName(searched).withColumn("rank", F.row_number().over(order))


def ridge_search(spark: SparkSession, base_dir: str, folds: int = 5, grid: dict | None = None) -> DataFrame:
    """Five-fold cross-validated search of the ridge priors per target, scored by mean R2.

    Fold statistics come from one aggregate grouped by fold. The parameter grid
    is a DataFrame spread over tasks; each task fits its settings on every
    training-fold combination (sums of the other folds) and scores the held-out
    fold, all from the small fold statistics shipped with the task.
    """
    grid = grid or RIDGE_GRID
    rows = checkpointed_rows(spark, base_dir)
    train = rows.where(F.col("split") == "train").withColumn("fold", md.fold_column(KEYS, folds))
    cols = md.FEATURES + Y_COLUMNS
    scaler = _scaler(rows, cols)
    stats = {r["fold"]: r.asDict() for r in train.groupBy("fold").agg(*md.moment_aggs(md.FEATURES, Y_COLUMNS)).collect()}
    p = len(md.FEATURES)
    x_lo = np.array([scaler.lo[f] for f in md.FEATURES])
    x_span = np.array([scaler.span[f] for f in md.FEATURES])
    fold_moments = {
        ycol: [
            md.Moments.from_row(stats.get(k, {}), ycol, p).scaled(x_lo, x_span, scaler.lo[ycol], scaler.span[ycol])
            for k in range(folds)
        ]
        for ycol in Y_COLUMNS
    }
    names = list(grid)
    settings = pd.DataFrame(list(itertools.product(*[grid[k] for k in names])), columns=names)
    settings["setting"] = np.arange(len(settings), dtype=np.int64)
    params_df = spark.createDataFrame(settings).repartition(max(1, spark.sparkContext.defaultParallelism))
    targets = dict(md.TARGETS)

    def score(it):
        for pdf in it:
            if pdf.empty:
                continue
            kw = {k: pdf[k].to_numpy(dtype=float) for k in names}
            frames = []
            for target, ycol in targets.items():
                ms = fold_moments[ycol]
                total = ms[0]
                for m in ms[1:]:
                    total = total + m
                r2_sum = np.zeros(len(pdf))
                used = 0
                for held in ms:
                    sst = held.sst()
                    if held.n < 2 or sst <= 0:
                        continue
                    betas = md.fit_bayesian_ridge_batch(total - held, **kw)
                    sse = held.yty - 2 * betas @ held.xty + np.einsum("ij,jk,ik->i", betas, held.xtx, betas)
                    r2_sum += 1.0 - sse / sst
                    used += 1
                f = pdf[["setting", *names]].copy()
                f["target"] = target
                f["mean_r2"] = r2_sum / used if used else np.nan
                f["folds"] = used
                frames.append(f)
            yield pd.concat(frames, ignore_index=True)

    schema = "setting long, " + ", ".join(f"{k} double" for k in names) + ", target string, mean_r2 double, folds int"
    scored = params_df.mapInPandas(score, schema).withColumn("mean_r2", F.nanvl("mean_r2", F.lit(None).cast("double")))
    w = Window.partitionBy("target").orderBy(F.col("mean_r2").desc_nulls_last(), F.col("setting"))
    return scored.withColumn("rank", F.row_number().over(w))


# --- model store ---------------------------------------------------------------------------

MODEL_SCHEMA = (
    "algorithm string, target string, y_column string, coefficients array<double>, features array<string>, "
    "scaler_min array<double>, scaler_span array<double>"
)


def save_models(spark: SparkSession, models: list[md.Model], store: str) -> None:
    """Store models (with their scalers) partitioned by algorithm and target; a rerun replaces them."""
    df = spark.createDataFrame([m.to_row() for m in models], MODEL_SCHEMA)
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("algorithm", "target").parquet(store)


def load_models(spark: SparkSession, store: str, algorithm: str, targets=tuple(md.TARGETS)) -> list[md.Model]:
    """Load the stored models of one algorithm; a missing target is logged and left out."""
    out = []
    if not path_exists(spark, store):
        log.error("model store %s does not exist", store)
        return out
    rows = {r["target"]: r for r in spark.read.parquet(store).where(F.col("algorithm") == algorithm).collect()}
    for t in targets:
        if t not in rows:
            log.error("no stored %s model for target %s; skipped", algorithm, t)
            continue
        out.append(md.Model.from_row(rows[t].asDict()))
    return out


def models_frame(spark: SparkSession, models: list[md.Model]) -> DataFrame:
    return spark.createDataFrame([m.to_row() for m in models], MODEL_SCHEMA)


def train_all_targets_to(spark: SparkSession, base_dir: str, store: str, algorithm: str = "bayesian_ridge") -> DataFrame:
    fitted = fit_linear(dataset_rows(spark, base_dir), algorithm)
    save_models(spark, [m for m, _ in fitted], store)
    return _results(spark, fitted)


def train_all_targets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit the response-time, cpu and memory models in one pass and store models and scalers."""
    return train_all_targets_to(spark, base_dir, scratch_path(spark, "models"))


def model_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store least-squares and ridge models, then reload them; requests for missing models are logged and skipped."""
    store = scratch_path(spark, "models")
    rows = checkpointed_rows(spark, base_dir)
    for algorithm in ("least_squares", "bayesian_ridge"):
        save_models(spark, [m for m, _ in fit_linear(rows, algorithm)], store)
    loaded = load_models(spark, store, "least_squares") + load_models(spark, store, "bayesian_ridge")
    load_models(spark, store, "neural")
    return models_frame(spark, loaded)


def score_candidates(polls: DataFrame, models: list[md.Model]) -> DataFrame:
    """Predictions of every stored target for every candidate setting (a dot product per row)."""
    rows = polls.select("status_id", "rps", F.posexplode("cands").alias("idx", "_c")).select(
        "status_id", F.col("idx").cast("int").alias("idx"), "_c.cpu", "_c.memory", "_c.pods", "rps"
    )
    inputs = {"cpu_limit": F.col("cpu"), "memory_limit": F.col("memory"), "number_of_pods": F.col("pods"), "average_rps": F.col("rps")}
    preds = {f"pred_{m.target}": m.predict(inputs) for m in models}
    names = {"pred_response_time": "pred_response_ms", "pred_cpu": "pred_cpu_pct", "pred_memory": "pred_memory_pct"}
    return rows.select("status_id", "idx", "cpu", "memory", "pods", *[v.alias(names.get(k, k)) for k, v in preds.items()])


def score_all_targets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predict response time, cpu % and memory % of every clamped candidate of every unhealthy poll."""
    store = scratch_path(spark, "models")
    train_all_targets_to(spark, base_dir, store)
    models = load_models(spark, store, "bayesian_ridge")
    polls = clamped_polls(_status(spark, base_dir), _requests(spark, base_dir))
    return score_candidates(polls, models)


# --- periodic refit ------------------------------------------------------------------------


def periodic_retrain(spark: SparkSession, base_dir: str, period: str = "week") -> DataFrame:
    """Refit the three least-squares models at the end of every period on all rows up to it.

    Statistics are computed per period in one pass; the training set of a period is
    the previous one plus the newest rows, so its statistics are a running sum.
    """
    t = Tables(spark, base_dir)
    rows = dataset_rows(spark, base_dir).join(
        t.test_runs.select("run_id", F.date_trunc(period, "started_at").alias("period")), "run_id", "inner"
    )
    cols = md.FEATURES + Y_COLUMNS
    per = {r["period"]: r.asDict() for r in rows.groupBy("period").agg(*md.scaler_aggs(cols), *md.moment_aggs(md.FEATURES, Y_COLUMNS)).collect()}
    p = len(md.FEATURES)
    out = []
    running = {ycol: None for ycol in Y_COLUMNS}
    for when in sorted(per):
        for target, ycol in md.TARGETS.items():
            m = md.Moments.from_row(per[when], ycol, p)
            running[ycol] = m if running[ycol] is None else running[ycol] + m
            total = running[ycol]
            beta = md.fit_least_squares(total) if total.n > p else None
            mse, r2 = md.metrics(total, beta, 1.0) if beta is not None else (None, None)
            out.append((when, target, int(total.n), [float(b) for b in beta] if beta is not None else None,
                        None if mse is None else float(mse), None if r2 is None else float(r2)))
    return spark.createDataFrame(out, "period timestamp, target string, n bigint, coefficients array<double>, train_mse double, train_r2 double")
