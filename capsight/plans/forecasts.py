"""How well models predict runs they have not seen, and which closed-form model suits each deployment."""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from capsight.operators import models as md
from capsight.operators import wrangle as wr
from capsight.plans.modelling import split_rows
from capsight.sources.tables import Tables

SETTINGS = ["cpu_limit", "memory_limit", "pods", "rps"]


# --- errors on new runs --------------------------------------------------------------------


def earlier_fits(rows: DataFrame) -> DataFrame:
    """Per target and run, the least-squares model and the mean of all runs before it.

    Each run is summed up once; the sums of the earlier runs are a running total over one row per run.
    """
    sums = md.moment_aggs(SETTINGS, ["value"])
    runs = rows.groupBy("target", "run_id").agg(*sums)
    names = [c for c in runs.columns if c.startswith("value__")]
    before = Window.partitionBy("target").orderBy("run_id").rowsBetween(Window.unboundedPreceding, -1)
    totals = runs.select("target", "run_id", *[F.coalesce(F.sum(c).over(before), F.lit(0)).cast("double").alias(c) for c in names])

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            fits = [md.fit_unique(md.Moments.from_row(r, "value", len(SETTINGS))) for r in pdf.to_dict("records")]
            n = pdf["value__n"]
            yield pd.DataFrame({
                "target": pdf["target"], "run_id": pdf["run_id"], "train_rows": n.astype("int64"),
                "mean": (pdf["value__sy"] / n.where(n > 0)).astype(object).where(n > 0, None), "beta": [None if b is None else b.tolist() for b in fits],
            })

    return totals.mapInPandas(fit, "target string, run_id string, train_rows long, mean double, beta array<double>")


def errors_on_new_runs_from(rows: DataFrame) -> DataFrame:
    """Mean squared error on each run of the model, and of the mean, of all runs before it (``split_rows`` columns)."""
    guess = F.col("beta")[0]
    for i, c in enumerate(SETTINGS):
        guess = guess + F.col("beta")[i + 1] * F.col(c)

    def error(of):
        return F.avg((F.col("value") - of) * (F.col("value") - of))

    judged = rows.join(earlier_fits(rows), ["target", "run_id"])
    return judged.groupBy("target", "run_id").agg(
        F.max("train_rows").alias("train_rows"), F.count("*").alias("test_rows"), error(guess).alias("mse"), error(F.col("mean")).alias("baseline_mse")
    )


def errors_on_new_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """How well a linear model trained on all earlier runs predicts each new run, next to predicting their mean."""
    t = Tables(spark, base_dir)
    return errors_on_new_runs_from(split_rows(t.derived_metrics, t.experiment_grid, t.test_runs))


# --- closed-form model per deployment --------------------------------------------------------

PARAMETERS = ["cpu", "memory", "pods", "rps"]
EXPONENTS = [1.0, 1.5, 2.0]
TERMS = list(itertools.product(PARAMETERS, EXPONENTS))
CHUNK_ROWS = 10_000  # iterations of a deployment that one task judges at once
GROUP = ["namespace", "deployment", "target"]
MARGIN = 1e-9  # an iteration whose own weight is this near to 1 decides a factor alone
MODEL_COLUMNS = ["constant", *[f"{p}_{part}" for p in PARAMETERS for part in ("factor", "exponent")]]


def formulas() -> list[list[int]]:
    """All candidate formulas as positions in ``TERMS``: any subset of parameters, each with one exponent."""
    choices = [[None, *[TERMS.index((p, e)) for e in EXPONENTS]] for p in PARAMETERS]
    return [[t for t in combination if t is not None] for combination in itertools.product(*choices)]


def formula_errors(moments: md.Moments, x: np.ndarray, y: np.ndarray) -> Iterator[tuple[int, float, list[float]]]:
    """For each formula that all iterations allow: its number, the squared errors of these rows when each is left out, and its coefficients.

    The error of a row that is left out follows from the fit to all rows and the row's own weight in it.
    """
    for number, terms in enumerate(formulas()):
        columns = [0, *[t + 1 for t in terms]]
        part = md.Moments(moments.n, moments.xtx[np.ix_(columns, columns)], moments.xty[columns], moments.yty)
        beta = md.fit_unique(part)
        if beta is None:
            continue
        design = np.c_[np.ones(len(y)), x[:, terms]]
        own = np.einsum("ij,ji->i", design, np.linalg.solve(part.xtx, design.T))
        if own.max() > 1 - MARGIN:
            yield number, np.inf, beta.tolist()
        else:
            yield number, float((((y - design @ beta) / (1 - own)) ** 2).sum()), beta.tolist()


def best_formulas(rows: DataFrame) -> DataFrame:
    """Per ``GROUP`` the closed-form model with the least error on iterations left out (rows: group, PARAMETERS and value).

    A deployment's rows are summed up once and then judged in chunks, so one with very many runs spreads over tasks.
    """
    names = [f"x{i}" for i in range(len(TERMS))]
    powers = rows.select(*GROUP, F.col("value").alias("y"), *[F.pow(F.log2(p), F.lit(e)).alias(n) for n, (p, e) in zip(names, TERMS)])
    sums = powers.groupBy(*GROUP).agg(*md.moment_aggs(names, ["y"])).where("y__n >= 2")
    stored = [c for c in sums.columns if c not in GROUP]
    packed = sums.select(*GROUP, F.array(*[F.col(c).cast("double") for c in stored]).alias("sums"), "y__n")
    chunk = F.pmod(F.xxhash64("y", *names), F.ceil(F.col("y__n") / CHUNK_ROWS))
    chunks = powers.join(packed.drop("sums"), GROUP).groupBy(*GROUP, chunk.alias("chunk")).agg(F.collect_list(F.array(*names, "y")).alias("xy"))

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for r in pdf.itertuples(index=False):
                xy = np.stack(r.xy)
                moments = md.Moments.from_row(dict(zip(stored, r.sums)), "y", len(TERMS))
                out = pd.DataFrame(list(formula_errors(moments, xy[:, :-1], xy[:, -1])), columns=["formula", "sse", "beta"])
                yield out.assign(namespace=r.namespace, deployment=r.deployment, target=r.target, iterations=int(moments.n))

    errors = chunks.join(packed.drop("y__n"), GROUP).mapInPandas(
        judge, "namespace string, deployment string, target string, iterations long, formula int, sse double, beta array<double>"
    )
    totals = errors.groupBy(*GROUP, "iterations", "formula").agg((F.sum("sse") / F.col("iterations")).alias("error"), F.first("beta").alias("beta"))
    best = totals.groupBy(*GROUP, "iterations").agg(F.min(F.struct("error", "formula", "beta")).alias("b")).select(*GROUP, "iterations", "b.*")

    def spelled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            models = []
            for number, beta in zip(pdf["formula"], pdf["beta"]):
                used = {TERMS[t][0]: (float(b), TERMS[t][1]) for t, b in zip(formulas()[number], beta[1:])}
                models.append([float(beta[0]), *[v for p in PARAMETERS for v in used.get(p, (None, None))]])
            columns = pd.DataFrame(models, columns=MODEL_COLUMNS, index=pdf.index, dtype=object)
            yield pd.concat([pdf[[*GROUP, "iterations", "error"]], columns], axis=1)

    schema = ", ".join([*[f"{g} string" for g in GROUP], "iterations long, error double", *[f"{c} double" for c in MODEL_COLUMNS]])
    return best.mapInPandas(spelled, schema)


def find_performance_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """The closed-form performance model that suits each deployment's own measurements best, per target."""
    t = Tables(spark, base_dir)
    runs = t.test_runs.where("kind = 'dataset'")
    own = runs.select("run_id", "namespace", "deployment", wr.dash_token(F.col("deployment"), 1).alias("workload"))
    means = wr.mean_per_iteration_workload(t.derived_metrics.join(own.select("run_id"), "run_id", "left_semi"), runs)
    targets = F.array(*[F.struct(F.lit(c).alias("target"), F.col(c).alias("value")) for c in md.TARGETS])
    measured = means.join(own, ["run_id", "workload"]).select("run_id", "iteration", "namespace", "deployment", F.inline(targets))
    plan = wr.variation_for_runs(t.experiment_grid, runs).select("run_id", "iteration", *PARAMETERS)
    rows = measured.join(plan, ["run_id", "iteration"]).where("value is not null and least(cpu, memory, pods, rps) >= 1").dropna(subset=PARAMETERS)
    return best_formulas(rows)
