"""Regression models of response time, cpu % and memory % from (cpu limit, memory limit, pods, rps).

Linear models are fitted from sufficient statistics: one aggregate pass over the
training rows, grouped by split (train / test) or fold, yields n, the sums of
x, y, x x^T, x y and y^2 for every target. Those sums are additive (partitions,
periods and stream batches simply add up), tiny (a few dozen numbers) and are
the only thing brought to the driver; the k x k solves happen there. Min-max
scaling is an affine map, so scaled statistics are derived from raw ones
without another pass.

The kernel and neural families are in ``capsight.operators.regressors``.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

FEATURES = ["cpu_limit", "memory_limit", "number_of_pods", "average_rps"]
TARGETS = {"response_time": "average_response_time", "cpu": "cpu_usage", "memory": "memory_usage"}

# Priors of the evidence-maximising ridge: shape and rate of the noise precision (alpha)
# and of the weight precision (lambda).
BAYES_PRIORS = {"alpha_1": 1.0, "alpha_2": 0.1, "lambda_1": 1024.0, "lambda_2": 4.0}


def split_column(keys: list[str], seed: int = 1, train_pct: int = 75) -> Column:
    """'train' or 'test' from a hash of the row key and the seed: the same at any partitioning."""
    h = F.pmod(F.xxhash64(*[F.col(k) for k in keys], F.lit(seed)), F.lit(100))
    return F.when(h < train_pct, F.lit("train")).otherwise(F.lit("test"))


def fold_column(keys: list[str], folds: int = 5, seed: int = 1) -> Column:
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys], F.lit(seed + 7919)), F.lit(folds)).cast("int")


# --- sufficient statistics -----------------------------------------------------------------


def moment_aggs(features: list[str], targets: list[str]) -> list[Column]:
    """n, sums and cross sums per target over rows where the features and that target are present."""
    aggs: list[Column] = []
    x_ok = None
    for f in features:
        c = F.col(f).isNotNull()
        x_ok = c if x_ok is None else x_ok & c
    for t in targets:
        ok = x_ok & F.col(t).isNotNull()

        def s(e: Column) -> Column:
            return F.sum(F.when(ok, e.cast("double")))

        aggs.append(F.count_if(ok).alias(f"{t}__n"))
        aggs.append(s(F.col(t)).alias(f"{t}__sy"))
        aggs.append(s(F.col(t) * F.col(t)).alias(f"{t}__syy"))
        for i, a in enumerate(features):
            aggs.append(s(F.col(a)).alias(f"{t}__sx{i}"))
            aggs.append(s(F.col(a) * F.col(t)).alias(f"{t}__sxy{i}"))
            for j in range(i, len(features)):
                aggs.append(s(F.col(a) * F.col(features[j])).alias(f"{t}__sxx{i}_{j}"))
    return aggs


@dataclass
class Moments:
    """Sufficient statistics of one target over one set of rows (augmented with an intercept column)."""

    n: float
    xtx: np.ndarray  # (p+1, p+1), first row/column is the intercept
    xty: np.ndarray  # (p+1,)
    yty: float

    def __add__(self, other: "Moments") -> "Moments":
        return Moments(self.n + other.n, self.xtx + other.xtx, self.xty + other.xty, self.yty + other.yty)

    def __sub__(self, other: "Moments") -> "Moments":
        return Moments(self.n - other.n, self.xtx - other.xtx, self.xty - other.xty, self.yty - other.yty)

    @staticmethod
    def from_row(row: dict, target: str, p: int) -> "Moments":
        def g(k):
            v = row.get(f"{target}__{k}")
            return 0.0 if v is None else float(v)

        n = g("n")
        xtx = np.zeros((p + 1, p + 1))
        xty = np.zeros(p + 1)
        xtx[0, 0] = n
        xty[0] = g("sy")
        for i in range(p):
            xtx[0, i + 1] = xtx[i + 1, 0] = g(f"sx{i}")
            xty[i + 1] = g(f"sxy{i}")
            for j in range(i, p):
                xtx[i + 1, j + 1] = xtx[j + 1, i + 1] = g(f"sxx{i}_{j}")
        return Moments(n, xtx, xty, g("syy"))

    def scaled(self, x_lo: np.ndarray, x_span: np.ndarray, y_lo: float, y_span: float) -> "Moments":
        """Statistics of (x - lo) / span and (y - y_lo) / y_span from the raw statistics (affine map)."""
        p = len(x_lo)
        t = np.zeros((p + 1, p + 1))
        t[0, 0] = 1.0
        for i in range(p):
            inv = 0.0 if x_span[i] == 0 else 1.0 / x_span[i]
            t[i + 1, 0] = -x_lo[i] * inv
            t[i + 1, i + 1] = inv
        xtx = t @ self.xtx @ t.T
        ty = 0.0 if y_span == 0 else 1.0 / y_span
        xty = ty * (t @ self.xty - y_lo * (t @ self.xtx[:, 0]))
        yty = ty * ty * (self.yty - 2 * y_lo * self.xty[0] + y_lo * y_lo * self.n)
        return Moments(self.n, xtx, xty, yty)

    def sse(self, beta: np.ndarray) -> float:
        return float(self.yty - 2 * beta @ self.xty + beta @ self.xtx @ beta)

    def sst(self) -> float:
        return float(self.yty - self.xty[0] ** 2 / self.n) if self.n else 0.0


def fit_least_squares(m: Moments) -> np.ndarray:
    """Ordinary least squares with intercept: beta = argmin ||y - X beta||."""
    beta, *_ = np.linalg.lstsq(m.xtx, m.xty, rcond=None)
    return beta


def fit_unique(m: Moments) -> np.ndarray | None:
    """Ordinary least squares with intercept, or None unless the rows determine every coefficient."""
    p = m.xtx.shape[0] - 1
    if m.n <= p:
        return None
    mean, y_mean = m.xtx[0, 1:] / m.n, m.xty[0] / m.n
    spread = m.xtx[1:, 1:] - m.n * np.outer(mean, mean)
    size = np.sqrt(np.clip(np.diag(spread), 0, None))
    if (size <= 1e-7 * np.sqrt(np.diag(m.xtx)[1:])).any():  # a constant feature
        return None
    shape = spread / np.outer(size, size)
    if p and np.linalg.eigvalsh(shape)[0] < 1e-10:
        return None
    slopes = np.linalg.solve(shape, (m.xty[1:] - m.n * mean * y_mean) / size) / size if p else np.empty(0)
    return np.concatenate([[y_mean - slopes @ mean], slopes])


def fit_bayesian_ridge(
    m: Moments, alpha_1: float, alpha_2: float, lambda_1: float, lambda_2: float, max_iter: int = 300, tol: float = 1e-3
) -> np.ndarray:
    """Evidence-maximising ridge with Gamma priors on the noise and weight precisions.

    The intercept is left unpenalised by centring: the centred Gram is derived from
    the sums. alpha (noise precision) and lambda (weight precision) are updated by
    the usual fixed-point rules until the coefficients settle.
    """
    n = m.n
    if n < 1:
        return np.full(m.xtx.shape[0], np.nan)
    mx = m.xtx[0, 1:] / n
    my = m.xty[0] / n
    xtx = m.xtx[1:, 1:] - n * np.outer(mx, mx)
    xty = m.xty[1:] - n * mx * my
    yty = m.yty - n * my * my
    eig, vec = np.linalg.eigh(xtx)
    eig = np.clip(eig, 0.0, None)
    var_y = yty / n if n else 0.0
    alpha = 1.0 / (var_y + np.finfo(float).eps)
    lam = 1.0
    proj = vec.T @ xty
    coef = np.zeros(len(mx))
    for _ in range(max_iter):
        coef_new = vec @ (proj / (eig + lam / alpha))
        gamma = float(np.sum(alpha * eig / (lam + alpha * eig)))
        rss = float(yty - 2 * coef_new @ xty + coef_new @ xtx @ coef_new)
        lam = (gamma + 2 * lambda_1) / (float(coef_new @ coef_new) + 2 * lambda_2)
        alpha = (n - gamma + 2 * alpha_1) / (max(rss, 0.0) + 2 * alpha_2)
        if np.sum(np.abs(coef_new - coef)) < tol:
            coef = coef_new
            break
        coef = coef_new
    return np.concatenate([[my - mx @ coef], coef])


def fit_bayesian_ridge_batch(
    m: Moments, alpha_1: np.ndarray, alpha_2: np.ndarray, lambda_1: np.ndarray, lambda_2: np.ndarray,
    max_iter: int = 300, tol: float = 1e-3,
) -> np.ndarray:
    """``fit_bayesian_ridge`` for many prior settings at once (arrays of equal length k); returns (k, p + 1)."""
    k = len(alpha_1)
    n = m.n
    p = m.xtx.shape[0] - 1
    if n < 1:
        return np.full((k, p + 1), np.nan)
    mx = m.xtx[0, 1:] / n
    my = m.xty[0] / n
    xtx = m.xtx[1:, 1:] - n * np.outer(mx, mx)
    xty = m.xty[1:] - n * mx * my
    yty = m.yty - n * my * my
    eig, vec = np.linalg.eigh(xtx)
    eig = np.clip(eig, 0.0, None)
    proj = vec.T @ xty
    alpha = np.full(k, 1.0 / (yty / n + np.finfo(float).eps))
    lam = np.ones(k)
    coef = np.zeros((k, p))
    done = np.zeros(k, dtype=bool)
    for _ in range(max_iter):
        new = (proj[None, :] / (eig[None, :] + (lam / alpha)[:, None])) @ vec.T
        gamma = np.sum(alpha[:, None] * eig[None, :] / (lam[:, None] + alpha[:, None] * eig[None, :]), axis=1)
        rss = yty - 2 * new @ xty + np.einsum("ij,jk,ik->i", new, xtx, new)
        lam_new = (gamma + 2 * lambda_1) / (np.sum(new * new, axis=1) + 2 * lambda_2)
        alpha_new = (n - gamma + 2 * alpha_1) / (np.maximum(rss, 0.0) + 2 * alpha_2)
        moved = np.sum(np.abs(new - coef), axis=1)
        active = ~done
        coef[active] = new[active]
        lam[active] = lam_new[active]
        alpha[active] = alpha_new[active]
        done |= moved < tol
        if done.all():
            break
    return np.hstack([(my - coef @ mx)[:, None], coef])


# --- scalers -------------------------------------------------------------------------------


def scaler_aggs(columns: list[str]) -> list[Column]:
    return [F.min(c).cast("double").alias(f"{c}__min") for c in columns] + [
        F.max(c).cast("double").alias(f"{c}__max") for c in columns
    ]


@dataclass
class Scaler:
    """Per-column min and span fitted on training rows; a constant column maps to 0."""

    lo: dict[str, float]
    span: dict[str, float]

    @staticmethod
    def from_row(row: dict, columns: list[str]) -> "Scaler":
        lo, span = {}, {}
        for c in columns:
            a, b = row.get(f"{c}__min"), row.get(f"{c}__max")
            lo[c] = 0.0 if a is None else float(a)
            span[c] = 0.0 if a is None or b is None else float(b) - float(a)
        return Scaler(lo, span)

    def column(self, c: str, expr: Column | None = None) -> Column:
        e = F.col(c) if expr is None else expr
        if self.span[c] == 0:
            return F.lit(0.0)
        return (e.cast("double") - self.lo[c]) / self.span[c]

    def inverse(self, c: str, expr: Column) -> Column:
        return expr * self.span[c] + self.lo[c]


# --- predictions of every family -----------------------------------------------------------

HIDDEN = 16  # units of the neural family's layer


@functools.cache
def _waves(p: int, dim: int = 100, gamma: float = 2.0, seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Frequencies and phases of random Fourier features of the RBF kernel ``exp(-gamma |a - b|^2)``."""
    rng = np.random.default_rng(seed)
    return rng.normal(0.0, np.sqrt(2.0 * gamma), (p, dim)), rng.uniform(0.0, 2.0 * np.pi, dim)


def kernel_features(x: np.ndarray) -> np.ndarray:
    w, b = _waves(x.shape[1])
    return np.hstack([np.ones((len(x), 1)), np.sqrt(2.0 / len(b)) * np.cos(x @ w + b)])


def layers(weights: np.ndarray, p: int) -> list[np.ndarray]:
    """Views of a network's flat weights: input weights, hidden biases, output weights, output bias."""
    a, b = p * HIDDEN, p * HIDDEN + HIDDEN
    return [weights[:a].reshape(p, HIDDEN), weights[a:b], weights[b: b + HIDDEN], weights[b + HIDDEN:]]


def predict_scaled(algorithm: str, weights: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Scaled predictions of a fitted family for scaled feature rows."""
    if algorithm == "kernel":
        return kernel_features(x) @ weights
    if algorithm == "neural":
        w1, b1, w2, b2 = layers(weights, x.shape[1])
        return np.tanh(x @ w1 + b1) @ w2 + b2
    return weights[0] + x @ weights[1:]


# --- fitted models -------------------------------------------------------------------------


@dataclass
class Model:
    algorithm: str
    target: str
    beta: np.ndarray  # intercept first, in scaled units
    scaler: Scaler
    features: list[str] = field(default_factory=lambda: list(FEATURES))
    y_column: str = ""

    def predict(self, inputs: dict[str, Column]) -> Column:
        """Prediction in target units from feature expressions (scaled with the stored scaler); NULL without a feature."""
        if self.algorithm in ("kernel", "neural"):
            return self.scaler.inverse(self.y_column, self._predict_rows([self.scaler.column(f, inputs[f]) for f in self.features]))
        s = F.lit(float(self.beta[0]))
        for i, f in enumerate(self.features):
            s = s + F.lit(float(self.beta[i + 1])) * self.scaler.column(f, inputs[f])
        return self.scaler.inverse(self.y_column, s)

    def _predict_rows(self, scaled: list[Column]) -> Column:
        algorithm, weights = self.algorithm, np.asarray(self.beta)

        @F.pandas_udf("double")
        def predict(*x: pd.Series) -> pd.Series:
            return pd.Series(predict_scaled(algorithm, weights, np.column_stack([c.to_numpy(dtype=float) for c in x])))

        present = F.lit(True)
        for c in scaled:
            present = present & c.isNotNull()
        return F.when(present, predict(*scaled))

    def to_row(self) -> dict:
        return {
            "algorithm": self.algorithm,
            "target": self.target,
            "y_column": self.y_column,
            "coefficients": [float(b) for b in self.beta],
            "features": list(self.features),
            "scaler_min": [self.scaler.lo[c] for c in self.features + [self.y_column]],
            "scaler_span": [self.scaler.span[c] for c in self.features + [self.y_column]],
        }

    @staticmethod
    def from_row(r) -> "Model":
        cols = list(r["features"]) + [r["y_column"]]
        sc = Scaler(dict(zip(cols, r["scaler_min"])), dict(zip(cols, r["scaler_span"])))
        return Model(r["algorithm"], r["target"], np.array(r["coefficients"]), sc, list(r["features"]), r["y_column"])


def metrics(m: Moments, beta: np.ndarray, y_span: float) -> tuple[float | None, float | None]:
    """(MSE in target units, R2) of ``beta`` on the rows summarised by ``m``."""
    if m.n < 1:
        return None, None
    sse = max(m.sse(beta), 0.0)
    sst = m.sst()
    mse = float(sse / m.n * y_span * y_span)
    r2 = None if m.n < 2 or sst <= 0 else float(1.0 - sse / sst)
    return mse, r2
