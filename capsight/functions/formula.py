"""Closed-form performance model of a setting (cpu millicores c, memory MiB m, pods p, load r).

The model was fitted offline in log2 space; its coefficients are fixed:

    resp = 25714.32539236546 - 2502.3032054616065 l(c) - 222.9076387765515 l(m)
           - 877.3839295358297 l(p) + 82.33195028589898 l(r)^2
    cpu  = 207.24043369071322 - 18.358570566154665 l(c) - 15.099670589384738 l(p)
           + 2.224919774965972 l(r)^1.5
    mem  = 453.9128240678697 - 44.393604901442515 l(m) - 5.716589705683245 l(p)
           + 0.44049840226376347 l(r)^2

with l = log2. Inputs that are NULL or <= 0 give NULL predictions; r < 1 gives a
NULL cpu prediction (negative base under the 3/2 power).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Coefficients of the closed-form model, in the order of the terms above.
RESPONSE_COEFFS = (25714.32539236546, 2502.3032054616065, 222.9076387765515, 877.3839295358297, 82.33195028589898)
CPU_COEFFS = (207.24043369071322, 18.358570566154665, 15.099670589384738, 2.224919774965972)
MEMORY_COEFFS = (453.9128240678697, 44.393604901442515, 5.716589705683245, 0.44049840226376347)


def _valid(*cols: Column) -> Column:
    cond = None
    for c in cols:
        part = c.isNotNull() & (c > 0)
        cond = part if cond is None else cond & part
    return cond


def predict_response_ms(c: Column, m: Column, p: Column, r: Column) -> Column:
    a0, a1, a2, a3, a4 = RESPONSE_COEFFS
    lr = F.log2(r)
    val = F.lit(a0) - a1 * F.log2(c) - a2 * F.log2(m) - a3 * F.log2(p) + a4 * lr * lr
    return F.when(_valid(c, m, p, r), val)


def predict_cpu_pct(c: Column, m: Column, p: Column, r: Column) -> Column:
    b0, b1, b2, b3 = CPU_COEFFS
    val = F.lit(b0) - b1 * F.log2(c) - b2 * F.log2(p) + b3 * F.pow(F.log2(r), F.lit(1.5))
    return F.when(_valid(c, m, p, r) & (r >= 1), val)


def predict_memory_pct(c: Column, m: Column, p: Column, r: Column) -> Column:
    g0, g1, g2, g3 = MEMORY_COEFFS
    lr = F.log2(r)
    val = F.lit(g0) - g1 * F.log2(m) - g2 * F.log2(p) + g3 * lr * lr
    return F.when(_valid(c, m, p, r), val)


def predictions(c: Column, m: Column, p: Column, r: Column) -> dict[str, Column]:
    return {
        "pred_response_ms": predict_response_ms(c, m, p, r),
        "pred_cpu_pct": predict_cpu_pct(c, m, p, r),
        "pred_memory_pct": predict_memory_pct(c, m, p, r),
    }


def formula_sql(c: str, m: str, p: str, r: str) -> dict[str, str]:
    """The same model as DuckDB SQL expressions (used as the reference SQL of the formula jobs)."""
    valid = f"({c} > 0 AND {m} > 0 AND {p} > 0 AND {r} > 0)"
    a0, a1, a2, a3, a4 = RESPONSE_COEFFS
    b0, b1, b2, b3 = CPU_COEFFS
    g0, g1, g2, g3 = MEMORY_COEFFS
    return {
        "pred_response_ms": f"CASE WHEN {valid} THEN {a0} - {a1}*log2({c}) - {a2}*log2({m}) - {a3}*log2({p})"
        f" + {a4}*pow(log2({r}), 2) END",
        "pred_cpu_pct": f"CASE WHEN {valid} AND {r} >= 1 THEN {b0} - {b1}*log2({c}) - {b2}*log2({p})"
        f" + {b3}*pow(log2({r}), 1.5) END",
        "pred_memory_pct": f"CASE WHEN {valid} THEN {g0} - {g1}*log2({m}) - {g2}*log2({p})"
        f" + {g3}*pow(log2({r}), 2) END",
    }
