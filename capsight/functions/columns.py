"""Column expressions shared by the jobs (all JVM-side, codegen friendly)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(c: Column) -> Column:
    """NaN becomes NULL so that aggregates skip it (Spark's avg/max/corr propagate NaN)."""
    return F.nanvl(c, F.lit(None).cast("double"))


def empty_to_null(c: Column) -> Column:
    return F.when(c == "", F.lit(None).cast("string")).otherwise(c)


def workload_from_pod(pod: Column) -> Column:
    """Second '-'-separated token of a pod name; NULL when the name has no dash."""
    return F.get(F.split(pod, "-"), 1)


def dash_token(name: Column, index: int) -> Column:
    return F.get(F.split(name, "-"), index)


def normalise_metric_name(name: Column) -> Column:
    """Safe lower-case identifier: keep ASCII letters, digits, space and '_'; rstrip; space -> '_'; lower."""
    kept = F.regexp_replace(name, r"[^a-zA-Z0-9 _]", "")
    stripped = F.regexp_replace(kept, r" +$", "")
    return F.lower(F.replace(stripped, F.lit(" "), F.lit("_")))


def cpu_millicores(q: Column) -> Column:
    """'150m' -> 150; plain decimal cores '1', '0.25' -> cores*1000 rounded down; anything else NULL."""
    milli = F.regexp_extract(q, r"^([0-9]+)m\z", 1)
    cores = F.regexp_extract(q, r"^([0-9]+(\.[0-9]+)?|\.[0-9]+)\z", 1)
    return (
        F.when(milli != "", milli.try_cast("bigint"))
        .when(cores != "", F.floor(cores.try_cast("decimal(38,9)") * 1000))
        .try_cast("int")
    )


def memory_mebibytes(q: Column) -> Column:
    """'300Mi' -> 300; '1Gi' -> 1024; '300M' (decimal megabytes) -> floor(N*10^6/2^20); else NULL."""
    mi = F.regexp_extract(q, r"^([0-9]+)Mi\z", 1)
    gi = F.regexp_extract(q, r"^([0-9]+)Gi\z", 1)
    mb = F.regexp_extract(q, r"^([0-9]+)M\z", 1)
    return (
        F.when(mi != "", mi.try_cast("bigint"))
        .when(gi != "", gi.try_cast("bigint") * 1024)
        .when(mb != "", F.floor(mb.try_cast("decimal(38,0)") * 1000000 / 1048576))
        .try_cast("int")
    )


def join_nullsafe(left, right, keys: list[str], how: str = "inner"):
    """Equi-join on ``keys`` where NULL matches NULL (label columns use NULL for 'absent')."""
    r = right.select(*[right[c].alias(f"_r_{c}") if c in keys else right[c] for c in right.columns])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])
