"""Ingest jobs against reference SQL, plus the row-accounting rule of the quarantine."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime

import pytest

from capsight.plans import ingest as ij
from capsight.sources import ingest as ig
from capsight.sources.schemas import SCHEMAS
from capsight.sources.tables import Tables
from capsight.testing import assert_same_rows

CASES = [
    (ij.ingest_telemetry_samples, ij.INGEST_TELEMETRY_SAMPLES_SQL),
    (ij.ingest_derived_metrics, ij.INGEST_DERIVED_METRICS_SQL),
    (ij.ingest_request_log, ij.INGEST_REQUEST_LOG_SQL),
    (ij.ingest_range_responses, ij.INGEST_RANGE_RESPONSES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    base = request.getfixturevalue(folder)
    assert_same_rows(job(spark, base), sql, base)


def test_quarantine_accounts_for_every_row(spark, odd):
    raw = Tables(spark, odd).telemetry_samples
    clean, bad = ig.clean_telemetry_samples(raw)
    usable = raw.where("run_id is not null and ts is not null and metric_name is not null "
                       "and value is not null and not isnan(value)")
    removed_repeats = usable.count() - usable.distinct().count()
    assert clean.count() == usable.distinct().count()
    assert clean.count() + bad.count() == raw.count() - removed_repeats


def test_repeats_are_dropped_in_more_tasks_as_samples_grow(spark, sf0001, monkeypatch):
    from capsight.operators import series

    raw = Tables(spark, sf0001).telemetry_samples
    monkeypatch.setattr(series, "ROWS_PER_TASK", -(-raw.count() // 20))
    clean, _ = ig.clean_telemetry_samples(raw)
    assert clean.rdd.getNumPartitions() == 20


def test_samples_are_shuffled_once_to_drop_repeats_and_write_files(spark, sf0001):
    clean, _ = ig.clean_telemetry_samples(Tables(spark, sf0001).telemetry_samples)
    plan = ig.arranged(clean, "run_id", ig.SAMPLE_ORDER)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert plan.count("Sort [") == 1
    assert "HashAggregate" not in plan


def test_only_samples_equal_in_every_column_are_repeats(spark):
    # Made-up samples.
    at, later = datetime(2026, 3, 2, 0, 2, 14), datetime(2026, 3, 2, 0, 2, 15)
    full = ("r1", 1, at, "cpu", "shop", "web-1", "web", "web", None, None, None, 0.0, at)
    changed = [
        (*full[:12], later),  # received later
        (*full[:5], None, *full[6:]),
        (*full[:5], "", *full[6:]),
        (*full[:11], 1.0, at),
    ]
    rows = [full, full, (*full[:11], -0.0, at), *changed, *changed]
    clean, bad = ig.clean_telemetry_samples(_stored(spark, rows))
    found = [tuple(r) for r in clean.collect()]
    assert sorted(map(str, found)) == sorted(map(str, [full, *changed]))
    assert bad.count() == 0


def test_no_samples_give_an_empty_table(spark):
    clean, bad = ig.clean_telemetry_samples(_stored(spark, []))
    assert clean.count() == bad.count() == 0


def _stored(spark, rows):
    """The rows as a stored table of telemetry samples."""
    base = tempfile.mkdtemp(prefix="ingest-test-")
    spark.createDataFrame(rows, SCHEMAS["telemetry_samples"]).write.parquet(os.path.join(base, "telemetry_samples.parquet"))
    return Tables(spark, base).telemetry_samples


def test_outputs_are_partitioned_by_run(spark, sf0001):
    out = tempfile.mkdtemp(prefix="ingest-test-")
    ij.ingest_request_log_to(spark, sf0001, out)
    parts = os.listdir(os.path.join(out, "clean"))
    assert any(p.startswith("run_id=") for p in parts)
    assert os.path.isdir(os.path.join(out, "quarantine"))
