"""Dataset-building jobs against their reference SQL on the sample tables and the odd-rows copy."""

from __future__ import annotations

import pytest

from capsight.plans import datasets as ds
from capsight.testing import assert_same_rows

CASES = [
    (ds.mean_per_iteration_workload, ds.MEAN_PER_ITERATION_WORKLOAD_SQL),
    (ds.winsorise_median_latency, ds.WINSORISE_MEDIAN_LATENCY_SQL),
    (ds.variation_for_runs, ds.VARIATION_FOR_RUNS_SQL),
    (ds.load_normalise, ds.LOAD_NORMALISE_SQL),
    (ds.resource_settings_per_iteration, ds.RESOURCE_SETTINGS_PER_ITERATION_SQL),
    (ds.select_series_union, ds.SELECT_SERIES_UNION_SQL),
    (ds.relative_minutes, ds.RELATIVE_MINUTES_SQL),
    (ds.pivot_by_time, ds.PIVOT_BY_TIME_SQL),
    (ds.datapoint_number, ds.DATAPOINT_NUMBER_SQL),
    (ds.run_ordinal, ds.RUN_ORDINAL_SQL),
    (ds.run_range_prune, ds.RUN_RANGE_PRUNE_SQL),
    (ds.combine_runs_median, ds.COMBINE_RUNS_MEDIAN_SQL),
    (ds.extremum_slice, ds.EXTREMUM_SLICE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    base = request.getfixturevalue(folder)
    assert_same_rows(job(spark, base), sql, base)


def test_winsorise_clips_low_then_high_of_clipped(spark):
    from capsight.operators import wrangle as wr

    # Two iterations of one run: the upper quantile is taken after the lower clip.
    means = spark.createDataFrame(
        [("r", 1, 0.75), ("r", 2, 15.403886), ("r", 3, None)], "run_id string, iteration int, median_latency double"
    )
    got = {r.iteration: r.median_latency_clipped for r in wr.winsorise(means, "median_latency", ["run_id"]).collect()}
    assert got[1] == pytest.approx(2.2153886) and got[2] == pytest.approx(14.0850363) and got[3] is None
