"""Request-log analytics against their reference SQL on the sample tables and the odd-rows copy."""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from capsight.plans import requests as rq
from capsight.testing import assert_same_rows

CASES = [
    (rq.request_overall_summary, rq.REQUEST_OVERALL_SUMMARY_SQL),
    (rq.request_label_summary, rq.REQUEST_LABEL_SUMMARY_SQL),
    (rq.apdex, rq.APDEX_SQL),
    (rq.response_time_percentiles, rq.RESPONSE_TIME_PERCENTILES_SQL),
    (rq.response_time_distribution, rq.RESPONSE_TIME_DISTRIBUTION_SQL),
    (rq.request_time_series, rq.REQUEST_TIME_SERIES_SQL),
    (rq.codes_per_second, rq.CODES_PER_SECOND_SQL),
    (rq.time_vs_threads, rq.TIME_VS_THREADS_SQL),
    (rq.response_vs_throughput, rq.RESPONSE_VS_THROUGHPUT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    base = request.getfixturevalue(folder)
    assert_same_rows(job(spark, base), sql, base)


def _shuffled_columns(df) -> list[set[str]]:
    """The columns that each repartition of a job moves."""
    found, nodes = [], [df._jdf.queryExecution().optimizedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "RepartitionByExpression":
            found.append({node.output().apply(i).name() for i in range(node.output().size())})
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    return found


def test_percentiles_shuffle_hashes_instead_of_whole_requests(spark, sf0001):
    assert _shuffled_columns(rq.response_time_percentiles(spark, sf0001)) == [
        {"run_id", "label", "elapsed", "second", "_hash", "_hash2"}
    ]


def test_request_rates_need_no_shuffle_or_sort_after_repeats_are_dropped(spark, sf0001):
    plan = rq.response_vs_throughput(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 2  # by second, then by rate
    assert plan.count("Sort [") == 1
    assert plan.count("ObjectHashAggregate") == 2


@pytest.fixture(scope="module")
def odd_requests(sf0001) -> str:
    """Folder with a request log of repeated rows and rows that differ in one column or in where a NULL stands."""
    # The changed rows are made up for these tests.
    table = pq.read_table(os.path.join(sf0001, "request_log.parquet")).slice(0, 40)
    rows = table.to_pylist()
    first = rows[0]
    for column, value in first.items():
        rows.append(first | {column: None})
        if isinstance(value, str):
            rows.append(first | {column: ""})
    rows += [first | {"response_message": None, "failure_message": "OK"}, first | {"response_message": "OK", "failure_message": None}]
    base = tempfile.mkdtemp(prefix="requests-test-")
    pq.write_table(pa.Table.from_pylist(rows + rows[::2], schema=table.schema), os.path.join(base, "request_log.parquet"))
    return base


def test_only_requests_equal_in_every_column_are_repeats(spark, odd_requests):
    sql = "SELECT DISTINCT *, CAST(floor(time_stamp / 1000) AS BIGINT) AS second FROM request_log"
    assert_same_rows(rq.distinct_requests(spark, odd_requests), sql, odd_requests)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_missing_values_and_repeats_match_reference_sql(spark, odd_requests, job, sql):
    assert_same_rows(job(spark, odd_requests), sql, odd_requests)
