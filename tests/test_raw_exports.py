"""Raw exports: metric files of the runs against a plain csv reader, instant answers against SQL and odd bodies."""

from __future__ import annotations

import csv
import json
import math
import re

import pytest

from capsight.plans import ingest
from capsight.sources import exports
from capsight.sources.tables import Tables
from capsight.testing import assert_same_rows


def _number(text):
    try:
        n = float(text)
    except (TypeError, ValueError):
        return None
    return n if math.isfinite(n) else None


def _samples(run_id, file_name, content):
    """The file's readable samples by the csv module."""
    name = re.fullmatch(r"(metrics|custom_metrics)_([0-9]+)\.csv", file_name)
    if not name:
        return
    lines = [line for line in re.split("\r?\n", content) if line.strip()]
    rows = [next(csv.reader([line])) for line in lines]
    for fields in rows[1:]:
        row = dict(zip(rows[0], fields))
        if len(fields) == len(rows[0]) and _number(row.get("timestamp")) is not None:
            metric = row.get("__name__" if name[1] == "metrics" else "metric")
            labels = [row.get(c) or None for c in ("namespace", "deployment", "pod", "container", "node")]
            yield (run_id, name[1], int(name[2]), _number(row["timestamp"]), metric, *labels, _number(row.get("value")))


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_run_files_match_csv_reader(spark, request, folder):
    base = request.getfixturevalue(folder)
    files = Tables(spark, base).run_files.collect()
    expected = sorted((s for f in files for s in _samples(*f)), key=str)
    assert sorted((tuple(r) for r in ingest.scan_run_files(spark, base).collect()), key=str) == expected
    assert expected


def test_odd_lines_of_run_files(spark):
    # Made-up file: other column order, quoted comma and quotes, a blank line, a short line, a bad time, an infinite value.
    text = 'value,pod,timestamp,__name__,x\r\n1,"a,""b""",5.5,m,\r\n\r\n2,p\r\n3,p,NaN,m,\r\n1e999,,6,m,"cut'
    files = spark.createDataFrame(
        [("r", "metrics_3.csv", text), ("r", "metrics_4.csv", ""), ("r", "metrics_5.csv.bak", text), ("r", "x_metrics_3.csv", text)],
        "run_id string, file_name string, content string",
    )
    rows = exports.run_file_samples(files)
    good, bad = rows.where("reason is null"), rows.where("reason is not null")
    assert [(r.iteration, r.timestamp, r.metric, r.pod, r.node, r.value) for r in good.orderBy("timestamp").collect()] == [
        (3, 5.5, "m", 'a,"b"', None, 1.0),
        (3, 6.0, "m", None, None, None),
    ]
    assert sorted(r.fields[0] for r in bad.collect()) == ["2", "3"]


def test_odd_grids_and_statistics(spark):
    # Made-up files: other column order, an empty setting, cut-off and impossible lines, a column that is missing.
    grid = "Pods,,CPU,RPS,Memory\n1,7,400.0,NaN,300\n,8,,,\n1,9,400,2\n2,10,1.5,1,300\n3,11,99999999999,1,300\n4,12,100,2.5,300\n"
    stats = 'Name,Type,Failure Count,Request Count,50%\n"/a,b",,0,10,x\nAggregated,GET,1,,5\n\n/c,GET,2,3,4.5\n'
    files = spark.createDataFrame(
        [("r", "shop-web_variation.csv", grid), ("r", "shop-web_variation_old.csv", grid), ("r", "locust_2_stats.csv", stats),
         ("r", "locust_2_stats_history.csv", stats), ("q", "a_variation.csv", ",CPU\n"), ("q", "locust_3_stats.csv", None)],
        "run_id string, file_name string, content string",
    )
    rows = exports.run_file_grids(files)
    assert [tuple(r)[1:7] for r in rows.where("reason is null").orderBy("iteration").collect()] == [
        ("shop-web_variation.csv", 7, 400, 300, 1, None), ("shop-web_variation.csv", 12, 100, 300, 4, 2.5)]
    assert sorted(r.fields[1] for r in rows.where("reason is not null").collect()) == ["10", "11", "9"]
    rows = exports.run_file_requests(files)
    assert [tuple(r)[:8] for r in rows.where("reason is null").orderBy("requests").collect()] == [
        ("r", 2, "GET", "/c", 3, 2, 4.5, None), ("r", 2, None, "/a,b", 10, 0, None, None)]
    assert [r.fields[0] for r in rows.where("reason is not null").collect()] == ["Aggregated"]


def test_one_write_keeps_both_tables(spark, tmp_path, sf0001):
    out = str(tmp_path / "samples")
    clean = ingest.scan_run_files_to(spark, sf0001, out).count()
    both = spark.read.parquet(out)
    assert both.where("not rejected").count() == clean
    assert both.where("rejected and (reason is null or file_name is null or fields is null or run_id is null)").count() == 0


def test_iterations_to_repeat(spark, sf0001, tmp_path):
    # Made-up run: iteration 1 is complete, 2 lacks cpu and resources, 3 has no files.
    metrics = ["cpu", "memory", "rps", "response_time", "median_latency", "latency95"]

    def derived(names):
        return "timestamp,metric,pod,value\n" + "".join(f"1,{m},{'' if m == 'rps' else 'shop-web-1'},2\n" for m in names)

    files = [("r", "shop-web_variation.csv", ",CPU,Memory,Pods,RPS\n1,100,200,1,5\n2,100,200,2,5\n3,100,200,3,\n"),
             ("r", "custom_metrics_1.csv", derived(metrics)), ("r", "custom_metrics_2.csv", derived(metrics[1:]) + "1,cpu,shop-db-1,3\n"),
             ("r", "metrics_1.csv", "timestamp,__name__,namespace,pod,value\n1,x,shop,shop-web-1,2\n"),
             ("r", "metrics_2.csv", "timestamp,__name__,namespace,pod,value\n1,x,shop,shop-web-1,\n1,x,blog,shop-web-1,1\n")]
    tables = Tables(spark, sf0001)
    spark.createDataFrame(files, tables.run_files.schema).write.parquet(str(tmp_path / "run_files.parquet"))
    run = tables.test_runs.limit(1).selectExpr("'r' run_id", "kind", "'shop' namespace", "'shop-web' deployment", "load_plan", "started_at", "ended_at", "iterations", "step", "notes")
    run.write.parquet(str(tmp_path / "test_runs.parquet"))
    rows = ingest.iterations_to_repeat(spark, str(tmp_path)).orderBy("iteration").collect()
    assert [tuple(r) for r in rows] == [
        ("r", 2, 100, 200, 2, 5.0, ["cpu", "resources"]),
        ("r", 3, 100, 200, 3, None, ["cpu", "latency95", "median_latency", "memory", "resources", "response_time", "rps"])]


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_instant_answers_match_sql(spark, request, folder):
    base = request.getfixturevalue(folder)
    assert assert_same_rows(ingest.parse_instant_vector(spark, base), ingest.PARSE_INSTANT_VECTOR_SQL, base)


def test_odd_instant_answers(spark):
    # Made-up answers: a vector, an empty vector, a matrix, a truncated body, a failure, an error code.
    def body(kind, result, status="success"):
        return json.dumps({"status": status, "data": {"resultType": kind, "result": result}})

    series = [{"metric": {"pod": "a"}, "value": [5.25, "1.5"]}, {"metric": {}, "value": [5, "NaN"]}, {"value": [5, "+Inf"]}]
    answers = [(1, 200, body("vector", series)), (2, 200, body("vector", [])), (3, 200, body("matrix", [])),
               (4, 200, body("vector", series)[:-4]), (5, 200, body("vector", series, "error")), (6, 503, body("vector", series))]
    df = spark.createDataFrame([(i, "cpu", h, b) for i, h, b in answers], "response_id long, query_name string, http_status int, body string")
    good, bad = exports.instant_vector(df)
    assert [(r.response_id, r.pod, r.sample_ts, r.value) for r in good.collect()] == [
        (1, "a", 5.25, 1.5), (1, None, 5.0, None), (1, None, 5.0, math.inf)]
    assert sorted(r.response_id for r in bad.collect()) == [3, 4, 5, 6]
