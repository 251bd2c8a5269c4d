"""File sources: run folders of per-iteration CSV files."""

from __future__ import annotations

import pytest

from capsight.sources import files


def _write(path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text)


@pytest.fixture(scope="module")
def run_root(tmp_path_factory):
    root = tmp_path_factory.mktemp("runs")
    for run in ("20260302-000311", "20260309-222613_eval"):
        _write(
            root / run / "custom_metrics_1.csv",
            "timestamp,metric,container,pod,value\n"
            "1618245673,cpu,webui,shop-webui-5bf-ddjmx,9.5\n"
            "1618245673,rps,,,NaN\n"
            "1618245683,response_time,,,\n",
        )
        _write(root / run / "custom_metrics_2.csv", "timestamp,metric,container,pod,value\n1618245813,cpu,webui,shop-webui-5bf-ddjmx,8.0\n")
        _write(
            root / run / "metrics_1.csv",
            "timestamp,__name__,namespace,pod,value\n1618245673.5,container_memory_usage_bytes,shop,shop-webui-1,1024\n",
        )
        _write(root / run / "shop-webui_variation.csv", ",CPU,Memory,Pods,RPS\n1,400,400,1,1.0\n2,400,400,1,2.0\n")
        # Copies a job must not pick: an old variation file and another deployment's file.
        _write(root / run / "shop-webui_variation_old.csv", ",CPU,Memory,Pods,RPS\n1,999,999,9,9.0\n")
        _write(root / run / "shop-auth_variation.csv", ",CPU,Memory,Pods,RPS\n1,100,100,1,1.0\n")
        _write(root / run / "locust_1_stats.csv", "Type,Name,Request Count\nGET,/home,10\n")
        _write(root / run / "locust_1_stats_history.csv", "Type,Name,Request Count\nGET,/home,99\n")
        # Made-up request log, with a quoted multi-line failure message.
        _write(
            root / run / "results.jtl",
            "timeStamp,elapsed,label,responseCode,responseMessage,threadName,dataType,success,failureMessage,bytes,"
            "sentBytes,grpThreads,allThreads,URL,Latency,IdleTime,Connect\n"
            "1618245673000,120,GET /home,200,OK,tg 1-1,text,true,,512,100,1,1,http://shop/home,110,0,3\n"
            '1618245674000,30000,GET /cart,"Non HTTP response code: java.net.SocketTimeoutException",'
            '"Read timed out, twice\nand again",tg 1-2,text,false,"timeout, see log",0,100,2,2,http://shop/cart,0,0,5\n',
        )
    return str(root)


def test_derived_metric_files(spark, run_root):
    rows = files.read_derived_metric_files(spark, run_root).collect()
    assert len(rows) == 8
    one = [r for r in rows if r.run_id == "20260302-000311" and r.iteration == 1]
    assert len(one) == 3
    rps = [r for r in one if r.metric == "rps"][0]
    assert rps.pod is None and rps.container is None and rps.value is None
    assert {r.iteration for r in rows} == {1, 2}


def test_metric_sample_files(spark, run_root):
    rows = files.read_metric_sample_files(spark, run_root).collect()
    assert len(rows) == 2
    r = rows[0]
    assert r.metric_name == "container_memory_usage_bytes" and r.iteration == 1 and r.value == 1024.0
    assert r.deployment is None and r.le is None
    assert r.ts.timestamp() == pytest.approx(1618245673.5)


def test_variation_files_pick_only_the_deployment_file(spark, run_root):
    rows = files.read_variation_files(spark, run_root, "shop-webui").collect()
    assert sorted((r.run_id, r.iteration, r.cpu, r.rps) for r in rows) == [
        ("20260302-000311", 1, 400, 1.0),
        ("20260302-000311", 2, 400, 2.0),
        ("20260309-222613_eval", 1, 400, 1.0),
        ("20260309-222613_eval", 2, 400, 2.0),
    ]
    assert {r.file_name for r in rows} == {"shop-webui_variation.csv"}


def test_loadtest_stats_skip_history(spark, run_root):
    rows = files.read_loadtest_stats_files(spark, run_root, runs="20260302-*").collect()
    assert [(r.run_id, r.iteration, r["Request Count"]) for r in rows] == [("20260302-000311", 1, "10")]


def test_request_log_files(spark, run_root):
    df = files.read_request_log_files(spark, run_root)
    rows = sorted(df.collect(), key=lambda r: (r.run_id, r.time_stamp))
    assert len(rows) == 4
    bad = rows[1]
    assert bad.success is False and bad.elapsed == 30000 and "\n" in bad.response_message
    assert bad.failure_message == "timeout, see log" and bad.all_threads == 2
    from capsight.sources.schemas import REQUEST_LOG

    assert [(f.name, f.dataType) for f in df.schema] == [(f.name, f.dataType) for f in REQUEST_LOG]
