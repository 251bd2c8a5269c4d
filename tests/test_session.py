"""Paths of any file system, and quantities with what doesn't belong there."""

from __future__ import annotations

from capsight.functions.columns import cpu_millicores, memory_mebibytes


def test_quantities_with_line_breaks_and_huge_numbers(spark):
    df = spark.createDataFrame([("150m", "1Gi"), ("150m\n", "1Gi\n"), ("9" * 30 + "m", "9" * 30 + "Mi")], "c string, m string")
    got = df.select(cpu_millicores(df.c), memory_mebibytes(df.m)).collect()
    assert [tuple(r) for r in got] == [(150, 1024), (None, None), (None, None)]
