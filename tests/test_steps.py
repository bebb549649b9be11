"""Column steps and the report sink."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from backlog.plans import steps


def test_report_round_trip(spark, data_root, scratch):
    tables = f"{data_root}/sf0.001"
    root = f"{scratch}/report"
    manifest = {r.tab: (r.rows, r.path) for r in steps.write_report(spark, tables, root).collect()}
    written = spark.read.parquet(f"{root}/all_area")
    assert written.count() == manifest["All Area"][0]
    tabs = spark.read.parquet(f"{root}/tabs")
    assert tabs.count() == sum(n for t, (n, _) in manifest.items() if t not in ("Summary", "All Area"))
    from backlog.plans.detail import load_detail

    expected = load_detail(spark, tables)
    cols = expected.columns
    assert written.select(*cols).exceptAll(expected).count() == 0
    assert expected.exceptAll(written.select(*cols)).count() == 0
    assert tabs.where(F.col("tab") == "Online").count() == manifest["Online"][0]


def test_write_once_skips_finished_and_ignores_stopped_attempts(spark, scratch):
    import os

    from backlog.workspace import complete_attempts, write_once

    folder = f"{scratch}/out"
    os.makedirs(f"{folder}/attempt=0stopped/_temporary")  # an attempt that stopped before finishing
    df = spark.createDataFrame([(1,), (2,)], "x int")
    first = write_once(df, folder)
    assert first != f"{folder}/attempt=0stopped"
    assert write_once(spark.createDataFrame([(9,)], "x int"), folder) == first  # finished: left as it is
    assert complete_attempts(spark, folder) == [first]
    assert sorted(r.x for r in spark.read.parquet(first).collect()) == [1, 2]
    assert os.path.isdir(f"{folder}/attempt=0stopped")  # nothing deleted
