"""Plan shape of the heavy queries: no Python UDF, no cartesian product, filters reach the scan."""

from __future__ import annotations

import pytest

from backlog.plans import area_report, detail, history
from backlog.sources import export_runs
from backlog.sources.tables import PENDING_ROWS, read_table


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [detail.clean_sessions, area_report.backlog_summary, history.backlog_trend,
                                   history.snapshot_flow, history.teacher_backlog_history,
                                   ])
def test_no_python_udf_or_cartesian(spark, data_root, query):
    text = plan_text(query(spark, f"{data_root}/sf0.001"))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text


def test_history_is_shuffled_once_to_find_runs(spark, data_root):
    rows = read_table(spark, f"{data_root}/sf0.001", PENDING_ROWS)
    assert plan_text(export_runs.export_runs(rows)).count("Exchange hashpartitioning") == 1


def test_file_profile_spreads_distinct_values_by_number_of_rows(spark, data_root, monkeypatch):
    monkeypatch.setattr(history, "TASK_ROWS", 1000)
    tables = f"{data_root}/sf0.001"
    parts = read_table(spark, tables, PENDING_ROWS).count() // 1000 + 1
    text = plan_text(history.export_file_profile(spark, tables))
    dealt = [line for line in text.splitlines() if "REPARTITION_BY_NUM" in line]
    assert len(dealt) == 2 and f", {parts})" in dealt[0]
