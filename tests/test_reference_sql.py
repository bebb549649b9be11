"""Each query against its reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

from pathlib import Path

import pytest

from backlog.plans import (
    area_report,
    branch_report,
    history,
    roster_checks,
    session_history,
    steps,
    survival,
    worklist,
)
from backlog.sources import export_runs, roster
from backlog.streaming import first_seen
from tests.helpers import assert_same_bag, duckdb_rows

SQL_DIR = Path(__file__).resolve().parents[1] / "backlog" / "plans" / "sql"

CASES = [
    ("weekly_backlog_trend.sql", history.backlog_trend),
    ("roster_repeated_names.sql", roster_checks.roster_duplicate_names),
    ("export_file_profile.sql", history.export_file_profile),
    ("branch_session_counts.sql", branch_report.branch_counts),
    ("export_date_flow.sql", history.snapshot_flow),
    ("late_first_listings.sql", history.late_reported_sessions),
    ("future_dated_counts.sql", history.future_dated_sessions),
    ("backlog_months_by_export.sql", history.monthly_backlog_by_snapshot),
    ("teacher_open_sessions_by_export.sql", history.teacher_backlog_history),
    ("cleaned_name_spellings.sql", history.name_variants),
    ("alias_rewrites.sql", history.alias_usage),
    ("unreadable_session_dates.sql", history.validate_session_dates),
    ("resolution_lags.sql", history.resolution_lag_by_month),
    ("roster_area_findings.sql", roster_checks.roster_validation),
    ("roster_month_changes.sql", roster_checks.roster_changes),
    ("roster_month_rows.sql", roster.scan_roster),
    ("session_history.sql", session_history.session_history_merge),
    ("session_first_seen.sql", first_seen.streaming_session_first_seen),
    ("spelling_title_case.sql", steps.title_case),
    ("spelling_without_notes.sql", steps.strip_parenthetical),
    ("spelling_single_spaced.sql", steps.collapse_whitespace),
    ("rows_without_student_columns.sql", steps.drop_columns),
    ("offline_projection.sql", steps.select_columns),
    ("rows_with_teacher.sql", steps.drop_null_rows),
    ("channels_by_name.sql", steps.union_by_name),
    ("normalised_spelling_aliases.sql", steps.apply_aliases),
    ("stamped_sessions.sql", steps.stamp_snapshot),
    ("branch_rows_with_branch.sql", steps.fill_default),
    ("channel_sorted_rows.sql", steps.sort_sessions),
    ("area_report_tabs.sql", area_report.area_report),
    ("branch_report_tabs.sql", branch_report.branch_report),
    ("waits_until_results.sql", survival.backlog_survival),
    ("open_sessions_with_students.sql", worklist.result_entry_worklist),
    ("export_content_runs.sql", export_runs.compact_export_history),
]


@pytest.mark.parametrize("sql_file,query", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "sf0.001", "odd"])
def test_matches_reference_sql(spark, data_root, sql_file, query, scale):
    tables_dir = f"{data_root}/{scale}"
    expected = duckdb_rows(tables_dir, (SQL_DIR / sql_file).read_text())
    assert_same_bag(query(spark, tables_dir), expected)
