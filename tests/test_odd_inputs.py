"""Inputs that are clean, empty or extreme."""

from __future__ import annotations

import datetime as dt

from backlog.plans import history, roster_checks
from backlog.plans.forecast import forecast_areas


def test_readable_dates_give_an_empty_quarantine(spark, scratch):
    spark.createDataFrame([(dt.date(2024, 3, 25), "Pending 1.csv", 3, "04 Mar 2024")],
                          "snapshot_date date, file_name string, line_no long, date string").write.parquet(
        f"{scratch}/pending_rows.parquet")
    assert history.validate_session_dates(spark, scratch).count() == 0


def test_a_clean_roster_gives_no_findings(spark, scratch):
    spark.createDataFrame([("2024-02", "Mira Arlo", "BDG")],
                          "roster_month string, coco_teacher_name string, teacher_area string").write.parquet(
        f"{scratch}/roster.parquet")
    spark.createDataFrame([("area", "BDG", "BDG", 1)], "report string, value string, tab string, tab_order int").write.parquet(
        f"{scratch}/tab_routes.parquet")
    assert roster_checks.roster_validation(spark, scratch).count() == 0


def test_teachers_without_an_area_get_a_forecast_of_their_own(spark):
    weeks = [(None, dt.date(2024, 1, 1) + dt.timedelta(7 * k), 100 - 10 * k, 90 - 10 * k) for k in range(4)]
    series = spark.createDataFrame(weeks, "teacher_area string, snapshot_date date, open long, carried long")
    open_sessions = [r.open_sessions for r in forecast_areas(series).orderBy("weeks_ahead").collect()]
    assert open_sessions == sorted(open_sessions, reverse=True) and open_sessions[0] < 70


def test_only_weekly_gaps_count_and_areas_start_from_the_latest_export(spark):
    days = [(0, 100, 0), (7, 90, 90), (12, 60, 60), (14, 81, 81)]  # the third export came between two weeks
    series = spark.createDataFrame(
        [("BDG", dt.date(2024, 1, 1) + dt.timedelta(d), n, c) for d, n, c in days] + [("SBY", dt.date(2024, 1, 1), 9, 0)],
        "teacher_area string, snapshot_date date, open long, carried long")
    found = {(r.teacher_area, r.weeks_ahead): r for r in forecast_areas(series).collect()}
    assert abs(found["BDG", 1].open_sessions - 0.9 * 81) < 1e-6
    assert found["SBY", 1].open_sessions == 0 and found["SBY", 1].forecast_date == dt.date(2024, 1, 22)
