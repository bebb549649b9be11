"""The area report on a small hand-checked export with every edge case the rules cover.

All names and rows are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from backlog.plans import area_report
from backlog.plans.detail import build_detail, load_detail
from backlog.sources import tables as T
from backlog.sources.roster import MissingRosterMonth

SNAPSHOT, MONTH, AS_OF = "2024-03-24", "2024-02", "2024-03-24"

# (teacher, class_type, date, start_time) in source order; comment = expected row_no
EXPORT = [
    ("Ada Stone", "Tutorial", "10 Mar 2024", "10:00"),  # 1
    ("Ada Stone", "Tutorial", "10 Mar 2024", "10:00"),  # second student: removed
    ("ADA  STONE (sub)", "Tutorial", "10 Mar 2024", "10:00"),  # 2: another spelling counts again
    ("Ada Stone", "Staff Appointment", "11 Mar 2024", "09:00"),  # staff: removed
    ("Ada Stone", "Workshop", "04 Feb 2024", "16:00"),  # 0, then closed by hand: a gap at 0
    ("ben o'hara-lee", None, "29 Feb 2024", "11:00"),  # 4: null class type kept, title case
    (None, "Tutorial", "01 Mar 2024", "10:00"),  # no teacher: removed
    ("Cy Marsh", "Tutorial", "25 Mar 2023", "10:00"),  # 7: alias; 365 days old, counted
    ("Cy Marsh", "Tutorial", "24 Mar 2023", "10:00"),  # 6: 366 days old, detail only
    ("Cy Marsh", "Tutorial", "02 Apr 2024", "10:00"),  # 8: future session is counted
    ("Dee Park", "Tutorial", "05 Mar 2024", "10:00"),  # 3: resigned, detail only
    ("Ben O'Hara-Lee", "Tutorial", None, "12:00"),  # 5: no date sorts last, detail only
]
ROSTER = [
    ("Ada Stone", "North", "JKT 1"),
    ("Ben O'Hara-Lee", "East", "SBY"),
    ("Cy Marsh Vale", "Web", "Shared Account"),
    ("Dee Park", "Misc", "Other"),
]
EXPECTED_ROW_NO = {1: 1, 3: 2, 5: 0, 6: 4, 8: 7, 9: 6, 10: 8, 11: 3, 12: 5}


def write_tables(spark, folder, data_root, roster=ROSTER):
    rows = [
        (dt.date(2024, 3, 24), "Pending Results.xls", i + 3, "offline", t, c, d, s, None, None, "S", None,
         f"ST{i:010d}", None)
        for i, (t, c, d, s) in enumerate(EXPORT)
    ]
    schema = ("snapshot_date date, file_name string, line_no bigint, channel string, teacher string, "
              "class_type string, date string, start_time string, level_unit string, service_type string, "
              "first_name string, last_name string, code string, center_name string")
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/pending_rows.parquet")
    spark.createDataFrame(
        [(MONTH, n, "Teacher", c, a, None, None, None) for n, c, a in roster],
        "roster_month string, coco_teacher_name string, teacher_position string, teacher_center string, "
        "teacher_area string, teacher_working_days string, teacher_note_1 string, teacher_note_2 string",
    ).write.parquet(f"{folder}/roster.parquet")
    spark.createDataFrame([("Cy Marsh", "Cy Marsh Vale")], "alias string, canonical string").write.parquet(
        f"{folder}/name_aliases.parquet")
    spark.createDataFrame([("Ada Stone 04 Feb 2024 16:00 Workshop", dt.date(2024, 3, 1))],
                          "label string, closed_on date").write.parquet(f"{folder}/closed_sessions.parquet")
    spark.createDataFrame([("Dee Park", dt.date(2024, 1, 1))], "teacher string, resigned_on date").write.parquet(
        f"{folder}/resigned_teachers.parquet")
    spark.read.parquet(f"{data_root}/sf0.001/tab_routes.parquet").write.parquet(f"{folder}/tab_routes.parquet")
    return folder


@pytest.fixture()
def tables(spark, scratch, data_root):
    return write_tables(spark, f"{scratch}/tables", data_root)


def test_detail_numbers_keep_the_gap(spark, tables):
    detail = load_detail(spark, tables, SNAPSHOT, MONTH).orderBy("row_no").collect()
    assert [r.row_no for r in detail] == [1, 2, 3, 4, 5, 6, 7, 8]
    by_no = {r.row_no: r for r in detail}
    assert by_no[2].teacher == "Ada Stone" and by_no[4].teacher == "Ben O'Hara-Lee"
    assert by_no[4].class_type is None and by_no[5].date is None
    assert {by_no[n].teacher for n in (6, 7, 8)} == {"Cy Marsh Vale"}
    assert by_no[6].date == dt.date(2023, 3, 24) and by_no[8].date == dt.date(2024, 4, 2)
    assert all(r.date_exported == dt.date(2024, 3, 24) for r in detail)


def test_summary_counts_window_and_exclusions(spark, tables):
    summary = area_report.backlog_summary(spark, tables, SNAPSHOT, MONTH, AS_OF)
    assert summary.columns == ["teacher_area", "teacher", "Apr 2024", "Mar 2024", "Feb 2024", "Mar 2023"]
    got = [tuple(r) for r in summary.collect()]
    assert got == [
        ("JKT 1", "Ada Stone", 0, 2, 0, 0),
        ("SBY", "Ben O'Hara-Lee", 0, 0, 1, 0),
        ("Shared Account", "Cy Marsh Vale", 1, 0, 0, 1),
    ]


def test_missing_roster_teacher_blocks_the_write(spark, scratch, data_root):
    tables = write_tables(spark, f"{scratch}/broken", data_root, roster=ROSTER[:3])
    root = f"{scratch}/report"
    manifest = area_report.build_area_report(spark, tables, root, SNAPSHOT, MONTH, AS_OF)
    assert {r.written for r in manifest.collect()} == {False}
    assert [tuple(r) for r in area_report.unmapped(load_detail(spark, tables, SNAPSHOT, MONTH),
                                                    spark.read.parquet(f"{tables}/roster.parquet")).collect()] == [
        ("Dee Park", False, 1)
    ]
    import os
    assert not os.path.exists(root)


def test_unknown_area_fails_reconciliation(spark, scratch, data_root):
    roster = ROSTER[:3] + [("Dee Park", "Misc", "HQ")]
    tables = write_tables(spark, f"{scratch}/hq", data_root, roster=roster)
    detail = load_detail(spark, tables, SNAPSHOT, MONTH)
    routes = area_report.area_routes(spark, tables)
    check = area_report.reconcile(area_report.route_detail(detail, routes)).first()
    assert (check.detail_rows, check.routed_rows, check.unrouted_areas, check.passed) == (8, 7, 1, False)


def test_repeated_roster_name_repeats_sessions(spark, scratch, data_root):
    tables = write_tables(spark, f"{scratch}/twice", data_root, roster=ROSTER + [ROSTER[0]])
    assert load_detail(spark, tables, SNAPSHOT, MONTH).count() == 10
    summary = area_report.backlog_summary(spark, tables, SNAPSHOT, MONTH, AS_OF)
    assert summary.where(F.col("teacher") == "Ada Stone").first()["Mar 2024"] == 4


def test_missing_roster_month_fails(spark, tables):
    with pytest.raises(MissingRosterMonth):
        load_detail(spark, tables, SNAPSHOT, "2022-12")


def test_export_date_without_rows_gives_an_empty_complete_report(spark, data_root, scratch):
    root = f"{scratch}/empty"
    manifest = area_report.build_area_report(spark, f"{data_root}/sf0.001", root, "2020-01-06", MONTH, "2020-01-06")
    rows = [tuple(r) for r in manifest.orderBy("position").collect()]
    assert [r[0] for r in rows] == ["Summary", "All Area", "JKT 1", "JKT 2", "JKT 3", "SBY", "BDG", "Online", "Other"]
    assert {(r[2], r[3]) for r in rows} == {(0, True)}
    assert spark.read.parquet(f"{root}/tabs/tab=Online").count() == 0


def test_planning_the_detail_reads_one_export_date_and_starts_no_job(spark, scratch, data_root):
    folder = f"{data_root}/sf0.001"
    T.pending_rows(spark, folder).write.partitionBy("snapshot_date").parquet(f"{scratch}/by_date")
    day = "2024-03-25"
    rows = spark.read.parquet(f"{scratch}/by_date").where(F.col("snapshot_date") == F.lit(day).cast("date"))
    rules = [T.read_table(spark, folder, t) for t in (T.ROSTER, T.NAME_ALIASES, T.CLOSED_SESSIONS)]
    spark.sparkContext.setJobGroup("planning", "planning the detail")
    detail = build_detail(rows, rules[0].where("roster_month = '2024-02'"), *rules[1:], day, numbered=False)
    spark.sparkContext.setJobGroup("other", "other jobs")
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("planning")
    plan = detail._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan" in line and "by_date" in line]
    assert scans and all("PartitionFilters: [isnotnull(snapshot_date" in line for line in scans)
