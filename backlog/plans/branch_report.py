"""The older branch report: distinct session rows per channel, branch from the branch roster.

It differs from the area report on purpose and keeps its own rules: no staff
filter, no null-teacher filter, no date parsing, aliases or exclusions.  The
distinct rows include the level / unit (and the service type online), so one
slot can count more than once, and the channels are not deduplicated against
each other.  Names get title case and outer whitespace trimmed, nothing
more; unmatched teachers fall into ``Other`` instead of failing a check.

The report read each export after dropping its all-empty columns.  Columns
are aligned by name afterwards, so a dropped column reads as null for that
file's rows - exactly the values it held - and the step changes nothing in
the result; :func:`backlog.sources.exports.empty_columns` reports it per file.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backlog.config import DEFAULT_RUN
from backlog.functions.text import light_name
from backlog.operators.dedup import distinct_sessions
from backlog.operators.joins import route
from backlog.operators.ordering import number_rows
from backlog.sources import tables as T
from backlog.sources.report_writer import RoutedTabs, write_report
from backlog.workspace import fresh_dir, list_dirs, path_exists, sized_broadcast

BRANCH_DETAIL_COLUMNS = (
    "teacher", "class_type", "date", "start_time", "level_unit", "service_type",
    "branch", "position", "status",
)
ALL_CENTER_TAB = "All Center"
SUMMARY_TAB = "Summary"


def branch_sessions(rows: DataFrame) -> DataFrame:
    """Per-channel distinct rows with the teacher title-cased and trimmed."""
    return distinct_sessions(rows).withColumn("teacher", light_name("teacher"))


def attach_branch(sessions: DataFrame, branch_roster: DataFrame) -> DataFrame:
    """Left-join the branch roster on the lightly cleaned name; no branch means 'Other'."""
    roster = sized_broadcast(
        branch_roster.select(light_name("teacher").alias("_name"), "branch", "position", "status")
    )
    joined = sessions.join(roster, F.col("teacher") == F.col("_name"), "left").drop("_name")
    return joined.withColumn("branch", F.coalesce(F.col("branch"), F.lit("Other")))


def build_branch_detail(rows: DataFrame, branch_roster: DataFrame) -> DataFrame:
    """All Center detail: both channels, sorted by teacher (nulls last), indexed from 1."""
    detail = attach_branch(branch_sessions(rows), branch_roster).select(*BRANCH_DETAIL_COLUMNS)
    # the report fixes only the teacher order; the other columns break ties so that the range
    # partitioning behind the sort can split a teacher holding a large share of the rows
    ties = [F.col(c).asc_nulls_last() for c in BRANCH_DETAIL_COLUMNS if c != "teacher"]
    return number_rows(detail, [F.col("teacher").asc_nulls_last(), *ties], "index", 1)


def _inputs(spark: SparkSession, tables_dir: str, snapshot: str) -> tuple[DataFrame, DataFrame]:
    return T.pending_rows(spark, tables_dir, snapshot), T.read_table(spark, tables_dir, T.BRANCH_ROSTER)


def branch_detail(spark: SparkSession, tables_dir: str, snapshot: str = DEFAULT_RUN.snapshot) -> DataFrame:
    """The branch report's All Center detail of one export date."""
    return build_branch_detail(*_inputs(spark, tables_dir, snapshot))


def counts_by_branch(detail: DataFrame) -> DataFrame:
    return detail.groupBy("branch").agg(F.count(F.lit(1)).alias("sessions"))


def branch_counts(spark: SparkSession, tables_dir: str, snapshot: str = DEFAULT_RUN.snapshot) -> DataFrame:
    """The branch report's Summary tab: detail rows per branch."""
    rows, roster = _inputs(spark, tables_dir, snapshot)
    return counts_by_branch(attach_branch(branch_sessions(rows), roster))


def branch_unrouted(spark: SparkSession, tables_dir: str, snapshot: str = DEFAULT_RUN.snapshot) -> DataFrame:
    """Branches no branch tab takes; their rows show only in All Center and Summary."""
    rows, roster = _inputs(spark, tables_dir, snapshot)
    counts = counts_by_branch(attach_branch(branch_sessions(rows), roster))
    values = sized_broadcast(T.tab_routes(spark, tables_dir, "branch").select(F.col("value").alias("_v")))
    return counts.join(values, F.col("branch") == F.col("_v"), "left_anti")


def branch_teacher_match(spark: SparkSession, tables_dir: str, snapshot: str = DEFAULT_RUN.snapshot) -> DataFrame:
    """Teachers of the branch detail missing from the branch roster (null counts as one teacher)."""
    rows, roster = _inputs(spark, tables_dir, snapshot)
    names = sized_broadcast(roster.select(light_name("teacher").alias("_name")).distinct())
    per_teacher = branch_sessions(rows).groupBy("teacher").agg(F.count(F.lit(1)).alias("sessions"))
    return per_teacher.join(names, F.col("teacher") == F.col("_name"), "left_anti")


VERSION_PREFIX = "version="


def latest_branch_report(spark: SparkSession, report_dir: str) -> str | None:
    """Folder of the newest finished branch report below ``report_dir`` (the one that replaced the others)."""
    versions = [n for n in list_dirs(spark, report_dir)
                if n.startswith(VERSION_PREFIX) and path_exists(spark, f"{report_dir}/{n}/_manifest/_SUCCESS")]
    return f"{report_dir}/{max(versions)}" if versions else None


def build_branch_report(spark: SparkSession, tables_dir: str, report_dir: str,
                        snapshot: str = DEFAULT_RUN.snapshot) -> DataFrame:
    """Write the twelve tabs of the branch report; one row per tab.

    Each run writes a new ``version=`` folder below ``report_dir`` whose name
    sorts after the earlier ones, so the newest finished version replaces
    the earlier report for readers (:func:`latest_branch_report`) without
    deleting it.
    """
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    root = f"{report_dir}/{VERSION_PREFIX}{stamp}-{uuid.uuid4().hex[:8]}"
    rows, roster = _inputs(spark, tables_dir, snapshot)
    detail = build_branch_detail(rows, roster).persist()
    routes = T.tab_routes(spark, tables_dir, "branch")
    order_rows = routes.groupBy("tab").agg(F.min("tab_order").alias("o")).orderBy("o", "tab").collect()
    tabs = [r["tab"] for r in order_rows]
    routed = route(detail, routes, "branch", "tab")
    summary = counts_by_branch(detail).orderBy("branch")
    per_tab = {r["tab"]: r["n"] for r in routed.groupBy("tab").agg(F.count(F.lit(1)).alias("n")).collect() if r["tab"]}
    counts = {ALL_CENTER_TAB: detail.count(), SUMMARY_TAB: summary.count(), **per_tab}
    order = [ALL_CENTER_TAB, *tabs, SUMMARY_TAB]
    manifest = write_report(
        spark, root,
        single=[(ALL_CENTER_TAB, "all_center", detail), (SUMMARY_TAB, "summary", summary)],
        routed=RoutedTabs(routed, "tab", tabs),
        order=order, counts=counts,
    )
    return manifest.select("tab", "position", "rows")


def branch_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The branch report of the current export date, written to a new folder of the shared storage."""
    return build_branch_report(spark, tables_dir, fresh_dir(spark, "reports/branch"))
