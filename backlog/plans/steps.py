"""Each building step of the reports as a job of its own over the input tables.

The reports chain these steps; running one alone shows what it does to the
real data of the current export date (or of all exports where the step is
about names), which is how a step is checked or debugged in isolation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backlog.config import DEFAULT_RUN
from backlog.functions import dates as D
from backlog.functions import text as X
from backlog.functions.labels import session_label
from backlog.operators import columns as C
from backlog.operators.dedup import distinct_sessions
from backlog.operators.joins import apply_aliases as alias_step
from backlog.operators.joins import exclude_labels, exclude_teachers as drop_listed
from backlog.operators.ordering import number_rows
from backlog.plans.area_report import DETAIL_TAB, SUMMARY_TAB, area_routes, backlog_summary_from, route_detail, tab_order
from backlog.plans.branch_report import attach_branch, branch_sessions
from backlog.plans.detail import enriched_sessions, kept_sessions, load_detail
from backlog.sources import tables as T
from backlog.sources.report_writer import RoutedTabs, write_report as write_tabs
from backlog.sources.roster import roster_month
from backlog.workspace import fresh_dir

# Student and service columns the area report drops from the export rows.
STUDENT_COLUMNS = ("level_unit", "first_name", "last_name", "code", "service_type")
# Columns of the older branch report's offline projection.
OFFLINE_COLUMNS = ("teacher", "class_type", "date", "start_time", "level_unit")


def _rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.pending_rows(spark, tables_dir, DEFAULT_RUN.snapshot)


def _spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = T.read_table(spark, tables_dir, T.PENDING_ROWS)
    return rows.select(F.col("teacher").alias("raw_teacher")).where(F.col("raw_teacher").isNotNull()).distinct()


def _enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    roster = roster_month(T.read_table(spark, tables_dir, T.ROSTER), DEFAULT_RUN.roster_month)
    return enriched_sessions(_rows(spark, tables_dir), roster, T.read_table(spark, tables_dir, T.NAME_ALIASES))


# --- columns and rows ------------------------------------------------------------------------

def drop_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export rows of the current date without the student and service columns."""
    return C.drop_columns(_rows(spark, tables_dir), STUDENT_COLUMNS)


def select_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export rows of the current date projected to the branch report's offline columns."""
    return C.select_columns(_rows(spark, tables_dir), OFFLINE_COLUMNS)


def rename_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The detail with the report's display headers (``Teacher Area`` ...)."""
    return C.rename_columns(load_detail(spark, tables_dir), C.snake_to_title)


def drop_null_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export rows of the current date that name a teacher and are not empty."""
    return C.drop_null_rows(C.drop_null_rows(_rows(spark, tables_dir), ["teacher"]))


def stamp_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept sessions of the current date stamped with their export date."""
    return C.stamp_snapshot(kept_sessions(_rows(spark, tables_dir)), DEFAULT_RUN.snapshot)


def fill_default(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Branch-report rows with the branch of the branch roster, unmatched ones set to ``Other``."""
    sessions = branch_sessions(_rows(spark, tables_dir))
    return attach_branch(sessions, T.read_table(spark, tables_dir, T.BRANCH_ROSTER))


def trailing_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detail rows at most 365 whole days old at the as-of date (future sessions included)."""
    return C.trailing_window(load_detail(spark, tables_dir), DEFAULT_RUN.as_of)


def union_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offline and online session rows stacked by column name; offline rows get no service type."""
    rows = _rows(spark, tables_dir)
    offline = rows.where(F.col("channel") == "offline").select(F.col("channel"), *OFFLINE_COLUMNS).distinct()
    online = rows.where(F.col("channel") == "online").select(
        F.col("channel"), *OFFLINE_COLUMNS, F.col("service_type")
    ).distinct()
    return C.union_by_name([offline, online])


# --- joins -----------------------------------------------------------------------------------

def enrich_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept sessions of the current date with cleaned names and the roster month's columns."""
    return _enriched(spark, tables_dir).drop("file_name", "line_no")


def exclude_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched sessions of the current date without those closed by hand."""
    labelled = _enriched(spark, tables_dir).withColumn("label", session_label())
    return exclude_labels(labelled, T.read_table(spark, tables_dir, T.CLOSED_SESSIONS)).drop("label", "file_name", "line_no")


def exclude_teachers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detail rows of teachers not on the resignation list (exact names)."""
    detail = load_detail(spark, tables_dir)
    return drop_listed(detail, T.read_table(spark, tables_dir, T.RESIGNED_TEACHERS))


def apply_aliases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every normalised spelling of all exports and the name after the alias list."""
    normalized = _spellings(spark, tables_dir).select(X.normalize_name("raw_teacher").alias("name")).distinct()
    replaced = alias_step(normalized.withColumn("teacher", F.col("name")), T.read_table(spark, tables_dir, T.NAME_ALIASES))
    return replaced.select("name", "teacher")


# --- order -----------------------------------------------------------------------------------

def sort_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The branch report's per-channel order: raw teacher, date text, start time; numbered from 0."""
    rows = distinct_sessions(_rows(spark, tables_dir))
    order = [F.col(c).asc_nulls_last() for c in ("channel", "teacher", "date", "start_time", "class_type",
                                                  "service_type", "level_unit")]
    return number_rows(rows, order, "position", 0)


# --- name and date functions -----------------------------------------------------------------

def _per_spelling(spark: SparkSession, tables_dir: str, fn) -> DataFrame:
    return _spellings(spark, tables_dir).select("raw_teacher", fn(F.col("raw_teacher")).alias("value"))


def title_case(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw spelling with each run of letters title-cased."""
    return _per_spelling(spark, tables_dir, X.title_case)


def strip_parenthetical(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw spelling with bracketed notes deleted."""
    return _per_spelling(spark, tables_dir, X.strip_parenthetical)


def collapse_whitespace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw spelling with each run of Unicode whitespace turned into one space."""
    return _per_spelling(spark, tables_dir, X.collapse_whitespace)


def strip_whitespace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw spelling without leading and trailing Unicode whitespace."""
    return _per_spelling(spark, tables_dir, X.strip_whitespace)


def format_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every detail row's date as export text and as its summary month label."""
    detail = load_detail(spark, tables_dir)
    return detail.select("row_no", "date", D.format_export_date("date").alias("date_text"),
                         D.month_label("date").alias("month_label"))


def month_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every detail row's summary month: the last day of its calendar month."""
    detail = load_detail(spark, tables_dir)
    return detail.select("row_no", "date", D.month_end("date").alias("month"))


# --- sink ------------------------------------------------------------------------------------

def write_report(spark: SparkSession, tables_dir: str, report_dir: str | None = None) -> DataFrame:
    """Write the current detail, summary and area tabs (no checks) to a new report folder; its manifest."""
    root = report_dir or fresh_dir(spark, "reports/unchecked")
    detail = load_detail(spark, tables_dir).persist()
    summary = backlog_summary_from(detail, T.read_table(spark, tables_dir, T.RESIGNED_TEACHERS), DEFAULT_RUN.as_of)
    routes = area_routes(spark, tables_dir)
    tabs = tab_order(routes)
    routed = route_detail(detail, routes)
    per_tab = {r["tab"]: r["n"] for r in routed.groupBy("tab").agg(F.count(F.lit(1)).alias("n")).collect() if r["tab"]}
    counts = {SUMMARY_TAB: summary.count(), DETAIL_TAB: detail.count(), **per_tab}
    manifest = write_tabs(
        spark, root,
        single=[(SUMMARY_TAB, "summary", summary), (DETAIL_TAB, "all_area", detail)],
        routed=RoutedTabs(routed, "tab", tabs),
        order=[SUMMARY_TAB, DETAIL_TAB, *tabs], counts=counts,
    )
    detail.unpersist()
    return manifest
