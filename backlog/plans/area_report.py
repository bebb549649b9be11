"""The weekly area report: backlog summary, area tabs, checks and the guarded write.

The summary answers "how many sessions does each teacher still owe results
for, by area and month?": detail rows of teachers not on the resignation
list, at most 365 whole days old at the as-of date (future sessions count),
with area, teacher and date present, counted per calendar month and pivoted
newest month first.

Before anything is written two checks must pass: every detail teacher has
an area, and the area tabs together hold every detail row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backlog.config import DEFAULT_RUN, SUMMARY_WINDOW_DAYS
from backlog.functions.dates import age_days, month_end
from backlog.operators.aggregates import monthly_counts, pivot_months
from backlog.operators.joins import exclude_teachers, route
from backlog.plans.detail import load_detail
from backlog.sources import tables as T
from backlog.sources.report_writer import RoutedTabs, guard, write_report
from backlog.sources.roster import roster_month
from backlog.workspace import fresh_dir, sized_broadcast


# --- summary -------------------------------------------------------------------------------

def counted_rows(detail: DataFrame, resigned: DataFrame | None, as_of: str,
                 window_days: int = SUMMARY_WINDOW_DAYS) -> DataFrame:
    """Detail rows the summary counts: not resigned, inside the age window, keys present."""
    kept = exclude_teachers(detail, resigned)
    return kept.where(
        (age_days("date", as_of) <= window_days)
        & F.col("teacher_area").isNotNull() & F.col("teacher").isNotNull()
    )


def backlog_summary_from(detail: DataFrame, resigned: DataFrame | None, as_of: str) -> DataFrame:
    """Pivoted summary: one row per (teacher_area, teacher), one column per month, newest first."""
    return pivot_months(monthly_counts(counted_rows(detail, resigned, as_of)))


def backlog_summary(spark: SparkSession, tables_dir: str, snapshot: str = DEFAULT_RUN.snapshot,
                    month: str = DEFAULT_RUN.roster_month, as_of: str = DEFAULT_RUN.as_of) -> DataFrame:
    """Sessions each teacher still owes results for, by area and month (last 365 days)."""
    detail = load_detail(spark, tables_dir, snapshot, month, numbered=False)
    resigned = T.read_table(spark, tables_dir, T.RESIGNED_TEACHERS)
    return backlog_summary_from(detail, resigned, as_of)


def monthly_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long-form sessions per area, teacher and month over the whole detail (no window, no exclusions)."""
    return monthly_counts(load_detail(spark, tables_dir, numbered=False))


def area_month_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counted sessions per (area, month), per area and overall, in one rollup."""
    detail = load_detail(spark, tables_dir, numbered=False)
    counted = counted_rows(detail, T.read_table(spark, tables_dir, T.RESIGNED_TEACHERS), DEFAULT_RUN.as_of)
    rolled = counted.rollup("teacher_area", month_end("date").alias("month")).agg(
        F.count(F.lit(1)).alias("sessions"), F.grouping_id().alias("_gid")
    )
    level = F.when(F.col("_gid") == 0, "area_month").when(F.col("_gid") == 1, "area").otherwise("all")
    return rolled.select(level.alias("level"), "teacher_area", "month", "sessions")


def top_teachers_by_backlog(spark: SparkSession, tables_dir: str, top: int = 5) -> DataFrame:
    """The ``top`` teachers with most counted sessions per area; ties by name."""
    from pyspark.sql import Window

    detail = load_detail(spark, tables_dir, numbered=False)
    counted = counted_rows(detail, T.read_table(spark, tables_dir, T.RESIGNED_TEACHERS), DEFAULT_RUN.as_of)
    per_teacher = counted.groupBy("teacher_area", "teacher").agg(F.count(F.lit(1)).alias("sessions"))
    # one row per teacher: the window partitions are areas over per-teacher totals, never raw rows
    w = Window.partitionBy("teacher_area").orderBy(F.col("sessions").desc(), F.col("teacher").asc())
    return (
        per_teacher.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= top)
        .select("teacher_area", "rank", "teacher", "sessions")
    )


def summary_week_over_week(spark: SparkSession, tables_dir: str, before: str = "2024-03-18",
                           after: str = DEFAULT_RUN.snapshot, month: str = DEFAULT_RUN.roster_month) -> DataFrame:
    """Change of each teacher's counted backlog between two weekly reports."""
    resigned = T.read_table(spark, tables_dir, T.RESIGNED_TEACHERS)

    def totals(snapshot: str, name: str) -> DataFrame:
        counted = counted_rows(load_detail(spark, tables_dir, snapshot, month, numbered=False), resigned, snapshot)
        return counted.groupBy("teacher_area", "teacher").agg(F.count(F.lit(1)).alias(name))

    joined = totals(before, "before").join(totals(after, "after"), ["teacher_area", "teacher"], "full")
    return joined.select(
        "teacher_area", "teacher",
        F.coalesce("before", F.lit(0)).alias("before"),
        F.coalesce("after", F.lit(0)).alias("after"),
        (F.coalesce("after", F.lit(0)) - F.coalesce("before", F.lit(0))).alias("change"),
    )


# --- routing and checks ----------------------------------------------------------------------

def area_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.tab_routes(spark, tables_dir, "area")


def tab_order(routes: DataFrame) -> list[str]:
    """Tab names in report order (least ``tab_order`` of their values); one row per tab."""
    rows = routes.groupBy("tab").agg(F.min("tab_order").alias("o")).orderBy("o", "tab").collect()
    return [r["tab"] for r in rows]


def route_detail(detail: DataFrame, routes: DataFrame) -> DataFrame:
    """Each detail row with the area tab taking its exact ``teacher_area``; null when none does."""
    return route(detail, routes, "teacher_area", "tab")


def route_tabs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tab of every detail row of the current export date."""
    routed = route_detail(load_detail(spark, tables_dir), area_routes(spark, tables_dir))
    return routed.select("row_no", "teacher_area", "tab")


def reconcile(routed: DataFrame) -> DataFrame:
    """One row: detail rows, routed rows, distinct unrouted areas (null counts once), passed."""
    unrouted = F.col("tab").isNull()
    out = routed.agg(
        F.count(F.lit(1)).alias("detail_rows"),
        F.count("tab").alias("routed_rows"),
        F.count_distinct(F.when(unrouted, F.coalesce(F.col("teacher_area"), F.lit("\u0000null")))).alias("unrouted_areas"),
    )
    return out.withColumn("passed", F.col("routed_rows") == F.col("detail_rows"))


def reconcile_tabs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check that the area tabs together hold exactly the detail's rows."""
    routed = route_detail(load_detail(spark, tables_dir, numbered=False), area_routes(spark, tables_dir))
    return reconcile(routed)


def unmapped(detail: DataFrame, roster_rows: DataFrame) -> DataFrame:
    """Distinct detail teachers without an area, whether listed in the roster month, and their rows."""
    listed = sized_broadcast(
        roster_rows.select(F.col("coco_teacher_name").alias("_name")).distinct().withColumn("_listed", F.lit(True))
    )
    missing = detail.where(F.col("teacher_area").isNull()).groupBy("teacher").agg(F.count(F.lit(1)).alias("sessions"))
    return missing.join(listed, F.col("teacher") == F.col("_name"), "left").select(
        "teacher", F.coalesce("_listed", F.lit(False)).alias("in_roster"), "sessions"
    )


def unmapped_teachers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation: detail teachers with no area; any row blocks the report."""
    detail = load_detail(spark, tables_dir, numbered=False)
    roster = roster_month(T.read_table(spark, tables_dir, T.ROSTER), DEFAULT_RUN.roster_month)
    return unmapped(detail, roster)


# --- the report ------------------------------------------------------------------------------

SUMMARY_TAB = "Summary"
DETAIL_TAB = "All Area"


def build_area_report(
    spark: SparkSession,
    tables_dir: str,
    report_dir: str,
    snapshot: str = DEFAULT_RUN.snapshot,
    month: str = DEFAULT_RUN.roster_month,
    as_of: str = DEFAULT_RUN.as_of,
) -> DataFrame:
    """Build, check and write the area report of one export date into ``report_dir``.

    Returns one row per tab (tab, position, rows, written).  Nothing is
    written when a check fails or when ``report_dir`` already exists.
    """
    guard(spark, report_dir)
    roster = roster_month(T.read_table(spark, tables_dir, T.ROSTER), month)
    detail = load_detail(spark, tables_dir, snapshot, month).persist()
    routes = area_routes(spark, tables_dir)
    tabs = tab_order(routes)
    routed = route_detail(detail, routes)

    summary = backlog_summary_from(detail, T.read_table(spark, tables_dir, T.RESIGNED_TEACHERS), as_of).persist()
    check = reconcile(routed).first()
    has_unmapped = unmapped(detail, roster).limit(1).count() > 0
    per_tab = {r["tab"]: r["n"] for r in routed.groupBy("tab").agg(F.count(F.lit(1)).alias("n")).collect() if r["tab"]}
    counts = {SUMMARY_TAB: summary.count(), DETAIL_TAB: check["detail_rows"], **per_tab}
    order = [SUMMARY_TAB, DETAIL_TAB, *tabs]
    passed = bool(check["passed"]) and not has_unmapped

    if passed:
        manifest = write_report(
            spark, report_dir,
            single=[(SUMMARY_TAB, "summary", summary), (DETAIL_TAB, "all_area", detail)],
            routed=RoutedTabs(routed, "tab", tabs),
            order=order, counts=counts,
        ).select("tab", "position", "rows")
    else:
        manifest = spark.createDataFrame(
            [(tab, pos, int(counts.get(tab, 0))) for pos, tab in enumerate(order)],
            "tab string, position int, rows bigint",
        )
    return manifest.withColumn("written", F.lit(passed))


def area_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole area report of the current export date, written to a new folder of the shared storage."""
    return build_area_report(spark, tables_dir, fresh_dir(spark, "reports/area"))
