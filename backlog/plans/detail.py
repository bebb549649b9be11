"""The session-level pending detail of one export date.

Steps, in the order that gives the report its meaning:

1. keep the first export row of each raw session key (source order: file, line),
2. drop staff appointments (a missing class type stays) and rows without a teacher,
3. clean the teacher name and parse the session date,
4. left-join the roster month on the cleaned name (repeated names repeat rows),
5. sort by area, center, teacher, date (nulls last, ties in source order) and number from 0,
6. drop hand-closed sessions, leaving gaps in the numbering.

Dedup runs before cleaning on purpose: one slot typed two ways by the export
stays two sessions, which is what the report has always counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backlog.config import DEFAULT_RUN
from backlog.functions.dates import parse_export_date
from backlog.functions.labels import session_label
from backlog.operators.dedup import first_per_session, kept_session_rows, not_staff, session_keys
from backlog.operators.joins import clean_teacher, enrich_roster, exclude_labels
from backlog.operators.ordering import number_rows
from backlog.sources import tables as T
from backlog.sources.roster import roster_month
from backlog.workspace import sized_broadcast

DETAIL_COLUMNS = (
    "row_no", "teacher", "date", "start_time", "class_type",
    "teacher_position", "teacher_center", "teacher_area", "date_exported",
)


def kept_sessions(rows: DataFrame) -> DataFrame:
    """First row per raw session key, minus staff appointments and rows without a teacher."""
    return kept_session_rows(first_per_session(rows))


def enriched_sessions(rows: DataFrame, roster_rows: DataFrame, aliases: DataFrame, ordered: bool = True) -> DataFrame:
    """Steps 1-4: kept sessions with cleaned names, parsed dates and roster columns.

    Without ``ordered`` the first export line of each session is not looked for.
    """
    sessions = kept_sessions(rows) if ordered else kept_session_rows(session_keys(rows))
    cleaned = clean_teacher(sessions, aliases).withColumn("date", parse_export_date("date"))
    return enrich_roster(cleaned, roster_rows)


def number_detail(enriched: DataFrame) -> DataFrame:
    """Step 5: the report's order and its 0-based row numbers."""
    order = [
        F.col("teacher_area").asc_nulls_last(), F.col("teacher_center").asc_nulls_last(),
        F.col("teacher").asc_nulls_last(), F.col("date").asc_nulls_last(),
        F.col("file_name").asc_nulls_last(), F.col("line_no").asc_nulls_last(),
    ]
    return number_rows(enriched, order, "row_no", 0)


def build_detail(
    rows: DataFrame,
    roster_rows: DataFrame,
    aliases: DataFrame,
    closed: DataFrame | None,
    snapshot: str,
    keep_closed: bool = False,
    numbered: bool = True,
) -> DataFrame:
    """The numbered detail of one export date (``rows`` already limited to it).

    With ``keep_closed`` the hand-closed sessions stay, which audits of the
    closing list need.  Without ``numbered`` the global sort is skipped and
    ``row_no`` is null: counts and audits need the rows, not their order.
    """
    enriched = enriched_sessions(rows, roster_rows, aliases, ordered=numbered)
    if numbered:
        numbered = number_detail(enriched)
    else:
        numbered = enriched.withColumn("row_no", F.lit(None).cast("bigint"))
    numbered = numbered.withColumn("date_exported", F.lit(snapshot).cast("date"))
    if closed is not None and not keep_closed:
        numbered = exclude_labels(numbered.withColumn("label", session_label()), closed).drop("label")
    return numbered.select(*DETAIL_COLUMNS)


def load_detail(
    spark: SparkSession,
    tables_dir: str,
    snapshot: str = DEFAULT_RUN.snapshot,
    month: str = DEFAULT_RUN.roster_month,
    keep_closed: bool = False,
    numbered: bool = True,
) -> DataFrame:
    """Read the inputs of one export date and build its detail."""
    rows = T.pending_rows(spark, tables_dir, snapshot)
    roster = roster_month(T.read_table(spark, tables_dir, T.ROSTER), month)
    aliases = T.read_table(spark, tables_dir, T.NAME_ALIASES)
    closed = T.read_table(spark, tables_dir, T.CLOSED_SESSIONS)
    return build_detail(rows, roster, aliases, closed, snapshot, keep_closed, numbered)


def clean_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Session-level pending detail of the current export date, numbered, closed sessions removed."""
    return load_detail(spark, tables_dir)


def funnel_counts(spark: SparkSession, tables_dir: str,
                  snapshot: str = DEFAULT_RUN.snapshot, month: str = DEFAULT_RUN.roster_month) -> DataFrame:
    """Rows left after each step of the detail build, to reconcile the report."""
    rows = T.pending_rows(spark, tables_dir, snapshot)
    roster = roster_month(T.read_table(spark, tables_dir, T.ROSTER), month)
    aliases = T.read_table(spark, tables_dir, T.NAME_ALIASES)
    closed = T.read_table(spark, tables_dir, T.CLOSED_SESSIONS)

    firsts = session_keys(rows)
    staff_ok = not_staff()
    teacher_ok = F.col("teacher").isNotNull()
    enriched = enriched_sessions(rows, roster, aliases, ordered=False).withColumn("label", session_label())
    labels = sized_broadcast(closed.select(F.col("label").alias("_closed")).distinct().withColumn("_hit", F.lit(True)))
    flagged = enriched.join(labels, F.col("label") == F.col("_closed"), "left")

    def stacked(agg_df: DataFrame, steps: list[tuple[int, str, str]]) -> DataFrame:
        body = ", ".join(f"{p}, '{name}', {col}" for p, name, col in steps)
        return agg_df.selectExpr(f"stack({len(steps)}, {body}) as (position, step, rows)")

    parts = [
        stacked(rows.agg(F.count(F.lit(1)).alias("n")), [(0, "export rows", "n")]),
        stacked(
            firsts.agg(
                F.count(F.lit(1)).alias("s1"),
                F.count(F.when(staff_ok, 1)).alias("s2"),
                F.count(F.when(staff_ok & teacher_ok, 1)).alias("s3"),
            ),
            [(1, "first per session key", "s1"), (2, "without staff appointments", "s2"), (3, "with a teacher", "s3")],
        ),
        stacked(
            flagged.agg(F.count(F.lit(1)).alias("s4"), F.count(F.when(F.col("_hit").isNull(), 1)).alias("s5")),
            [(4, "after roster join", "s4"), (5, "after closed sessions", "s5")],
        ),
    ]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select(F.col("position").cast("int"), "step", F.col("rows").cast("bigint"))
