"""Analyses over every export date at once.

A session stays in every weekly export until its results are entered, so
the same session recurs across export dates.  These jobs follow sessions and
teachers through that history.  A *session* here is a distinct raw
(teacher, class type, date, start time) of rows that name a teacher and are
no staff appointment, nulls equal.

Every job reduces the export rows with group-bys first (map-side combined,
so a teacher with a large share of the rows is no hot spot) and only then
cleans names or joins small tables.  Windows are partitioned by session and
hold at most one row per export date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from backlog.config import SESSION_KEY
from backlog.functions.dates import is_readable_date, month_end, try_parse_export_date
from backlog.functions.text import normalize_name
from backlog.operators.dedup import kept_session_rows
from backlog.operators.joins import with_clean_name
from backlog.sources import tables as T
from backlog.workspace import cut_lineage, fresh_dir


def _all_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.read_table(spark, tables_dir, T.PENDING_ROWS)


def snapshot_sessions(rows: DataFrame, by_channel: bool = False) -> DataFrame:
    """Distinct (snapshot_date[, channel], session key) of the kept rows."""
    keys = ["snapshot_date", *(["channel"] if by_channel else []), *SESSION_KEY]
    return kept_session_rows(rows).select(*keys).distinct()


def export_dates(rows: DataFrame) -> DataFrame:
    """Distinct export dates with the previous and next one (one row per export date)."""
    dates = rows.select("snapshot_date").distinct()
    w = Window.orderBy("snapshot_date")  # one row per export date: a few hundred rows at most per decade
    return dates.select(
        "snapshot_date",
        F.lag("snapshot_date").over(w).alias("prev_date"),
        F.lead("snapshot_date").over(w).alias("next_date"),
    )


def backlog_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions, distinct students and rows per export date and channel."""
    rows = _all_rows(spark, tables_dir)
    keys = ["snapshot_date", "channel"]
    kept = F.col("teacher").isNotNull() & ~F.col("class_type").eqNullSafe(F.lit("Staff Appointment"))
    # step 1: per raw session key, rows and whether it is kept (a property of the key)
    per_key = rows.groupBy(*keys, *SESSION_KEY).agg(F.count(F.lit(1)).alias("n"))
    sessions = per_key.groupBy(*keys).agg(
        F.sum("n").alias("rows"),
        F.count(F.when(kept, 1)).alias("sessions"),
    )
    students = rows.where(F.col("code").isNotNull()).groupBy(*keys, "code").agg(F.lit(1).alias("_one")).groupBy(
        *keys
    ).agg(F.count(F.lit(1)).alias("students"))
    return sessions.join(students, keys, "left").select(
        *keys, "sessions", F.coalesce("students", F.lit(0)).alias("students"), "rows"
    )


def approx_distinct_students(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct student codes per export date and channel."""
    rows = _all_rows(spark, tables_dir)
    return rows.groupBy("snapshot_date", "channel").agg(
        F.approx_count_distinct("code", rsd).cast("double").alias("students_estimate")
    )


def snapshot_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per export date: open, new, returning, carried and resolved sessions."""
    rows = _all_rows(spark, tables_dir)
    sessions = snapshot_sessions(rows)
    # export dates are derived from the data; AQE broadcasts them once their size is measured
    dates = export_dates(rows)
    # per session, at most one row per export date
    w = Window.partitionBy(*SESSION_KEY).orderBy("snapshot_date")
    listed = sessions.withColumn("_last_listed", F.lag("snapshot_date").over(w)).join(dates, "snapshot_date")
    flags = listed.select(
        "snapshot_date",
        F.col("_last_listed").isNull().alias("is_new"),
        (F.col("_last_listed") == F.col("prev_date")).alias("is_carried"),
    )
    per_date = flags.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("open"),
        F.count(F.when(F.col("is_new"), 1)).alias("new"),
        F.count(F.when(F.col("is_carried"), 1)).alias("carried"),
    )
    all_dates = dates.join(per_date, "snapshot_date", "left")
    prev_open = all_dates.select(F.col("snapshot_date").alias("_p"), F.col("open").alias("_prev_open"))
    out = all_dates.join(prev_open, F.col("prev_date") == F.col("_p"), "left")
    open_, new, carried = (F.coalesce(F.col(c), F.lit(0)) for c in ("open", "new", "carried"))
    return out.select(
        "snapshot_date",
        open_.alias("open"),
        new.alias("new"),
        (open_ - new - carried).alias("returning"),
        carried.alias("carried"),
        (F.coalesce(F.col("_prev_open"), F.lit(0)) - carried).alias("resolved"),
    )


def session_spans(rows: DataFrame) -> DataFrame:
    """Per session over all export dates: first and last export listing it and how many did."""
    return snapshot_sessions(rows).groupBy(*SESSION_KEY).agg(
        F.min("snapshot_date").alias("first_seen"),
        F.max("snapshot_date").alias("last_seen"),
        F.count(F.lit(1)).alias("exports"),
    )


def late_reported_sessions(spark: SparkSession, tables_dir: str, lag_limit: int = 28) -> DataFrame:
    """Sessions that first reached the exports more than ``lag_limit`` days after they took place."""
    spans = session_spans(_all_rows(spark, tables_dir)).where(is_readable_date("date"))
    lag = F.datediff("first_seen", try_parse_export_date("date"))
    return spans.select(*SESSION_KEY, "first_seen", lag.alias("lag_days")).where(F.col("lag_days") > lag_limit)


def future_dated_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per export date: sessions dated after the export, and the longest lead in days."""
    sessions = snapshot_sessions(_all_rows(spark, tables_dir)).where(is_readable_date("date"))
    lead = F.datediff(try_parse_export_date("date"), "snapshot_date")
    return (
        sessions.select("snapshot_date", lead.alias("lead"))
        .where(F.col("lead") > 0)
        .groupBy("snapshot_date")
        .agg(F.count(F.lit(1)).alias("sessions"), F.max("lead").alias("max_lead_days"))
    )


def monthly_backlog_by_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per export date, sessions per calendar month of the session date."""
    sessions = snapshot_sessions(_all_rows(spark, tables_dir)).where(is_readable_date("date"))
    return sessions.groupBy("snapshot_date", month_end(try_parse_export_date("date")).alias("month")).agg(
        F.count(F.lit(1)).alias("sessions")
    )


def teacher_backlog_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open sessions and raw spellings per cleaned teacher and export date."""
    sessions = snapshot_sessions(_all_rows(spark, tables_dir))
    named = with_clean_name(sessions, T.read_table(spark, tables_dir, T.NAME_ALIASES))
    # two-level count: raw spelling first, then the cleaned teacher
    per_raw = named.groupBy("clean_teacher", "snapshot_date", "teacher").agg(F.count(F.lit(1)).alias("n"))
    return per_raw.groupBy(F.col("clean_teacher").alias("teacher"), "snapshot_date").agg(
        F.sum("n").alias("sessions"), F.count(F.lit(1)).alias("spellings")
    )


def name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cleaned teacher: raw spellings, rows and first export date."""
    rows = _all_rows(spark, tables_dir).where(F.col("teacher").isNotNull())
    per_raw = rows.groupBy("teacher").agg(F.count(F.lit(1)).alias("n"), F.min("snapshot_date").alias("first"))
    named = with_clean_name(per_raw, T.read_table(spark, tables_dir, T.NAME_ALIASES))
    return named.groupBy(F.col("clean_teacher").alias("teacher")).agg(
        F.count(F.lit(1)).alias("spellings"), F.sum("n").alias("rows"), F.min("first").alias("first_seen")
    )


def alias_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many rows, sessions and which last export each alias entry rewrote."""
    rows = kept_session_rows(_all_rows(spark, tables_dir))
    per_key = rows.groupBy(*SESSION_KEY).agg(F.count(F.lit(1)).alias("n"), F.max("snapshot_date").alias("last"))
    per_raw = per_key.groupBy("teacher").agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("sessions"), F.max("last").alias("last_seen")
    )
    normalized = per_raw.withColumn("_norm", normalize_name("teacher")).groupBy("_norm").agg(
        F.sum("rows").alias("rows"), F.sum("sessions").alias("sessions"), F.max("last_seen").alias("last_seen")
    )
    aliases = T.read_table(spark, tables_dir, T.NAME_ALIASES)
    return aliases.join(normalized, F.col("alias") == F.col("_norm"), "left").select(
        "alias", "canonical",
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("sessions", F.lit(0)).cast("bigint").alias("sessions"),
        "last_seen",
    )


#: Rows that a task should bring together by key, and the most partitions to which Spark deals rows without holding them.
TASK_ROWS, MOST_PARTITIONS = 1_000_000, 200


def distinct_per_file(rows: DataFrame, file_key: list[str], columns: list[str], name: str) -> DataFrame:
    """Number of distinct values of ``columns`` in each file, nulls equal.

    Few values repeat within what one task reads, so rows are dealt out as they are,
    to more tasks the more rows there are; a task's memory does not follow the size of the files.
    """
    keys = [*file_key, *columns]
    parts = min(MOST_PARTITIONS, rows.count() // TASK_ROWS + 1)
    return rows.select(*keys).repartition(parts, *keys).distinct().groupBy(*file_key).agg(F.count(F.lit(1)).alias(name))


def export_file_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per export file of each date: rows, re-delivered lines, sessions, null keys, staff, students."""
    rows = _all_rows(spark, tables_dir)
    fk = ["snapshot_date", "file_name"]
    # 64 neighbouring lines share a row, with a bit for each; copies of a line set the same bit
    line = F.expr("shiftleft(1L, cast(coalesce(line_no & 63, 0) as int))")
    marks = {
        "lines": F.lit(True),
        "null_teacher": F.col("teacher").isNull(),
        "staff": F.col("class_type").eqNullSafe(F.lit("Staff Appointment")),
    }
    per_block = rows.groupBy(*fk, F.shiftright("line_no", 6).alias("block")).agg(
        F.count(F.lit(1)).alias("rows"),
        *(F.bit_or(F.when(mark, line).otherwise(F.lit(0).cast("long"))).alias(name) for name, mark in marks.items()),
    )
    lines = per_block.groupBy(*fk).agg(F.sum("rows").alias("rows"), *(F.sum(F.bit_count(name)).alias(name) for name in marks))
    sessions = distinct_per_file(rows, fk, SESSION_KEY, "sessions")
    students = distinct_per_file(rows.where(F.col("code").isNotNull()), fk, ["code"], "students")
    out = lines.join(sessions, fk, "left").join(students, fk, "left")
    return out.select(
        *fk, "rows", "lines", (F.col("rows") - F.col("lines")).alias("redelivered"),
        F.coalesce("sessions", F.lit(0)).alias("sessions"),
        F.col("null_teacher").cast("bigint").alias("null_teacher"),
        F.col("staff").cast("bigint").alias("staff"),
        F.coalesce("students", F.lit(0)).alias("students"),
    )


def unreadable_dates(rows: DataFrame) -> DataFrame:
    """Distinct export lines whose session date text names no real day in the export format."""
    return rows.where(~is_readable_date("date")).select("snapshot_date", "file_name", "line_no", "date").distinct()


def validate_session_dates(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Write the export lines with unreadable session dates to a quarantine table and return it."""
    path = quarantine_dir or fresh_dir(spark, "quarantine/session_dates")
    found = unreadable_dates(_all_rows(spark, tables_dir))
    found.hint("rebalance", "snapshot_date").write.mode("errorifexists").partitionBy("snapshot_date").parquet(path)
    return spark.read.schema(found.schema).parquet(path).select("snapshot_date", "file_name", "line_no", "date")


def resolution_lag_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For resolved sessions, days from session to the export where it vanished, per session month."""
    rows = _all_rows(spark, tables_dir)
    dates = export_dates(rows)
    spans = session_spans(rows).where(is_readable_date("date"))
    # sessions last listed before the latest export date are exactly those with a next date
    nexts = dates.where(F.col("next_date").isNotNull()).select(
        F.col("snapshot_date").alias("_d"), F.col("next_date").alias("resolved_on")
    )
    resolved = spans.join(nexts, F.col("last_seen") == F.col("_d"))
    day = try_parse_export_date("date")
    lagged = resolved.select(month_end(day).alias("month"), F.datediff("resolved_on", day).alias("lag_days"))
    return lagged.groupBy("month").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.avg("lag_days").alias("mean_lag_days"),
        F.max("lag_days").alias("max_lag_days"),
    )


def approx_heavy_teachers(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Cleaned teachers (null as one value) holding more than ``share`` of all export rows.

    One pass over the rows: counts per raw spelling are combined map-side, so
    the result of the shuffle has one row per spelling; names are cleaned on
    that small table and the counts re-summed.  The counts are exact, which
    satisfies any error bound asked of an estimate.
    """
    rows = _all_rows(spark, tables_dir)
    # one row per raw spelling: the only pass over the export rows, kept for the total and the names
    per_raw = cut_lineage(rows.groupBy("teacher").agg(F.count(F.lit(1)).alias("n")))
    named = with_clean_name(per_raw, T.read_table(spark, tables_dir, T.NAME_ALIASES))
    per_teacher = named.groupBy(F.col("clean_teacher").alias("teacher")).agg(F.sum("n").alias("rows_estimate"))
    total = per_raw.agg(F.sum("n")).first()[0] or 0
    return per_teacher.where(F.col("rows_estimate") > F.lit(total * share)).select(
        "teacher", F.col("rows_estimate").cast("bigint").alias("rows_estimate")
    )
