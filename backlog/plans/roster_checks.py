"""Checks of the monthly roster, run before a report relies on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from backlog.sources import tables as T
from backlog.workspace import fresh_dir, sized_broadcast


def _roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.read_table(spark, tables_dir, T.ROSTER)


def roster_duplicate_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names listed more than once in a roster month, which multiply sessions in the roster join."""
    return (
        _roster(spark, tables_dir)
        .groupBy("roster_month", "coco_teacher_name")
        .agg(
            F.count(F.lit(1)).alias("entries"),
            F.count_distinct("teacher_area").alias("areas"),
            F.count_distinct("teacher_center").alias("centers"),
        )
        .where(F.col("entries") >= 2)
    )


def roster_findings(roster: DataFrame, routes: DataFrame) -> DataFrame:
    """Roster rows whose area is missing, or is no value an area tab takes (exact text)."""
    values = sized_broadcast(routes.select(F.col("value").alias("_value")).distinct())
    flagged = roster.join(values, F.col("teacher_area") == F.col("_value"), "left_anti")
    return flagged.groupBy("roster_month", "coco_teacher_name", "teacher_area").agg(
        F.count(F.lit(1)).alias("entries")
    ).select(
        "roster_month", "coco_teacher_name", "teacher_area",
        F.when(F.col("teacher_area").isNull(), "missing").otherwise("unknown").alias("problem"),
        "entries",
    )


def roster_validation(spark: SparkSession, tables_dir: str, findings_dir: str | None = None) -> DataFrame:
    """Write the roster findings of every month to a validation table and return them."""
    path = findings_dir or fresh_dir(spark, "validation/roster")
    findings = roster_findings(_roster(spark, tables_dir), T.tab_routes(spark, tables_dir, "area"))
    findings.hint("rebalance", "roster_month").write.mode("errorifexists").partitionBy("roster_month").parquet(path)
    return spark.read.schema(findings.schema).parquet(path).select(
        "roster_month", "coco_teacher_name", "teacher_area", "problem", "entries"
    )


def roster_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Teachers who joined, left or changed area between consecutive roster months."""
    roster = _roster(spark, tables_dir)
    per_name = roster.groupBy("roster_month", "coco_teacher_name").agg(
        F.array_sort(F.collect_set("teacher_area")).alias("areas")
    )
    months = roster.select("roster_month").distinct()
    # one row per roster month: a dozen rows a year
    order = Window.orderBy("roster_month")
    pairs = months.select(F.col("roster_month").alias("_this"), F.lag("roster_month").over(order).alias("_prev")).where(
        F.col("_prev").isNotNull()
    )
    this = per_name.join(pairs, F.col("roster_month") == F.col("_this")).select(
        "_this", "_prev", "coco_teacher_name", F.col("areas").alias("areas_after")
    )
    before = per_name.join(pairs, F.col("roster_month") == F.col("_prev")).select(
        "_this", "_prev", "coco_teacher_name", F.col("areas").alias("areas_before")
    )
    both = this.join(before, ["_this", "_prev", "coco_teacher_name"], "full")
    empty = F.array().cast("array<string>")
    change = (
        F.when(F.col("areas_before").isNull(), "joined")
        .when(F.col("areas_after").isNull(), "left")
        .when(F.col("areas_before") != F.col("areas_after"), "moved")
    )
    return both.select(
        F.col("_this").alias("roster_month"), "coco_teacher_name", change.alias("change"),
        F.coalesce("areas_before", empty).alias("areas_before"),
        F.coalesce("areas_after", empty).alias("areas_after"),
    ).where(F.col("change").isNotNull())
