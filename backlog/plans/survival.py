"""How long sessions stay in the exports until their results are entered (a product-limit estimate).

A session that the latest export still lists has no end yet.  Leaving it out
would make the wait look shorter than it is, so it counts as waiting for as many
days as it has been seen.  Sessions of the earliest export may be older than
they look and are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from backlog.plans.history import export_dates, session_spans
from backlog.sources import tables as T
from backlog.workspace import sized_broadcast, store


def session_waits(rows: DataFrame) -> DataFrame:
    """(class_type, days, resolved, n): how many sessions waited that long, resolved or still open."""
    dates = store(export_dates(rows), "export_dates")  # one row per export date
    first = dates.agg(F.min("snapshot_date")).first()[0]
    ends = sized_broadcast(dates.select(F.col("snapshot_date").alias("last_seen"), "next_date"))
    spans = session_spans(rows).where(F.col("first_seen") != F.lit(first)).join(ends, "last_seen")
    return spans.groupBy(
        "class_type", F.datediff(F.coalesce("next_date", "last_seen"), "first_seen").alias("days"),
        F.col("next_date").isNotNull().alias("resolved")).agg(F.count(F.lit(1)).alias("n"))


def still_open(waits: DataFrame) -> DataFrame:
    """Per class type and wait: sessions at risk, those resolved then, and the share that waits longer."""
    per_day = waits.groupBy("class_type", "days").agg(
        F.sum("n").alias("all"), F.coalesce(F.sum(F.when(F.col("resolved"), F.col("n"))), F.lit(0)).alias("resolved"))
    # at most one row per distance between two export dates
    longer = Window.partitionBy("class_type").orderBy(F.desc("days"))
    shorter = Window.partitionBy("class_type").orderBy("days")
    at_risk = per_day.withColumn("at_risk", F.sum("all").over(longer))
    return at_risk.where("resolved > 0").withColumn(
        "still_open", F.product(1 - F.col("resolved") / F.col("at_risk")).over(shorter)).select(
        "class_type", "days", "at_risk", "resolved", "still_open")


def backlog_survival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of sessions still waiting for results after so many days, per class type."""
    return still_open(session_waits(T.read_table(spark, tables_dir, T.PENDING_ROWS)))
