"""Forecasts from the backlog history.

*Resolution forecast*: the chance that a session open on the latest export
is resolved (gone) by the next weekly export.  Every earlier (session,
export) pair with a following export is a labelled example: resolved when
the next export no longer lists the session.  The chance is the resolved
share of examples in the same cell (class type, age in weeks, exports
listed so far), shrunk towards the class type's share and then the overall
share when a cell has few examples.  All counting is group-bys over the
history; the model is a small table joined to the open sessions.

*Backlog forecast*: open sessions per area for the next weekly exports.
Per area the backlog follows a flow: sessions carried over from one export
to the next, plus arrivals.  The carry-over rate and the mean arrivals of
the exports give ``open[h] = rate * open[h-1] + arrivals``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from backlog.config import SESSION_KEY
from backlog.functions.dates import previous_month_col, try_parse_export_date
from backlog.operators.joins import with_clean_name
from backlog.plans.history import export_dates, snapshot_sessions
from backlog.sources import tables as T
from backlog.workspace import sized_broadcast

WEEK = 7  # days between two weekly exports; other gaps do not tell what happens in a week
PRIOR_WEIGHT = 20.0  # examples' worth of weight given to the coarser level's share


def _listed_history(rows: DataFrame) -> DataFrame:
    """Every (session, export) listing with how often it was listed before and whether it recurs next."""
    sessions = snapshot_sessions(rows)
    dates = export_dates(rows)
    # one row per export date per session: bounded by the number of export dates
    w = Window.partitionBy(*SESSION_KEY).orderBy("snapshot_date")
    listed = sessions.withColumn("_next_listed", F.lead("snapshot_date").over(w)).withColumn(
        "listed_before", F.row_number().over(w) - 1
    )
    return listed.join(dates, "snapshot_date")


def _features(df: DataFrame) -> DataFrame:
    age = F.datediff("snapshot_date", try_parse_export_date("date"))
    age_weeks = F.when(age.isNull(), F.lit(-1)).otherwise(F.greatest(F.floor(age / 7), F.lit(-1)))
    return df.withColumn("age_weeks", age_weeks.cast("int")).withColumn(
        "listed_cell", F.col("listed_before").cast("int")
    ).withColumn("class_cell", F.coalesce(F.col("class_type"), F.lit("")))


def _shrunk(hits: Column, n: Column, prior: Column) -> Column:
    return (hits + F.lit(PRIOR_WEIGHT) * prior) / (n + F.lit(PRIOR_WEIGHT))


def resolution_model(examples: DataFrame) -> DataFrame:
    """Smoothed resolved share per (class, age weeks, exports listed) cell, with coarser fallbacks."""
    resolved = F.col("resolved").cast("int")
    overall = examples.agg(F.avg(resolved)).first()[0] or 0.0
    by_class = examples.groupBy("class_cell").agg(F.sum(resolved).alias("_h1"), F.count(F.lit(1)).alias("_n1"))
    by_class = by_class.withColumn("p_class", _shrunk(F.col("_h1"), F.col("_n1"), F.lit(overall)))
    by_cell = examples.groupBy("class_cell", "age_weeks", "listed_cell").agg(
        F.sum(resolved).alias("_h2"), F.count(F.lit(1)).alias("_n2")
    )
    return by_cell.join(by_class, "class_cell").select(
        "class_cell", "age_weeks", "listed_cell", "p_class",
        _shrunk(F.col("_h2"), F.col("_n2"), F.col("p_class")).alias("p_cell"),
    ), by_class.select("class_cell", "p_class"), overall


def score_open_sessions(rows: DataFrame, train_until: str | None = None, score_on: str | None = None) -> DataFrame:
    """Score the sessions listed on ``score_on`` (default: the latest export) with a model of earlier exports."""
    history = _features(_listed_history(rows))
    latest = score_on or history.agg(F.max("snapshot_date")).first()[0].isoformat()
    cutoff = train_until or latest
    examples = history.where(
        (F.col("snapshot_date") < F.lit(cutoff).cast("date")) & F.col("next_date").isNotNull()
        & (F.col("next_date") <= F.lit(cutoff).cast("date"))
        & (F.datediff("next_date", "snapshot_date") == WEEK)
    ).withColumn("resolved", F.coalesce(F.col("_next_listed") != F.col("next_date"), F.lit(True)))
    cells, classes, overall = resolution_model(examples)
    targets = history.where(F.col("snapshot_date") == F.lit(latest).cast("date"))
    scored = targets.join(cells, ["class_cell", "age_weeks", "listed_cell"], "left").join(
        classes.withColumnRenamed("p_class", "_pc"), "class_cell", "left"
    )
    p = F.coalesce(F.col("p_cell"), F.col("_pc"), F.lit(overall))
    return scored.select(
        *SESSION_KEY, "snapshot_date", F.col("age_weeks"), (F.col("listed_before") + 1).alias("exports_listed"),
        p.cast("double").alias("p_resolved_by_next_export"),
    )


def resolution_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chance that each session open on the latest export is resolved before the next weekly export."""
    return score_open_sessions(T.read_table(spark, tables_dir, T.PENDING_ROWS))


# --- backlog per area --------------------------------------------------------------------------

def area_series(rows: DataFrame, roster: DataFrame, aliases: DataFrame) -> DataFrame:
    """Per (area, export date): open sessions and those carried over from the previous export.

    The area is the teacher's area in the roster month before the export;
    teachers without one are grouped under a null area.
    """
    listed = _listed_history(rows).withColumn("_prev_listed", F.lag("snapshot_date").over(
        Window.partitionBy(*SESSION_KEY).orderBy("snapshot_date")
    ))
    named = with_clean_name(listed, aliases).withColumn("roster_month", previous_month_col("snapshot_date"))
    r = sized_broadcast(roster.groupBy("roster_month", "coco_teacher_name").agg(F.min("teacher_area").alias("teacher_area")))
    areas = named.join(
        r, (F.col("clean_teacher") == F.col("coco_teacher_name")) & (named["roster_month"] == r["roster_month"]), "left"
    )
    return areas.groupBy("teacher_area", "snapshot_date").agg(
        F.count(F.lit(1)).alias("open"),
        F.count(F.when(F.col("_prev_listed") == F.col("prev_date"), 1)).alias("carried"),
    )


def forecast_areas(series: DataFrame, horizon: int = 4, last_date: str | None = None) -> DataFrame:
    """Flow forecast of open sessions per area for ``horizon`` weekly exports after ``last_date``.

    It starts from the latest export; an area without open sessions there starts from none.
    """
    if last_date is not None:
        series = series.where(F.col("snapshot_date") <= F.lit(last_date).cast("date"))
    # one row per area and export date: a few thousand rows, windows per area
    w = Window.partitionBy("teacher_area").orderBy(F.col("snapshot_date").desc())
    ranked = series.withColumn("_k", F.row_number().over(w)).withColumn(
        "_prev_open", F.lead("open").over(w)
    ).withColumn("_gap", F.datediff("snapshot_date", F.lead("snapshot_date").over(w)))
    fit = ranked.where(F.col("_gap") == WEEK).groupBy(F.col("teacher_area").alias("_area")).agg(
        (F.sum("carried") / F.greatest(F.sum("_prev_open"), F.lit(1))).alias("carry_rate"),
        F.avg(F.col("open") - F.col("carried")).alias("arrivals"),
    )
    start = ranked.withColumn("_last", F.max("snapshot_date").over(Window.partitionBy())).where(F.col("_k") == 1).select(
        "teacher_area", "_last", F.when(F.col("snapshot_date") == F.col("_last"), F.col("open")).otherwise(0).alias("_open"))
    steps = start.join(fit, F.col("teacher_area").eqNullSafe(F.col("_area")), "left").withColumn("weeks_ahead", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    rate = F.coalesce(F.col("carry_rate"), F.lit(1.0))
    arrivals = F.coalesce(F.col("arrivals"), F.lit(0.0))
    power = F.pow(rate, F.col("weeks_ahead"))
    level = F.when(
        F.abs(rate - 1) < 1e-9, F.col("_open") + F.col("weeks_ahead") * arrivals
    ).otherwise(power * F.col("_open") + arrivals * (1 - power) / (1 - rate))
    return steps.select(
        "teacher_area",
        F.date_add("_last", F.col("weeks_ahead") * 7).alias("forecast_date"),
        F.col("weeks_ahead").cast("int").alias("weeks_ahead"),
        F.greatest(level, F.lit(0.0)).cast("double").alias("open_sessions"),
    )


def backlog_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open sessions per area for the next four weekly exports."""
    series = area_series(
        T.read_table(spark, tables_dir, T.PENDING_ROWS),
        T.read_table(spark, tables_dir, T.ROSTER),
        T.read_table(spark, tables_dir, T.NAME_ALIASES),
    )
    return forecast_areas(series)
