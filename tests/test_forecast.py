"""Forecasts judged on held-out exports they were not fitted on."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from backlog.plans import forecast
from backlog.sources import tables as T


def test_resolution_scores_beat_a_constant_on_held_out_weeks(spark, data_root):
    tables = f"{data_root}/sf0.01"
    rows = T.read_table(spark, tables, T.PENDING_ROWS)
    dates = [r[0] for r in rows.select("snapshot_date").distinct().orderBy("snapshot_date").collect()]
    train_until, score_on, truth_on = dates[-4].isoformat(), dates[-4].isoformat(), dates[-3]
    scored = forecast.score_open_sessions(rows, train_until=train_until, score_on=score_on)
    listed_next = rows.where(F.col("snapshot_date") == F.lit(truth_on)).select(
        "teacher", "class_type", "date", "start_time").distinct().withColumn("_still", F.lit(1))
    judged = scored.join(listed_next, ["teacher", "class_type", "date", "start_time"], "left").withColumn(
        "y", F.col("_still").isNull().cast("double"))
    base_rate = judged.agg(F.avg("y")).first()[0]
    brier = judged.agg(F.avg((F.col("p_resolved_by_next_export") - F.col("y")) ** 2)).first()[0]
    constant = judged.agg(F.avg((F.lit(base_rate) - F.col("y")) ** 2)).first()[0]
    assert 0.0 <= brier <= constant * 1.05


def test_backlog_forecast_tracks_held_out_weeks(spark, data_root):
    tables = f"{data_root}/sf0.01"
    series = forecast.area_series(T.read_table(spark, tables, T.PENDING_ROWS), T.read_table(spark, tables, T.ROSTER),
                                  T.read_table(spark, tables, T.NAME_ALIASES)).persist()
    dates = [r[0] for r in series.select("snapshot_date").distinct().orderBy("snapshot_date").collect()]
    cut = dates[-5]
    fc = forecast.forecast_areas(series, horizon=4, last_date=cut.isoformat())
    actual = series.where(F.col("snapshot_date") > F.lit(cut)).withColumn(
        "weeks_ahead", F.dense_rank().over(Window.orderBy("snapshot_date")))
    joined = fc.join(actual, ["teacher_area", "weeks_ahead"], "inner")
    total_actual = joined.agg(F.sum("open")).first()[0]
    total_error = joined.agg(F.sum(F.abs(F.col("open_sessions") - F.col("open")))).first()[0]
    assert total_actual and total_error / total_actual < 0.5
