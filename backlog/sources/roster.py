"""The monthly teacher roster: one sheet (``roster_month``) per month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backlog.config import DEFAULT_RUN
from backlog.sources.tables import ROSTER, read_table

ROSTER_COLUMNS = (
    "coco_teacher_name", "teacher_position", "teacher_center", "teacher_area",
    "teacher_working_days", "teacher_note_1", "teacher_note_2",
)


class MissingRosterMonth(LookupError):
    """The roster has no sheet for the requested month."""


def roster_month(roster: DataFrame, month: str, check: bool = True) -> DataFrame:
    """Rows of one roster month, names untouched and repeats kept.

    With ``check`` the month must exist: a report built against a missing
    sheet would silently find no teacher at all.
    """
    rows = roster.where(F.col("roster_month") == month).select(*ROSTER_COLUMNS)
    if check and not rows.limit(1).count():
        raise MissingRosterMonth(f"roster has no rows for month {month}")
    return rows


def scan_roster(spark: SparkSession, tables_dir: str, month: str = DEFAULT_RUN.roster_month) -> DataFrame:
    """Read one month of the roster; fails when that month is absent."""
    return roster_month(read_table(spark, tables_dir, ROSTER), month)
