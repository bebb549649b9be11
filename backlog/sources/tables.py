"""Reading the report's input tables.

Each input is a Parquet table named after its content (``pending_rows``,
``roster`` ...) inside one folder.  A table may be a single file or a
folder of files (for example partitioned by ``snapshot_date``); both read
the same way, and filters on partition columns prune whole folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backlog.workspace import path_exists

PENDING_ROWS = "pending_rows"
#: Rows of later exports where ``pending_rows`` is a single file, to which nothing can be added.
ADDED_ROWS = "pending_rows_added"
EXPORT_LINES = "export_lines"
QUARANTINED_LINES = "quarantined_lines"
ROSTER = "roster"
ROSTER_CORRECTED = "roster_corrected"
BRANCH_ROSTER = "branch_roster"
NAME_ALIASES = "name_aliases"
CLOSED_SESSIONS = "closed_sessions"
RESIGNED_TEACHERS = "resigned_teachers"
TAB_ROUTES = "tab_routes"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table of ``tables_dir``, with the rows added to it if it is a single file."""
    added = name == PENDING_ROWS and path_exists(spark, table_path(tables_dir, ADDED_ROWS))
    return spark.read.parquet(*(table_path(tables_dir, n) for n in (name, *([ADDED_ROWS] if added else []))))


def pending_rows(spark: SparkSession, tables_dir: str, snapshot: str | None = None) -> DataFrame:
    """Export rows, one per student per session per export line; optionally one export date."""
    df = read_table(spark, tables_dir, PENDING_ROWS)
    if snapshot is not None:
        df = df.where(F.col("snapshot_date") == F.lit(snapshot).cast("date"))
    return df


def tab_routes(spark: SparkSession, tables_dir: str, report: str) -> DataFrame:
    """Tab rules of one report (``area`` or ``branch``): value -> tab, with the tab order."""
    return (
        read_table(spark, tables_dir, TAB_ROUTES)
        .where(F.col("report") == report)
        .select("value", "tab", "tab_order")
        .dropDuplicates(["value"])
    )
