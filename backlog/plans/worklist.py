"""What teachers need to clear the backlog: open sessions with the students whose results are missing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backlog.config import DEFAULT_RUN
from backlog.operators.dedup import kept_session_rows
from backlog.operators.joins import exclude_labels, with_clean_name
from backlog.sources import tables as T

SESSION = ("teacher", "date", "start_time", "class_type")
STUDENT = ("code", "first_name", "last_name")


def open_sessions(rows: DataFrame, aliases: DataFrame, closed: DataFrame) -> DataFrame:
    """One row per session, by cleaned teacher name, with its distinct students in order, missing values last.

    Repeated lines, other spellings of the teacher, and a session listed offline
    and online change nothing.  Sessions closed by hand are left out.
    """
    named = with_clean_name(kept_session_rows(rows), aliases).withColumn("teacher", F.col("clean_teacher"))
    students = named.select(*SESSION, *STUDENT).distinct()
    label = F.concat("teacher", F.lit(" "), "date", F.lit(" "), "start_time", F.lit(" "), "class_type")
    students = exclude_labels(students.withColumn("label", label), closed)
    # false sorts before true, so each flag puts a missing value behind all others
    ordered = F.struct(*(x for c in STUDENT for x in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))))
    return students.groupBy(*SESSION).agg(F.sort_array(F.collect_list(ordered)).alias("students")).withColumn(
        "students", F.transform("students", lambda s: F.struct(*(s[c].alias(c) for c in STUDENT))))


def result_entry_worklist(spark: SparkSession, tables_dir: str, snapshot: str = DEFAULT_RUN.snapshot) -> DataFrame:
    """Every open session of one export date with the students whose results are still missing."""
    return open_sessions(T.pending_rows(spark, tables_dir, snapshot), T.read_table(spark, tables_dir, T.NAME_ALIASES),
                         T.read_table(spark, tables_dir, T.CLOSED_SESSIONS))
