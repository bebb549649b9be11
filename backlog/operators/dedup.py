"""Reducing student rows to sessions.

An export lists one line per student per session, so the session key
(teacher, class type, date, start time) repeats once per student.  Keys are
compared as raw text and nulls equal each other, exactly like grouping does;
two spellings of one teacher therefore stay two sessions.

All reductions here are group-bys: Spark combines rows on the map side
before the shuffle, so a session or teacher holding a large share of the
rows costs no more than any other key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backlog.config import SESSION_KEY


def first_per_session(
    rows: DataFrame,
    key: Sequence[str] = SESSION_KEY,
    carry: Sequence[str] = (),
    count_students: bool = False,
) -> DataFrame:
    """Keep the first export row of each session key in source order.

    Source order is ``file_name`` (binary) then ``line_no``.  The result has the
    key, ``file_name``, ``line_no``, the ``carry`` columns of that first row and,
    with ``count_students``, the number of distinct non-null student codes.
    Exact re-delivered copies share file and line, so they cannot change the pick.
    """
    if not carry and not count_students:
        # A hash aggregate over the lines leaves about one row per session for the comparison of file names.
        rows = rows.groupBy(*key, "file_name").agg(F.min("line_no").alias("line_no"))
    first = F.min(F.struct(F.col("file_name"), F.col("line_no"), *[F.col(c) for c in carry]))
    aggs = [first.alias("_first")]
    if count_students:
        aggs.append(F.count_distinct("code").alias("students"))
    out = rows.groupBy(*key).agg(*aggs)
    cols = [F.col(k) for k in key] + [F.col(f"_first.{c}").alias(c) for c in ("file_name", "line_no", *carry)]
    if count_students:
        cols.append(F.col("students"))
    return out.select(*cols)


def session_keys(rows: DataFrame, key: Sequence[str] = SESSION_KEY) -> DataFrame:
    """Each session key once, for results that do not depend on which export row came first."""
    return rows.select(*key).distinct()


def distinct_sessions(rows: DataFrame) -> DataFrame:
    """Whole-row distinct of the branch report's projection, per channel.

    Offline rows keep (teacher, class type, date, start time, level / unit);
    online rows add the service type.  Raw text, nulls equal.
    """
    service = F.when(F.col("channel") == "online", F.col("service_type"))
    return (
        rows.select(
            "channel", "teacher", "class_type", service.alias("service_type"),
            "date", "start_time", "level_unit",
        )
        .distinct()
    )


def not_staff(c: str = "class_type") -> F.Column:
    """Rows that are teaching sessions: class type is not exactly 'Staff Appointment'; null kept."""
    from backlog.config import STAFF_APPOINTMENT

    return ~F.col(c).eqNullSafe(F.lit(STAFF_APPOINTMENT))


def exclude_class_type(rows: DataFrame, value: str | None = None, c: str = "class_type") -> DataFrame:
    """Remove rows whose class type equals ``value`` exactly, keeping null class types."""
    if value is None:
        return rows.where(not_staff(c))
    return rows.where(~F.col(c).eqNullSafe(F.lit(value)))


def kept_session_rows(rows: DataFrame) -> DataFrame:
    """Rows that can form a pending session: a teacher is named and it is no staff appointment."""
    return rows.where(F.col("teacher").isNotNull() & not_staff())
