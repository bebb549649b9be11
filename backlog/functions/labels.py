"""Session labels used to close sessions by hand."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from backlog.functions.dates import format_export_date


def session_label(
    teacher: Column | str = "teacher",
    date: Column | str = "date",
    start_time: Column | str = "start_time",
    class_type: Column | str = "class_type",
) -> Column:
    """``<teacher> <dd MMM yyyy> <start time> <class type>``; null when any part is null.

    ``concat`` (not ``concat_ws``) keeps the null, so an incomplete session can
    never match a closing label.
    """

    def c(x):
        return F.col(x) if isinstance(x, str) else x

    return F.concat(
        c(teacher), F.lit(" "), format_export_date(c(date)), F.lit(" "),
        c(start_time), F.lit(" "), c(class_type),
    )
