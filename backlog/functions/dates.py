"""Session dates: strict parsing of export text, month buckets and ages."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from backlog.config import EXPORT_DATE_FORMAT, MONTH_LABEL_FORMAT

# Exact shape of an export date: two digits, an English month abbreviation
# with a capital first letter, four digits, single spaces between.
EXPORT_DATE_PATTERN = r"^[0-9]{2} (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{4}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def try_parse_export_date(c: Column | str) -> Column:
    """The calendar day named by ``dd MMM yyyy`` text, or null when the text is not one.

    Spark's parser accepts any case of the month name, so the exact shape is
    checked first; impossible days such as ``31 Jun 2023`` give null.
    """
    text = _col(c)
    return F.when(text.rlike(EXPORT_DATE_PATTERN), F.try_to_date(text, EXPORT_DATE_FORMAT))


def is_readable_date(c: Column | str) -> Column:
    """True when the text names a real day in the export format."""
    return F.coalesce(try_parse_export_date(c).isNotNull(), F.lit(False))


def parse_export_date(c: Column | str) -> Column:
    """Parse export date text; unreadable text fails the job, as a bad export should."""
    text = _col(c)
    parsed = try_parse_export_date(text)
    return F.when(text.isNull(), F.lit(None).cast("date")).when(
        parsed.isNotNull(), parsed
    ).otherwise(
        F.raise_error(F.concat(F.lit("unreadable session date: "), text)).cast("date")
    )


def format_export_date(c: Column | str) -> Column:
    """Format a date as export text, e.g. ``04 Feb 2024``."""
    return F.date_format(_col(c), EXPORT_DATE_FORMAT)


def month_label(c: Column | str) -> Column:
    """Format a date as a summary column label, e.g. ``Feb 2024``."""
    return F.date_format(_col(c), MONTH_LABEL_FORMAT)


def month_end(c: Column | str) -> Column:
    """Last day of the calendar month of a date: the summary's month bucket."""
    return F.last_day(_col(c))


def age_days(c: Column | str, as_of: str | dt.date) -> Column:
    """Whole days from the date to ``as_of``; negative for future sessions."""
    return F.datediff(F.lit(as_of).cast("date"), _col(c))


def previous_month(month: str) -> str:
    """``YYYY-MM`` of the calendar month before a ``YYYY-MM`` or ISO date string."""
    year, mon = int(month[:4]), int(month[5:7])
    year, mon = (year - 1, 12) if mon == 1 else (year, mon - 1)
    return f"{year:04d}-{mon:02d}"


def previous_month_col(c: Column | str) -> Column:
    """``YYYY-MM`` of the calendar month before a date column."""
    return F.date_format(F.add_months(_col(c), -1), "yyyy-MM")
