"""Run parameters shared by the reports.

The weekly report is run for one export date (the folder the exports were
saved in) against the roster of one month.  These defaults describe the most
recent run; every job accepts its own values.
"""

from __future__ import annotations

from dataclasses import dataclass

# Class type that is not a teaching session and never counts as pending.
STAFF_APPOINTMENT = "Staff Appointment"

# Text format of session dates in the exports, e.g. "04 Feb 2024".
EXPORT_DATE_FORMAT = "dd MMM yyyy"

# Format of the month columns in the backlog summary, e.g. "Feb 2024".
MONTH_LABEL_FORMAT = "MMM yyyy"

# Sessions older than this many whole days are left out of the summary.
SUMMARY_WINDOW_DAYS = 365

# Session key of the export: one session per teacher, class type, date and start time.
SESSION_KEY = ("teacher", "class_type", "date", "start_time")


@dataclass(frozen=True)
class RunParams:
    """Parameters of one weekly area report run."""

    snapshot: str = "2024-03-25"  # export date whose folder is reported
    roster_month: str = "2024-02"  # roster sheet used for areas and centers
    as_of: str = "2024-03-25"  # date the summary's age window is measured from


DEFAULT_RUN = RunParams()
