"""Reports and tables made from folders of raw export files; all lines are made up for the tests."""

from __future__ import annotations

import csv
import datetime as dt
import io

import pytest

from backlog.plans import area_report
from backlog.sources import trimmed_exports
from backlog.sources import tables as T

LINES = "snapshot_date date, file_name string, line_no long, line string"


def made_up_lines(spark):
    files = {
        "Pending A.csv": ["banner", 'Teacher,Campus,Notes,Campus,,teacher', 'Ann,North,"",,,x', 'Bob,, ,South,"",y', "short,line"],
        "Pending B.csv": ["banner", "Teacher,Remarks"],
        "Pending C.csv": ["banner", "Teacher,Remarks", "Ann,", '"Lee, Jo",""'],
        "Other.csv": ["banner", "Teacher", "Ann"],
    }
    day = dt.date(2024, 3, 25)
    return files, spark.createDataFrame(
        [(day, f, i, line) for f, lines in files.items() for i, line in enumerate(lines, 1)], LINES)


def test_trimmed_files_keep_filled_columns_by_position(spark, scratch):
    files, lines = made_up_lines(spark)
    got = {r.file_name: (r.columns, r.dropped, r.rows) for r in trimmed_exports.trim_files(lines, f"{scratch}/out").collect()}
    want = {}
    for name, (_, header, *data) in files.items():
        rows = [r for r in csv.reader(io.StringIO("\n".join(data))) if len(r) == header.count(",") + 1]
        filled = [any(r[i] for r in rows) for i in range(header.count(",") + 1)]
        names = header.split(",")
        want[name] = ([n for n, f in zip(names, filled) if f], [n for n, f in zip(names, filled) if not f], len(rows))
    del want["Other.csv"]
    assert got == want
    table = trimmed_exports.read_trimmed(spark, f"{scratch}/out", "2024-03-25", "Pending A.csv").orderBy("line_no")
    assert table.columns == ["line_no", "Teacher", "Campus", "Notes", "Campus (2)", "teacher (2)"]
    assert [tuple(r)[1:] for r in table.collect()] == [("Ann", "North", None, None, "x"), ("Bob", None, " ", "South", "y")]
