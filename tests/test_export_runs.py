"""Runs of exports against walking through the export dates in plain Python."""

from __future__ import annotations

import datetime as dt
import random

from backlog.sources.export_runs import CONTENT, export_runs, rebuilt_export


def test_runs_over_more_exports_than_a_word_has_bits(spark):
    draw = random.Random(5)
    days = [dt.date(2020, 1, 1) + dt.timedelta(7 * i + i % 3) for i in range(150)]
    held = {"always": set(range(150)), "edges": {0, 63, 64, 127, 128, 149}, "across": set(range(60, 131)), None: {63},
            **{f"random {k}": {i for i in range(150) if draw.random() < 0.8} for k in range(5)}}
    rows = [(days[i], teacher) for teacher, places in held.items() for i in places for _ in range(1 + i % 2)]
    frame = spark.createDataFrame(rows, "snapshot_date date, teacher string").selectExpr(
        "snapshot_date", *(c if c == "teacher" else f"cast(null as string) {c}" for c in CONTENT))
    want = set()
    for teacher, places in held.items():
        for first in (i for i in places if i - 1 not in places):
            last = next(i for i in range(first, 151) if i + 1 not in places)
            want.add((teacher, days[first], days[last], last - first + 1))
    runs = export_runs(frame)
    got = [(r.teacher, r.first_export, r.last_export, r.exports) for r in runs.collect()]
    assert len(got) == len(want) and set(got) == want
    day = {r.teacher for r in rebuilt_export(runs, str(days[63])).collect()}
    assert day == {teacher for teacher, places in held.items() if 63 in places}


def test_no_exports_have_no_runs(spark):
    frame = spark.createDataFrame([], ", ".join(["snapshot_date date", *(f"{c} string" for c in CONTENT)]))
    assert export_runs(frame).collect() == []
