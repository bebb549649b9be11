"""Approximate queries against exact values computed in plain Python, within their stated bounds."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from backlog.plans import history
from tests.test_functions import python_clean


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_students_within_five_percent(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    rows = spark.read.parquet(f"{tables}/pending_rows.parquet").select("snapshot_date", "channel", "code").collect()
    exact = defaultdict(set)
    for r in rows:
        exact[(r.snapshot_date, r.channel)].add(r.code)
    got = {(r.snapshot_date, r.channel): r.students_estimate
           for r in history.approx_distinct_students(spark, tables).collect()}
    assert set(got) == set(exact)
    for key, codes in exact.items():
        n = len(codes - {None})
        assert abs(got[key] - n) <= 0.05 * n


def test_heavy_teachers_bounds(spark, data_root):
    tables = f"{data_root}/sf0.01"
    rows = spark.read.parquet(f"{tables}/pending_rows.parquet").select("teacher").collect()
    aliases = {r.alias: r.canonical for r in spark.read.parquet(f"{tables}/name_aliases.parquet").collect()}

    def clean(t):
        if t is None:
            return None
        c = python_clean(t)
        return aliases.get(c, c)

    counts = Counter(clean(r.teacher) for r in rows)
    total = len(rows)
    got = {r.teacher: r.rows_estimate for r in history.approx_heavy_teachers(spark, tables).collect()}
    assert {t for t, n in counts.items() if n > 0.01 * total} <= set(got)
    assert not {t for t in got if counts[t] < 0.009 * total}
    assert all(abs(got[t] - counts[t]) <= 0.001 * total for t in got)
