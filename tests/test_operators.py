"""Operators against brute-force versions computed in plain Python."""

from __future__ import annotations

import csv
import io
import random

from pyspark.sql import functions as F

from backlog.operators.ordering import number_rows


def levenshtein(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def test_row_numbers_match_a_global_sort(spark):
    rng = random.Random(7)
    rows = [(rng.choice(["a", "b", None]), rng.randint(0, 50), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "k string, v int, id int").repartition(7)
    numbered = number_rows(df, [F.col("k").asc_nulls_last(), F.col("v").asc(), F.col("id").asc()], "n", 1)
    got = {r.id: r.n for r in numbered.collect()}
    order = sorted(rows, key=lambda r: (r[0] is None, r[0] or "", r[1], r[2]))
    assert got == {r[2]: i + 1 for i, r in enumerate(order)}
