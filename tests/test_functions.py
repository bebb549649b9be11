"""Name cleaning and date parsing against Python's own string rules."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from backlog.functions.dates import is_readable_date, parse_export_date
from backlog.functions.labels import session_label
from backlog.functions.text import collapse_whitespace, normalize_name, strip_parenthetical, strip_whitespace, title_case

# letters with and without case, apostrophes, hyphens, digits, brackets and exotic blanks
ALPHABET = "aAbBéÉßçÇ日本'-1 ()\t 　 \x1c\x85 x"


def python_clean(s: str) -> str:
    t = s.title()
    t = re.sub(r"\(.+\)", "", t)
    t = re.sub(r"\s+", " ", t)
    return t.strip()


def spark_values(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet=ALPHABET, max_size=14).filter(lambda s: "ß" not in s), min_size=30, max_size=60))
def test_cleaning_matches_python(spark, values):
    assert spark_values(spark, values, normalize_name) == [python_clean(v) for v in values]


def test_title_case_restarts_after_non_letters(spark):
    got = spark_values(spark, ["o'neil mary-ann", "ÉLODIE 2nd", "", None], title_case)
    assert got == ["O'Neil Mary-Ann", "Élodie 2Nd", "", None]


def test_parenthetical_is_greedy_and_needs_content(spark):
    got = spark_values(spark, ["A (x) B (y) C", "lone () stays", "two\n(lines\n) kept"], strip_parenthetical)
    assert got == ["A  C", "lone () stays", "two\n(lines\n) kept"]


def test_whitespace_rules(spark):
    assert spark_values(spark, ["a\t  b　c"], collapse_whitespace) == ["a b c"]
    assert spark_values(spark, ["  a b\t"], strip_whitespace) == ["a b"]


def test_cleaning_is_idempotent_and_caseless(spark):
    names = ["  dAVRIC  quimond (cover) ", "ARLO\tVENN", "o'veran-lee"]
    once = spark_values(spark, names, normalize_name)
    assert spark_values(spark, once, normalize_name) == once
    assert spark_values(spark, [n.upper() for n in names], normalize_name) == once


def test_readable_dates(spark):
    texts = ["04 Feb 2024", "31 Jun 2023", "04 feb 2024", "4 Feb 2024", "2023-06-01", "", "TBA", "29 Feb 2024",
             "29 Feb 2023"]
    assert spark_values(spark, texts, is_readable_date) == [True, False, False, False, False, False, False, True, False]
    assert spark_values(spark, ["04 Feb 2024"], parse_export_date) == [dt.date(2024, 2, 4)]


def test_unreadable_date_fails_the_job(spark):
    import pytest

    df = spark.createDataFrame([("TBA",)], "v string")
    with pytest.raises(Exception, match="unreadable session date"):
        df.select(parse_export_date("v")).collect()


def test_label_is_null_when_a_part_is(spark):
    df = spark.createDataFrame(
        [("Ada Stone", dt.date(2024, 2, 4), "16:00", "Workshop"), ("Ada Stone", dt.date(2024, 2, 4), "16:00", None)],
        "teacher string, date date, start_time string, class_type string",
    )
    assert [r[0] for r in df.select(session_label()).collect()] == ["Ada Stone 04 Feb 2024 16:00 Workshop", None]
