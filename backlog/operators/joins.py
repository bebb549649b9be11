"""Joins against the small rule and roster tables.

Every right side here is a dimension (aliases, roster month, closed labels,
resigned teachers, tab routes) that grows with the number of teachers, not
with the number of export rows.  It is broadcast only after its size is
checked; beyond the limit Spark falls back to a shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backlog.functions.text import normalize_name
from backlog.workspace import sized_broadcast, store


def apply_aliases(df: DataFrame, aliases: DataFrame, c: str = "teacher") -> DataFrame:
    """Replace a whole value found in ``aliases.alias`` by its ``canonical``, in one pass."""
    amap = sized_broadcast(
        aliases.select(F.col("alias").alias("_alias"), F.col("canonical").alias("_canonical"))
        .dropDuplicates(["_alias"])
    )
    return (
        df.join(amap, F.col(c) == F.col("_alias"), "left")
        .withColumn(c, F.coalesce(F.col("_canonical"), F.col(c)))
        .drop("_alias", "_canonical")
    )


def clean_teacher(df: DataFrame, aliases: DataFrame, src: str = "teacher", dst: str = "teacher") -> DataFrame:
    """Full name cleaning of one column: case, notes, whitespace, then aliases."""
    return apply_aliases(df.withColumn(dst, normalize_name(F.col(src))), aliases, dst)


def name_map(raw_names: DataFrame, aliases: DataFrame, c: str = "teacher") -> DataFrame:
    """(raw_teacher, teacher) for each distinct non-null raw spelling in ``raw_names.c``.

    Cleaning the distinct spellings once and joining back is far cheaper than
    running the regular expressions on every export row.
    """
    distinct = raw_names.select(F.col(c).alias("raw_teacher")).where(F.col("raw_teacher").isNotNull()).distinct()
    return clean_teacher(distinct, aliases, "raw_teacher", "teacher")


def with_clean_name(df: DataFrame, aliases: DataFrame, src: str = "teacher", dst: str = "clean_teacher") -> DataFrame:
    """Add ``dst``, the cleaned form of ``src``, through a map built from the distinct spellings.

    The map is stored and its size checked, so that the rows themselves are not
    shuffled by teacher, of whom one may hold a large share.  Null spellings
    get a null name.
    """
    names = store(name_map(df, aliases, src), "teacher_names").select(
        F.col("raw_teacher").alias("_raw"), F.col("teacher").alias(dst))
    return df.join(sized_broadcast(names), F.col(src) == F.col("_raw"), "left").drop("_raw")


def enrich_roster(sessions: DataFrame, roster_rows: DataFrame, c: str = "teacher") -> DataFrame:
    """Left-join sessions to roster rows on the exact teacher name.

    Names listed twice in the roster repeat the session, as the report always did.
    """
    roster = sized_broadcast(
        roster_rows.select(
            F.col("coco_teacher_name").alias("_roster_name"),
            "teacher_position", "teacher_center", "teacher_area",
        )
    )
    return sessions.join(roster, F.col(c) == F.col("_roster_name"), "left").drop("_roster_name")


def exclude_labels(df: DataFrame, closed: DataFrame, label_col: str = "label") -> DataFrame:
    """Drop rows whose session label equals a hand-closed label exactly."""
    labels = sized_broadcast(closed.select(F.col("label").alias("_closed")).distinct())
    return df.join(labels, F.col(label_col) == F.col("_closed"), "left_anti")


def exclude_teachers(df: DataFrame, names: DataFrame | None, c: str = "teacher") -> DataFrame:
    """Drop rows whose teacher is on the list exactly; no list leaves the rows alone."""
    if names is None:
        return df
    listed = sized_broadcast(names.select(F.col("teacher").alias("_listed")).distinct())
    return df.join(listed, F.col(c) == F.col("_listed"), "left_anti")


def route(df: DataFrame, routes: DataFrame, value_col: str, tab_col: str = "tab") -> DataFrame:
    """Tag each row with the tab whose value equals ``value_col`` exactly; null when none does."""
    r = sized_broadcast(routes.select(F.col("value").alias("_route_value"), F.col("tab").alias(tab_col)))
    return df.join(r, F.col(value_col) == F.col("_route_value"), "left").drop("_route_value")
