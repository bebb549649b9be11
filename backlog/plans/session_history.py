"""A session history table kept up to date by merging export dates.

The table has one row per session (raw teacher, class type, date, start time
of kept rows, nulls equal) with the export dates that listed it, and a second
dataset of distinct (session, student code) pairs.  Merging an export date unions
those sets, so merging a date twice changes nothing; first and last export, number
of exports and students are read off the sets.

Both datasets are kept in buckets by the month in which a session took place.  A
merge reads and rewrites only the buckets of the sessions it brings; months whose
results are all entered are never touched again.  Each merge writes a new
``version=`` folder and, last of all, the list of the folders that now hold each
bucket.  A merge that stops half-way leaves no list and is ignored.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backlog.config import SESSION_KEY
from backlog.functions.dates import try_parse_export_date
from backlog.operators.dedup import kept_session_rows
from backlog.sources import tables as T
from backlog.workspace import fresh_dir, list_dirs, path_exists, store, write_text

VERSION_PREFIX = "version="
STATE_FILE = "state.json"
SESSIONS, STUDENTS = "sessions", "students"


@dataclass
class State:
    """What the table holds: the version folder of each bucket, and the export dates merged so far."""

    buckets: dict[str, dict[str, str]] = field(default_factory=lambda: {SESSIONS: {}, STUDENTS: {}})
    exports: list[str] = field(default_factory=list)


def read_state(spark: SparkSession, root: str) -> State:
    """The state after the newest finished merge."""
    done = [name for name in list_dirs(spark, root)
            if name.startswith(VERSION_PREFIX) and path_exists(spark, f"{root}/{name}/{STATE_FILE}")]
    if not done:
        return State()
    return State(**json.loads(spark.read.text(f"{root}/{max(done)}/{STATE_FILE}", wholetext=True).first()[0]))


def _read_buckets(spark: SparkSession, root: str, state: State, kind: str, schema, only: Iterable[str] | None = None) -> DataFrame:
    """The rows of some buckets, or of all."""
    held = state.buckets[kind]
    paths = [f"{root}/{held[b]}/{kind}/bucket={b}" for b in (held if only is None else only) if b in held]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def current_table(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, dt.date] | None:
    """(sessions with their export dates, distinct students of sessions, latest merged export); none before any merge."""
    state = read_state(spark, root)
    if not state.exports:
        return None
    keys = ", ".join(f"{k} string" for k in SESSION_KEY)
    return (_read_buckets(spark, root, state, SESSIONS, f"{keys}, dates array<date>"),
            _read_buckets(spark, root, state, STUDENTS, f"{keys}, code string"), dt.date.fromisoformat(max(state.exports)))


def session_dates(rows: DataFrame) -> DataFrame:
    """Per session of ``rows``: the distinct export dates listing it (at most one per export date)."""
    return kept_session_rows(rows).groupBy(*SESSION_KEY).agg(
        F.array_sort(F.collect_set("snapshot_date")).alias("dates")
    )


def session_students(rows: DataFrame) -> DataFrame:
    """Distinct (session, student code) pairs of ``rows``; kept as rows so no session's codes gather in one task."""
    return kept_session_rows(rows).where(F.col("code").isNotNull()).select(*SESSION_KEY, "code").distinct()


def merge_rows(spark: SparkSession, root: str, rows: DataFrame) -> str:
    """Upsert the sessions of ``rows`` into the table at ``root``; returns the name of the new version."""
    state = read_state(spark, root)
    exports = [r[0].isoformat() for r in rows.select("snapshot_date").distinct().collect()]
    # one more than any folder, finished or not, so that nothing is ever overwritten
    used = [int(n[len(VERSION_PREFIX):]) for n in list_dirs(spark, root) if n.startswith(VERSION_PREFIX)]
    version = f"{VERSION_PREFIX}{max(used, default=0) + 1:06d}"
    month = F.coalesce(F.date_format(try_parse_export_date("date"), "yyyy-MM"), F.lit("none"))

    def merge(kind: str, incoming: DataFrame, combine) -> None:
        if state.buckets[kind]:
            incoming = store(incoming, "incoming_sessions")
            touched = [r[0] for r in incoming.select(month).distinct().collect()]
            incoming = combine(_read_buckets(spark, root, state, kind, incoming.schema, touched).unionByName(incoming))
        path = f"{root}/{version}/{kind}"
        incoming.withColumn("bucket", month).hint("rebalance", "bucket").write.mode("errorifexists").partitionBy(
            "bucket").parquet(path)
        written = [name.split("=", 1)[1] for name in list_dirs(spark, path) if name.startswith("bucket=")]
        state.buckets[kind] |= dict.fromkeys(written, version)

    merge(SESSIONS, session_dates(rows), lambda all_rows: all_rows.groupBy(*SESSION_KEY).agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("dates")))).alias("dates")))
    merge(STUDENTS, session_students(rows), lambda all_rows: all_rows.distinct())
    state.exports = sorted({*state.exports, *exports})
    write_text(spark, f"{root}/{version}/{STATE_FILE}", json.dumps(vars(state)))
    return version


def merge_export_dates(spark: SparkSession, root: str, rows: DataFrame, dates: Iterable[str]) -> None:
    """Merge the given export dates into the table one after the other."""
    for day in dates:
        merge_rows(spark, root, rows.where(F.col("snapshot_date") == F.lit(day).cast("date")))


def history_view(table: tuple[DataFrame, DataFrame, dt.date]) -> DataFrame:
    """Readable history: first/last export, exports, students and whether the latest merged export lists it."""
    sessions, students, latest = table
    counts = students.groupBy(*[F.col(k).alias(f"_s_{k}") for k in SESSION_KEY]).agg(
        F.count(F.lit(1)).alias("students")
    )
    cond = None
    for k in SESSION_KEY:
        c = F.col(k).eqNullSafe(F.col(f"_s_{k}"))
        cond = c if cond is None else cond & c
    joined = sessions.join(counts, cond, "left")
    return joined.select(
        *SESSION_KEY,
        F.array_min("dates").alias("first_seen"),
        F.array_max("dates").alias("last_seen"),
        F.size("dates").cast("bigint").alias("exports"),
        F.coalesce("students", F.lit(0)).cast("bigint").alias("students"),
        (F.array_max("dates") == F.lit(latest)).alias("open"),
    )


def session_history_merge(spark: SparkSession, tables_dir: str, root: str | None = None,
                          dates_per_merge: int | None = None) -> DataFrame:
    """Build the session history by merging the export dates in ascending order.

    By default the table is first loaded with all exports but the latest, which is
    then merged as a weekly run does; ``dates_per_merge`` merges ascending groups of
    that many dates instead.
    """
    root = root or fresh_dir(spark, "tables/session_history")
    rows = T.read_table(spark, tables_dir, T.PENDING_ROWS)
    dates = [r[0] for r in rows.select("snapshot_date").distinct().orderBy("snapshot_date").collect()]
    groups = ([dates[i:i + dates_per_merge] for i in range(0, len(dates), dates_per_merge)] if dates_per_merge
              else [g for g in (dates[:-1], dates[-1:]) if g])
    for group in groups:
        merge_rows(spark, root, rows.where(F.col("snapshot_date").isin([F.lit(d) for d in group])))
    keys = ", ".join(f"{k} string" for k in SESSION_KEY)
    nothing = (spark.createDataFrame([], f"{keys}, dates array<date>"), spark.createDataFrame([], f"{keys}, code string"), None)
    return history_view(current_table(spark, root) or nothing)
