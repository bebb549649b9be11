"""Streams and merges: any arrival order and batching, restarts and repeats give the batch result."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from backlog.plans import history, session_history
from backlog.streaming import export_ingest, first_seen
from tests.helpers import as_bag


@pytest.fixture(scope="module")
def rows(spark, data_root):
    return spark.read.parquet(f"{data_root}/sf0.001/pending_rows.parquet")


def split_into_files(df, folder, parts, seed):
    """Shuffle rows into ``parts`` files; the order of dates across files is mixed on purpose."""
    shuffled = df.withColumn("_part", (F.rand(seed) * parts).cast("int"))
    paths = []
    for p in range(parts):
        path = f"{folder}/part{p}"
        shuffled.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def feed(spark, src_dir, paths, start, stop):
    """Copy prepared files ``start`` to ``stop`` into the streamed folder, each once."""
    for i in range(start, stop):
        spark.read.parquet(paths[i]).coalesce(1).write.parquet(f"{src_dir}/batch{i}")


def test_stream_first_seen_corrects_late_older_exports(spark, scratch, rows):
    late = rows.where(F.col("snapshot_date") < "2023-06-01")
    early = rows.where(F.col("snapshot_date") >= "2023-06-01")
    src, root = f"{scratch}/src", f"{scratch}/state"
    early.write.parquet(f"{src}/b0")
    first_seen.run_first_seen(spark, f"{src}/*", root)
    late.write.parquet(f"{src}/b1")  # older exports arrive after the newer ones
    got = first_seen.run_first_seen(spark, f"{src}/*", root)
    want = history.session_spans(rows).select("teacher", "class_type", "date", "start_time", "first_seen")
    cols = want.columns
    assert as_bag([r.asDict() for r in got.collect()], cols) == as_bag([r.asDict() for r in want.collect()], cols)


def test_history_merge_is_idempotent_and_order_free(spark, scratch, rows):
    dates = [r[0].isoformat() for r in rows.select("snapshot_date").distinct().orderBy("snapshot_date").collect()][:6]
    some = rows.where(F.col("snapshot_date").isin([F.lit(d).cast("date") for d in dates]))
    a, b = f"{scratch}/a", f"{scratch}/b"
    session_history.merge_export_dates(spark, a, some, dates)
    session_history.merge_export_dates(spark, b, some, list(reversed(dates)) + [dates[2], dates[0]])
    view_a = session_history.history_view(session_history.current_table(spark, a))
    view_b = session_history.history_view(session_history.current_table(spark, b))
    cols = view_a.columns
    assert as_bag([r.asDict() for r in view_a.collect()], cols) == as_bag([r.asDict() for r in view_b.collect()], cols)
    spans = history.session_spans(some)
    assert view_a.count() == spans.count()
    joined = view_a.join(spans.withColumnRenamed("exports", "_e").withColumnRenamed("first_seen", "_f"),
                         ["teacher", "class_type", "date", "start_time"], "left")
    assert joined.where((F.col("_e") != F.col("exports")) | (F.col("_f") != F.col("first_seen"))).count() == 0


def test_history_merge_rewrites_only_touched_months(spark, scratch):
    def export(day, *sessions):
        return spark.createDataFrame(
            [(dt.date.fromisoformat(day), t, "Tutorial", d, "10:00", "ST1") for t, d in sessions],
            "snapshot_date date, teacher string, class_type string, date string, start_time string, code string")

    root = f"{scratch}/h"
    session_history.merge_rows(spark, root, export("2024-02-05", ("Ann", "04 Jan 2024"), ("Bo", "03 Feb 2024"), ("Cy", "TBA")))
    session_history.merge_rows(spark, root, export("2024-02-12", ("Bo", "03 Feb 2024"), ("Di", "08 Feb 2024")))
    assert session_history.read_state(spark, root).buckets["sessions"] == {
        "2024-01": "version=000001", "none": "version=000001", "2024-02": "version=000002"}
    got = {r.teacher: (str(r.first_seen), str(r.last_seen), r.exports, r.students, r.open)
           for r in session_history.history_view(session_history.current_table(spark, root)).collect()}
    assert got == {"Ann": ("2024-02-05", "2024-02-05", 1, 1, False), "Bo": ("2024-02-05", "2024-02-12", 2, 1, True),
                   "Cy": ("2024-02-05", "2024-02-05", 1, 1, False), "Di": ("2024-02-12", "2024-02-12", 1, 1, True)}


def test_lines_without_a_header_end_in_quarantine_once(spark, scratch):
    def arrive(part, *lines):
        spark.createDataFrame([(dt.date(2024, 3, 25), f, n, t) for f, n, t in lines],
                              "snapshot_date date, file_name string, line_no long, line string").write.parquet(f"{src}/{part}")

    def read(kind):
        return sorted((r.file_name, r.line_no) for r in export_ingest.read_rows(spark, root, kind).collect())

    src, root = f"{scratch}/src", f"{scratch}/state"
    arrive("b0", ("Pending A.csv", 3, "Ann"), ("Pending B.csv", 3, "Bo"), ("Pending B.csv", 1, "banner"), ("Other.csv", 3, "x"))
    export_ingest.run_export_ingest(spark, f"{src}/*", root)
    assert read("rows") == read("quarantine") == []
    arrive("b1", ("Pending A.csv", 2, "Teacher"), ("Pending A.csv", 4, "Cy,one too many"))
    export_ingest.run_export_ingest(spark, f"{src}/*", root, last=True)
    want = [("Pending A.csv", 3)], [("Pending A.csv", 4), ("Pending B.csv", 3)]
    assert (read("rows"), read("quarantine")) == want
    export_ingest.run_export_ingest(spark, f"{src}/*", root, last=True)
    assert (read("rows"), read("quarantine")) == want
    arrive("b2", ("Pending B.csv", 2, "Teacher"), ("Pending B.csv", 4, "Di"))  # later than the end
    export_ingest.run_export_ingest(spark, f"{src}/*", root, last=True)
    assert (read("rows"), read("quarantine")) == ([*want[0], ("Pending B.csv", 4)], want[1])
