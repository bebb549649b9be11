"""Parsing raw export files while their lines stream in.

Lines of one file may arrive in any order and in different micro-batches, the
header after some data lines included.  A data line whose header is known is
parsed in its own batch.  Others are held, and parsed in the batch that brings their
header.  Once all lines are read, lines that are still held go to the quarantine;
a header that comes even later finds them there and leaves them.

Headers, held lines, parsed rows and quarantined lines are written once under
the batch that produced them, so a batch replayed after a stop finds its output
there and no row appears twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from backlog.sources import exports as X
from backlog.sources import tables as T
from backlog.streaming.partials import read_partials, write_partial
from backlog.streaming.source import drain, read_stream
from backlog.workspace import first_attempts, fresh_dir, list_dirs, read_attempts, sized_broadcast, store, write_once

FILE = ["snapshot_date", "file_name"]
LINE = StructType().add("snapshot_date", "date").add("file_name", "string").add("line_no", "long").add("line", "string")


def _process_batch(batch: DataFrame, batch_id: int, root: str) -> None:
    spark = batch.sparkSession
    lines = batch.where(X.is_export_file() & (F.col("line_no") >= X.HEADER_LINE)).select(*LINE.names)
    known = read_partials(spark, f"{root}/headers", LINE, batch_id - 1)
    fresh = store(lines.where(F.col("line_no") == X.HEADER_LINE).join(known, FILE, "left_anti").select(*LINE.names), "new_headers")
    write_partial(fresh, f"{root}/headers", batch_id)
    heads = sized_broadcast(store(X.headers(known.unionByName(fresh)), "stream_headers"))
    data = X.data_lines(lines)
    write_partial(data.join(heads, FILE, "left_anti").select(*LINE.names), f"{root}/held", batch_id)

    due = data.join(heads, FILE, "left_semi")
    if not fresh.isEmpty():
        held = read_partials(spark, f"{root}/held", LINE, batch_id - 1).join(sized_broadcast(fresh), FILE, "left_semi")
        due = due.unionByName(held.join(_released(spark, root), [*FILE, "line_no"], "left_anti"))
    parsed, bad = X.parse_split(X.split_against(due.select(*LINE.names), heads))
    write_once(parsed, f"{root}/rows/batch_id={batch_id}")
    write_once(bad, f"{root}/quarantine/batch_id={batch_id}")


def _released(spark: SparkSession, root: str) -> DataFrame:
    """Held lines that went to the quarantine because all lines had been read."""
    base = f"{root}/released"
    found = read_attempts(spark, base, [p for _, p in first_attempts(spark, base, "after=")], LINE)
    return spark.createDataFrame([], LINE) if found is None else found.select(*LINE.names)


def release_held(spark: SparkSession, root: str) -> None:
    """Quarantine the lines whose header never came; to be called when no more lines are expected."""
    ids = [int(name.split("=", 1)[1]) for name in list_dirs(spark, f"{root}/rows")]
    if ids:
        last = max(ids)
        waiting = read_partials(spark, f"{root}/held", LINE, last).join(
            read_partials(spark, f"{root}/headers", LINE, last), FILE, "left_anti")
        write_once(waiting.join(_released(spark, root), [*FILE, "line_no"], "left_anti").select(*LINE.names),
                   f"{root}/released/after={last}")


def run_export_ingest(spark: SparkSession, source_path: str, root: str,
                      max_files_per_trigger: int | None = None, last: bool = False) -> DataFrame:
    """Process every line file available at ``source_path``; resumable via ``root/checkpoint``.

    With ``last`` no more lines are expected, and none stays held.
    """
    stream = read_stream(spark, source_path, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(lambda df, bid: _process_batch(df, bid, root))
    drain(writer, f"{root}/checkpoint")
    if last:
        release_held(spark, root)
    return read_rows(spark, root)


def read_rows(spark: SparkSession, root: str, kind: str = "rows") -> DataFrame:
    """Parsed rows (``rows``) or quarantined lines (``quarantine``) written so far."""
    if kind == "rows":
        cols = ["snapshot_date", "file_name", "line_no", *X.FIELD_NAMES]
        empty = "snapshot_date date, file_name string, line_no bigint, " + ", ".join(f"{c} string" for c in X.FIELD_NAMES)
    else:
        cols = ["snapshot_date", "file_name", "line_no", "line", "expected"]
        empty = "snapshot_date date, file_name string, line_no bigint, line string, expected int"
    base = f"{root}/{kind}"
    stored = read_attempts(spark, base, [p for _, p in first_attempts(spark, base, "batch_id=")], StructType.fromDDL(empty))
    found = spark.createDataFrame([], empty) if stored is None else stored.select(*cols)
    if kind == "quarantine":
        found = found.unionByName(_released(spark, root).withColumn("expected", F.lit(None).cast("int")))
    return found


def streaming_export_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the raw export lines table into parsed rows, quarantining bad lines."""
    return run_export_ingest(spark, T.table_path(tables_dir, T.EXPORT_LINES), fresh_dir(spark, "streams/export_ingest"),
                             last=True)
