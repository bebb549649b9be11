"""First export date of every pending session, kept while export rows stream in.

Streaming aggregation keeps the least export date per session key in the
stream's state store (checkpointed, so a restart resumes it).  Each
micro-batch emits only the sessions it created or moved to an earlier date
(update mode); those rows are stored once under the batch id, so a
replayed batch finds its output already there.  The table of first-seen dates is the least
emitted date per session, which is the final state even when an older
export arrives after newer ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backlog.config import SESSION_KEY
from backlog.operators.dedup import kept_session_rows
from backlog.sources import tables as T
from backlog.streaming.source import drain, read_stream
from backlog.workspace import first_attempts, fresh_dir, read_attempts, write_once


def _store(updates: DataFrame, batch_id: int, root: str) -> None:
    write_once(updates, f"{root}/updates/batch_id={batch_id}")


def run_first_seen(spark: SparkSession, source_path: str, root: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every file available at ``source_path``; resumable via ``root/checkpoint``."""
    stream = read_stream(spark, source_path, max_files_per_trigger)
    firsts = kept_session_rows(stream).groupBy(*SESSION_KEY).agg(F.min("snapshot_date").alias("first_seen"))
    writer = firsts.writeStream.outputMode("update").foreachBatch(lambda df, bid: _store(df, bid, root))
    drain(writer, f"{root}/checkpoint")
    return read_first_seen(spark, root)


def read_first_seen(spark: SparkSession, root: str) -> DataFrame:
    """One row per session with the least first-seen date emitted so far."""
    base = f"{root}/updates"
    stored = read_attempts(spark, base, [p for _, p in first_attempts(spark, base, "batch_id=")])
    if stored is None:
        return spark.createDataFrame(
            [], "teacher string, class_type string, date string, start_time string, first_seen date"
        )
    return stored.groupBy(*SESSION_KEY).agg(F.min("first_seen").alias("first_seen"))


def streaming_session_first_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the export rows table into each session's first export date."""
    return run_first_seen(spark, T.table_path(tables_dir, T.PENDING_ROWS), fresh_dir(spark, "streams/first_seen"))
