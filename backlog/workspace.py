"""Shared storage and join-side sizing.

Jobs that must survive the loss of an executor cut their lineage by writing
to reliable storage: Spark's checkpoint folder, which a cluster names in
``spark.checkpoint.dir``.  Reports, state tables and streaming checkpoints
live below it too, so they outlive any single machine.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Dimension-like inputs (roster, alias and rule lists, per-file headers,
# per-partition offsets) are broadcast only when they hold at most this many rows.
BROADCAST_MAX_ROWS = 2_000_000
# Compressed Parquet input up to this size is broadcast without counting rows first.
BROADCAST_MAX_INPUT_BYTES = 1 << 20


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set up if this is a local session without one.

    On a cluster the folder must be configured (``spark.checkpoint.dir``);
    a machine-local temporary folder would not be seen by other executors.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    path = tempfile.mkdtemp(prefix="backlog-")
    sc.setCheckpointDir(path)
    return path


def fresh_dir(spark: SparkSession, kind: str) -> str:
    """A new, not yet existing folder below the shared folder, for one run of a job."""
    return f"{shared_dir(spark)}/{kind}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and continue from there.

    Later stages then read the stored rows instead of recomputing them, so a
    lost executor cannot change an order or a numbering already handed out.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def store(df: DataFrame, kind: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` as a new Parquet table below the shared folder and read it back.

    Like ``cut_lineage``, but columnar: later steps read only the columns they
    use.  The known schema is given to the reader, so a table without rows
    reads back as an empty table.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, kind)
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def input_bytes(df: DataFrame) -> int:
    """Bytes of the tables that ``df`` reads, from the statistics of Spark's plan; huge when unknown."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(leaves.apply(i).stats().sizeInBytes() for i in range(leaves.size()))


def sized_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
                    max_input_bytes: int = BROADCAST_MAX_INPUT_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast if it is provably small, else leave it to a shuffle join.

    Small input files prove it without running anything (filters and
    aggregates only shrink what they read); otherwise the rows are counted,
    stopping after ``max_rows + 1``, so the check stays cheap even when the
    side turns out to be large.
    """
    if input_bytes(df) <= max_input_bytes:
        return F.broadcast(df)
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder (or anything matching a glob pattern) exists, through Hadoop's file system."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if any(ch in path for ch in "*?[{"):
        found = fs.globStatus(jpath)
        return found is not None and len(found) > 0
    return fs.exists(jpath)


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` names one existing file, not a folder or a glob pattern."""
    if any(ch in path for ch in "*?[{"):
        return False
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath) and fs.getFileStatus(jpath).isFile()


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path``; empty when it does not exist."""
    if not path_exists(spark, path):
        return []
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory())


ATTEMPT_PREFIX = "attempt="


def complete_attempts(spark: SparkSession, folder: str) -> list[str]:
    """Paths of the finished write attempts (with ``_SUCCESS``) below ``folder``, oldest name first."""
    return [
        f"{folder}/{name}" for name in list_dirs(spark, folder)
        if name.startswith(ATTEMPT_PREFIX) and path_exists(spark, f"{folder}/{name}/_SUCCESS")
    ]


def write_once(df: DataFrame, folder: str, partition_by: tuple[str, ...] = (), single_file: bool = False) -> str:
    """Write ``df`` below ``folder`` unless an earlier attempt already finished; return the attempt path.

    Used for results that are the same whenever they are recomputed (a
    micro-batch replayed after a stop, a retried step).  Each attempt gets a
    new ``attempt=`` folder, so nothing is ever overwritten or deleted; an
    attempt that stopped half-way has no ``_SUCCESS`` and is ignored by
    readers, which take the first finished attempt.
    """
    spark = df.sparkSession
    done = complete_attempts(spark, folder)
    if done:
        return done[0]
    path = f"{folder}/{ATTEMPT_PREFIX}{uuid.uuid4().hex}"
    out = df.coalesce(1) if single_file else df
    if partition_by:
        out = out.hint("rebalance", *partition_by)
    writer = out.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def first_attempts(spark: SparkSession, base: str, prefix: str) -> list[tuple[str, str]]:
    """(folder name, first finished attempt path) for each ``prefix*`` folder directly below ``base``."""
    out = []
    for name in list_dirs(spark, base):
        if name.startswith(prefix):
            done = complete_attempts(spark, f"{base}/{name}")
            if done:
                out.append((name, done[0]))
    return out


def read_attempts(spark: SparkSession, base: str, paths: list[str], schema: StructType | None = None) -> DataFrame | None:
    """One scan over the given attempt folders below ``base``; their folder keys become columns.

    With ``schema``, folders without any row read as an empty table.
    """
    if not paths:
        return None
    reader = spark.read.option("basePath", base)
    return (reader.schema(schema) if schema else reader).parquet(*paths)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small marker file through the Hadoop file system."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(jpath, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
