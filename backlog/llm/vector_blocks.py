"""Blocks of vectors that meet in pairs, so that every query sees every row in bounded tasks."""

from __future__ import annotations

from collections.abc import Callable
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from backlog.workspace import store

#: Rows of a block on average; a task holds two blocks.
BLOCK_ROWS = 8192


def usable_vectors(rows: DataFrame, *carry: str) -> DataFrame:
    """(vec_id, embedding and the ``carry`` columns) of the rows whose values are all there and finite, stored.

    Vectors without any value are left out too.  An id that several rows have stands for the least of them.
    """
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == inf))
    whole = rows.select("vec_id", "embedding", *carry).na.drop().where(~odd & (F.size("embedding") > 0))
    least = whole.groupBy("vec_id").agg(F.min(F.struct("embedding", *carry)).alias("row"))
    return store(least.select("vec_id", "row.*"), "usable_vectors")


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as the rows of a matrix of doubles."""
    values = np.concatenate([c.flatten().to_numpy(zero_copy_only=False) for c in column.chunks])
    return values.reshape(len(column), -1).astype(np.float64)


def meet(queries: DataFrame, rows: DataFrame, task: Callable[[pa.Table, pa.Table], pa.Table], schema: str,
         block_rows: int = BLOCK_ROWS) -> DataFrame:
    """What ``task`` returns for each pair of a block of ``queries`` and a block of ``rows``.

    Rows fall into blocks by a hash of their id, and apart by the length of
    their vector, so that only vectors of one length meet.  Both tables are read
    twice and should be stored.
    """
    blocks = {side: -(-max(1, df.count()) // block_rows) for side, df in (("query_block", queries), ("row_block", rows))}

    def dealt(df: DataFrame, own: str, other: str) -> DataFrame:
        # new names for the columns keep Spark from mixing up two sides that come from one table
        return df.select(*(F.col(c).alias(c) for c in df.columns), F.size("embedding").alias("length")).withColumn(
            own, F.pmod(F.xxhash64("vec_id"), F.lit(blocks[own]))).withColumn(
            other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks[other] - 1).cast("long"))))

    def pair(left: pa.Table, right: pa.Table) -> pa.Table:
        return task(left, right) if len(left) and len(right) else empty

    key = ["length", "query_block", "row_block"]
    left, right = dealt(queries, "query_block", "row_block"), dealt(rows, "row_block", "query_block")
    empty = to_arrow_schema(StructType.fromDDL(schema)).empty_table()
    return left.groupBy(*key).cogroup(right.groupBy(*key)).applyInArrow(pair, schema)
