"""Numbering rows in a global sort order without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
Instead the rows are range-partitioned and sorted (``orderBy``), each row gets
its position inside its partition, the sorted rows are stored in the shared
checkpoint folder so the order cannot change on a retry, and a per-partition
count (one row per partition) turns local positions into global ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from backlog.workspace import cut_lineage

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row's partition-local index in the low 33 bits


def number_rows(df: DataFrame, order_by: Sequence[Column], name: str = "row_no", start: int = 0) -> DataFrame:
    """Add ``name`` = position of the row in ``order_by`` order, counting from ``start``.

    The order should end with columns that make it total; rows equal in every
    sort column get consecutive numbers in an unspecified order.
    """
    tagged = cut_lineage(df.orderBy(*order_by).withColumn("_rid", F.monotonically_increasing_id()))
    part = F.shiftright(F.col("_rid"), _LOCAL_BITS)
    local = F.col("_rid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    offsets = (
        tagged.groupBy(part.alias("_part"))
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn(
            "_offset",
            F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
        )
        .select("_part", "_offset")
    )
    # one row per partition of the sorted data: bounded by the partition count, not the data
    return (
        tagged.join(F.broadcast(offsets), part == F.col("_part"))
        .withColumn(name, F.lit(start) + F.col("_offset") + local)
        .drop("_rid", "_part", "_offset")
    )
