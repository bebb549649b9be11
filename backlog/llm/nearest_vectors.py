"""Exact nearest vectors by inner product, through a block matrix join.

Blocks of queries meet blocks of candidates.  Each vector is rounded to signed
bytes of its own scale; the products of the bytes estimate all inner products of
a tile, and the lengths of what rounding left off bound the error.  Only pairs
whose upper bound reaches the query's k-th best so far are computed again from
the original values in double precision, and enter the query's heap.  The heaps of
all blocks are merged at the end.  Nothing is missed: recall is 1.

Odd rows: vectors that are null, zero, or hold a null or non-finite value take no
part; ties go to the smaller id; an id that repeats stands for the least of its
vectors; vectors of another length are never compared; no rows give no rows.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from backlog.llm.vector_blocks import matrix, meet, usable_vectors
from backlog.sources.tables import read_table

NEAREST = 20
QUERY_EVERY = 20
#: Candidates compared with a whole block of queries at once.
TILE = 1024
#: Allowance for the rounding of the estimate itself, as a share of the product of both lengths.
SLACK = 1e-9


class Rounded:
    """Vectors as signed bytes with a scale each, and what bounds the error of their products."""

    def __init__(self, vectors: np.ndarray):
        self.scale = np.abs(vectors).max(axis=1) / 127
        # float32 multiplies whole numbers of this size exactly and fast as long as sums stay below 2^24
        kind = np.float32 if vectors.shape[1] * 127 ** 2 < 1 << 24 else np.float64
        codes = np.rint(vectors / self.scale[:, None]).astype(np.int8)
        self.codes = codes.astype(kind)
        near = codes * self.scale[:, None]
        self.length = np.sqrt((vectors ** 2).sum(axis=1))
        self.near_length = np.sqrt((near ** 2).sum(axis=1))
        self.left_off = np.sqrt(((vectors - near) ** 2).sum(axis=1))

    def products(self, other: Rounded, part: slice) -> tuple[np.ndarray, np.ndarray]:
        """Estimated inner products with ``part`` of the other vectors, and the most by which each can be off."""
        near = (self.codes @ other.codes[part].T).astype(np.float64) * self.scale[:, None] * other.scale[part]
        off = np.outer(self.near_length, other.left_off[part]) + np.outer(
            self.left_off + SLACK * self.length, other.length[part])
        return near, off


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner product of each row of ``a`` with that of ``b``, added in order, so that equal vectors score alike."""
    total = np.zeros(len(a))
    for i in range(a.shape[1]):
        total += a[:, i] * b[:, i]
    return total


def nearest_of_block(queries: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """The k best of ``rows`` for each query."""
    query_ids, row_ids = (np.asarray(t["vec_id"], dtype=np.int64) for t in (queries, rows))
    asked, held = matrix(queries["embedding"]), matrix(rows["embedding"])
    small_asked, small_held = Rounded(asked), Rounded(held)
    heaps: list[list[tuple[float, int]]] = [[] for _ in query_ids]
    reached = np.full(len(query_ids), -np.inf)
    for start in range(0, len(row_ids), TILE):
        part = slice(start, start + TILE)
        near, off = small_asked.products(small_held, part)
        near[query_ids[:, None] == row_ids[part]] = -np.inf
        if near.shape[1] >= k:
            reached = np.maximum(reached, np.partition(near - off, -k, axis=1)[:, -k])
        i, j = np.nonzero((near + off >= reached[:, None]) & (near > -np.inf))
        j += start
        for first in range(0, len(i), 1 << 17):
            a, b = i[first:first + (1 << 17)], j[first:first + (1 << 17)]
            scores = inner_products(asked[a], held[b])
            for query, entry in zip(a.tolist(), zip(scores.tolist(), (-row_ids[b]).tolist())):
                heap = heaps[query]
                if len(heap) < k:
                    heapq.heappush(heap, entry)
                elif entry > heap[0]:
                    heapq.heapreplace(heap, entry)
        reached = np.maximum(reached, [h[0][0] if len(h) == k else -np.inf for h in heaps])
    found = [(q, -v, s) for q, heap in zip(query_ids.tolist(), heaps) for s, v in heap]
    return pa.table({name: pa.array([f[n] for f in found], kind) for n, (name, kind) in enumerate(
        (("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())))})


def nearest(queries: DataFrame, rows: DataFrame, k: int = NEAREST) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` of ``rows`` with the largest inner product for each query.

    Both tables come from ``usable_vectors``.  A query never finds its own id.
    """
    present = F.exists("embedding", lambda x: x != 0)
    found = meet(queries.where(present).select("vec_id", "embedding"), rows.where(present).select("vec_id", "embedding"),
                 lambda left, right: nearest_of_block(left, right, k), "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest embeddings of every twentieth one, among all others."""
    rows = usable_vectors(read_table(spark, tables_dir, "embeddings"))
    return nearest(rows.where(F.col("vec_id") % QUERY_EVERY == 0), rows)
