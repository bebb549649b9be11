"""Hard negatives for contrastive training, found with the threshold algorithm.

An anchor's positives are its best rows of the same label.  Its hard negatives
for a positive are the best rows of other labels whose score lies between two
shares of the positive's own.  Scores are inner products of components rounded
down to whole numbers, so they are exact.

Blocks of anchors meet blocks of rows.  A block keeps its rows sorted by each
component.  For an anchor, all lists are read from the end that its sign favours,
every row met there is scored in full, and the anchor's product with the values
just read bounds all rows not met yet.  Reading stops once that bound lies
strictly below the last score needed, so that ties are complete.

Odd rows: rows with a null label, a null vector, or a null or non-finite value
take no part; an id that repeats stands for the least of its rows; ties go to the
smaller id; a positive with a negative score has no negatives; no rows give no rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from backlog.llm.vector_blocks import matrix, meet, usable_vectors
from backlog.workspace import store

SCALE = 256
POSITIVES = 5
NEGATIVES = 10
#: Least and greatest score of a negative in percent of the positive's score.
FROM_PERCENT, TO_PERCENT = 30, 90
ANCHOR_EVERY = 100
#: Entries read from each list before the bound is looked at for the first time; then twice as many each time.
FIRST_DEPTH = 32


class SortedLists:
    """Rows of one block with their scores' components in sorted order."""

    def __init__(self, ids: np.ndarray, codes: np.ndarray):
        self.ids, self.codes = ids, codes
        self.order = np.argsort(codes, axis=0, kind="stable")
        self.values = np.take_along_axis(codes, self.order, axis=0)

    def best(self, anchor: np.ndarray, allowed: np.ndarray, windows: list[tuple[float, float]],
             k: int) -> list[list[tuple[int, int]]]:
        """For each window of scores, the first ``k`` allowed rows in it as (score, id), best first."""
        rows, high = len(self.ids), anchor > 0
        met = np.zeros(rows, bool)
        ids, scores = np.empty(0, np.int64), np.empty(0, self.codes.dtype)
        depth, end = 0, min(rows, FIRST_DEPTH)
        while True:
            now = met.copy()
            now[self.order[rows - end:rows - depth, high]] = True
            now[self.order[depth:end, ~high]] = True
            fresh = np.flatnonzero(now & ~met & allowed)
            met = now
            ids = np.concatenate([ids, self.ids[fresh]])
            scores = np.concatenate([scores, self.codes[fresh] @ anchor])
            unseen = np.where(high, self.values[rows - end], self.values[end - 1]) @ anchor
            inside = [(scores >= low) & (scores <= top) for low, top in windows]
            if end == rows or all(
                    unseen < low or (found.sum() >= k and unseen < np.partition(scores[found], -k)[-k])
                    for found, (low, _) in zip(inside, windows)):
                break
            depth, end = end, min(rows, 2 * end)
        ranked = (np.lexsort((ids[found], -scores[found]))[:k] for found in inside)
        return [list(zip(scores[found][r].astype(np.int64).tolist(), ids[found][r].tolist()))
                for found, r in zip(inside, ranked)]


def whole_numbers(vectors: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both blocks with components rounded down, in a type that keeps their products exact."""
    a, b = np.floor(SCALE * vectors), np.floor(SCALE * other)
    largest = float(np.abs(a).max() * np.abs(b).max() * a.shape[1])
    if largest >= 1 << 63:
        raise OverflowError("inner products of these vectors do not fit in 64 bits")
    return (a, b) if largest < 1 << 53 else (a.astype(np.int64), b.astype(np.int64))


def best_of_block(anchors: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """The best rows of the anchors' own label, or of other labels inside the windows of their positives."""
    codes, held = whole_numbers(matrix(anchors["embedding"]), matrix(rows["embedding"]))
    ids, labels = np.asarray(rows["vec_id"], dtype=np.int64), np.asarray(rows["label"])
    lists, found = SortedLists(ids, held), []
    positives = anchors["positives"].to_pylist() if "positives" in anchors.column_names else [None] * len(anchors)
    for anchor, label, code, given in zip(anchors["vec_id"].to_pylist(), anchors["label"].to_pylist(), codes, positives):
        if given is None:
            best = lists.best(code, (labels == label) & (ids != anchor), [(-np.inf, np.inf)], k)
            found += [(anchor, None, None, row, score) for score, row in best[0]]
            continue
        # percent bounds in whole numbers; windows of negative scores are empty
        windows = [(-(-FROM_PERCENT * p["score"] // 100), TO_PERCENT * p["score"] // 100) for p in given]
        best = lists.best(code, labels != label, windows, k)
        found += [(anchor, p["vec_id"], p["score"], row, score) for p, rest in zip(given, best) for score, row in rest]
    return pa.table({name: pa.array([f[n] for f in found], pa.int64()) for n, name in enumerate(
        ("anchor_id", "positive_id", "positive_score", "vec_id", "score"))})


def hard_negatives(rows: DataFrame, anchors_every: int = ANCHOR_EVERY, positives: int = POSITIVES,
                   negatives: int = NEGATIVES) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for ``rows`` (vec_id, label, embedding).

    Anchors are the rows whose id is divisible by ``anchors_every``.
    """
    rows = usable_vectors(rows, "label")
    anchors = rows.where(F.col("vec_id") % anchors_every == 0)
    schema = "anchor_id long, positive_id long, positive_score long, vec_id long, score long"

    def first(found: DataFrame, k: int, *of: str) -> DataFrame:
        order = Window.partitionBy(*of).orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    same = first(meet(anchors, rows, lambda a, b: best_of_block(a, b, positives), schema), positives, "anchor_id")
    # at most ``positives`` entries an anchor
    given = same.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("vec_id", "score")).alias("positives"))
    anchors = store(anchors.join(given, "vec_id"), "anchors_with_positives")
    other = meet(anchors, rows, lambda a, b: best_of_block(a, b, negatives), schema)
    return first(other, negatives, "anchor_id", "positive_id").select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
