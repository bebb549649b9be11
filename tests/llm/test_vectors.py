"""Vector search and hard negatives against plain loops over all pairs."""

from __future__ import annotations

import math
import random
from functools import partial, reduce
from operator import add, mul

import numpy as np
import pytest

from backlog.llm import hard_negatives, nearest_vectors, vector_blocks
from backlog.llm.vector_blocks import usable_vectors

SCHEMA = "label int, vec_id long, extra string, embedding array<float>"


def made_up_rows(seed=3, n=260, dims=6):
    """Vectors around a few centres, with copies, nulls, zeros, non-finite values, an odd length and repeated ids."""
    rng = random.Random(seed)
    centres = [[rng.gauss(0, 1) for _ in range(dims)] for _ in range(4)]
    rows = [(i % 4, i, "x", [c + rng.gauss(0, 0.3) for c in centres[i % 4]]) for i in range(n)]
    rows += [(1, n + i, "x", rows[5][3]) for i in range(40)]
    odd = [None, [0.0] * dims, [math.nan] * dims, [math.inf] + [0.0] * (dims - 1), [None] * dims, [1.0, 2.0], []]
    rows += [(2, 1000 + 20 * i, None, v) for i, v in enumerate(odd)] + [(None, 2000, "x", rows[0][3]), (1, None, "x", rows[0][3])]
    return rows + [rows[20], (3, 21, "y", rows[40][3])]


def kept(spark, rows, *carry):
    """The usable rows as plain values, to be searched pair by pair."""
    return [r.asDict() for r in usable_vectors(spark.createDataFrame(rows, SCHEMA), *carry).collect()]


def test_usable_vectors_keep_one_row_an_id(spark):
    found = kept(spark, made_up_rows())
    ids = [r["vec_id"] for r in found]
    assert len(ids) == len(set(ids)) == 260 + 40 + 3  # the zero vector, the short one and id 2000 stay
    assert not {1000, 1040, 1060, 1080} & set(ids)


@pytest.mark.parametrize("block_rows", [64, 8192])
def test_nearest_equals_all_pairs(spark, monkeypatch, block_rows):
    monkeypatch.setattr(nearest_vectors, "meet", partial(vector_blocks.meet, block_rows=block_rows))
    rows = usable_vectors(spark.createDataFrame(made_up_rows(), SCHEMA))
    found = nearest_vectors.nearest(rows.where("vec_id % 20 = 0"), rows, k=7).collect()
    got = {}
    for r in sorted(found, key=lambda r: (r["query_id"], r["rank"])):
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    plain = [(r["vec_id"], r["embedding"]) for r in rows.collect() if any(r["embedding"])]
    want = {}
    for q, a in plain:
        if q % 20 == 0:
            # added one after another: the built-in sum corrects its rounding
            scored = [(-reduce(add, map(mul, a, b), 0.0), v) for v, b in plain if v != q and len(a) == len(b)]
            if scored:
                want[q] = [(v, -s) for s, v in sorted(scored)[:7]]
    assert got == want


def test_reading_stops_early_with_complete_ties():
    rng = np.random.default_rng(5)
    codes = np.floor(rng.normal(0, 40, (3000, 4)))
    codes[1000:1400] = codes[7]
    ids = rng.permutation(3000)
    lists, allowed = hard_negatives.SortedLists(ids, codes), rng.random(3000) < 0.7
    for anchor in (codes[7], codes[8], -codes[9], np.zeros(4)):
        scores = codes @ anchor
        windows = [(-np.inf, np.inf), (0.0, scores.max() / 2), (5.0, 4.0)]
        want = [sorted((int(-s), int(i)) for s, i, ok in zip(scores, ids, allowed) if ok and low <= s <= top)[:10]
                for low, top in windows]
        assert lists.best(anchor, allowed, windows, 10) == [[(-s, i) for s, i in w] for w in want]


@pytest.mark.parametrize("block_rows", [64, 8192])
def test_hard_negatives_equal_all_pairs(spark, monkeypatch, block_rows):
    monkeypatch.setattr(hard_negatives, "meet", partial(vector_blocks.meet, block_rows=block_rows))
    found = hard_negatives.hard_negatives(spark.createDataFrame(made_up_rows(), SCHEMA), anchors_every=10)
    got = {tuple(r) for r in found.collect()}
    plain = [(r["vec_id"], r["label"], [math.floor(256 * x) for x in r["embedding"]])
             for r in kept(spark, made_up_rows(), "label")]
    want = set()
    for anchor, label, a in plain:
        if anchor % 10:
            continue
        scored = sorted((-sum(x * y for x, y in zip(a, b)), v, other) for v, other, b in plain
                        if v != anchor and len(a) == len(b))
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            inside = [(n, v) for n, v, other in scored if other != label and -30 * p <= -100 * n <= -90 * p][:10]
            want |= {(anchor, positive, rank, v, -p, -n) for rank, (n, v) in enumerate(inside, 1)}
    assert got == want and len(want) > 200


def test_empty_tables_give_no_rows(spark):
    none = spark.createDataFrame([], SCHEMA)
    rows = usable_vectors(none)
    assert nearest_vectors.nearest(rows, rows).count() == 0
    assert hard_negatives.hard_negatives(none).count() == 0
