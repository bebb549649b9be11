"""Scores of the two language models against counting every word and pair in plain Python."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from backlog.llm import cross_entropy


def counted(text):
    words = (text or "").lower().split()
    return Counter(words) + Counter(zip(words, words[1:])), len(words)


def expected(rows, wanted, least):
    """(doc_id, n_words, target loss, background loss) of every row, by the counts of all other rows."""
    every, target, sizes = Counter(), Counter(), [0, 0]
    for doc_id, text in rows:
        grams, n = counted(text)
        every.update(grams)
        sizes[1] += n
        if doc_id in wanted:
            target.update(grams)
            sizes[0] += n
    out = []
    for doc_id, text in rows:
        grams, words = counted(text)
        inside, sums = doc_id in wanted, [0.0, 0.0]
        for gram, n in grams.items():
            rest, own = (every[gram] - n, target[gram] - n * inside) if every[gram] >= least else (0, 0)
            for i, (count, size) in enumerate([(own, sizes[0]), (rest - own, sizes[1] - sizes[0])]):
                sums[i] -= n * math.log(count / max(size, 1) / 2 + (rest + 1) / sizes[1] / 2)
        out.append((doc_id, words, *(s / (2 * words - 1) if words else None for s in sums)))
    return sorted(out, key=str)


@pytest.mark.parametrize(("most_common", "least"), [(3, 2), (20, 5), (500_000, 5)])
def test_losses_equal_plain_counts(spark, monkeypatch, most_common, least):
    monkeypatch.setattr(cross_entropy, "LEAST_COUNT", least)
    monkeypatch.setattr(cross_entropy, "MOST_COMMON", most_common)
    draw = random.Random(2)
    names = [f"w{int(draw.paretovariate(0.6))}" for _ in range(400)]
    rows = [(i, " ".join(draw.choices(names, k=draw.randint(1, 40)))) for i in range(60)]
    rows += [rows[3], rows[3], (3, "Other TEXT, same id"), (None, "w1 w2 w1 w2"), (None, None), (70, " \n"), (71, "alone"), (72, "é é")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    wanted = {i for i in range(0, 60, 3)}
    got = cross_entropy.loss_differences(frame, frame.where("doc_id % 3 = 0 and doc_id < 60")).collect()
    want = expected(rows, wanted, least)
    got = sorted(((r.doc_id, r.n_words, r.target_loss, r.background_loss) for r in got), key=str)
    assert len(got) == len(want)
    for a, b in zip(got, want):
        assert a[:2] == b[:2] and a[2:] == pytest.approx(b[2:]), (a, b)


def test_without_target_or_words(spark):
    frame = spark.createDataFrame([(1, "a b"), (2, "a b c")], "doc_id long, text string")
    rows = cross_entropy.loss_differences(frame, frame.limit(0)).collect()
    assert len(rows) == 2 and all(r.target_loss > 0 for r in rows)
    blank = cross_entropy.loss_differences(frame.selectExpr("doc_id", "cast(null as string) text"), frame).collect()
    assert [(r.n_words, r.score) for r in blank] == [(0, None)] * 2


def shuffled_rows(plan) -> int:
    """Rows that the exchanges of a finished plan wrote."""
    kind = plan.getClass().getSimpleName()
    if kind == "ReusedExchangeExec":
        return 0
    below = [plan.executedPlan()] if kind == "AdaptiveSparkPlanExec" else [plan.plan()] if kind.endswith("QueryStageExec") else [
        plan.children().apply(i) for i in range(plan.children().size())]
    own = plan.metrics().apply("shuffleRecordsWritten").value() if kind == "ShuffleExchangeExec" else 0
    return own + sum(map(shuffled_rows, below))


def test_documents_do_not_send_a_row_for_each_word(spark, monkeypatch):
    monkeypatch.setattr(cross_entropy, "MOST_COMMON", 10_000)
    draw = random.Random(4)
    # Made up for the test: random words that always come in the same pairs.
    phrases = [f"{draw.getrandbits(28):x} {draw.getrandbits(28):x}" for _ in range(10_000)]
    texts = [" ".join(draw.choices(phrases, k=200)) for _ in range(1000)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")  # as for tables too large to broadcast
    try:
        scores = cross_entropy.loss_differences(frame, frame.where("doc_id % 3 = 0"))
        assert len(scores.collect()) == 1000
    finally:
        spark.conf.set(limit, before)
    assert 0 < shuffled_rows(scores._jdf.queryExecution().executedPlan()) < 20_000
