"""Collocations against plain counting."""

from __future__ import annotations

import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from backlog.llm import phrases

LEAST = 4


@pytest.fixture()
def docs(spark, monkeypatch):
    """Made-up texts in which some words keep together; repeated rows, nulls, blanks and odd characters among them."""
    monkeypatch.setattr(phrases, "LEAST_COUNT", LEAST)
    rng = random.Random(8)
    words = ["Alpha", "beta", "gámma", "d\x1celta", "eps", "new york", "a b  c\td", "x", "(y)"]
    texts = ["".join(rng.choice(words) + rng.choice([" ", " ", "  ", "\t", ", ", ".\n", "! ?"]) for _ in range(60))
             for _ in range(30)]
    rows = [(i, t, rng.choice(["en", "de", None, "und"]), "x") for i, t in enumerate(texts)]
    rows += [rows[3]] * 5 + [(99, None, "en", "x"), (98, "", "fr", "x"), (97, " \t.,", None, "x"), (None, "new york", "fr", "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, phrase string")


def counted(docs):
    counts, totals = Counter(), Counter()
    for r in docs.collect():
        text = re.sub("[A-Z]", lambda m: m[0].lower(), r.text or "")
        totals[r.lang or "und"] += 0
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall("[^ \t]+", piece)
            totals[r.lang or "und"] += len(words)
            counts.update((r.lang or "und", " ".join(words[i:i + n])) for n in range(1, 5) for i in range(len(words) - n + 1))
    return counts, totals


def expected(docs, top):
    counts, totals = counted(docs)
    held = {k: a for k, a in counts.items() if a >= LEAST and " " in k[1]}
    rows = {}
    for (lang, phrase), a in held.items():
        if any(other == lang and f" {phrase} " in f" {longer} " and longer != phrase and 100 * b >= 80 * a
               for (other, longer), b in held.items()):
            continue
        words = phrase.split(" ")
        cuts = [(counts[lang, " ".join(words[:k])], counts[lang, " ".join(words[k:])]) for k in range(1, len(words))]
        score, _, left, right = min((2_000_000 * a // (x + y), k, x, y) for k, (x, y) in enumerate(cuts))
        rows.setdefault(lang, []).append((-score, -a, phrase.encode(), left, right))
    return {(lang, rank, phrase.decode(), -a, left, right, totals[lang], -score) for lang, found in rows.items()
            for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1)}


def test_collocations_equal_plain_counts(docs):
    want = expected(docs, 25)
    assert {tuple(r) for r in phrases.collocations(docs, top=25).collect()} == want
    assert len(want) > 60


def test_phrases_that_share_a_fingerprint_are_counted_by_text(docs, monkeypatch):
    honest = phrases.frequent
    # as if different phrases had met under every third fingerprint
    monkeypatch.setattr(phrases, "frequent", lambda *a: honest(*a).withColumn(
        "high", F.when(F.col("fingerprint") % 3 == 0, F.col("low") + 1).otherwise(F.col("high"))))
    counts, _ = counted(docs)
    found = phrases.frequent_phrases(docs).collect()
    assert {(r.lang, r.phrase): r.n for r in found} == {k: a for k, a in counts.items() if a >= LEAST}
    assert len(found) == len({(r.lang, r.phrase) for r in found})


def test_long_texts_are_cut_at_marks(monkeypatch):
    monkeypatch.setattr(phrases, "BLOCK_BYTES", 50)
    text = b"one two three, " * 40 + b"a piece that is longer than a block and has no mark at all for quite a while. end"
    batch = pa.RecordBatch.from_pydict({"text": [text, b"", b"x"], "lang_key": [1, 1, 2], "text_key": [5, 6, 7]})
    found = list(phrases.blocks([batch]))
    assert len(found) > 10
    runs = Counter()
    for block in found:
        for first in block.runs(3)[0]:
            runs[block.phrase(first, 3)] += 1
            part = block.part[first]
            if block.places[part][1] == 5:
                at = block.starts[first] - block.begins[part] + block.places[part][2]
                assert text[at:].startswith(block.text[block.starts[first]:block.ends[first]])
    assert runs[b"one two three"] == 40 and sum(runs.values()) == 40 + 16


def test_no_texts_give_no_phrases(docs):
    assert phrases.collocations(docs.limit(0)).count() == 0
    assert phrases.collocations(docs.where("text is null")).count() == 0
