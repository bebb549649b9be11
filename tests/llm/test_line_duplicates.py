"""Line deduplication against comparing all pairs of lines."""

from __future__ import annotations

import random
import re

from backlog.llm.line_duplicates import without_repeated_lines


def within_one_word(a, b):
    if a == b:
        return True
    if min(len(a), len(b)) < 10 or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def expected(rows):
    """(doc_id, text, removed lines) of rows (doc_id, text, text_key), every line compared with all earlier ones."""
    order = sorted(set(rows), key=lambda r: (r[0] is not None, r[0] or 0, r[2]))
    seen, kept = [], {}
    for doc_id, text, key in order:
        left, lines = [], text.split("\n")
        for line in lines:
            words = [w for w in re.split("[ \t\v\f\r]+", line) if w]
            if not words or not any(within_one_word(words, other) for other in seen):
                left.append(line)
            if words:
                seen.append(words)
        kept[doc_id, text] = ("\n".join(left), len(lines) - len(left))
    return sorted((str(r[0]), *kept[r[0], r[1]]) for r in rows)


def test_every_line_within_one_word_of_an_earlier_one_goes(spark):
    rng = random.Random(4)
    run = "a b c d e f g h i j k l"  # made-up lines that share a run and differ before or after it
    texts = [f"{run} x\n{run} w", f"y {run}", f"z {run}", f"{run}\tx \n\n a  b", "a b", "only here", ""]
    words = "red green blue".split()
    for _ in range(60):
        base = [rng.choice(words) for _ in range(rng.randint(8, 13))]
        lines = []
        for _ in range(3):
            other = list(base)
            for _ in range(rng.randint(0, 2)):
                at = rng.randrange(len(other))
                other[at:at + rng.randint(0, 1)] = [rng.choice(words)] * rng.randint(0, 1)
            lines.append(rng.choice([" ", "  "]).join(other))
        texts.append("\n".join(lines))
    rows = [(i // 2 if i % 5 else None, t) for i, t in enumerate(texts)]
    rows += [rows[1]] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    keyed = [tuple(r) for r in docs.selectExpr("doc_id", "text", "xxhash64(text)").collect()]
    got = sorted((str(r.doc_id), r.text, r.n_removed) for r in without_repeated_lines(docs).collect())
    assert got == expected(keyed)
    assert ("None", "only here", 0) in got
