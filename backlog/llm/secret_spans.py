"""Secrets in texts: fixed patterns, and a linear-chain random field that finds what they miss.

Patterns find assignments, access keys and long hexadecimal numbers.  The
random field tags every token as the begin or inside of a secret, or outside,
from the token's shape, its neighbours and the whole text; the best sequence of
tags is found by the Viterbi algorithm.  It learns from a bounded sample of
texts in which the patterns mark the secrets, so it also finds such values in
other surroundings.  Its spans are added where no pattern matched.

Spans are kind:start:end in code points, the end exclusive.  Odd rows: a null
text counts as empty; if no text has a secret, only the patterns are used.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backlog.sources.tables import read_table

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
NAMES = re.compile(r"passw|secret|token|api_?key", re.A | re.I)
KINDS = ("assign", "access", "hex", "field")
#: Texts with and without secrets that the field learns from.
SAMPLE = 200
#: Longer texts are scanned like all others, but not learned from.
LONGEST_SAMPLE = 1 << 16
OUTSIDE, BEGIN, INSIDE = range(3)
LEAST_SECRET = 16
#: Tokens of text on either side of a secret from which the field learns.
AROUND = 12
STEPS, RATE = 80, 0.3
#: Bound on learned transition scores.
MOST_TRANSITION = 1.5

# Classes of characters: 0 blank, 1 other mark, 2 lower, 3 upper, 4 digit, 5 beyond ASCII.
_CLASS = np.full(129, 1, np.uint8)
_CLASS[[9, 10, 11, 12, 13, 32]] = 0
_CLASS[97:123], _CLASS[65:91], _CLASS[48:58], _CLASS[128] = 2, 3, 4, 5


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of every pattern match, in order."""
    found = []
    if NAMES.search(text):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    return sorted(found + [(m.start(), 2, m.end()) for m in HEX.finditer(text)])


def tokens(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and features of every token: a run of letters and digits, or one mark."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    kind = _CLASS[np.minimum(points, 128)]
    word = kind >= 2
    begins = np.flatnonzero((kind > 0) & ~(word & np.concatenate(([False], word[:-1]))))
    if not len(begins):
        return begins, begins, np.zeros((0, FEATURES), np.float32)
    inside_next = np.concatenate((word[1:], [False]))
    ends = np.flatnonzero((kind > 0) & ~(word & inside_next)) + 1
    size = ends - begins

    def count(mask):
        total = np.concatenate(([0], np.cumsum(mask, dtype=np.int64)))
        return total[ends] - total[begins]

    digits, upper, beyond = count(kind == 4), count(kind == 3), count(kind == 5)
    turns = count(np.concatenate(([False], (kind[1:] == 4) != (kind[:-1] == 4)))) > 4
    mark = ~word[begins]
    named = np.zeros(len(begins), bool)
    for m in NAMES.finditer(text):
        named[np.searchsorted(begins, m.start(), "right") - 1] = True

    def before(mask, steps):
        return np.concatenate((np.zeros(steps, bool), mask))[:len(mask)]

    recently = before(named, 1) | before(named, 2) | before(named, 3) | before(named, 4)
    quoted = np.isin(points[begins], (34, 39, 58, 61))
    long = size >= LEAST_SECRET
    features = np.stack((
        np.ones(len(begins), bool), mark, long, size >= 24, (size >= 8) & ~long, digits > 0, digits == size,
        (digits > 0) & (digits < size), turns, turns & long, (upper > 1) & (upper < size), beyond > 0, recently & ~mark,
        before(quoted, 1), before(long & turns, 1), before(long & turns, 2),
        np.full(len(begins), bool(named.any())), np.full(len(begins), 8 * mark.sum() > len(mark))), axis=1)
    return begins, ends, features.astype(np.float32)


FEATURES = 18
#: Features that tell of names and quotes near a token.
CUES = [12, 13, 16]


def _total(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


def learned(rows: np.ndarray, tags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature and transition weights of the field, from equally long stretches of tagged tokens."""
    n, length, _ = rows.shape
    weights, moves = np.zeros((rows.shape[2], 3)), np.zeros((3, 3))
    hot = np.eye(3)[tags]
    seen_moves = np.einsum("nti,ntj->ij", hot[:, :-1], hot[:, 1:])
    squares = [np.full_like(weights, 1e-8), np.full_like(moves, 1e-8)]
    for _ in range(STEPS):
        scores = rows @ weights
        ahead, back = np.zeros_like(scores), np.zeros_like(scores)
        ahead[:, 0] = scores[:, 0]
        for t in range(1, length):
            ahead[:, t] = _total(ahead[:, t - 1, :, None] + moves, 1) + scores[:, t]
        for t in range(length - 2, -1, -1):
            back[:, t] = _total(moves + (scores[:, t + 1] + back[:, t + 1])[:, None], 2)
        norm = _total(ahead[:, -1], 1)[:, None, None]
        tag = np.exp(ahead + back - norm)
        move = np.exp(ahead[:, :-1, :, None] + moves + (scores + back)[:, 1:, None] - norm[..., None]).sum((0, 1))
        for w, g, s in zip((weights, moves), (np.einsum("ntf,nti->fi", rows, hot - tag) / n - 0.001 * weights,
                                              (seen_moves - move) / n), squares):
            s += g * g
            w += RATE * g / np.sqrt(s)
        np.clip(moves, -MOST_TRANSITION, MOST_TRANSITION, out=moves)
    return weights, moves


def best_tags(scores: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """The Viterbi path.

    The text is cut into equally long blocks.  All blocks are searched side by
    side for each tag that may come before them, and the best of these paths
    are then joined.
    """
    n = len(scores)
    if not n:
        return np.zeros(0, np.int8)
    length = max(1, int(n ** 0.5))
    blocks = -(-(n + 1) // length)
    padded = np.full((blocks * length, 3), -np.inf, np.float32)
    padded[:, OUTSIDE] = 0
    padded[:n] = scores
    # The steps from and to the outside tokens around the text must not count.
    padded[0] -= moves[OUTSIDE]
    padded[n - 1] -= moves[:, OUTSIDE]
    padded = padded.reshape(blocks, length, 3).transpose(1, 2, 0)
    # Axes: tag before the block, tag, block.
    best = np.where(np.eye(3, dtype=bool), 0, -np.inf).astype(np.float32)[:, :, None].repeat(blocks, 2)
    came = np.empty((length, 3, 3, blocks), np.int8)
    steps = moves.astype(np.float32)[:, :, None]
    for t in range(length):
        a, b, c = (best[:, i, None] + steps[i] for i in range(3))
        ab = np.maximum(a, b)
        came[t] = np.where(c > ab, 2, b > a)
        best = np.maximum(ab, c) + padded[t]
    total, joined = [0.0, -np.inf, -np.inf], []
    for block in best.transpose(2, 1, 0).tolist():
        paths = [[x + y for x, y in zip(total, row)] for row in block]
        total = [max(row) for row in paths]
        joined.append([row.index(x) for row, x in zip(paths, total)])
    ends = np.zeros(blocks + 1, np.int64)
    for i in range(blocks, 0, -1):
        ends[i - 1] = joined[i - 1][ends[i]]
    tags, tag, each = np.empty((length, blocks), np.int8), ends[1:], np.arange(blocks)
    for t in range(length - 1, -1, -1):
        tags[t] = tag
        tag = came[t, ends[:-1], tag, each]
    return tags.T.ravel()[:n]


def field_spans(text: str, base: list[tuple[int, int, int]], model: tuple[np.ndarray, np.ndarray]) -> list[tuple]:
    """Secrets that the field finds where no pattern matched."""
    begins, ends, features = tokens(text)
    tags = best_tags(features @ model[0], model[1])
    found, start = [], None
    for i in [*np.flatnonzero(tags), len(tags)]:
        if start is not None and (i == len(tags) or tags[i] == BEGIN or i > last + 1):
            found.append((int(begins[start]), 3, int(ends[last])))
            start = None
        if start is None:
            start = i
        last = i
    return [s for s in found if s[2] - s[0] >= LEAST_SECRET and all(s[2] <= b[0] or s[0] >= b[2] for b in base)]


def stretches(texts: list[str]) -> tuple[np.ndarray, np.ndarray] | None:
    """Tagged tokens around the patterns' secrets, and from the start of texts without any; None if there are no secrets."""
    rows, tags, length = [], [], 2 * AROUND
    for text in texts:
        begins, ends, features = tokens(text)
        tag, spots = np.zeros(len(begins), np.int64), []
        for start, kind, end in base_spans(text):
            if kind == 0:
                start = ASSIGN.match(text, start).start(2)
            own = np.flatnonzero((begins >= start) & (ends <= end))
            if end - start >= LEAST_SECRET and len(own) and not tag[own].any():
                tag[own], tag[own[0]] = INSIDE, BEGIN
                spots.append(own[0])
        for spot in spots or range(AROUND, len(begins), 40 * AROUND):
            low = max(0, min(spot - AROUND, len(begins) - length))
            if low + length <= len(begins):
                rows.append(features[low:low + length])
                tags.append(tag[low:low + length])
    if not any(t.any() for t in tags):
        return None
    # A second copy without the cue of names and quotes, so that the shape of a secret has to tell as well.
    shapes = np.stack(rows)
    shapes[..., CUES] = 0
    return np.concatenate((np.stack(rows), shapes)), np.concatenate((np.stack(tags), np.stack(tags)))


def secret_spans(docs: DataFrame) -> DataFrame:
    """Every document's doc_id and ``found``: its spans as text, and whether patterns or the field found them."""
    with_name = F.coalesce(F.col("text").rlike(r"(?i)passw|secret|token|api_?key|[0-9a-f]{24}"), F.lit(False))
    order = F.xxhash64("doc_id", "text")
    sample = [docs.where((with_name == wanted) & (F.length("text") <= LONGEST_SAMPLE)).select("text", order.alias("o"))
              .orderBy("o").limit(SAMPLE) for wanted in (True, False)]
    tagged = stretches([r.text or "" for part in sample for r in part.collect()])
    model = docs.sparkSession.sparkContext.broadcast(learned(*tagged) if tagged else None)

    @F.pandas_udf("spans array<string>, n_base int")
    def scan(texts: pd.Series) -> pd.DataFrame:
        field, rows = model.value, []
        for text in texts:
            base = base_spans(text or "")
            more = field_spans(text, base, field) if field and text else []
            rows.append(([f"{KINDS[k]}:{a}:{b}" for a, k, b in base + more], len(base)))
        return pd.DataFrame(rows, columns=["spans", "n_base"])

    return docs.select("doc_id", scan("text").alias("found"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of each pattern's matches in every document, and all spans in order."""
    found = secret_spans(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    base = F.slice("found.spans", F.lit(1), F.col("found.n_base"))

    def count(kind: str):
        return F.size(F.filter(base, lambda s: s.startswith(kind))).cast("long").alias(f"n_{kind}")

    in_order = F.transform(F.array_sort(F.transform("found.spans", lambda s: F.struct(
        F.split(s, ":")[1].cast("long").alias("at"),
        F.array_position(F.array(*map(F.lit, KINDS)), F.split(s, ":")[0]).alias("kind"), s.alias("span")))),
        lambda s: s["span"])
    return found.select(
        "doc_id", *map(count, KINDS[:3]),
        F.sha2(F.array_join(base, ","), 256).alias("base_sha256"), F.array_join(in_order, ",").alias("spans"))
