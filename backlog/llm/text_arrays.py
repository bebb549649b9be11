"""Words and word windows of whole texts as numpy arrays, and batches of Arrow rows.

Hashes depend on the bytes alone, so every task on every machine gives a word
the same number.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa

WORD_BLOCK = 1 << 15
LONG_WORD = 64


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits (a bijection)."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


_BYTE = mixed(np.arange(1, 257, dtype=np.uint64))
_BASE = 0x9E3779B97F4A7C15
_POWERS = np.cumprod(np.full(WORD_BLOCK * LONG_WORD + 1, _BASE, np.uint64))
_INVERSE = np.cumprod(np.full(WORD_BLOCK * LONG_WORD + 1, pow(_BASE, -1, 1 << 64), np.uint64))


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word, computed over blocks of words so that long texts need little memory."""
    out = np.empty(len(words), np.uint64)
    for start in range(0, len(words), WORD_BLOCK):
        part = words[start:start + WORD_BLOCK]
        lengths = np.fromiter(map(len, part), np.int64, len(part))
        if lengths.max(initial=0) > LONG_WORD:
            part = [w if len(w) <= LONG_WORD else b"\0" + blake2b(w, digest_size=24).digest() for w in part]
            lengths = np.fromiter(map(len, part), np.int64, len(part))
        data = np.frombuffer(b"".join(part), np.uint8)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE[data] * _POWERS[:len(data)], out=sums[1:])
        ends = np.cumsum(lengths)
        begins = ends - lengths
        out[start:start + len(part)] = mixed((sums[ends] - sums[begins]) * _INVERSE[begins] + lengths.astype(np.uint64))
    return out


def shingle_hashes(words: list[bytes], size: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words; fewer words count as one run, none give no run."""
    if not words:
        return np.empty(0, np.uint64)
    h = word_hashes(words)
    size = min(size, len(h))
    total = np.zeros(len(h) - size + 1, np.uint64)
    for k in range(size):
        total = total * np.uint64(_BASE) + h[k:len(h) - size + 1 + k]
    return np.unique(mixed(total))


def values(column: pa.Array) -> Iterator:
    """The column's values one after another, without a Python copy of the whole batch."""
    return (v.as_py() for v in column)


def groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[list[list]]:
    """Columns of consecutive rows whose first ``keys`` columns agree, for partitions sorted by them.

    A group may span batches; only one group is held at a time.
    """
    held: list[list] = []
    last = None
    for batch in batches:
        columns = [c.to_pylist() for c in batch.columns]
        marks = list(zip(*columns[:keys]))
        start = 0
        for i, mark in enumerate(marks):
            if mark != last:
                if last is not None:
                    yield [h + c[start:i] for h, c in zip(held, columns)] if held else [c[start:i] for c in columns]
                held, start, last = [], i, mark
        rest = [c[start:] for c in columns]
        held = [h + c for h, c in zip(held, rest)] if held else rest
    if last is not None:
        yield held
