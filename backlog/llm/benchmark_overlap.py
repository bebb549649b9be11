"""Documents that hold passages of benchmark texts, found with suffix arrays.

A task builds a suffix array over the words of its documents, shard by shard:
word positions in the order of the words that follow.  Every suffix of every
benchmark item is looked up by binary search.  The range it meets are all
places of a shared passage.  The words found so, of documents and items together,
get one more suffix array over whole suffixes: the longest verbatim match of a
place is the one with an item suffix next to it in that order.
Only words that some item has get a number, and a suffix is kept only if enough
such words follow each other for a passage, so the arrays stay small.

A passage is ``PASSAGE_WORDS`` consecutive words of an item, or a whole shorter
item.  Words are runs of letters, digits and all characters beyond ASCII, with
A-Z lower-cased.  The items are broadcast in blocks of bounded size; the
documents are read once for each block, and results add up.

Odd rows: null and blank texts have no words, so they hold and are nothing.
Repeated items count once by their id; an item without an id marks words but is
not listed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backlog.llm.text_arrays import values
from backlog.sources.tables import read_table
from backlog.workspace import store

PASSAGE_WORDS = 10
#: Bytes of benchmark text that a task holds at a time.
BLOCK_BYTES = 32 << 20
#: Words of documents in one suffix array; a longer document has an array of its own.
SHARD_WORDS = 1 << 20
#: What a position belongs to where documents and items share one suffix array.
ITEM, DOCUMENT, END = range(3)

_WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32
                    for c in range(256))
MATCH = pa.struct([("n_words", pa.int64()), ("hits", pa.list_(pa.int32())), ("items", pa.list_(pa.string())),
                   ("longest", pa.int32()), ("longest_start", pa.int32()), ("longest_item", pa.string())])
MATCHES = "n_words long, hits array<int>, items array<string>, longest int, longest_start int, longest_item string"


def words_of(text: bytes | None) -> list[bytes]:
    return text.translate(_WORD_BYTES).split() if text else []


class Items:
    """Numbered words of a block of items, and the suffixes from which each passage starts."""

    def __init__(self, items: list[tuple[str | None, bytes]]):
        texts = [(name, words) for name, text in items if (words := words_of(text))]
        self.names = [name for name, _ in texts]
        self.numbers = {w: i + 1 for i, w in enumerate(sorted({w for _, words in texts for w in words}))}
        ids, starts, lengths, owners = [], [], [], []
        for owner, (_, words) in enumerate(texts):
            size = min(PASSAGE_WORDS, len(words))
            suffixes = len(words) - size + 1
            starts += range(len(ids), len(ids) + suffixes)
            lengths += [size] * suffixes
            owners += [owner] * suffixes
            ids += [self.numbers[w] for w in words] + [0] * PASSAGE_WORDS
        self.ids = np.array(ids + [0], np.int32)
        self.starts, self.lengths, self.owners = (np.array(x, np.int64) for x in (starts, lengths, owners))

    def name_at(self, place: int) -> str | None:
        """The item whose words hold a position."""
        return self.names[self.owners[np.searchsorted(self.starts, place, "right") - 1]]


def suffix_order(ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """``positions`` sorted by the ``PASSAGE_WORDS`` numbers that follow; ``ids`` ends with as many zeros."""
    return positions[np.lexsort([ids[positions + k] for k in range(PASSAGE_WORDS - 1, -1, -1)])]


def lookup(ids: np.ndarray, suffixes: np.ndarray, items: Items, past: bool) -> np.ndarray:
    """For each item suffix, how many document suffixes come before it, or with ``past`` also match it."""
    low, high = np.zeros(len(items.starts), np.int64), np.full(len(items.starts), len(suffixes))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        at = suffixes[np.minimum(middle, len(suffixes) - 1)]
        order = np.zeros(len(at), np.int8)
        for k in range(PASSAGE_WORDS):
            theirs, own = ids[at + k], items.ids[items.starts + k]
            order = np.where((order == 0) & (k < items.lengths), np.sign(theirs - own).astype(np.int8), order)
        before = open_ & ((order <= 0) if past else (order < 0))
        low, high = np.where(before, middle + 1, low), np.where(open_ & ~before, middle, high)
    return low


def shard_matches(texts: list[list[bytes]], items: Items) -> Iterator[tuple]:
    """Of each text: hit word positions, items found, and the longest match with its place and item."""
    sizes = np.array([len(t) for t in texts])
    starts = np.concatenate(([0], np.cumsum(sizes + 1)))
    ids = np.zeros(starts[-1] + PASSAGE_WORDS, np.int32)
    for text, start in zip(texts, starts):
        ids[start:start + len(text)] = np.fromiter((items.numbers.get(w, 0) for w in text), np.int32, len(text))
    ends = np.flatnonzero(ids == 0)
    known = np.flatnonzero(ids)
    run = ends[np.searchsorted(ends, known)] - known
    suffixes = suffix_order(ids, known[run >= items.lengths.min()]) if len(items.starts) else known[:0]
    if not len(suffixes):
        yield from (([], [], 0, None, None) for _ in texts)
        return
    first, last = lookup(ids, suffixes, items, False), lookup(ids, suffixes, items, True)
    # An item that repeats a passage meets the same range each time, and needs it once.
    met = np.flatnonzero(last > first)
    _, once = np.unique(np.stack([items.owners[met], first[met], last[met]]), axis=1, return_index=True)
    which = met[once]
    counts = (last - first)[which]
    which = np.repeat(which, counts)
    rank = np.arange(len(which)) - np.repeat(np.cumsum(counts) - counts, counts)
    places, owner = suffixes[first[which] + rank], items.owners[which]
    hit = covered(len(ids), places, items.lengths[which])
    used = covered(len(items.ids), items.starts[met], items.lengths[met])
    begins, length, others = longest_matches(ids, np.flatnonzero(hit), items.ids, np.flatnonzero(used))

    by_text = np.argsort(places, kind="stable")
    bounds, edges = np.searchsorted(places[by_text], starts), np.searchsorted(begins, starts)
    for i, start in enumerate(starts[:-1]):
        own = by_text[bounds[i]:bounds[i + 1]]
        if not len(own):
            yield [], [], 0, None, None
            continue
        best = edges[i] + np.argmax(length[edges[i]:edges[i + 1]])
        names = {items.names[j] for j in np.unique(owner[own])}
        yield (np.flatnonzero(hit[start:start + sizes[i]]).tolist(), sorted(n for n in names if n is not None),
               int(length[best]), int(begins[best] - start), items.name_at(others[best]))


def covered(size: int, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Which of ``size`` positions lie in a range."""
    steps = np.bincount(starts, minlength=size + 1) - np.bincount(starts + lengths, minlength=size + 1)
    return np.cumsum(steps)[:size] > 0


def longest_matches(ids: np.ndarray, at: np.ndarray, item_ids: np.ndarray,
                    item_at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each document position of ``at``: itself, the length of its longest match in the items, and a place there.

    Suffixes are ranked by doubling: ranks of 2^k words come from those of the
    first and second half.  A suffix ends where its stretch of positions does.
    """
    places = np.concatenate([item_at, at])
    words = np.concatenate([item_ids[item_at], ids[at]]).astype(np.int64)
    apart = np.flatnonzero(np.diff(places) != 1) + 1
    ends = np.unique(np.concatenate([apart, [len(item_at), len(places)]]))
    # every stretch ends with a number of its own, so that no match goes past it
    words = np.insert(words, ends, -1 - np.arange(len(ends)))
    side = np.insert(np.repeat([ITEM, DOCUMENT], [len(item_at), len(at)]), ends, END)
    places = np.insert(places, ends, -1)
    levels = [np.unique(words, return_inverse=True)[1]]
    while levels[-1].max() + 1 < len(words):
        width, last = 1 << len(levels) - 1, levels[-1]
        second = np.concatenate([last[width:] + 1, np.zeros(min(width, len(last)), np.int64)])
        levels.append(np.unique(last * (len(last) + 1) + second, return_inverse=True)[1])
    order = np.argsort(levels[-1])

    def shared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words follow alike at ``a`` and ``b``; none where ``b`` is negative."""
        length, b = np.zeros(len(a), np.int64), b.copy()
        good = b >= 0
        for k in range(len(levels) - 1, -1, -1):
            x, y = (np.minimum(s + length, len(words) - 1) for s in (a, b))
            length += np.where(good & (levels[k][x] == levels[k][y]), 1 << k, 0)
        return length

    rank, is_item = np.arange(len(order)), side[order] == ITEM
    before = np.maximum.accumulate(np.where(is_item, rank, -1))
    after = np.minimum.accumulate(np.where(is_item, rank, len(order))[::-1])[::-1]
    neighbours = [np.where((n >= 0) & (n < len(order)), order[np.clip(n, 0, len(order) - 1)], -1) for n in (before, after)]
    lengths = [shared(order, n) for n in neighbours]
    longest, other = np.maximum(*lengths), np.where(lengths[0] >= lengths[1], *neighbours)
    mine = np.flatnonzero(side[order] == DOCUMENT)
    mine = mine[np.argsort(order[mine])]
    return places[order[mine]], longest[mine], places[other[mine]]


def overlaps(docs: DataFrame, benchmark: DataFrame, carry: list[str]) -> DataFrame:
    """Each document's ``carry`` columns as struct ``doc`` with what it shares with the benchmark.

    Columns: n_words, n_hit (words inside shared passages), items (ids of items
    found), longest, longest_start and longest_item of its longest match.
    """
    spark = docs.sparkSession
    rows = docs.select(F.struct(*carry).alias("doc"), F.col("text").cast("binary").alias("text"))
    blocks, held, size = [], [], 0
    for item in benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("binary")).toLocalIterator():
        held.append((item[0], bytes(item[1] or b"")))
        size += len(held[-1][1])
        if size > BLOCK_BYTES:
            blocks.append(spark.sparkContext.broadcast(Items(held)))
            held, size = [], 0
    blocks.append(spark.sparkContext.broadcast(Items(held)))

    found = None
    for block in blocks:
        found = _add_matches(rows if found is None else store(found, "benchmark_matches"), block)
    return found.select("doc", "match.n_words", F.size("match.hits").cast("long").alias("n_hit"), "match.items",
                        "match.longest", "match.longest_start", "match.longest_item")


def _add_matches(rows: DataFrame, block) -> DataFrame:
    """Match all rows with one block of items, and add what earlier blocks found."""
    @F.arrow_udf(MATCHES)
    def matched(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        items = block.value
        for batch in batches:
            out, texts, size = [], [], 0

            def finish():
                out.extend((len(t), *m) for t, m in zip(texts, shard_matches(texts, items)))

            for text in values(batch):
                texts.append(words_of(text))
                size += len(texts[-1])
                if size > SHARD_WORDS:
                    finish()
                    texts, size = [], 0
            if texts:
                finish()
            yield pa.array([dict(zip(MATCH.names, m)) for m in out], MATCH)

    new = rows.withColumn("new", matched("text"))
    if "match" not in rows.columns:
        return new.withColumnRenamed("new", "match")
    better = F.col("new.longest") > F.col("match.longest")
    return new.select("doc", "text", F.struct(
        "match.n_words", F.array_union("match.hits", "new.hits").alias("hits"),
        F.array_union("match.items", "new.items").alias("items"),
        *(F.when(better, F.col(f"new.{c}")).otherwise(F.col(f"match.{c}")).alias(c)
          for c in ("longest", "longest_start", "longest_item"))).alias("match"))


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every document shares with the benchmark; it is contaminated when any passage of an item occurs."""
    found = overlaps(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"), ["doc_id"])
    names = F.array_join(F.array_sort("items"), ",")
    return found.select("doc.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(names, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
                        "longest", "longest_start", "longest_item")
