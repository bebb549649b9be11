"""Collocations: phrases of two to four words that occur together more often than their parts suggest.

Every run of words gets a Rabin-Karp fingerprint from prefix polynomials over
the bytes of many texts at once.  Spark adds up equal fingerprints, each with a
pointer to one place in a text; only phrases that are frequent are then spelled out,
by reading those places.  A second, independent fingerprint tells whether
different phrases met under the first one; those are counted again by their text.

A phrase cannot be more frequent than the pairs of words in it.  So words and
pairs are counted first, by their fingerprint alone, then longer runs whose pairs
are all frequent, and pointers are kept only for what is frequent itself.  That is
passed on as a bit map of limited size; more than it can tell apart costs time, and
never a phrase.

Odd rows: a null text is empty, a null language is ``und``; repeated rows count
each time; no rows give no phrases.  Memory follows the longest piece of text
without a mark of punctuation or a line end, and the block size.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from backlog.llm.text_arrays import mixed
from backlog.sources.tables import read_table
from backlog.workspace import sized_broadcast, store

LONGEST = 4
LEAST_COUNT = 30
#: A phrase goes if a longer one holds at least this share of its occurrences, in percent.
PART_PERCENT = 80
SCORE_SCALE = 2_000_000
TOP = 2000

BLOCK_BYTES = 1 << 18
#: Size limit of the map of frequent words and pairs: 2^28 bits are 32 MB.
MOST_MAP_BITS = 28
#: The lowest bits of a fingerprint hold the number of words.
SIZE_BITS = 3

MARKS = b".,;:!?\n\v\f\r"
BLANKS = b" \t"
_WORD = rb"[^ \t.,;:!?\n-\r]+"
_RUNS = [re.compile(_WORD + rb"(?:[ \t]+" + _WORD + rb"){%d}" % (n - 1)) for n in range(1, LONGEST + 1)]
_KIND = np.zeros(256, np.uint8)
_KIND[list(BLANKS)], _KIND[list(MARKS)] = 1, 2
#: One odd base for each of the two fingerprints.
BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


class Polynomial:
    """Hashes of byte ranges from one prefix sum: the sum of byte values times powers of a base."""

    def __init__(self, base: int):
        self.base = np.uint64(base)
        self.inverse = np.uint64(pow(base, -1, 1 << 64))
        self.bytes = mixed(np.arange(1, 257, dtype=np.uint64) * self.base)
        self.up = self.down = np.ones(1, np.uint64)

    def ranges(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        if len(self.up) <= len(data):
            powers = np.full((2, len(data) + 1), [[self.base], [self.inverse]], np.uint64)
            powers[:, 0] = 1
            self.up, self.down = np.cumprod(powers, axis=1)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.bytes[data] * self.up[:len(data)], out=sums[1:])
        return mixed((sums[ends] - sums[starts]) * self.down[starts] + (ends - starts).astype(np.uint64))


_POLYNOMIALS = [Polynomial(base) for base in BASES]


class Block:
    """The words of some texts, or of parts of texts that end at a mark."""

    def __init__(self, parts: list[bytes], places: list[tuple[int, int, int]]):
        """``places`` holds for each part the key of its language, the key of its text, and where it begins there."""
        self.text = b"\n".join(parts).lower()
        self.places = places
        data = np.frombuffer(self.text, np.uint8)
        kind = _KIND[data]
        edges = np.flatnonzero(np.diff(np.concatenate([[0], kind == 0, [0]]).astype(np.int8)))
        self.starts, self.ends = edges[::2], edges[1::2]
        self.piece = np.cumsum(kind == 2, dtype=np.int64)[self.starts]
        self.begins = np.cumsum([0] + [len(p) + 1 for p in parts[:-1]])
        self.part = np.searchsorted(self.begins, self.starts, "right") - 1
        self.seeds = np.array([p[0] for p in places], np.int64).view(np.uint64)
        self.hashes = [p.ranges(data, self.starts, self.ends) for p in _POLYNOMIALS]

    def runs(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(first word, fingerprint, second fingerprint) of each run of ``size`` words inside a piece."""
        count = max(0, len(self.starts) - size + 1)
        first = np.flatnonzero(self.piece[:count] == self.piece[size - 1:])
        out = []
        for base, words in zip(BASES, self.hashes):
            total = self.seeds[self.part[first]]
            for k in range(size):
                total = total * np.uint64(base) + words[first + k]
            out.append(mixed(total))
        return first, marked(out[0], size), out[1]

    def phrase(self, first: int, size: int) -> bytes:
        return b" ".join(self.text[s:e] for s, e in zip(self.starts[first:first + size], self.ends[first:first + size]))


def marked(fingerprints: np.ndarray, size: int) -> np.ndarray:
    """Fingerprints with the number of words in their lowest bits."""
    return (fingerprints >> np.uint64(SIZE_BITS) << np.uint64(SIZE_BITS)) | np.uint64(size)


def blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[Block]:
    """All texts (text, lang_key, text_key) in blocks of about ``BLOCK_BYTES``; long texts are cut at marks."""
    last_mark = re.compile(b"[" + re.escape(MARKS) + b"]")
    parts, places, held = [], [], 0
    for batch in batches:
        for text, lang_key, text_key in zip(*(batch[c] for c in ("text", "lang_key", "text_key"))):
            text, at = text.as_py(), 0
            while True:
                cut = last_mark.search(text, at + BLOCK_BYTES) if len(text) - at > BLOCK_BYTES else None
                end = cut.start() if cut else len(text)
                parts.append(text[at:end])
                places.append((lang_key.as_py(), text_key.as_py(), at))
                held += end - at + 1
                if held >= BLOCK_BYTES:
                    yield Block(parts, places)
                    parts, places, held = [], [], 0
                at = end + 1
                if not cut:
                    break
    if parts:
        yield Block(parts, places)


def in_map(bits: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    """Whether both bits that each fingerprint names are set."""
    size = (len(bits) * 64).bit_length() - 1
    held = np.ones(len(fingerprints), bool)
    for shift in (64 - size, 64 - 2 * size):
        at = fingerprints >> np.uint64(shift) & np.uint64((1 << size) - 1)
        held &= (bits[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)
    return held


def bit_map(found: DataFrame) -> Broadcast:
    """The fingerprints of ``found`` as a bit map whose size follows their number, up to the limit.

    Each sets the bits that its highest bits and the next ones name.
    """
    size = min(MOST_MAP_BITS, max(10, (16 * found.count()).bit_length()))
    named = [F.shiftrightunsigned("fingerprint", shift).bitwiseAND((1 << size) - 1) for shift in (64 - size, 64 - 2 * size)]
    rows = found.select(F.explode(F.array(*named)).alias("bit")).groupBy(F.shiftright("bit", 6).alias("at")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 as int))")).alias("bits")).toArrow()
    bits = np.zeros(1 << size - 6, np.uint64)
    bits[np.asarray(rows["at"], dtype=np.int64)] = np.asarray(rows["bits"], dtype=np.int64).view(np.uint64)
    return found.sparkSession.sparkContext.broadcast(bits)


def grouped(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order that brings equal fingerprints together, where each group begins in it, and the groups' sizes."""
    order = np.argsort(fingerprints)
    ordered = fingerprints[order]
    begins = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])[:len(order)])
    return order, begins, np.diff(np.append(begins, len(order)))


def batch_of(**columns: np.ndarray) -> pa.RecordBatch:
    """Columns of 64-bit numbers."""
    return pa.RecordBatch.from_arrays([pa.array(c.view(np.int64)) for c in columns.values()], list(columns))


def count_runs(block: Block, sizes: tuple[int, ...], pairs: np.ndarray | None) -> pa.RecordBatch:
    """How often each run of some sizes occurs in the block; with ``pairs``, only runs whose pairs are all in that map."""
    found = []
    if pairs is not None:
        first, fingerprints, _ = block.runs(2)
        often = np.zeros(len(block.starts), bool)
        often[first] = in_map(pairs, fingerprints)
    for size in sizes:
        first, fingerprints, _ = block.runs(size)
        if pairs is not None:
            fingerprints = fingerprints[np.logical_and.reduce([often[first + k] for k in range(size - 1)])]
        found.append(fingerprints)
    fingerprints = np.concatenate(found)
    order, begins, counts = grouped(fingerprints)
    return batch_of(fingerprint=fingerprints[order[begins]], n=counts)


def locate_runs(block: Block, often: np.ndarray) -> pa.RecordBatch:
    """Runs whose fingerprint is in the map: their count, the range of their second fingerprint, and one place."""
    found = []
    for size in range(1, LONGEST + 1):
        first, fingerprints, seconds = block.runs(size)
        held = in_map(often, fingerprints)
        found.append((first[held], fingerprints[held], seconds[held]))
    first, fingerprints, seconds = (np.concatenate(x) for x in zip(*found))
    order, begins, counts = grouped(fingerprints)
    seconds, word = seconds[order].view(np.int64), first[order[begins]]
    low, high = (f.reduceat(seconds, begins) if len(begins) else seconds for f in (np.minimum, np.maximum))
    part = block.part[word]
    keys, offsets = (np.array([p[i] for p in block.places], np.int64) for i in (1, 2))
    return batch_of(fingerprint=fingerprints[order[begins]], low=low, high=high, n=counts, text_key=keys[part],
                    at=block.starts[word] - block.begins[part] + offsets[part])


def frequent(texts: DataFrame) -> DataFrame:
    """Fingerprints of all runs of words that occur often enough, each with a place in a text, stored."""
    keyed = texts.select("text", "lang_key", "text_key")
    enough = F.col("n") >= LEAST_COUNT

    def often(sizes: tuple[int, ...], pairs: Broadcast | None = None) -> DataFrame:
        counts = keyed.mapInArrow(lambda batches: (count_runs(block, sizes, pairs and pairs.value) for block in blocks(batches)),
                                  "fingerprint long, n long")
        return store(counts.groupBy("fingerprint").agg(F.sum("n").alias("n")).where(enough).select("fingerprint"), "frequent_runs")

    short = often((1, 2))
    known = bit_map(short.unionByName(often(tuple(range(3, LONGEST + 1)), bit_map(short))))
    located = keyed.mapInArrow(lambda batches: (locate_runs(block, known.value) for block in blocks(batches)),
                               "fingerprint long, low long, high long, n long, text_key long, at long")
    return store(located.groupBy("fingerprint").agg(
        F.min("low").alias("low"), F.max("high").alias("high"), F.sum("n").alias("n"),
        F.min_by("at", "text_key").alias("at"), F.min("text_key").alias("text_key")).where(enough), "located_runs")


def spelled(texts: DataFrame, found: DataFrame) -> DataFrame:
    """(lang, phrase, n) of ``found``, read from the texts that its places name."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = set()
        for batch in batches:
            rows = []
            for text, lang, lang_key, text_key, places in zip(*(batch[c] for c in (
                    "text", "lang", "lang_key", "text_key", "places"))):
                if text_key.as_py() in read:
                    continue
                data, wanted = text.as_py(), places.as_py()
                runs = [_RUNS[(p["fingerprint"] & (1 << SIZE_BITS) - 1) - 1].match(data, p["at"]) for p in wanted]
                phrases = [b" ".join(re.split(rb"[ \t]+", run.group().lower())) if run else b"" for run in runs]
                again = Block(phrases, [(lang_key.as_py(), 0, 0)] * len(phrases))
                prints = {}
                for size in range(1, LONGEST + 1):
                    first, values, _ = again.runs(size)
                    prints.update(zip(zip(again.starts[first].tolist(), [size] * len(first)), values.view(np.int64).tolist()))
                # another text with an equal key has other phrases in these places
                good = [(lang.as_py(), phrase.decode(), p["n"], p["fingerprint"]) for phrase, p, begin in zip(
                    phrases, wanted, again.begins.tolist()) if prints.get((begin, phrase.count(b" ") + 1)) == p["fingerprint"]]
                if len(good) == len(wanted):
                    read.add(text_key.as_py())
                rows += good
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(
                    (pa.string(), pa.string(), pa.int64(), pa.int64()))], ["lang", "phrase", "n", "fingerprint"])

    # a text has no more places than words
    by_text = store(found.groupBy("text_key").agg(
        F.collect_list(F.struct("fingerprint", "at", "n")).alias("places")), "places_by_text")
    return texts.join(sized_broadcast(by_text), "text_key").select(
        "text", "lang", "lang_key", "text_key", "places").mapInArrow(
        task, "lang string, phrase string, n long, fingerprint long").dropDuplicates(["fingerprint"]).drop("fingerprint")


def recounted(texts: DataFrame, collided: DataFrame) -> DataFrame:
    """(lang, phrase, n) of the frequent phrases behind fingerprints that different phrases share, counted by their text."""
    wanted = bit_map(collided)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            seen = Counter()
            for size in range(1, LONGEST + 1):
                first, fingerprints, _ = block.runs(size)
                hit = in_map(wanted.value, fingerprints)
                for word, value in zip(first[hit].tolist(), fingerprints[hit].view(np.int64).tolist()):
                    seen[block.places[block.part[word]][0], value, block.phrase(word, size).decode()] += 1
            yield pa.RecordBatch.from_arrays(
                [pa.array([k[i] for k in seen], kind) for i, kind in enumerate((pa.int64(), pa.int64(), pa.string()))]
                + [pa.array(seen.values(), pa.int64())], ["lang_key", "fingerprint", "phrase", "n"])

    counted = texts.select("text", "lang_key", "text_key").mapInArrow(
        task, "lang_key long, fingerprint long, phrase string, n long")
    exact = counted.join(collided.select("fingerprint"), "fingerprint", "left_semi").groupBy("lang_key", "phrase").agg(
        F.sum("n").alias("n")).where(F.col("n") >= LEAST_COUNT)
    return exact.join(texts.select("lang_key", "lang").distinct(), "lang_key").select("lang", "phrase", "n")


def frequent_phrases(docs: DataFrame) -> DataFrame:
    """(lang, phrase, n) of all frequent words and phrases of ``docs`` (text, lang), stored."""
    lang = F.coalesce("lang", F.lit("und"))
    texts = docs.where("text is not null").select(
        F.col("text").cast("binary").alias("text"), lang.alias("lang"), F.xxhash64(lang).alias("lang_key"),
        F.xxhash64("text", lang).alias("text_key"))
    found = frequent(texts)
    phrases = spelled(texts, found.where("low = high"))
    collided = found.where("low <> high")
    if not collided.isEmpty():
        phrases = phrases.unionByName(recounted(texts, collided))
    return store(phrases, "frequent_phrases")


def word_counts(docs: DataFrame) -> DataFrame:
    """(lang, n): all words of each language."""
    words = F.regexp_count("text", F.lit(_WORD.decode()))
    return docs.groupBy(F.coalesce("lang", F.lit("und")).alias("lang")).agg(F.sum(words).cast("long").alias("n"))


def collocations(docs: DataFrame, top: int = TOP) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the best phrases of each language.

    ``a`` counts the phrase, ``l`` and ``r`` its parts at the cut that speaks least for it.
    """
    phrases = frequent_phrases(docs)
    words = F.split("phrase", " ")
    held = phrases.select("lang", "phrase", F.col("n").alias("a"), words.alias("words"), F.size(words).alias("size"))
    held = held.where("size > 1")

    def part(start, length):
        return F.array_join(F.slice("words", start, length), " ")

    cuts = held.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).withColumn(
        "left", part(1, F.col("k"))).withColumn("right", part(F.col("k") + 1, F.col("size")))
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(phrases.select("lang", F.col("phrase").alias(side), F.col("n").alias(count)), ["lang", side])
    score = F.expr(f"cast({SCORE_SCALE} as decimal(10, 0)) * cast(a as decimal(19, 0)) div cast(l + r as decimal(19, 0))")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.col("size") - 1), lambda n: F.transform(
        F.sequence(F.lit(1), F.col("size") - n + 1), lambda i: part(i, n))))
    longer = held.where("size > 2").select("lang", F.explode(inner).alias("phrase"), "a").groupBy("lang", "phrase").agg(
        F.max("a").alias("longer"))
    own = scored.join(longer, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < PART_PERCENT * F.col("a")))
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = own.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.join(sized_broadcast(store(word_counts(docs), "words_by_language")), "lang").select(
        "lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best collocations of every language among all documents."""
    return collocations(read_table(spark, tables_dir, "documents"))
