"""Scoring documents by the difference of two language models' losses.

A target model learns from the documents one wants more of, a background model
from all others.  Both give probabilities to words and to pairs of words, and both
share one vocabulary: every word and pair that occurs ``LEAST_COUNT`` times or more,
however many there are.  Half of a model's probability comes from its own documents and half
from all, so that rare words tell the models apart only a little, and models of
different sizes compare.  The mean difference of the losses is low for texts like the
target.

A document is scored by what the others hold: its own words are taken out of the
counts first.  Words and pairs outside the vocabulary cost both models the same.

The documents are dealt into blocks.  A block sends each of its words and pairs once, with
its counts, to where their range of hashes is added up, and gets back how often they
occur in all blocks, in the same order.  What moves is thus in proportion to the texts.

Odd rows: texts without words have no score.  Without any target document the
target model knows only the half that comes from all.  Repeated rows count each
time and get the same score; rows with equal doc_id are scored in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backlog.llm.text_arrays import mixed, values, word_hashes
from backlog.sources.tables import read_table

#: Words and pairs that occur less often are not in the vocabulary.
LEAST_COUNT = 5
#: Grams that make up more than one in so many words are common.  A block has about so many words, and adds up its common grams.
MOST_COMMON = 1_000_000
#: Most bytes of text in a block, and most words and pairs in a range of hashes, on average.
BLOCK_BYTES, RANGE_GRAMS = 1 << 23, 1 << 22
#: There are 64 ranges at least, to keep many tasks busy.
LEAST_RANGE_BITS = 6
_PAIR = np.uint64(0x9E3779B97F4A7C15)


def grams(text: bytes) -> np.ndarray:
    """Hashes of a text's words, and after them of its pairs of words."""
    words = word_hashes(text.lower().split())
    return np.concatenate([words, mixed(words[:-1] * _PAIR + words[1:])])


def loss(own, every, own_words: int, all_words: int):
    """Loss of a word or pair that occurs ``own`` times in the model's documents and ``every`` times in all."""
    return -np.log(own / max(own_words, 1) / 2 + (every + 1) / max(all_words, 1) / 2)


def losses(n, target, every, in_target, sizes: tuple[int, int]):
    """Losses by the target and the background model of what a document holds ``n`` times, without that document."""
    target_words, all_words = sizes
    return (loss(target - n * in_target, every - n, target_words, all_words),
            loss(every - target - n * (1 - in_target), every - n, all_words - target_words, all_words))


def compressed(data: bytes) -> bytes:
    """The data's length and, compressed, the data."""
    return len(data).to_bytes(8) + pa.compress(data, codec="zstd", asbytes=True)


def restored(value: pa.BinaryScalar) -> pa.Buffer:
    """What ``compressed`` was given."""
    data = value.as_buffer()
    return pa.decompress(data[8:], int.from_bytes(data[:8]), codec="zstd")


def packed(numbers: np.ndarray) -> bytes:
    """Numbers, all their first bytes before all second ones: equal high bytes stand together, and compress well."""
    return compressed(np.ascontiguousarray(numbers).view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes())


def unpacked(column: pa.ChunkedArray, kind: type) -> list[np.ndarray]:
    """The numbers of each value that ``packed`` made."""
    size = np.dtype(kind).itemsize
    return [np.ascontiguousarray(np.frombuffer(restored(v), np.uint8).reshape(size, -1).T).view(kind).ravel() for v in column]


def compressed_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(block, doc_id, text) with each text compressed."""
    for batch in batches:
        texts = pa.array((compressed(text or b"") for text in values(batch.column("text"))), pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column("block"), batch.column("doc_id"), texts], ["block", "doc_id", "text"])


class Block:
    """The words and pairs of some documents: their sorted hashes, and where each one of the texts stands in these."""

    def __init__(self, documents: pa.Table, target: pa.ChunkedArray):
        found = [grams(restored(text).to_pybytes()) for text in documents["text"]]
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        self.words = (lengths + 1) // 2
        self.in_target = pc.is_in(documents["doc_id"], value_set=target.drop_null()).to_numpy().astype(np.int64)
        self.row = np.repeat(np.arange(len(found)), lengths)
        self.hashes, self.place = np.unique(np.concatenate([np.empty(0, np.uint64), *found]), return_inverse=True)


def counted(block: Block, key: int, range_bits: int) -> pa.Table:
    """(block, hash_range, grams, n, target): what the block holds, by the highest bits of the hashes."""
    n = np.bincount(block.place, minlength=len(block.hashes))
    target = np.bincount(block.place[block.in_target[block.row] > 0], minlength=len(block.hashes))
    edges = np.searchsorted(block.hashes, np.arange(1, 1 << range_bits, dtype=np.uint64) << np.uint64(64 - range_bits))
    parts = [np.split(x, edges) for x in (block.hashes, n.astype(np.int32), target.astype(np.int32))]
    held = [i for i, part in enumerate(parts[0]) if len(part)]
    # Sorted hashes are sent as their distances, which are smaller numbers.
    parts[0] = [np.diff(part, prepend=np.uint64(0)) for part in parts[0]]
    return pa.table([pa.array([key] * len(held), pa.int64()), pa.array(held, pa.int32()),
                     *(pa.array([packed(part[i]) for i in held], pa.binary()) for part in parts)],
                    ["block", "hash_range", "grams", "n", "target"])


def added(counts: pa.Table, least: int) -> pa.Table:
    """The counts of one range in all blocks, for each block in the order of its grams; 0 outside the vocabulary."""
    held = [np.cumsum(distances) for distances in unpacked(counts["grams"], np.uint64)]
    edges = np.cumsum([len(x) for x in held])[:-1]
    found, place = np.unique(np.concatenate(held), return_inverse=True)
    every, target = (np.bincount(place, np.concatenate(unpacked(counts[name], np.int32)), len(found)).astype(np.int64)
                     for name in ("n", "target"))
    sums = [pa.array(map(packed, np.split(np.where(every >= least, x, 0)[place], edges)), pa.binary()) for x in (every, target)]
    return pa.table([counts["block"], counts["hash_range"], *sums], ["block", "hash_range", "every", "target"])


def scored(documents: pa.Table, block: Block, sums: pa.Table, sizes: tuple[int, int]) -> pa.Table:
    """(doc_id, n_words, target_loss, background_loss, score) of the block's documents."""
    sums = sums.sort_by("hash_range")
    every, target = (np.concatenate([np.empty(0, np.int64), *unpacked(sums[name], np.int64)]) for name in ("every", "target"))
    pairs, n = np.unique(block.row * len(block.hashes) + block.place, return_counts=True)
    row, place = np.divmod(pairs, max(len(block.hashes), 1))
    known = np.where(every[place] > 0, n, 0)
    blank = block.words == 0
    means = [np.bincount(row, n * x, len(blank)) / np.where(blank, 1, 2 * block.words - 1)
             for x in losses(known, target[place], every[place], block.in_target[row], sizes)]
    return pa.table([documents["doc_id"], pa.array(block.words), *(pa.array(x, mask=blank) for x in (*means, means[0] - means[1]))],
                    ["doc_id", "n_words", "target_loss", "background_loss", "score"])


def loss_differences(docs: DataFrame, target: DataFrame) -> DataFrame:
    """Every document's doc_id, n_words, mean loss by either model and their difference.

    ``target`` lists the doc_id of the target's documents.
    """
    doc_id = docs.schema["doc_id"].dataType
    wanted = target.select(F.col("doc_id").cast(doc_id).alias("doc_id")).distinct()
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("long")
    total = docs.select("doc_id", words.alias("words"), F.octet_length("text").alias("bytes")).join(
        wanted.withColumn("in_target", F.lit(True)), "doc_id", "left").agg(
        F.count("*").alias("rows"), *(F.coalesce(F.sum(x), F.lit(0)).alias(name) for name, x in (
            ("bytes", F.col("bytes")), ("words", F.col("words")), ("target", F.when(F.col("in_target"), F.col("words")))))).first()
    sizes, least = (total.target, total.words), LEAST_COUNT
    blocks = 1 + max((total.words + total.rows) // MOST_COMMON, total.bytes // BLOCK_BYTES)
    range_bits = max(LEAST_RANGE_BITS, (2 * total.words // RANGE_GRAMS).bit_length())

    def count(documents: pa.Table, wanted: pa.Table) -> pa.Table:
        key = (documents if len(documents) else wanted)["block"][0].as_py()
        return counted(Block(documents, wanted["doc_id"]), key, range_bits)

    def score(documents: pa.Table, others: pa.Table) -> pa.Table:
        sums = others.filter(pc.is_valid(others["hash_range"]))
        return scored(documents, Block(documents, others["doc_id"]), sums, sizes)

    block = F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).alias("block")
    # Both steps read the texts from one shuffle.
    texts = docs.select(block, "doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        compressed_texts, f"block long, doc_id {doc_id.simpleString()}, text binary").repartition("block").groupBy("block")
    wanted = wanted.select(block, "doc_id")
    counts = texts.cogroup(wanted.groupBy("block")).applyInArrow(
        count, "block long, hash_range int, grams binary, n binary, target binary")
    sums = counts.groupBy("hash_range").applyInArrow(
        lambda counts: added(counts, least), "block long, hash_range int, every binary, target binary")
    return texts.cogroup(sums.unionByName(wanted, allowMissingColumns=True).groupBy("block")).applyInArrow(
        score, f"doc_id {doc_id.simpleString()}, n_words long, target_loss double, background_loss double, score double")


def likeness_to_good_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents against those labelled as good; the lowest scores are most like them."""
    labels = read_table(spark, tables_dir, "labels")
    return loss_differences(read_table(spark, tables_dir, "documents").select("doc_id", "text"), labels.where("quality = 1"))
