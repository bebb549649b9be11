"""Mixing sources to target weights, with weights that change over the training.

Every source gets a target number of words by its weight, at most
``MOST_PASSES`` times what it has; what it cannot take goes to the others.  A
source's documents follow each other in a fixed random order, pass after pass,
until its target is met.  Its share of the mix moves evenly from an opening to
a closing weight; the integral of that line says how much of the source is due
at any time, and its inverse turns a document's place among the words taken
into a position between 0 (start of training) and 1 (end).

A source may hold most of all rows: exact running totals are kept over small
buckets of the random order and then over the buckets, never over all rows of a source.

Odd rows: a null text has no words; documents without words are not taken; a
null source is a source of its own, last in order; repeated rows share their places.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from backlog.sources.tables import read_table
from backlog.workspace import sized_broadcast, store

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
MIX_SHARE = 1.5
MOST_PASSES = 2
BUCKET_ROWS = 5000


def source_targets(sources: DataFrame, share: float = MIX_SHARE) -> DataFrame:
    """Add ``target`` to one row per source (source_size, weight): ``share`` of all words, dealt by weight.

    With sources in order of the level at which they are full, the level that
    the others would share once the first few are full rises until no further
    source is full, then falls: its maximum is the one that holds.
    """
    full = MOST_PASSES * F.col("source_size")
    order = Window.orderBy(full / F.col("weight"), "source")
    before, onward = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (share * F.sum("source_size").over(everything) - F.coalesce(F.sum(full).over(before), F.lit(0))) / F.sum(
        "weight").over(onward)
    levels = sources.withColumn("level", level)
    target = F.least(full.cast("double"), F.max("level").over(everything) * F.col("weight"))
    return levels.withColumn("target", target).drop("level")


def due_time(share: Column, opening: Column, closing: Column) -> Column:
    """When a source whose weight moves evenly from ``opening`` to ``closing`` has given this share of its words."""
    area = share * (opening + closing) / 2
    return 2 * area / (opening + F.sqrt(opening * opening + 2 * (closing - opening) * area))


def keyed(docs: DataFrame) -> DataFrame:
    """Add ``of``, the source, and ``key``, the document's place in the random order."""
    return docs.select("*", F.struct("source").alias("of"), F.xxhash64("doc_id", "source", "text").alias("key"))


def bucket_of(key: Column) -> Column:
    """The bucket of the random order that holds a key, counted from 0."""
    return F.floor((key / 2.0**64 + 0.5) * F.col("buckets"))


def mix_positions(sizes: DataFrame) -> DataFrame:
    """(of, key, source_size, target, positions) for every document; a position for each time the mix takes it, stored.

    ``sizes`` has one row per document (of, key, size).  A pass over a source
    takes its documents while the middle of the document lies within the target.
    """
    sizes = sizes.groupBy("of", "key").agg(F.sum("size").alias("size"), F.count("*").alias("n"))
    sources = sizes.groupBy("of").agg(F.sum("size").alias("source_size"), F.sum("n").alias("n"))
    place = F.row_number().over(Window.orderBy(F.col("of.source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (place % len(WEIGHTS) + 1).cast("int"))
    # Sources given more weight open the training; all end on equal terms.
    targets = sized_broadcast(store(source_targets(
        sources.withColumn("weight", weight).withColumn("source", F.col("of.source"))).select(
        "of", "source_size", "target", F.col("weight").alias("opening"), F.lit(1.0).alias("closing"),
        F.ceil(F.col("n") / BUCKET_ROWS).alias("buckets")), "source_targets"))
    rows = sizes.join(targets, "of").withColumn("bucket", bucket_of(F.col("key")))
    earlier = Window.partitionBy("of").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = store(rows.groupBy("of", "bucket").agg(F.sum("size").alias("words")).select(
        "of", "bucket", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("start")), "source_buckets")
    within = Window.partitionBy("of", "bucket").orderBy("key").rowsBetween(Window.unboundedPreceding, -1)
    middle = F.col("start") + F.coalesce("before", F.lit(0)) + F.col("size") / 2
    reached = [p * F.col("source_size") + middle for p in range(MOST_PASSES)]
    times = [F.when((F.col("size") > 0) & (r <= F.col("target")),
                    due_time(r / F.col("target"), F.col("opening"), F.col("closing"))) for r in reached]
    placed = rows.withColumn("before", F.sum("size").over(within)).join(sized_broadcast(starts), ["of", "bucket"])
    return store(placed.select("of", "key", "source_size", "target", F.filter(
        F.array(*times), lambda t: t.isNotNull()).alias("positions")), "mix_positions")


def sizes_of(docs: DataFrame) -> DataFrame:
    """One stored row per document: doc_id, of, key and size in words."""
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return store(keyed(docs.select("doc_id", "source", "text")).select("doc_id", "of", "key", words.alias("size")),
                 "sized_texts")


def training_order(docs: DataFrame) -> DataFrame:
    """The documents the mix takes, each as often as it is taken, sorted by training position."""
    taken = mix_positions(sizes_of(docs)).where("size(positions) > 0").select("of", "key", "positions")
    rows = keyed(docs.select(F.struct("*").alias("doc"), "doc_id", "source", "text")).select("doc", "of", "key")
    # Beyond the limit of a broadcast the texts are shuffled once more.
    due = rows.join(sized_broadcast(taken), ["of", "key"]).select("doc", "key", F.explode("positions").alias("position"))
    return due.orderBy("position", "key").select("doc.*")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the mix takes of every document, in order of first use; those it leaves out follow."""
    sizes = sizes_of(read_table(spark, tables_dir, "documents"))
    found = sizes.join(mix_positions(sizes), ["of", "key"])
    first = F.coalesce(F.get("positions", 0), F.lit(2.0) + F.col("key") / 2.0**64)
    return found.orderBy(first, "key").select(
        "doc_id", "size", "source_size", "target", (F.size("positions") * F.col("size")).alias("taken"), "positions")
