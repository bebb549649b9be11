"""Placing documents on training shards through a lookup table.

Each shard has its own order of preference over a prime number of slots.  The
shards take turns to claim their next free slot until the table is full, so
all hold equally many slots, and adding or removing a shard moves few
documents.  The table has a fixed size and is broadcast; a document finds its
shard by one lookup.

Odd rows: nulls are part of the key like any value, so such rows are spread
like others; repeated rows share a shard.
"""

from __future__ import annotations

from hashlib import blake2b

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from backlog.sources.tables import read_table

SHARDS = 64
SLOTS = 65_537


def claimed_slots(shards: list[str], slots: int = SLOTS) -> list[int]:
    """The index of the shard that holds each slot; ``slots`` must be prime and no less than the shards."""
    def number(name: str, use: bytes) -> int:
        return int.from_bytes(blake2b(name.encode(), digest_size=8, person=use).digest(), "big")

    steps = [number(s, b"step") % (slots - 1) + 1 for s in shards]
    wanted = [number(s, b"first") % slots for s in shards]
    table, free = [-1] * slots, slots
    while free:
        for shard, step in enumerate(steps):
            while table[wanted[shard]] >= 0:
                wanted[shard] = (wanted[shard] + step) % slots
            table[wanted[shard]] = shard
            free -= 1
            if not free:
                break
    return table


def slot_table(spark: SparkSession, shards: int = SHARDS, slots: int = SLOTS) -> DataFrame:
    """(slot, shard) for every slot of the table."""
    owners = ",".join(map(str, claimed_slots([f"shard-{i}" for i in range(shards)], slots)))
    return spark.range(1).select(F.posexplode(F.split(F.lit(owners), ",")).alias("slot", "shard")).select(
        F.col("slot").cast("long"), F.col("shard").cast("int"))


def placed(docs: DataFrame, key: Column, shards: int = SHARDS) -> DataFrame:
    """``docs`` with the slot and shard of each row; columns of these names are replaced."""
    keyed = docs.withColumn("slot", F.pmod(key, F.lit(SLOTS))).drop("shard")
    return keyed.join(F.broadcast(slot_table(docs.sparkSession, shards)), "slot")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The slot and shard of every document, by its id and text."""
    found = placed(read_table(spark, tables_dir, "documents"), F.xxhash64("doc_id", "text"))
    return found.select("doc_id", "slot", "shard")
