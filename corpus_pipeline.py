"""From raw documents to training shards, one written stage after another.

Quality rules, near-duplicates, benchmark passages, mixing by source, shards.
Every stage reads what the one before has written, so a run that stopped can go
on from its last finished stage.

Null texts and texts without words fail the quality rules; repeated rows are
copies, of which one stays; a table without documents gives empty shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backlog.llm.benchmark_overlap import overlaps
from backlog.llm.curriculum import training_order
from backlog.llm.host_quality import good_documents
from backlog.llm.near_duplicates import without_near_duplicates
from backlog.llm.placement import placed
from backlog.sources.tables import read_table
from backlog.workspace import complete_attempts, fresh_dir, write_once


def passing_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules, from hosts that do."""
    return good_documents(docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of every group of near-duplicates."""
    return without_near_duplicates(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    found = overlaps(docs, read_table(spark, tables_dir, "benchmark"), docs.columns)
    return found.where("n_hit = 0").select("doc.*")


def mixed_by_source(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The training mix: documents as often as their source's target asks, in training order."""
    return training_order(docs)


def on_shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document with its slot, shard and ``turn``; rows of a shard are stored together in order of their turn.

    ``docs`` is the stored mix, whose files and rows are in training order.
    """
    file = F.regexp_extract(F.col("_metadata.file_name"), r"part-(\d+)", 1).cast("long")
    turn = F.shiftleft(file, 40) + F.col("_metadata.row_index")
    found = placed(docs.withColumn("turn", turn), F.xxhash64("doc_id", "text"))
    return found.hint("rebalance", "shard").sortWithinPartitions("shard", "turn")


STAGES = [
    ("quality", passing_documents),
    ("near_duplicates", one_of_each_group),
    ("benchmark", without_benchmark),
    ("mix", mixed_by_source),
    ("shards", on_shards),
]


def run(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply all stages to the documents table, storing each below ``out_dir``; stages finished there are read, not repeated."""
    out_dir = out_dir or fresh_dir(spark, "corpus")
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        done = complete_attempts(spark, f"{out_dir}/{name}")
        path = done[0] if done else write_once(stage(spark, docs, tables_dir), f"{out_dir}/{name}")
        docs = spark.read.schema(docs.schema).parquet(path)
    return STAGES[-1][1](spark, docs, tables_dir)
