"""The corpus pipeline from documents to shards: order of training, restarts, and empty tables."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


@pytest.fixture()
def tables(spark, scratch):
    """Made-up documents of three sources, with copies, nulls and a benchmark passage."""
    draw = random.Random(2)
    texts = [" ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(draw.randint(30, 60))) for _ in range(300)]
    rows = [(i, t, "en", f"s{i % 3}", len(t)) for i, t in enumerate(texts)]
    rows += [(1000 + i, texts[i], "en", "s1", 1) for i in range(20)] + [(2000, None, None, None, None), (2001, "", "en", "s0", 0)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{scratch}/documents.parquet")
    spark.createDataFrame([("b1", " ".join(texts[5].split()[:15]))], "item_id string, text string").write.parquet(
        f"{scratch}/benchmark.parquet")
    return scratch


def test_shards_keep_the_order_of_training_and_runs_go_on(spark, tables, monkeypatch):
    out = f"{tables}/run"
    found = corpus_pipeline.run(spark, tables, out).collect()
    mix = spark.read.parquet(f"{out}/mix/*").select("doc_id", "_metadata.file_name", "_metadata.row_index").collect()
    order = [r.doc_id for r in sorted(mix, key=lambda r: (r.file_name, r.row_index))]
    assert [r.doc_id for r in sorted(found, key=lambda r: r.turn)] == order
    by_shard = {}
    for r in found:
        by_shard.setdefault(r.shard, []).append(r.turn)
    assert all(turns == sorted(turns) for turns in by_shard.values())
    ids = {r.doc_id for r in found}
    assert len(ids) > 150 and not ids & {5, 2000, 2001} and not any(i in ids and 1000 + i in ids for i in range(20))

    def fail(*_):
        raise AssertionError("a finished stage ran again")

    monkeypatch.setattr(corpus_pipeline, "STAGES", [(n, fail if n != "shards" else f) for n, f in corpus_pipeline.STAGES])
    assert corpus_pipeline.run(spark, tables, out).count() == len(found)


def test_an_empty_table_gives_empty_shards(spark, tables, scratch):
    none = f"{scratch}/none"
    for name in ("documents", "benchmark"):
        spark.read.parquet(f"{tables}/{name}.parquet").where(F.lit(False)).write.parquet(f"{none}/{name}.parquet")
    assert corpus_pipeline.run(spark, none).count() == 0
