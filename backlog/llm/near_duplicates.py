"""Near-duplicate documents: an LSH forest finds regions of alike texts, full shingle sets decide.

A document's set holds its distinct runs of five words (A-Z lower-cased, split
at ASCII blanks); a shorter text counts as one run.  Two documents are linked
when their sets overlap by at least 75 %, and a component is everything that
links reach.

The forest keeps several orders of the MinHash signatures, one per tree.  Rows
that share the first ``SHALLOW`` values of an order are neighbours, however many
there are.  Signatures only group texts that may be alike.  Inside such a group
every text is compared by its full set with all texts not yet reached, so a
group of n copies costs about n comparisons, not n squared.  Crowded groups are
compared in parts, and the parts by their texts' rarest runs; no link between
different texts of a group is skipped.

Odd rows: null or blank texts have no set and are linked with nothing.  Equal
texts are one node, however often they occur.  Rows without a doc_id take part;
their component's id is the smallest id there is, or null if it has none.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backlog.llm.components import connected
from backlog.llm.text_arrays import groups, mixed, shingle_hashes, values
from backlog.sources.tables import read_table
from backlog.workspace import sized_broadcast, store

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75
TREES, SHALLOW = 24, 3
HASHES = TREES * SHALLOW
#: Rows of one region or group that a task compares at a time.
CROWDED = 2000
#: Share of equal signature values from which two texts may be alike; 0.75 is some five deviations away.
MAYBE_SIMILAR = 0.5
#: Texts of a crowded group that every part of it gets, so that the parts' components meet.
ANCHORS = 64
#: Runs that occur no more often than this need no order among each other.
RARE = 16
#: Bounds the table of common runs that every task holds.
MOST_COMMON = 1_000_000

_SEEDS = mixed(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)
SKETCH = "size long, same binary, hashes array<int>, low binary"
LINKS = "a long, b long"


def sketch(texts: pd.Series) -> pd.DataFrame:
    """Set size, a key that equal sets share, the MinHash values and their low bytes."""
    rows = []
    for text in texts:
        shingles = shingle_hashes((text or b"").lower().split(), SHINGLE_WORDS)
        if not len(shingles):
            rows.append((0, None, None, None))
            continue
        low = np.full(HASHES, np.iinfo(np.uint32).max, np.uint32)
        for start in range(0, len(shingles), 4096):
            part = (shingles[None, start:start + 4096] * _SEEDS[:, None]) >> np.uint64(32)
            np.minimum(low, part.min(axis=1).astype(np.uint32), out=low)
        same = shingles.sum(dtype=np.uint64).tobytes() + mixed(shingles ^ _SEEDS[0]).sum(dtype=np.uint64).tobytes()
        rows.append((len(shingles), same, low.view(np.int32), mixed(low.astype(np.uint64)).astype(np.uint8).tobytes()))
    return pd.DataFrame(rows, columns=["size", "same", "hashes", "low"])


def reach(count: int, alike: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, np.ndarray]]:
    """Links that span the components of ``count`` items, each item compared with those not yet reached.

    ``alike(i, rest)`` tells which items of ``rest`` are linked with item i.
    """
    rest, found = np.arange(count), []
    while len(rest):
        if not found:
            found, rest = [rest[0]], rest[1:]
        item = found.pop()
        hit = alike(item, rest)
        if hit.any():
            yield item, rest[hit]
            found += rest[hit].tolist()
            rest = rest[~hit]


def _as_links(found: Iterator[tuple[int, int]]) -> Iterator[pa.RecordBatch]:
    a, b = [], []
    for x, y in found:
        a.append(x)
        b.append(y)
        if len(a) == 50_000:
            yield pa.RecordBatch.from_pydict({"a": a, "b": b}, pa.schema([("a", pa.int64()), ("b", pa.int64())]))
            a, b = [], []
    yield pa.RecordBatch.from_pydict({"a": a, "b": b}, pa.schema([("a", pa.int64()), ("b", pa.int64())]))


def maybe_similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between rows of one region whose signatures agree often enough."""
    def found():
        for _, _, nodes, low in groups(batches, 2):
            signs = np.frombuffer(b"".join(low), np.uint8).reshape(len(low), HASHES)
            for i, hits in reach(len(nodes), lambda i, rest: (signs[rest] == signs[i]).mean(axis=1) >= MAYBE_SIMILAR):
                for j in hits:
                    yield nodes[i], nodes[j]
    return _as_links(found())


def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between texts of one group whose full sets overlap enough."""
    def found():
        for _, _, nodes, texts in groups(batches, 2):
            sets = [shingle_hashes(t.lower().split(), SHINGLE_WORDS) for t in texts]
            sizes = np.array([len(s) for s in sets])
            starts = np.concatenate(([0], np.cumsum(sizes)[:-1]))
            _, ids = np.unique(np.concatenate(sets), return_inverse=True)
            marks = np.zeros(ids.max() + 1, bool)

            def alike(i, rest):
                own = ids[starts[i]:starts[i] + sizes[i]]
                marks[own] = True
                if 2 * len(rest) > len(nodes):
                    both = np.add.reduceat(marks[ids], starts, dtype=np.int64)[rest]
                else:
                    both = np.array([marks[ids[starts[j]:starts[j] + sizes[j]]].sum() for j in rest], np.int64)
                marks[own] = False
                return 100 * both >= SIMILAR_PERCENT * (sizes[i] + sizes[rest] - both)

            for i, hits in reach(len(nodes), alike):
                for j in hits:
                    yield nodes[i], nodes[j]
    return _as_links(found())


def _in_regions(df: DataFrame, keys: tuple[str, str]) -> DataFrame:
    return df.repartition(*keys).sortWithinPartitions(*keys)


def forest_links(nodes: DataFrame) -> DataFrame:
    """Links that join all nodes which some tree places close together and whose signatures agree.

    A crowded region is joined as a whole, whatever its signatures say.
    """
    # A region is a stretch of a tree's sorted signatures in which neighbours share a prefix of this length.
    trees = F.transform(F.sequence(F.lit(0), F.lit(TREES - 1)), lambda t: F.xxhash64(
        t, F.slice("hashes", t * SHALLOW + 1, SHALLOW)))
    places = nodes.select("node", F.explode(trees).alias("region"))
    shared = places.groupBy("region").agg(F.count("*").alias("n"), F.min("node").alias("head")).where("n > 1")
    near = store(places.join(shared, "region").join(nodes, "node").select(
        "region", "node", "low", F.when(F.col("n") > CROWDED, F.col("head")).alias("head")), "forest_regions")
    small = near.where("head is null").select("region", F.lit(0).alias("part"), "node", "low")
    crowded = near.where("head <> node").select(F.col("node").alias("a"), F.col("head").alias("b"))
    return _in_regions(small, ("region", "part")).mapInArrow(maybe_similar, LINKS).unionByName(crowded)


def common_runs(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of the most common runs of ``texts`` (node, text) and how often they occur, at most some millions."""
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in values(batch.column(0)):
                yield pa.RecordBatch.from_pydict({"run": shingle_hashes(text.lower().split(), SHINGLE_WORDS).view(np.int64)})

    counts = store(texts.select("text").mapInArrow(runs, "run long").groupBy("run").agg(F.count("*").alias("n"))
                   .where(F.col("n") > RARE), "run_counts")
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    found = counts.where(F.col("n") > total // MOST_COMMON).toArrow()
    hashes, n = found["run"].to_numpy().view(np.uint64), found["n"].to_numpy()
    order = np.argsort(hashes)
    return hashes[order], n[order]


def rarest_runs(texts: DataFrame) -> DataFrame:
    """(run, node, short): the rarest runs of every text, of which similar texts share at least one.

    With all runs in one order, the first run that two similar texts share
    comes early in both, as few runs of either can be missing in the other.  In
    the text with fewer runs it is even among those marked ``short``.
    """
    common = texts.sparkSession.sparkContext.broadcast(common_runs(texts))

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, counts = common.value
        for batch in batches:
            for node, text in zip(values(batch.column(0)), values(batch.column(1))):
                runs = shingle_hashes(text.lower().split(), SHINGLE_WORDS)
                n, size = np.zeros(len(runs), np.int64), len(runs)
                if len(hashes):
                    at = np.minimum(np.searchsorted(hashes, runs), len(hashes) - 1)
                    n = np.where(hashes[at] == runs, counts[at], 0)
                first = runs[np.lexsort((runs, n))][:size - -(-SIMILAR_PERCENT * size // 100) + 1]
                short = size - -(-2 * SIMILAR_PERCENT * size // (100 + SIMILAR_PERCENT)) + 1
                yield pa.RecordBatch.from_pydict({
                    "run": first.view(np.int64), "node": np.full(len(first), node), "short": np.arange(len(first)) < short})

    return store(texts.select("node", "text").mapInArrow(rarest, "run long, node long, short boolean"),
                 "rarest_runs")


def links_between(texts: DataFrame, links: DataFrame) -> DataFrame:
    """The links between texts of one group that ``links`` leave in different components; ``texts`` has (root, node, text).

    Only texts that share one of their rarest runs can be similar.  Of those,
    the ones outside a run's largest component are compared with all, two
    blocks at a time.
    """
    reached = connected(links).withColumnRenamed("root", "within")
    placed = store(rarest_runs(texts).join(reached, "node", "left").select(
        "run", "node", "short", F.coalesce("within", "node").alias("within")), "placed_runs")
    parts = placed.groupBy("run", "within").agg(F.count("*").alias("c"), F.max("short").alias("short"))
    shared = store(parts.groupBy("run").agg(
        F.max_by("within", F.struct("c", "within")).alias("main"), F.count("*").alias("k"), F.max("short").alias("short"))
        .where("k > 1 and short").select("run", "main"), "shared_runs")
    near = store(placed.join(sized_broadcast(shared), "run").groupBy("node").agg(
        F.max(F.col("within") != F.col("main")).alias("apart")), "texts_apart")
    rows = store(texts.join(sized_broadcast(near), "node"), "texts_apart")
    half = CROWDED / 2
    blocks = rows.groupBy("root").agg(F.ceil(F.count("*") / half).alias("all"), F.ceil(F.count_if("apart") / half).alias("outside"))
    sized = rows.join(F.broadcast(blocks), "root").where("outside > 0")

    def dealt(one: str, other: str, pair):
        """Each text in its own block on one side, with every block of the other side."""
        own, every = F.pmod(F.xxhash64("node"), F.col(one)), F.sequence(F.lit(0).cast("long"), F.col(other) - 1)
        return F.explode(F.transform(every, lambda x: pair(own, x))).alias("part")

    outside = sized.where("apart").select("root", dealt("outside", "all", lambda o, x: o * F.col("all") + x), "node", "text")
    others = sized.select("root", dealt("all", "outside", lambda o, x: x * F.col("all") + o), "node", "text")
    return store(_in_regions(outside.unionByName(others), ("root", "part")).mapInArrow(similar, LINKS), "similar_texts")


def exact_links(groups_of: DataFrame, texts: DataFrame) -> DataFrame:
    """Links by full sets inside each group; ``groups_of`` has (node, root), ``texts`` (node, text).

    A crowded group is compared in parts.  All parts hold the same few anchors,
    which joins large components; links between texts of different parts that
    still stand apart are found by their rarest runs.
    """
    sizes = groups_of.groupBy("root").agg(F.count("*").alias("n"))
    alike = store(groups_of.join(sizes, "root"), "alike_nodes")
    members = store(texts.join(sized_broadcast(alike), "node").select(
        "root", "node", "text", "n", F.ceil(F.col("n") / CROWDED).alias("parts")), "alike_texts")
    anchor = F.pmod(F.xxhash64("node", F.lit(1)), F.col("n")) < ANCHORS
    own = F.array(F.pmod(F.xxhash64("node"), F.col("parts")))
    every = F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)
    dealt = members.select("root", F.explode(F.when(anchor, every).otherwise(own)).alias("part"), "node", "text")
    first = store(_in_regions(dealt, ("root", "part")).mapInArrow(similar, LINKS), "similar_texts")
    large = members.where("parts > 1").select("root", "node", "text")
    return first if large.isEmpty() else first.unionByName(links_between(large, first))


def grouped(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of ``docs`` as (row, doc, n_shingles), and for each row its (row, component_id, first).

    ``first`` is true for one row of each component: the one with the smallest
    doc_id, and one of them if that id is repeated.
    """
    measure = F.pandas_udf(sketch, SKETCH)
    rows = store(docs.select(F.struct("*").alias("doc"), F.xxhash64(F.monotonically_increasing_id()).alias("row"),
                             measure(F.col("text").cast("binary")).alias("sketch")), "sketched_texts")
    keyed = rows.select("row", F.col("doc.doc_id").alias("doc_id"), F.col("sketch.same").alias("same"))
    nodes = keyed.where("same is not null").groupBy("same").agg(F.min("row").alias("node"))
    members = store(keyed.join(nodes, "same", "left").select("row", "doc_id", F.coalesce("node", "row").alias("node")),
                    "text_nodes")
    chosen = members.where("row = node").select("node")
    signed = rows.where("sketch.size > 0").select(F.col("row").alias("node"), "sketch.hashes", "sketch.low")
    maybe = connected(forest_links(signed.join(chosen, "node")))
    links = exact_links(maybe, rows.select(F.col("row").alias("node"), F.col("doc.text").cast("binary").alias("text")))
    placed = members.join(connected(links), "node", "left").select(
        "row", "doc_id", F.coalesce("root", "node").alias("root"))
    heads = placed.groupBy("root").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "row")).alias("head"))
    found = placed.join(heads, "root").select(
        "row", F.col("head.doc_id").alias("component_id"), (F.col("row") == F.col("head.row")).alias("first"))
    return rows.select("row", "doc", F.col("sketch.size").alias("n_shingles")), found


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each component."""
    rows, found = grouped(docs)
    others = store(found.where("not first").select("row"), "near_duplicate_rows")
    return rows.join(sized_broadcast(others), "row", "left_anti").select("doc.*")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its set size and the smallest doc_id of its component; that document is kept."""
    rows, found = grouped(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return rows.join(found, "row").select("doc.doc_id", "n_shingles", "component_id",
                                          F.col("doc.doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
