"""Quality rules judged per document and per host.

Every text is measured over its whole length with built-in functions.  A
document fails on its own when it has too few words or repeats itself too
much.  The share of documents that break a rule is also taken per host; rates
of small hosts are shrunk towards those of all hosts by a beta prior fitted to
the hosts' own rates.  A host of which nearly everything breaks some rule loses
its other documents too.

Odd rows: a null text has no words and fails; documents without a host form a
host of their own; a table without rows gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from backlog.sources.tables import read_table
from backlog.workspace import sized_broadcast, store

BLANKS = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]+"
WINDOW = 8
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
#: Shrunken share of a host's documents breaking one rule from which the host is rejected.
HOST_LIMIT = 0.8
#: Least variance of the hosts' rates that the prior assumes, so that equal rates give a strong prior, not an endless one.
LEAST_VARIANCE = 1e-6


def _covered(positions: Column) -> Column:
    """Words inside windows that begin at the given sorted positions."""
    start = F.struct(F.lit(0).cast("long").alias("words"), F.lit(-WINDOW).alias("last"))
    return F.aggregate(
        positions, start,
        lambda s, p: F.struct((s["words"] + F.least(F.lit(WINDOW), p - s["last"])).alias("words"), p.alias("last")),
        lambda s: s["words"])


def measured(docs: DataFrame, carry: list[str]) -> DataFrame:
    """The ``carry`` columns as struct ``doc``, the host, and the measures of each whole text."""
    text = F.coalesce("text", F.lit(""))
    words = docs.select(
        F.struct(*carry).alias("doc"), F.col("source").alias("host"), text.alias("text"),
        F.filter(F.split(text, BLANKS), lambda w: w != "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
    windows = words.select(
        "doc", "host", F.size("words").cast("long").alias("n_words"),
        F.length(F.regexp_replace("text", BLANKS, "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.regexp_replace("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.size("words") > WINDOW, F.transform(
            F.sequence(F.lit(1), F.size("words") - WINDOW + 1),
            lambda i: F.xxhash64(F.slice("words", i, WINDOW)))).alias("windows"))
    repeated = F.size(F.array_distinct("windows")) < F.size("windows")
    in_order = windows.withColumn("windows", F.when(repeated, F.array_sort(F.transform(
        "windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    count = F.size("windows") - 1
    pairs = F.zip_with(F.slice("windows", 1, count), F.slice("windows", 2, count),
                       lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])))
    positions = F.array_sort(F.array_distinct(F.flatten(F.filter(pairs, lambda p: p.isNotNull()))))
    return in_order.withColumn("n_repeat_words", F.coalesce(_covered(positions), F.lit(0))).drop("windows")


def broken_rules() -> dict[str, Column]:
    """Whether a measured document breaks each rule; the first two also fail the document itself."""
    return {
        "too_short": F.col("n_words") < LEAST_WORDS,
        "repetitive": 100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"),
        "symbols": 10 * F.col("n_symbols") > F.col("word_chars"),
        "repeated_lines": 10 * F.col("n_dup_lines") > 3 * F.col("n_lines"),
    }


def rejected_hosts(docs: DataFrame) -> DataFrame:
    """Hosts whose shrunken rate of broken rules exceeds the limit for some rule."""
    rules = broken_rules()
    hosts = store(docs.groupBy("host").agg(
        F.count("*").alias("n"), *(F.count_if(broken).alias(name) for name, broken in rules.items())), "host_rules")
    rates = {name: F.col(name) / F.col("n") for name in rules}
    moments = hosts.agg(*(f(rate).alias(f"{name}_{kind}") for name, rate in rates.items()
                          for kind, f in (("mean", F.avg), ("var", F.var_pop)))).first()

    def shrunken(name: str) -> Column:
        mean = moments[f"{name}_mean"] or 0.0
        strength = max(0.0, mean * (1 - mean) / max(moments[f"{name}_var"] or 0.0, LEAST_VARIANCE) - 1)
        return (F.col(name) + mean * strength) / (F.col("n") + strength)

    return hosts.where(F.greatest(*map(shrunken, rules)) > HOST_LIMIT).select("host")


def judged(measures: DataFrame, rejected: DataFrame) -> DataFrame:
    """Measured documents with base_failed and kept."""
    rules = broken_rules()
    # Stored, so that its size is known when the join is planned.
    hosts = store(rejected.select(F.col("host").alias("bad_host"), F.lit(True).alias("rejected")), "rejected_hosts")
    found = measures.withColumn("base_failed", rules["too_short"] | rules["repetitive"])
    found = found.join(hosts, F.col("host").eqNullSafe(F.col("bad_host")), "left")
    return found.withColumn("kept", ~F.col("base_failed") & F.col("rejected").isNull()).drop("bad_host", "rejected")


def good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are kept.

    The measures are stored without the texts; the rows that fail are then left
    out by a hash of their content, which decides the verdict.
    """
    key = [F.xxhash64("text", "source").alias("fail_a"), F.xxhash64(F.lit(1), "source", "text").alias("fail_b")]
    keyed = docs.select(F.struct("*").alias("doc"), "source", "text", *key)
    measures = store(measured(keyed, ["fail_a", "fail_b"]), "measured_texts")
    failed = judged(measures, rejected_hosts(measures)).where("not kept").select("doc.*").distinct()
    failed = sized_broadcast(store(failed, "failed_texts"))
    return keyed.join(failed, ["fail_a", "fail_b"], "left_anti").select("doc.*")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of every document; its source is its host."""
    measures = store(measured(read_table(spark, tables_dir, "documents"), ["doc_id"]), "measured_texts")
    found = judged(measures, rejected_hosts(measures))
    return found.select("doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                        "base_failed", "kept")
