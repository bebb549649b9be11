"""Removing lines that repeat an earlier line of any document, up to one word in ten.

A line of ten words or more may differ by one word that is replaced, added or left
out; a shorter one, of which a word is a larger part, must be equal.  Every line
stands for itself and for each variant with one word left out.  Two lines with an
equal variant at the same place differ by one replaced word; a line that equals a
variant of another differs by one added word.  So the earliest line per variant and
place, the line that is the variant itself, and the earliest that has it anywhere are
all the partners that need to be compared.

Equal lines are first reduced to their earliest place.  Since one edit leaves
the first or the second half of a line untouched, only lines that share a half
with another line get variants; no match is lost by that.  A line goes if an
earlier one matches it, whether or not that one stays.  Lines are earlier by
doc_id, then by a hash of their text, then by their place in it.

Odd rows: null texts have no lines and stay null; blank lines always stay;
documents without an id come first; rows that share an id are told apart by their
text, and rows equal in both keep and lose the same lines.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from backlog.sources.tables import read_table
from backlog.workspace import sized_broadcast, store

LEAST_WORDS = 10
#: Blanks besides the space and the line end.
OTHER_BLANKS = "\t\v\f\r"


def _hash(words: Column, use: int) -> Column:
    return F.xxhash64(F.lit(use), words)


def document_key() -> Column:
    return F.struct("doc_id", F.xxhash64("text").alias("text_key"))


def text_lines(docs: DataFrame) -> DataFrame:
    """(place, text) of every line, with single kinds of blanks."""
    plain = reduce(lambda text, blank: F.replace(text, F.lit(blank), F.lit(" ")), OTHER_BLANKS, F.col("text"))
    lines = docs.select(document_key().alias("of"), F.posexplode(F.split(plain, "\n")).alias("line_no", "text"))
    return lines.select(F.struct("of.doc_id", "of.text_key", "line_no").alias("place"), "text")


def words_in(line: str) -> Column:
    return F.array_remove(F.split(line, " "), "")


def halves(words: Column) -> Column:
    """Hashes of the first and last halves of a line that is long enough for variants; null for others."""
    n = F.size(words)
    middles = [F.floor(n / 2).cast("int"), F.floor((n - 1) / 2).cast("int")]
    return F.when(n >= LEAST_WORDS, F.array_distinct(F.array(
        *(_hash(F.slice(words, F.lit(1), m), 1) for m in middles),
        *(_hash(F.slice(words, n - m + 1, m), 2) for m in middles))))


def lines_sharing_halves(docs: DataFrame, places: DataFrame, firsts: DataFrame) -> DataFrame:
    """(line, first, words) of lines that share a half with another; only their words are read again and moved."""
    keyed = places.select("line", F.explode("halves").alias("half"))
    shared = keyed.groupBy("half").agg(F.min("line").alias("a"), F.max("line").alias("b")).where("a <> b").select("half")
    suspects = store(keyed.join(shared, "half").select("line").distinct().join(firsts, "line").select("line", "first"),
                     "suspect_lines")
    # Lines are found by their place, so that only those found are split into words; rows that repeat an id share places.
    found = text_lines(docs).join(sized_broadcast(suspects), F.col("place") == F.col("first"))
    split = found.select("line", "first", words_in("text").alias("words")).where(_hash(F.col("words"), 0) == F.col("line"))
    return store(split.dropDuplicates(["line"]), "lines_sharing_halves")


def near_matches(suspects: DataFrame) -> DataFrame:
    """(line, match): for each line that differs by one word from earlier ones, the earliest."""
    n = F.size("words")
    total = F.aggregate("words", F.lit(0).cast("long"), lambda s, w: s.bitwiseXOR(F.xxhash64(w)))
    bags = suspects.withColumn("bag", total)
    # Left-out words are first compared without regard to order, which takes one step a word.
    left_out = F.transform(F.concat(F.array(F.lit(None).cast("string")), F.col("words")), lambda w: F.when(
        w.isNull(), F.col("bag")).otherwise(F.col("bag").bitwiseXOR(F.xxhash64(w))))
    keys = bags.select("line", F.posexplode(left_out).alias("i", "key"))
    common = keys.groupBy("key").agg(F.min("line").alias("a"), F.max("line").alias("b")).where("a <> b").select("key")
    rest = F.when(F.col("i") == 0, F.col("words")).otherwise(
        F.concat(F.slice("words", F.lit(1), F.col("i") - 1), F.slice("words", F.col("i") + 1, n)))
    variants = store(keys.join(common, "key").select("line", "i").distinct().join(suspects, "line").select(
        "line", "first", "i", _hash(rest, 3).alias("variant")), "line_variants")
    # A whole line is found at place 0, a variant at the place of the word it lacks and, for whole lines, at any place.
    whole, anywhere = F.lit(0), F.lit(-1)
    found_at = F.when(F.col("i") == 0, F.array(whole)).otherwise(F.array("i", anywhere))
    looks_at = F.when(F.col("i") == 0, F.array(anywhere)).otherwise(F.array("i", whole))
    earliest = variants.select("variant", F.explode(found_at).alias("at"), "first", "line").groupBy("variant", "at").agg(
        F.min(F.struct("first", "line")).alias("match"))
    pairs = variants.select("line", "first", "variant", F.explode(looks_at).alias("at")).join(
        earliest, ["variant", "at"]).where(F.col("match.first") < F.col("first"))
    pairs = pairs.select("line", F.col("match.line").alias("other"), F.col("match.first").alias("match")).distinct()
    words = suspects.select("line", "words")
    compared = pairs.join(words, "line").join(words.select(F.col("line").alias("other"), F.col("words").alias("others")), "other")
    return compared.where(one_edit(F.col("words"), F.col("others"))).groupBy("line").agg(F.min("match").alias("match"))


def one_edit(a: Column, b: Column) -> Column:
    """Whether two word lists differ by at most one word replaced, added or left out."""
    differ = F.array_position(F.zip_with(a, b, lambda x, y: ~x.eqNullSafe(y)), True).cast("int")
    long = F.greatest(F.size(a), F.size(b)) + 1

    def after(words, skip):
        return F.slice(words, differ + skip, long)

    return (differ == 0) | (after(a, 1) == after(b, 1)) | (after(a, 0) == after(b, 1)) | (after(a, 1) == after(b, 0))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """(of, line_no, kept) of every line to remove, with the earliest line that it repeats."""
    lines = text_lines(docs).select("place", words_in("text").alias("words")).where("size(words) > 0")
    places = store(lines.select(_hash(F.col("words"), 0).alias("line"), "place", halves(F.col("words")).alias("halves")),
                   "text_lines")
    firsts = store(places.groupBy("line").agg(F.min("place").alias("first"), F.count("*").alias("n")), "different_lines")
    near = near_matches(lines_sharing_halves(docs, places, firsts))
    matched = store(firsts.join(near, "line", "left").where("n > 1 or match is not null")
                    .select("line", "first", "match"), "repeated_lines")
    return places.select("line", "place").join(matched, "line").where("place <> first or match is not null").select(
        F.struct("place.doc_id", "place.text_key").alias("of"), "place.line_no", F.coalesce(F.least("match", "first"), "first").alias("kept"))


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` (doc_id, text) with the lines that stay and n_removed."""
    gone = repeated_lines(docs).groupBy("of").agg(F.collect_set("line_no").alias("gone"))
    found = docs.select("doc_id", "text", document_key().alias("of")).join(gone, "of", "left").select(
        "doc_id", "text", F.sort_array("gone").alias("gone"),
        F.when(F.col("gone").isNotNull(), F.split("text", "\n")).alias("lines"))
    # The lines between one removed line and the next, so that the work follows the number of lines.
    kept = F.flatten(F.zip_with(
        F.concat(F.array(F.lit(-1)), "gone"), F.concat("gone", F.array(F.size("lines"))),
        lambda a, b: F.slice("lines", a + 2, F.greatest(b - a - 1, F.lit(0)))))
    return found.select("doc_id", F.when(F.col("gone").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
                        .alias("text"), F.coalesce(F.array_size("gone"), F.lit(0)).alias("n_removed"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the lines that an earlier place already has."""
    return without_repeated_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
