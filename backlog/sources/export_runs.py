"""The export history stored compactly: a row once per run of exports that repeat it.

A pending line stays in every export until its results are entered, so the
history holds most rows many times.  Here each row's content is kept with the first
and last export of each unbroken run that lists it, and any date's export can be
rebuilt.  Content that one export repeats is kept once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from backlog.sources import tables as T
from backlog.workspace import fresh_dir

CONTENT = ("channel", "teacher", "class_type", "date", "start_time", "level_unit", "service_type",
           "first_name", "last_name", "code", "center_name")
#: Export dates whose bits share a number.
WORD = 64


def places_of(words: list[Column]) -> Column:
    """The numbers of the bits that are set in a row of 64-bit words, in ascending order."""
    def in_word(word: Column, first: int) -> Column:
        # most contents have one run, whose bit is as high as the number is long
        several = F.filter(F.sequence(F.lit(first), F.lit(first + WORD - 1)), lambda i: F.getbit(word, i - first) == 1)
        return F.when(word == 0, F.array().cast("array<int>")).when(
            F.bit_count(word) == 1, F.array(F.length(F.bin(word)) + (first - 1))).otherwise(several)

    return F.flatten(F.array(*(in_word(word, WORD * k) for k, word in enumerate(words))))


def export_runs(rows: DataFrame) -> DataFrame:
    """The content columns with first_export, last_export and exports, a row per content and run.

    The history is shuffled once, as it is read.  A content then needs one bit per export
    date, whether or not an export repeats it, and memory follows the distinct contents.
    """
    # one row per export date
    days = [r.snapshot_date for r in rows.select("snapshot_date").distinct().sort("snapshot_date").collect()]
    dates = rows.sparkSession.createDataFrame(list(enumerate(days)), "place int, snapshot_date date")
    placed = rows.select("snapshot_date", *CONTENT).repartition(*CONTENT).join(F.broadcast(dates), "snapshot_date")
    count = len(days) // WORD + 1
    held = placed.groupBy(*CONTENT).agg(*(
        F.bit_or(F.when(F.floor(F.col("place") / WORD) == k, F.expr(f"shiftleft(1L, place % {WORD})")).otherwise(F.lit(0).cast("long")))
        .alias(f"held_{k}") for k in range(count)))
    none = F.lit(0).cast("long")
    words = [none, *(F.col(f"held_{k}") for k in range(count)), none]
    # a run begins where the date before is not held, and ends where the next one is not
    begins = [word.bitwiseAND(F.bitwise_not(F.shiftleft(word, 1).bitwiseOR(F.shiftrightunsigned(before, WORD - 1))))
              for before, word in zip(words, words[1:-1])]
    ends = [word.bitwiseAND(F.bitwise_not(F.shiftrightunsigned(word, 1).bitwiseOR(F.shiftleft(after, WORD - 1))))
            for word, after in zip(words[1:-1], words[2:])]
    runs = held.select(*CONTENT, F.explode(F.arrays_zip(places_of(begins).alias("begin"), places_of(ends).alias("end"))).alias("run"))
    day = F.array(*map(F.lit, days)).cast("array<date>")
    return runs.select(*CONTENT, F.get(day, F.col("run.begin")).alias("first_export"), F.get(day, F.col("run.end")).alias("last_export"),
                       (F.col("run.end") - F.col("run.begin") + 1).cast("long").alias("exports"))


def rebuilt_export(runs: DataFrame, snapshot: str) -> DataFrame:
    """The distinct rows of one export date."""
    day = F.lit(snapshot).cast("date")
    return runs.where((F.col("first_export") <= day) & (F.col("last_export") >= day)).select(*CONTENT)


def compact_export_history(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the whole export history as runs, by the export that ends them, and return the stored table.

    Rebuilding a date then reads only the folders of runs that end on it or later.
    """
    out_dir = out_dir or fresh_dir(spark, "tables/export_runs")
    runs = export_runs(T.read_table(spark, tables_dir, T.PENDING_ROWS))
    runs.hint("rebalance", "last_export").write.mode("errorifexists").partitionBy("last_export").parquet(out_dir)
    return spark.read.schema(runs.schema).parquet(out_dir).select(*runs.columns)
