"""Each export file as a table of its own, without the columns that it leaves empty.

Columns are judged by their position in the file, whatever their header says, so
unknown and repeated headers work.  Files with the same remaining columns are
written together, one folder per file; the number of writes follows the number of
layouts, not of files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backlog.sources.exports import export_lines, filled_fields, headers, split_data_lines, unquote
from backlog.sources.report_writer import partition_dir_name
from backlog.workspace import fresh_dir, sized_broadcast, store

FILE = ("snapshot_date", "file_name")


def column_names(headers_kept: Sequence[str]) -> list[str]:
    """Headers as distinct column names: an empty one is named by its place, a repeated one gets a number.

    Upper and lower case count as equal, as they do for Spark.
    """
    used, out = set(FILE) | {"line_no"}, []
    for place, header in enumerate(headers_kept, 1):
        name, copy = header or f"column {place}", 1
        while name.lower() in used:
            copy += 1
            name = f"{header or f'column {place}'} ({copy})"
        used.add(name.lower())
        out.append(name)
    return out


def trim_files(lines: DataFrame, out_dir: str) -> DataFrame:
    """Write the parsed lines of each file below ``out_dir``; return its remaining and dropped headers and its rows."""
    split = store(split_data_lines(lines).where("ok").select(*FILE, "line_no", "fields", "ok"), "split_export_lines")
    files = filled_fields(split, headers(lines))
    places = F.filter(F.sequence(F.lit(1), F.size("names")), lambda i: F.get("filled", i - 1))
    files = store(files.withColumn("places", places).withColumn(
        "columns", F.transform("places", lambda i: F.element_at("names", i))).withColumn(
        "dropped", F.transform(F.filter(F.arrays_zip("names", "filled"), lambda f: ~f["filled"]), lambda f: f["names"])),
        "trimmed_files")
    layouts = files.where("rows > 0").select("columns", "places").distinct().collect()
    for number, layout in enumerate(layouts):
        same = files.where("rows > 0").join(files.sparkSession.createDataFrame(
            [(layout["columns"], layout["places"])], files.select("columns", "places").schema), ["columns", "places"], "left_semi")
        rows = split.join(sized_broadcast(same.select(*FILE)), list(FILE), "left_semi")
        rows.select(*FILE, "line_no", *(unquote(F.element_at("fields", place)).alias(name) for place, name in zip(
            layout["places"], column_names(layout["columns"])))).hint("rebalance", *FILE).write.mode(
            "errorifexists").partitionBy(*FILE).parquet(f"{out_dir}/layout={number}")
    return files.select(*FILE, "columns", "dropped", "rows")


def read_trimmed(spark: SparkSession, out_dir: str, snapshot: str, file_name: str) -> DataFrame:
    """The table of one file, as written by ``trim_files``."""
    folder = partition_dir_name("file_name", file_name)
    return spark.read.parquet(f"{out_dir}/layout=*/snapshot_date={snapshot}/{folder}")


def trim_export_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store every export file of every folder without its empty columns."""
    return trim_files(export_lines(spark, tables_dir), out_dir or fresh_dir(spark, "tables/trimmed_exports"))
