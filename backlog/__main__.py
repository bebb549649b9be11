"""Command line: run a report for one export date, or the backfill, against a folder of tables.

    python -m backlog ingest        --tables DIR
    python -m backlog area-report   --tables DIR --out DIR --snapshot 2024-03-25 --month 2024-02
    python -m backlog branch-report --tables DIR --out DIR --snapshot 2024-03-25
    python -m backlog file-reports  --tables DIR --out DIR
    python -m backlog backfill      --tables DIR --out DIR
    python -m backlog summary       --tables DIR --snapshot 2024-03-25 --month 2024-02 [--as-of DATE]

The Spark session comes from the environment (``spark-submit`` settings or a
local session); the report folders and the checkpoint folder must be on
storage every executor can reach.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from backlog.config import DEFAULT_RUN


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m backlog", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("ingest", "area-report", "branch-report", "file-reports", "backfill", "summary"):
        p = sub.add_parser(name)
        p.add_argument("--tables", required=True, help="folder holding pending_rows.parquet, roster.parquet, ...")
        if name not in ("ingest", "summary"):
            p.add_argument("--out", required=True, help="report folder (file-reports, backfill: report store)")
        if name not in ("ingest", "file-reports", "backfill"):
            p.add_argument("--snapshot", default=DEFAULT_RUN.snapshot, help="export date, YYYY-MM-DD")
        if name in ("area-report", "summary"):
            p.add_argument("--month", default=DEFAULT_RUN.roster_month, help="roster month, YYYY-MM")
            p.add_argument("--as-of", default=None, help="date the 365-day window ends (default: the export date)")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"backlog {args.command}").getOrCreate()
    if args.command == "ingest":
        from backlog.sources.exports import add_pending_rows

        result = add_pending_rows(spark, args.tables)
    elif args.command == "area-report":
        from backlog.plans.area_report import build_area_report

        result = build_area_report(spark, args.tables, args.out, args.snapshot, args.month, args.as_of or args.snapshot)
    elif args.command == "branch-report":
        from backlog.plans.branch_report import build_branch_report

        result = build_branch_report(spark, args.tables, args.out, args.snapshot)
    elif args.command == "file-reports":
        from backlog.plans.file_reports import area_report_from_files

        result = area_report_from_files(spark, args.tables, args.out)
    elif args.command == "backfill":
        from backlog.plans.backfill import run_backfill

        result = run_backfill(spark, args.tables, args.out)
    else:
        from backlog.plans.area_report import backlog_summary

        result = backlog_summary(spark, args.tables, args.snapshot, args.month, args.as_of or args.snapshot)
    result.show(200, truncate=False)
    if args.command in ("area-report", "file-reports"):
        return 0 if all(r["written"] for r in result.select("written").collect()) else 2
    return 0


if __name__ == "__main__":
    sys.exit(main())
