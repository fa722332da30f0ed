"""Command line for the scheduled jobs: ``spark-submit -m trendforge <job> ...``.

Jobs:

- ``report``: read the raw log (JSON Lines or a parquet table), clean it once,
  compute the eight trend analyses and the audit, store each result.
- ``dashboard``: rebuild the dashboard's report tables from stored results.
- ``ingest``: append newly landed archive files to the clean event table
  (exactly once; run it as often as files land).
- ``compact``: merge the small files that many ingests leave in that table.
- ``table-report``: the results of ``report`` from that table, in ranked order.

The session comes from ``spark-submit`` (master, memory, shuffle partitions,
``spark.checkpoint.dir``); nothing here overrides it.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from trendforge.plans import dashboard, table_report, table_upkeep, trend_report
from trendforge.sources.events import read_events
from trendforge.streaming import ingest


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="trendforge")
    jobs = parser.add_subparsers(dest="job", required=True)

    report = jobs.add_parser("report", help="compute and store the trend analyses")
    report.add_argument("--log", required=True, nargs="+", help="raw event files, folders or globs")
    report.add_argument("--format", default="json", choices=["json", "parquet"])
    report.add_argument("--out", required=True, help="folder for the stored results")
    report.add_argument("--work", required=True, help="shared folder for the clean event table")

    board = jobs.add_parser("dashboard", help="rebuild the dashboard report tables")
    board.add_argument("--results", required=True, help="folder of stored results")
    board.add_argument("--out", required=True, help="folder for the report tables")

    land = jobs.add_parser("ingest", help="append newly landed archive files to the event table")
    land.add_argument("--landing", required=True, help="folder the hourly archives land in")
    land.add_argument("--table", required=True, help="event table (parquet, by event_year)")
    land.add_argument("--checkpoint", required=True, help="streaming checkpoint folder")
    land.add_argument("--files-per-trigger", type=int, default=ingest.FILES_PER_TRIGGER)

    compact = jobs.add_parser("compact", help="merge the small files of the event table")
    compact.add_argument("--table", required=True, help="event table")

    ranked = jobs.add_parser("table-report", help="compute and store the analyses from the event table")
    ranked.add_argument("--table", required=True, help="event table")
    ranked.add_argument("--out", required=True, help="folder for the stored results")
    return parser


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"trendforge-{args.job}").getOrCreate()
    if args.job == "report":
        log = read_events(spark, args.log, fmt=args.format)
        trend_report.run_trend_report(spark, log, args.out, args.work).show(truncate=False)
    elif args.job == "dashboard":
        dashboard.refresh_dashboard(spark, args.results, args.out).show(truncate=False)
    elif args.job == "compact":
        table_upkeep.compact_event_table(spark, args.table).orderBy("event_year").show(truncate=False)
    elif args.job == "table-report":
        table_report.run_table_report(spark, args.table, args.out).groupBy("result_name").count().show(truncate=False)
    else:
        table = ingest.ingest_landed_files(
            spark, args.landing, args.table, args.checkpoint, files_per_trigger=args.files_per_trigger
        )
        print(f"event table rows: {table.count()}")


if __name__ == "__main__":
    main()
