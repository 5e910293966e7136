"""Command-line jobs: ``python -m coinframe`` or ``spark-submit coinframe/__main__.py``.

Subcommands:

``report``    the market report over Parquet tables (``--tables``) or raw
              export files (``--csv``); writes the stacked report and the
              per-coin means into ``--output`` and prints the report.
``generate``  a synthetic market table of ``--rows`` records written as
              headed CSV files into ``--output``.
``validate``  checks export files (``--csv``) or the export-line table
              (``--tables``); writes valid rows and quarantined lines into
              ``--output``.
``stream``    keeps the report current over a landing folder of export
              lines, with its state in ``--state``.

The cluster (master, executors, ``spark.checkpoint.dir``) comes from the
``spark-submit`` settings; every path may be any Hadoop-compatible URI.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession

from coinframe.plans import generate, report
from coinframe.sources import csv_files, export_lines
from coinframe.sources.export_files import stage_export_lines
from coinframe.sources.tables import MARKET_CSV_LINES, MARKET_RECORDS, read_table
from coinframe.sources.workspace import materialize
from coinframe.streaming.report_stream import ReportStream


def _lines(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Export lines: raw files are numbered once into ``output/lines``."""
    if args.csv:
        return stage_export_lines(spark, args.csv, f"{args.output.rstrip('/')}/lines")
    return read_table(spark, args.tables, MARKET_CSV_LINES)


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    if args.csv:
        records = export_lines.scan_export_lines(_lines(spark, args), dedupe=False)
    else:
        records = read_table(spark, args.tables, MARKET_RECORDS)
    run = report.run_report(records, args.output, args.profile, partitions=args.partitions)
    if run.partitions is not None:
        print(f"partitions: {run.partitions}")
    run.results.orderBy("analysis", "metric", "group_key").show(1000, truncate=False)


def _generate(spark: SparkSession, args: argparse.Namespace) -> None:
    table = generate.generate_market(spark, args.rows, args.seed)
    csv_files.write_csv(
        table, args.output, single_file=False, header=True, timestamp_format=csv_files.EXPORT_TIMESTAMPS
    )
    print(f"wrote {args.rows} synthetic records to {args.output}")


def _validate(spark: SparkSession, args: argparse.Namespace) -> None:
    checked = export_lines.validate_export_lines(_lines(spark, args), args.output)
    checked.quarantined.groupBy("reason", "bad_column").count().orderBy("reason", "bad_column").show(1000, False)
    print(f"valid and quarantined lines written under {checked.path}")


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    stream = ReportStream(
        spark, args.landing, args.state, max_files_per_trigger=args.max_files, compact_every=args.compact_every
    )
    if args.once:
        stream.run_available()
    else:
        stream.start(args.every).awaitTermination()
    output = args.output or f"{args.state.rstrip('/')}/report"
    results = materialize(stream.report(), output)
    results.orderBy("analysis", "metric", "group_key").show(1000, truncate=False)
    print(f"whole report written to {output}")


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one subcommand; a given ``spark`` session is used and left running."""
    parser = argparse.ArgumentParser(prog="coinframe", description="Crypto market analytics on Spark")
    sub = parser.add_subparsers(dest="command", required=True)

    p = sub.add_parser("report", help="run the market report")
    source = p.add_mutually_exclusive_group(required=True)
    source.add_argument("--tables", help="folder with market_records.parquet")
    source.add_argument("--csv", help="folder or files of raw export CSV")
    p.add_argument("--output", required=True)
    p.add_argument("--profile", choices=report.PROFILES, default=report.BASELINE)
    p.add_argument("--partitions", type=int, default=None, help="partitions of the cached profile")
    p.set_defaults(run=_report)

    p = sub.add_parser("generate", help="write a synthetic market table as CSV")
    p.add_argument("--rows", type=int, default=100_000)
    p.add_argument("--seed", type=int, default=generate.DEFAULT_SEED)
    p.add_argument("--output", required=True)
    p.set_defaults(run=_generate)

    p = sub.add_parser("validate", help="check export lines and quarantine bad ones")
    source = p.add_mutually_exclusive_group(required=True)
    source.add_argument("--tables", help="folder with market_csv_lines.parquet")
    source.add_argument("--csv", help="folder or files of raw export CSV")
    p.add_argument("--output", required=True)
    p.set_defaults(run=_validate)

    p = sub.add_parser("stream", help="keep the report current over landing export lines")
    p.add_argument("--landing", required=True)
    p.add_argument("--state", required=True)
    p.add_argument("--output", help="folder of the report; by default a folder in --state")
    p.add_argument("--every", default="1 minute")
    p.add_argument("--max-files", type=int, default=None)
    p.add_argument("--once", action="store_true", help="process what has landed, then stop")
    p.add_argument("--compact-every", type=int, default=None, help="merge running totals every N batches")
    p.set_defaults(run=_stream)

    args = parser.parse_args(argv)
    if spark is not None:
        args.run(spark, args)
        return 0
    session = SparkSession.builder.appName(f"coinframe-{args.command}").getOrCreate()
    try:
        args.run(session, args)
    finally:
        session.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
