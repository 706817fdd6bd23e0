"""Command line for the lake's jobs, for ``spark-submit`` or ``python -m meterlake``.

Examples::

    spark-submit --py-files meterlake.zip meterlake/__main__.py clean-folder \
        --source s3://lake/source --output s3://lake/processed --as-of-year 2024
    python -m meterlake --master "local[8]" build-marts --processed /lake/processed --marts /lake/marts
"""

from __future__ import annotations

import argparse
import datetime as dt
import json
import logging
import sys

from meterlake.plans import jobs
from meterlake.session import build_session
from meterlake.sources import lake_files, tables


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="meterlake", description="Taxi-trip lake jobs on Spark")
    parser.add_argument("--master", default=None, help="Spark master (leave unset under spark-submit)")
    parser.add_argument("--shuffle-partitions", type=int, default=None)
    sub = parser.add_subparsers(dest="command", required=True)

    p = sub.add_parser("clean-folder", help="clean a raw folder of Parquet files into the processed lake")
    p.add_argument("--source", required=True, help="source root holding the raw folder")
    p.add_argument("--raw-folder", default="incoming")
    p.add_argument("--output", required=True)
    p.add_argument("--quarantine", default=None)
    p.add_argument("--as-of-year", type=int, default=dt.date.today().year)
    p.add_argument("--allow-empty", action="store_true")

    p = sub.add_parser("clean-tables", help="clean raw trips stored as tables (raw_files, trip_records, ...)")
    p.add_argument("--tables", required=True, help="folder of the input tables")
    p.add_argument("--output", required=True)
    p.add_argument("--quarantine", default=None)
    p.add_argument("--as-of-year", type=int, default=dt.date.today().year)

    p = sub.add_parser("ingest-folder", help="land new raw files of a source folder into the lake")
    p.add_argument("--source", required=True, help="source root holding the raw folder")
    p.add_argument("--raw-folder", default="incoming")
    p.add_argument("--lake", required=True)

    p = sub.add_parser("build-marts", help="staging view, data tests and the three marts")
    p.add_argument("--processed", required=True)
    p.add_argument("--marts", required=True)

    p = sub.add_parser("export-csv", help="export the marts built by build-marts as CSV")
    p.add_argument("--marts", required=True)
    p.add_argument("--exports", required=True)

    p = sub.add_parser("verify", help="count data files and rows of the processed lake")
    p.add_argument("--processed", required=True)
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    spark = build_session(args.master, shuffle_partitions=args.shuffle_partitions)
    if args.command == "clean-folder":
        report = jobs.clean_raw_folder_job(
            spark, args.source, args.output, args.as_of_year, args.raw_folder, args.quarantine, args.allow_empty
        )
        print(json.dumps(report.funnel(spark).first().asDict() | {"skipped_files": report.skipped_files}))
    elif args.command == "clean-tables":
        report = jobs.clean_trips_job(
            spark,
            tables.read_table(spark, args.tables, "raw_files"),
            tables.trip_layouts(spark, args.tables),
            args.output,
            args.as_of_year,
            quarantine_output=args.quarantine,
        )
        print(json.dumps(report.funnel(spark).first().asDict() | {"skipped_files": report.skipped_files}))
    elif args.command == "ingest-folder":
        row = jobs.ingest_raw_folder_job(spark, args.source, args.lake, raw_folder=args.raw_folder).first()
        print(json.dumps(row.asDict()))
    elif args.command == "build-marts":
        report = jobs.build_marts_job(spark, args.processed, args.marts)
        print(json.dumps({r["table_name"]: r["row_count"] for r in report.row_counts.collect()}))
    elif args.command == "export-csv":
        marts = {name: spark.read.parquet(f"{args.marts.rstrip('/')}/{name}") for name in jobs.MART_NAMES}
        print(json.dumps({r["table_name"]: r["row_count"] for r in jobs.export_marts_csv(spark, marts, args.exports).collect()}))
    elif args.command == "verify":
        print(json.dumps(lake_files.verify_output(spark, args.processed).first().asDict()))
    return 0


if __name__ == "__main__":
    sys.exit(main())
