"""Command line: run the layered job over a folder of raw tables.

    python -m emporium full-refresh --source RAW_DIR --lake LAKE_ROOT
    python -m emporium load-csv --csv-root CSV_DIR --lake LAKE_ROOT
    python -m emporium report NAME --source RAW_DIR [--rows N] [--output DIR]

``load-csv`` reads one CSV export folder per raw table (named after the
table) and stores them as the raw tables of ``LAKE_ROOT/raw``, which
``full-refresh --source LAKE_ROOT/raw`` then takes through the layers.
"""

from __future__ import annotations

import argparse
import importlib
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from emporium.plans.layers import full_refresh
from emporium.session import build_session
from emporium.sources.csv import read_csv_table
from emporium.sources.lake import Lake
from emporium.sources.raw import read_raw_tables
from emporium.tables import RAW_TABLES


REPORT_MODULES = ("silver", "marts", "indicators", "quality", "approximate", "reviews", "buyers", "layers")


def find_report(name: str) -> Callable[[SparkSession, str], DataFrame]:
    """The report function ``name`` of the ``emporium.plans`` modules."""
    for module_name in REPORT_MODULES:
        module = importlib.import_module(f"emporium.plans.{module_name}")
        candidate = getattr(module, name, None)
        if callable(candidate) and getattr(candidate, "__module__", "") == module.__name__:
            return candidate
    raise SystemExit(f"no report named {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="emporium")
    commands = parser.add_subparsers(dest="command", required=True)
    refresh = commands.add_parser("full-refresh", help="raw tables to bronze, silver and gold")
    refresh.add_argument("--source", required=True, help="folder of <table>.parquet raw tables")
    refresh.add_argument("--lake", required=True, help="root of the bronze/silver/gold folders")
    load = commands.add_parser("load-csv", help="CSV exports to raw Parquet tables")
    load.add_argument("--csv-root", required=True, help="folder of one CSV folder per table")
    load.add_argument("--lake", required=True, help="root under which raw/ is written")
    load.add_argument("--lenient", action="store_true", help="unconvertible values become null")
    report = commands.add_parser("report", help="show or store one report")
    report.add_argument("name", help="report name, such as top_categories or quality_report")
    report.add_argument("--source", required=True, help="folder of <table>.parquet raw tables")
    report.add_argument("--rows", type=int, default=50, help="rows to show")
    report.add_argument("--output", default=None, help="store the report as Parquet here instead")
    for command in (refresh, load, report):
        command.add_argument("--master", default=None, help="Spark master; the launcher's if unset")
        command.add_argument("--shuffle-partitions", type=int, default=None)
    args = parser.parse_args(argv)

    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")
    report_function = find_report(args.name) if args.command == "report" else None
    spark = build_session(args.master, shuffle_partitions=args.shuffle_partitions)
    if report_function is not None:
        df = report_function(spark, args.source)
        if args.output:
            df.write.mode("overwrite").parquet(args.output)
        else:
            df.show(args.rows, truncate=False)
    elif args.command == "full-refresh":
        report = full_refresh(Lake(spark, args.lake), read_raw_tables(spark, args.source))
        report.show(200, truncate=False)
    else:
        for name in RAW_TABLES:
            table = read_csv_table(spark, f"{args.csv_root.rstrip('/')}/{name}", name,
                                   lenient=args.lenient)
            table.write.mode("overwrite").parquet(f"{args.lake.rstrip('/')}/raw/{name}.parquet")
    spark.stop()


if __name__ == "__main__":
    main()
