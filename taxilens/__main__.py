"""Command line: run one report over the stored tables and write it out.

    python -m taxilens --list
    python -m taxilens REPORT ROOT OUT [--format parquet|csv|json] [--mode overwrite|append]

ROOT is the folder holding the stored tables (taxi_trips.parquet, ...), OUT the
folder to write. Under spark-submit, ship the package with --py-files.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from taxilens import jobs


def available() -> list[str]:
    return sorted(
        name
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m taxilens", description=__doc__.split("\n\n")[0])
    parser.add_argument("report", nargs="?", help="report name, see --list")
    parser.add_argument("root", nargs="?", help="folder holding the stored tables")
    parser.add_argument("out", nargs="?", help="folder to write the report to")
    parser.add_argument("--list", action="store_true", help="list the reports and exit")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--mode", default="overwrite", choices=["overwrite", "append"])
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(available()))
        return 0
    if not (args.report and args.root and args.out):
        parser.error("REPORT, ROOT and OUT are required")
    if args.report not in available():
        parser.error(f"unknown report {args.report!r}; see --list")
    spark = spark or SparkSession.builder.appName(f"taxilens-{args.report}").getOrCreate()
    result = getattr(jobs, args.report)(spark, args.root)
    writer = result.write.mode(args.mode)
    if args.format == "csv":
        writer = writer.option("header", "true")
    writer.format(args.format).save(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
