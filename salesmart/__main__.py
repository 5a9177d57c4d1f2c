"""Command line: run a job with ``spark-submit -m salesmart`` or ``python -m salesmart``.

Examples::

    python -m salesmart report monthly_sales_by_category --feeds /data/feeds --out /data/out/r2
    python -m salesmart build-reports --orders /data/o.parquet --exports /data/e.parquet \\
        --prices /data/p.parquet --out /data/reports
    python -m salesmart load-sales --orders /data/o.csv --table staged_order_lines
    python -m salesmart load-sales --orders /data/o.csv --table staged --jdbc-url jdbc:postgresql://db/sales

The session comes from ``SparkSession.builder.getOrCreate()``, so master,
memory and ``spark.checkpoint.dir`` are whatever ``spark-submit`` sets.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from salesmart import runs
from salesmart.plans import batch, loads
from salesmart.sources.feeds import EXPORT_LINES, ORDER_LINES, PRICE_LIST, read_whole_feed
from salesmart.sources.files import write_parquet


def folder_jobs() -> list[str]:
    """Names of the jobs that take ``(spark, folder)``."""
    return sorted(
        n for n, f in inspect.getmembers(runs, inspect.isfunction)
        if not n.startswith("_") and f.__module__ == runs.__name__
    )


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="salesmart", description="Clean the sales feeds and publish reports with Spark.")
    sub = p.add_subparsers(dest="command", required=True)

    r = sub.add_parser("report", help="run one job over a folder of feeds and write its result as Parquet")
    r.add_argument("name", choices=folder_jobs())
    r.add_argument("--feeds", required=True, help="folder holding <feed>.parquet files")
    r.add_argument("--out", required=True, help="Parquet folder to write (replaced)")

    for name, text in [("build-reports", "write the seven reports"), ("publish-cleaned", "write the three cleaned tables")]:
        b = sub.add_parser(name, help=text)
        b.add_argument("--orders", required=True)
        b.add_argument("--exports", required=True)
        b.add_argument("--prices", required=True)
        b.add_argument("--out", required=True)

    ld = sub.add_parser("load-sales", help="stage the domestic feed and replace (or append to) a table")
    ld.add_argument("--orders", required=True)
    ld.add_argument("--table", required=True)
    ld.add_argument("--append", action="store_true")
    ld.add_argument("--jdbc-url")
    ld.add_argument("--user")
    ld.add_argument("--password")
    return p


def main(argv: list[str] | None = None) -> int:
    """Parse the command line, run the chosen job and return the exit status."""
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"salesmart-{args.command}").getOrCreate()
    if args.command == "report":
        write_parquet(getattr(runs, args.name)(spark, args.feeds), args.out)
    elif args.command in ("build-reports", "publish-cleaned"):
        inputs = {ORDER_LINES: args.orders, EXPORT_LINES: args.exports, PRICE_LIST: args.prices}
        job = batch.build_reports if args.command == "build-reports" else batch.publish_cleaned_tables
        job(spark, inputs, args.out).show(truncate=False)
    elif args.command == "load-sales":
        feed = read_whole_feed(spark, args.orders, ORDER_LINES)
        if args.jdbc_url:
            props = {k: v for k, v in {"user": args.user, "password": args.password}.items() if v}
            (loads.append_sales_jdbc if args.append else loads.load_sales_jdbc)(feed, args.jdbc_url, args.table, props)
        else:
            (loads.append_sales if args.append else loads.load_sales)(spark, feed, args.table)
    return 0


if __name__ == "__main__":
    sys.exit(main())
