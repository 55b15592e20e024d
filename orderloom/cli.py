"""Command-line interface. Run with `python -m orderloom <command>` or through spark-submit."""

import argparse
import inspect
import sys
import traceback
from collections.abc import Callable, Sequence
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.times import instant
from orderloom.jobs.archive import archive_closed_orders
from orderloom.jobs.load import LoadResult, load_delivery
from orderloom.jobs.merge import merge_feeds
from orderloom.jobs.report import (
    DeliveryRefused,
    ReportOptions,
    build_report,
    generate_and_report,
    publish_report,
    refresh_report,
    verdict_of,
)
from orderloom.model import Period
from orderloom.operators.quality import EXPORT_CHECKS, Check, Verdict
from orderloom.operators.sql import run_sql
from orderloom.plans.catalog import QUERIES
from orderloom.session import build_session
from orderloom.sources.folder import DataFolder
from orderloom.sources.formats import write_folder
from orderloom.sources.store import TableStore

# Exit codes. 2 is reserved for usage errors.
DONE = 0
CHECKS_FAILED = 1
DELIVERY_REFUSED = 3
JOB_FAILED = 4

_CHECKS = {check.name: check for check in EXPORT_CHECKS}


def _count(text: str) -> int:
    if (count := int(text)) < 0:
        raise argparse.ArgumentTypeError("must not be negative")
    return count


_ARGUMENTS = {
    "name": {
        "choices": QUERIES,
        "metavar": "NAME",
        "help": "a name from the list command",
    },
    "file": {"type": Path, "help": "a file with one Spark SQL query"},
    "--input": {"required": True, "help": "the folder to read"},
    "--output": {"required": True, "help": "the folder to publish in"},
    "--tables": {"required": True, "help": "the folder of the stored tables"},
    "--store": {
        "help": "where the query keeps the tables that it stores (default: scratch)"
    },
    "--result": {"help": "a new folder for the result (default: show its first rows)"},
    "--format": {
        "choices": ("parquet", "csv"),
        "default": "parquet",
        "help": "of the result",
    },
    "--days": {
        "type": _count,
        "default": 90,
        "help": "the length of the period (default: 90)",
    },
    "--as-of": {
        "type": datetime.fromisoformat,
        "help": "its end, in UTC (default: now)",
    },
    "--checks": {
        "nargs": "+",
        "choices": _CHECKS,
        "default": _CHECKS,
        "help": "default: all",
    },
    "--csv": {
        "action": "store_true",
        "help": "publish CSV copies of the datasets as well",
    },
    "--strict": {
        "action": "store_true",
        "help": "refuse a delivery with any rejected record",
    },
    "--seed": {
        "required": True,
        "help": "any text; with the same period it gives the same rows",
    },
    "--orders": {
        "type": _count,
        "default": 8000,
        "help": "versions to make (default: 8000)",
    },
    "--every": {
        "help": "keep a streaming query running, at an interval such as '1 minute'"
    },
    "--master": {"help": "a Spark master such as local[8] (default: as submitted)"},
}
_PERIOD_ARGS = ("--days", "--as-of")
_REPORT_ARGS = ("--output", *_PERIOD_ARGS, "--checks", "--csv")
_RESULT_ARGS = ("--input", *_PERIOD_ARGS, "--result", "--format")


def report(spark: SparkSession, args: argparse.Namespace) -> int:
    """Load a CSV delivery, publish its report and print the data quality results."""
    delivery = DataFolder(spark, args.input)
    try:
        result = build_report(
            delivery, args.output, _build_report_options(args), args.strict
        )
    except DeliveryRefused as exc:
        print(f"delivery refused: {exc}", file=sys.stderr)
        return DELIVERY_REFUSED
    _print_load_result(result.load)
    return _print_check_results(result.verdict)


def generate(spark: SparkSession, args: argparse.Namespace) -> int:
    """Generate a synthetic CSV delivery and report on it. Failed checks do not fail the command."""
    result = generate_and_report(
        spark, args.seed, args.orders, args.output, _build_report_options(args)
    )
    _print_load_result(result.load)
    _print_check_results(result.verdict)
    return DONE


def load(spark: SparkSession, args: argparse.Namespace) -> int:
    """Replace the stored tables with a CSV delivery."""
    delivery = DataFolder(spark, args.input).delivery()
    result = load_delivery(TableStore(spark, args.output), delivery, args.strict)
    _print_load_result(result)
    return DONE if result.replaced else DELIVERY_REFUSED


def merge(spark: SparkSession, args: argparse.Namespace) -> int:
    """Merge the order and item feeds into the stored tables."""
    feeds = DataFolder(spark, args.input)
    merge_feeds(TableStore(spark, args.output), feeds.order_feed, feeds.item_feed)
    return DONE


def publish(spark: SparkSession, args: argparse.Namespace) -> int:
    """Publish the report from loaded tables and print the data quality results."""
    tables = DataFolder(spark, args.input).tables
    store = TableStore(spark, args.output)
    return _print_check_results(
        publish_report(store, tables, _build_report_options(args))
    )


def refresh(spark: SparkSession, args: argparse.Namespace) -> int:
    """Merge messages sent before the as-of time, rewrite the CSV report and print check results."""
    feeds = DataFolder(spark, args.input)
    options = ReportOptions(_build_period(args), _get_selected_checks(args))
    before_cutoff = F.col("sent_at") < instant(options.period.as_of)
    messages = feeds.order_feed.where(before_cutoff), feeds.item_feed.where(
        before_cutoff
    )
    totals = refresh_report(
        TableStore(spark, args.tables), *messages, args.output, options
    )
    return _print_check_results(verdict_of(totals, options.checks))


def archive(spark: SparkSession, args: argparse.Namespace) -> int:
    """Move closed orders that predate the period to monthly archive tables."""
    for month in archive_closed_orders(
        TableStore(spark, args.tables), _build_period(args)
    ):
        print(f"archived orders of {month:%Y-%m}")
    return DONE


def sql(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run SQL over sellers, orders and order_items, with :days and :as_of as bind parameters."""
    sql_text = args.file.read_text(encoding="utf-8")
    return _output_result(
        run_sql(DataFolder(spark, args.input).tables, sql_text, _build_period(args)),
        args,
    )


def query(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run a named query."""
    query_fn = QUERIES[args.name]
    options = {"period": _build_period(args), "output": args.store, "every": args.every}
    supported = inspect.signature(query_fn).parameters.keys() & options
    return _output_result(
        query_fn(spark, args.input, **{name: options[name] for name in supported}), args
    )


def tables(spark: SparkSession, args: argparse.Namespace) -> int:
    """List the store's tables and their directories, followed by any unused directories."""
    store = TableStore(spark, args.input)
    for name in store.names:
        print(
            name,
            *(
                ["(has merged changes)"]
                if store.has_changes(name)
                else store.paths(name)
            ),
        )
    for folder in store.unused_folders():
        print("(unused)", folder)
    return DONE


def compact(spark: SparkSession, args: argparse.Namespace) -> int:
    """Compact each table with merged or appended data into a single directory."""
    store = TableStore(spark, args.output)
    with store.commit() as commit:
        for name in store.names:
            if store.has_changes(name) or len(store.paths(name)) > 1:
                commit.compact(name)
    return DONE


_COMMANDS: dict[Callable[[SparkSession, argparse.Namespace], int], Sequence[str]] = {
    report: ("--input", *_REPORT_ARGS, "--strict"),
    generate: ("--seed", "--orders", *_REPORT_ARGS),
    load: ("--input", "--output", "--strict"),
    merge: ("--input", "--output"),
    publish: ("--input", *_REPORT_ARGS),
    refresh: ("--input", "--tables", "--output", *_PERIOD_ARGS, "--checks"),
    archive: ("--tables", *_PERIOD_ARGS),
    sql: ("file", *_RESULT_ARGS),
    query: ("name", *_RESULT_ARGS, "--store", "--every"),
    tables: ("--input",),
    compact: ("--output",),
}


def main(argv: Sequence[str] | None = None) -> int:
    parser = argparse.ArgumentParser(
        "orderloom", description="Order analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the named queries.")
    for handler, arg_names in _COMMANDS.items():
        subparser = subparsers.add_parser(
            handler.__name__, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for name in (*arg_names, "--master"):
            subparser.add_argument(name, **_ARGUMENTS[name])

    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query_fn in QUERIES.items():
            print(f"{name:26}{query_fn.__doc__.splitlines()[0]}")
        return DONE
    try:
        return args.run(build_session(args.master), args)
    except Exception:
        # An uncaught exception would exit with 1, which here means published with failed checks.
        traceback.print_exc()
        return JOB_FAILED


def _build_period(args: argparse.Namespace) -> Period:
    return Period(args.days, args.as_of) if args.as_of else Period(args.days)


def _get_selected_checks(args: argparse.Namespace) -> list[Check]:
    return [check for name, check in _CHECKS.items() if name in args.checks]


def _build_report_options(args: argparse.Namespace) -> ReportOptions:
    return ReportOptions(_build_period(args), _get_selected_checks(args), args.csv)


def _output_result(result_df: DataFrame, args: argparse.Namespace) -> int:
    if args.result:
        write_folder(result_df, args.result, args.format)
    else:
        result_df.show(truncate=40)
    return DONE


def _print_load_result(result: LoadResult) -> None:
    for table, status_counts in result.verdicts.items():
        summary = ", ".join(
            f"{count} {status}" for status, count in sorted(status_counts.items())
        )
        print(f"{table}: {summary or 'no records'}")
    if not result.replaced:
        print("delivery refused: the tables are unchanged")


def _print_check_results(result: Verdict) -> int:
    for check, count in result.issues.items():
        print(f"{check}: {count}")
    print("PASSED" if result.passed else f"FAILED with {result.total_issues} issues")
    return DONE if result.passed else CHECKS_FAILED
