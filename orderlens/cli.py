"""The command line: one subcommand per job, for a person or a scheduler to call."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from orderlens import schema
from orderlens.catalog import all_queries
from orderlens.jobs import (
    drift,
    erasure,
    exploration,
    loading,
    marts,
    publishing,
    star_schema,
    validation,
)
from orderlens.jobs.order_merge import OrdersTable
from orderlens.jobs.sales_refresh import IncrementalSales
from orderlens.session import build_session
from orderlens.sources.extracts import ExtractFolder, list_headers
from orderlens.sources.tables import conform_to_schema, open_store
from orderlens.streaming import outcomes, payments, sessions
from orderlens.streaming.job import read_table_stream

PATH_ARGUMENT_HELP = {
    "source": "folder of CSV extracts",
    "feed": "folder of Parquet files with status updates",
    "input": "folder in which the stream's files land",
    "store": "folder of stored tables",
    "output": "folder for the tables that the job writes",
}

# Each streaming job, and the table whose rows it consumes; None stands for payment CSV files.
STREAMS = {
    "payment-files": (payments.PaymentFileIngest, None),
    "lifetime-values": (payments.LifetimeValues, schema.PAYMENTS),
    "failure-rates": (outcomes.CategoryFailureRates, schema.UPDATES),
    "hourly-outcomes": (outcomes.HourlyOutcomes, schema.UPDATES),
    "overdue-shipments": (outcomes.OverdueShipments, schema.UPDATES),
    "sessions": (sessions.PurchaseSessions, schema.ORDERS),
}

Arguments = argparse.Namespace


def reload(spark: SparkSession, args: Arguments) -> DataFrame:
    """Replace the nine stored tables with the CSV extracts."""
    return loading.reload_store(_open_extracts(spark, args), args.store).summary()


def publish(spark: SparkSession, args: Arguments) -> DataFrame:
    """Compute the KPIs from the stored tables and replace the four reports."""
    return publishing.publish_reports(spark, args.store, args.output)


def refresh(spark: SparkSession, args: Arguments) -> DataFrame:
    """Reload the store, then publish the reports."""
    return publishing.refresh(_open_extracts(spark, args), args.store, args.output)


def check_drift(spark: SparkSession, args: Arguments) -> DataFrame:
    """Show how far each column of the CSV extracts departs from the stored one, furthest first."""
    found = drift.column_drift(
        _open_extracts(spark, args), open_store(spark, args.store)
    )
    return found.orderBy(found["distance"].desc_nulls_first())


def publish_star(spark: SparkSession, args: Arguments) -> None:
    """Replace the star schema's facts and dimensions, keeping every id's key."""
    star_schema.write_star_schema(spark, args.store, args.output)


def erase(spark: SparkSession, args: Arguments) -> None:
    """Erase, for good, the details and review texts of people who have stopped buying."""
    erasure.erase_inactive(spark, args.store, args.before)


def append(spark: SparkSession, args: Arguments) -> None:
    """Add a CSV file, or a folder's files of one table, to a stored table."""
    loading.append_csv(spark, args.source, args.store, args.table)


def headers(spark: SparkSession, args: Arguments) -> DataFrame:
    """List the column names of every CSV file in a folder."""
    return list_headers(spark, args.source)


def review(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write the five reports straight from the CSV extracts and show each KPI's leaders."""
    return exploration.review_kpis(_open_extracts(spark, args), args.output)


def explore(spark: SparkSession, args: Arguments) -> DataFrame:
    """Preview the CSV extracts and show their leading states, customers and products."""
    return exploration.explore(_open_extracts(spark, args), args.output)


def validate(spark: SparkSession, args: Arguments) -> DataFrame:
    """Split the stored orders into a clean and a quarantine table."""
    return (
        validation.validate_orders(spark, args.store, args.output)
        .groupBy("verdict")
        .count()
    )


def screen(spark: SparkSession, args: Arguments) -> DataFrame:
    """Split incoming payment files into accepted and quarantined records."""
    rejected = validation.screen_payment_files(
        spark, args.source, args.store, args.output
    )
    return rejected.groupBy("reason").count()


def build_marts(spark: SparkSession, args: Arguments) -> None:
    """Write customer profiles, order summaries or the status history."""
    if args.month:
        marts.rebuild_summary_month(spark, args.store, args.output, args.month)
    else:
        for table in args.only or marts.WRITERS:
            marts.WRITERS[table](spark, args.store, args.output)


def merge_feed(spark: SparkSession, args: Arguments) -> None:
    """Merge status updates into a copy of the store's orders, which the first run makes."""
    book = OrdersTable(spark, args.output)
    if not book.exists():
        book.create(open_store(spark, args.store).orders)
    book.merge(_read_updates(spark, args))


def update_sales(spark: SparkSession, args: Arguments) -> DataFrame:
    """Bring sales per state up to date from status updates."""
    sales = IncrementalSales(spark, args.store, args.output)
    sales.apply(_read_updates(spark, args))
    return sales.read()


def stream(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a streaming job until its input is used up, or for good with --every."""
    job_type, table = STREAMS[args.job]
    if "store" not in inspect.signature(job_type).parameters:
        job = job_type(spark, args.output)
    elif args.store:
        job = job_type(spark, args.store, args.output)
    else:
        raise ValueError(f"The job {args.job} needs --store")
    if table:
        rows = read_table_stream(spark, args.input, table)
    else:
        rows = payments.read_payment_file_stream(spark, args.input)
    job.start(rows, args.every).awaitTermination()
    return job.read()


def query(spark: SparkSession, args: Arguments) -> DataFrame | None:
    """Run one query on a store, and show or save its result."""
    function = all_queries()[args.name]
    result = function(
        spark, args.store, **dict(_parse_option(function, text) for text in args.set)
    )
    if args.save:
        result.write.parquet(args.save)
        return None
    return result


def build_parser() -> argparse.ArgumentParser:
    """The argument parser. Each subcommand is named and described by the function it runs."""
    parser = argparse.ArgumentParser(
        "orderlens", description="Order analytics on Apache Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; by default spark-submit's or a local one"
    )
    parser.add_argument(
        "--rows", type=int, default=50, help="how many result rows to show"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        run: Callable, *paths: str, **choices: Sequence[str]
    ) -> argparse.ArgumentParser:
        name = run.__name__.replace("_", "-")
        command = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        command.set_defaults(run=run)
        for argument, values in choices.items():
            command.add_argument(
                argument, choices=values, metavar=argument, help="%(choices)s"
            )
        for path in paths:
            command.add_argument(path, help=PATH_ARGUMENT_HELP[path])
        return command

    for command in (
        add(check_drift, "source", "store"),
        add(reload, "source", "store"),
        add(refresh, "source", "store", "output"),
        add(review, "source", "output"),
        add(explore, "source", "output"),
    ):
        command.add_argument(
            "--single-files",
            action="store_true",
            help="read <table>.csv instead of <table>-<digits>.csv",
        )
    add(publish, "store", "output")
    add(publish_star, "store", "output")
    add(erase, "store").add_argument(
        "--before",
        type=date.fromisoformat,
        required=True,
        help="erase the people whose latest purchase is before this day (YYYY-MM-DD)",
    )
    add(append, "source", "store").add_argument(
        "table", help="name of the stored table"
    )
    add(headers, "source")
    add(validate, "store", "output")
    add(screen, "source", "store", "output")
    scope = add(build_marts, "store", "output").add_mutually_exclusive_group()
    scope.add_argument(
        "--only", nargs="+", choices=marts.WRITERS, help="write just these tables"
    )
    scope.add_argument(
        "--month", help="rebuild just this month (YYYY-MM) of the order summary"
    )
    add(merge_feed, "feed", "store", "output")
    add(update_sales, "feed", "store", "output")
    command = add(stream, "input", "output", job=list(STREAMS))
    command.add_argument(
        "--store", help="folder of the stored tables that the job joins to"
    )
    command.add_argument(
        "--every", help="keep running, with a batch every e.g. '5 minutes'"
    )
    command = add(query, "store", name=sorted(all_queries()))
    command.add_argument(
        "--set", action="append", default=[], help="an option, such as k=10"
    )
    command.add_argument("--save", help="write the result to this new Parquet folder")
    commands.add_parser("queries", help="List the queries.").set_defaults(run=None)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit status."""
    args = build_parser().parse_args(argv)
    if args.run is None:
        print(*sorted(map(_describe, all_queries().values())), sep="\n")
        return 0
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("orderlens").setLevel(logging.INFO)
    try:
        result = args.run(spark or build_session(args.master), args)
    except (FileNotFoundError, ValueError) as error:
        print(f"orderlens: {error}", file=sys.stderr)
        return 1
    if result is not None:
        result.show(args.rows, truncate=False)
    return 0


def _describe(function: Callable) -> str:
    """A query on one line: its topic, name, options and purpose."""
    topic = function.__module__.rpartition(".")[2]
    options = "".join(f" [{name}]" for name in function.__kwdefaults__ or ())
    return f"{topic:16}{function.__name__}{options}: {inspect.getdoc(function).splitlines()[0]}"


def _open_extracts(spark: SparkSession, args: Arguments) -> ExtractFolder:
    return ExtractFolder(spark, args.source, numbered=not args.single_files)


def _read_updates(spark: SparkSession, args: Arguments) -> DataFrame:
    return conform_to_schema(spark.read.parquet(args.feed), schema.UPDATES)


def _parse_option(function: Callable, text: str) -> tuple[str, object]:
    """``name=value`` as a keyword argument. Numbers, booleans and lists are written as JSON."""
    name, _, value = text.partition("=")
    defaults = function.__kwdefaults__ or {}
    if name not in defaults:
        raise ValueError(
            f"{function.__name__} has no option {name}; it has {sorted(defaults)}"
        )
    if isinstance(defaults[name], str):
        return name, value
    if isinstance(defaults[name], date):
        return name, date.fromisoformat(value)
    return name, json.loads(value)
