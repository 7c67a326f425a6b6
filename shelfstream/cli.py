"""Command-line interface. Each job is a subcommand whose arguments are derived from the job's signature."""

import argparse
import inspect
import signal
import threading
from collections.abc import Callable, Sequence
from datetime import date
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from shelfstream.plans import (
    catalogue,
    library,
    redrive,
    reports,
    serving,
    stock,
    words,
)
from shelfstream.queries.index import discover_queries
from shelfstream.scratch import short_lived_scratch
from shelfstream.session import build_session
from shelfstream.sources.reports import write_table
from shelfstream.streaming import (
    availability,
    circulation,
    desk,
    files,
    intake,
    live_stock,
    messages,
    partitioned,
)
from shelfstream.streaming.runner import RunningJob


def run_query(
    spark: SparkSession, name: str, warehouse: str, output: str | None = None
) -> DataFrame:
    """Run a named query against a warehouse directory, and write the result if an output path is given."""
    result = discover_queries()[name](spark, warehouse)
    return write_table(result, output) if output else result


COMMANDS: dict[str, Callable[..., DataFrame | RunningJob]] = {
    "run-library": library.run_library,
    "ingest": catalogue.ingest,
    "verify": catalogue.verify,
    "normalize-dates": catalogue.normalize_dates,
    "clean": catalogue.clean,
    "publish-books": catalogue.publish_books,
    "merge-delivery": catalogue.merge_delivery,
    "sketch-branches": catalogue.sketch_branches,
    "reports": reports.batch_reports,
    "refresh-categories": reports.refresh_categories,
    "refresh-authors": reports.refresh_authors,
    "refresh-years": reports.refresh_years,
    "refresh-opening-stock": reports.refresh_opening_stock,
    "top-authors": reports.serve_top_authors,
    "book": serving.find_book,
    "books": serving.list_books,
    "stock": serving.find_stock,
    "import-snapshot": stock.import_snapshot,
    "export-snapshot": stock.export_snapshot,
    "rebuild-stock": stock.rebuild_stock,
    "rebase-stock": stock.rebase_stock,
    "merge-months": stock.merge_months,
    "compact-log": stock.compact_log,
    "word-count": words.count_folder,
    "intake": intake.start_intake,
    "intake-to-stock": intake.start_intake_to_stock,
    "live-stock": live_stock.start_from_snapshot,
    "live-stock-from-table": live_stock.start_from_table,
    "partitioned-stock": partitioned.start_partitioned_stock,
    "redrive": redrive.redrive,
    "serve-books": availability.start_book_serving,
    "decode-topic": messages.start_decoding,
    "dead-letters": messages.start_dead_letters,
    "archive-topic": messages.start_archive,
    "desk-to-stock": desk.start_desk_to_stock,
    "desk-loop": desk.start_desk_loop,
    "live-admission": desk.start_live_admission,
    "stock-alerts": availability.start_stock_alerts,
    "category-dashboard": availability.start_category_dashboard,
    "hourly-totals": circulation.start_hourly_totals,
    "weekly-charts": circulation.start_weekly_charts,
    "visits": circulation.start_visits,
    "drop-resends": circulation.start_resend_filter,
    "reminders": circulation.start_reminders,
    "live-books": files.start_books,
    "live-word-count": files.start_word_counts,
    "query": run_query,
}


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per entry in `COMMANDS`."""
    parser = argparse.ArgumentParser(
        prog="shelfstream", description="Library catalogue and stock jobs."
    )
    parser.add_argument(
        "--master", help="the Spark master; by default that of spark-submit"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_argument(subparser, parameter)
    return parser


def _add_argument(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    param_types = get_args(parameter.annotation) or (parameter.annotation,)
    option = "--" + parameter.name.replace("_", "-")
    if parameter.name == "name":
        queries = discover_queries()
        subparser.add_argument(
            "name",
            choices=list(queries),
            metavar="name",
            help="one of the queries below",
        )
        subparser.formatter_class = argparse.RawDescriptionHelpFormatter
        subparser.epilog = "\n".join(
            f"{name}\n    {inspect.getdoc(query)}" for name, query in queries.items()
        )
    elif parameter.default is inspect.Parameter.empty:
        subparser.add_argument(parameter.name)
    elif get_origin(parameter.annotation) is Sequence:
        subparser.add_argument(option, nargs="+", default=parameter.default)
    elif bool in param_types:
        subparser.add_argument(option, action="store_true")
    else:
        converter = date.fromisoformat if date in param_types else param_types[0]
        subparser.add_argument(option, type=converter, default=parameter.default)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print the first rows of its result."""
    args = vars(build_parser().parse_args(argv))
    spark_conf = dict(setting.split("=", 1) for setting in args.pop("conf"))
    spark = build_session(args.pop("master"), spark_conf)
    with short_lived_scratch(spark):
        result = COMMANDS[args.pop("command")](spark, **args)
        if isinstance(result, RunningJob):
            result = _wait_for_end_or_signal(result)
        result.show(truncate=40)


def _wait_for_end_or_signal(job: RunningJob) -> DataFrame:
    """Wait for the job to finish. On SIGINT or SIGTERM, stop it gracefully so it can still save its snapshot."""
    stop_requested = threading.Event()
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: stop_requested.set())
        for signum in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        return job.wait(until=stop_requested.is_set)
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)
