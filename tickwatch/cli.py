"""Detect anomalies in stock and currency quotes."""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import json
from collections.abc import Callable, Sequence
from pathlib import Path
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession

from tickwatch.defaults import (
    BAND_FACTOR,
    BATCH_MS,
    GRACE_MS,
    LISTING_SKIP,
    LISTING_TAKE,
    MARKET_ZONE,
    MIN_SAMPLES,
)
from tickwatch.feeds import FEEDS, STOCK, Feed
from tickwatch.functions.clock import midnight_ms
from tickwatch.jobs.listing import upsert_listing
from tickwatch.operators import bubbles, charts
from tickwatch.operators.companies import extract_listing_records
from tickwatch.operators.subscriptions import (
    extract_forex_pairs,
    build_stock_subscriptions,
)
from tickwatch.plans.catalog import get_all_plans
from tickwatch.session import build_session
from tickwatch.sources.chart_json import write_json_objects, write_json_series
from tickwatch.sources.database import Database
from tickwatch.sources.dataset import TABLE_SCHEMAS, read_table, read_tables
from tickwatch.sources.dated import read_rows_after
from tickwatch.sources.tables import AppendTable
from tickwatch.sources.text import read_numbered_lines
from tickwatch.sources.topics import FolderTopic, KafkaTopic, Topic
from tickwatch.streaming.intervals import Intervals
from tickwatch.streaming.publisher import PublisherJob
from tickwatch.streaming.runtime import Pace, run_jobs
from tickwatch.streaming.view import VIEW_LOG, BatchView
from tickwatch.system import System

Command = Callable[[SparkSession, argparse.Namespace], None]


def _read_database(file: str) -> Database:
    return Database(**json.loads(Path(file).read_text()))


def _count_or_all(text: str) -> int | None:
    return None if text == "all" else int(text)


# CLI argument converters for the keyword parameters of plans, keyed by type annotation.
_PARAMETER_TYPES = {
    str: str,
    str | None: str,
    int: int,
    int | None: _count_or_all,
    float: float,
    dt.datetime: dt.datetime.fromisoformat,
    Database | None: _read_database,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command in the given Spark session, or in a new one if none is provided."""
    arguments = _build_parser().parse_args(argv)
    arguments.command(spark or build_session(arguments.master), arguments)


def load_listing(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Upsert the exchange's listing file into the company table."""
    upsert_listing(
        read_numbered_lines(spark, arguments.file),
        _create_system(spark, arguments).companies(),
    )


def import_history(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Bootstrap an installation with stock prices, anomalies, baselines and companies from a data directory."""
    system = _create_system(spark, arguments)
    system.import_history(
        *read_tables(
            spark, arguments.data, "stock_prices", "stock_anomalies", "companies"
        )
    )
    system.import_baselines(
        STOCK, read_table(spark, arguments.data, "stock_distributions")
    )


def publish(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Publish quotes for subscribed instruments as Parquet files arrive in a landing directory."""
    feed = FEEDS[arguments.feed]
    lines = read_numbered_lines(spark, arguments.subscriptions)
    if feed is STOCK:
        subscriptions = build_stock_subscriptions(
            extract_listing_records(lines), arguments.skip, arguments.take
        )
    else:
        subscriptions = extract_forex_pairs(lines.toDF("channel_no", "channel"))
    quotes = spark.readStream.schema(TABLE_SCHEMAS[f"{feed.name}_quotes"]).parquet(
        arguments.quotes
    )
    job_dir = f"{arguments.root}/publishers/{feed.name}"
    run_jobs(
        {
            PublisherJob(
                spark, job_dir, feed, subscriptions, _topic(spark, feed, arguments)
            ): quotes
        },
        arguments.pace,
    )


def consume(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Consume the topics concurrently, storing prices and anomalies."""
    intervals = Intervals(arguments.interval_ms, arguments.grace_ms)
    topics = _create_topics(spark, arguments)
    views = {feed: _create_view(spark, feed, arguments) for feed in topics}
    _create_system(spark, arguments).consume(
        topics, arguments.pace, intervals, arguments.factor, views
    )


def warn(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Monitor the topics and store a warning when an instrument makes two anomalous moves in the same direction."""
    _create_system(spark, arguments).warn(
        _create_topics(spark, arguments), arguments.pace, arguments.factor
    )


def refresh(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Refit a feed's baselines from its stored prices. Intended to run nightly."""
    run_time = arguments.run_time or dt.datetime.now(dt.UTC)
    _create_system(spark, arguments).refresh(
        FEEDS[arguments.feed], run_time, arguments.min_samples
    )


def upkeep(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Compact each completed date partition of a feed's tables into a few sorted files. Intended to run nightly."""
    cutoff_date = arguments.before or dt.datetime.now(ZoneInfo(MARKET_ZONE)).date()
    _create_system(spark, arguments).upkeep(FEEDS[arguments.feed], cutoff_date)


def reconcile(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Reconcile a feed's tables with a rebuild from its topic, store mismatched ticks and print alert counts."""
    feed = FEEDS[arguments.feed]
    differences = _create_system(spark, arguments).reconcile(
        feed, _topic(spark, feed, arguments).read(), arguments.factor
    )
    differences.read().groupBy("status", "alert").count().orderBy(
        "status", "alert"
    ).show()


def overview(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Write the anomalies since a given date and their bubble chart summary as JSON."""
    system = _create_system(spark, arguments)
    recent_anomalies = read_rows_after(
        system.anomalies(FEEDS[arguments.feed]),
        midnight_ms(arguments.since_date, arguments.zone),
    )
    anomalies = bubbles.above_intensity(recent_anomalies, arguments.intensity)
    summary = bubbles.bubble_summary(anomalies, system.companies().read())
    write_json_objects(anomalies, f"{arguments.output}/anomalies")
    write_json_objects(summary.orderBy("name"), f"{arguments.output}/bubbles")


def chart(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Write one instrument's price series and anomaly flags as JSON."""
    system = _create_system(spark, arguments)
    feed = FEEDS[arguments.feed]
    prices = charts.filter_by_ticker(system.prices(feed).read(), arguments.code)
    anomalies = charts.filter_by_ticker(system.anomalies(feed).read(), arguments.code)
    write_json_series(
        charts.build_price_series(prices, arguments.price), f"{arguments.output}/series"
    )
    write_json_objects(
        charts.build_anomaly_flags(anomalies).drop("code"), f"{arguments.output}/flags"
    )


def run(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run a built-in plan on a data directory."""
    options = {
        name: getattr(arguments, name) for name in _get_plan_options(arguments.plan)
    }
    result = arguments.plan(spark, arguments.data, **options)
    if arguments.save:
        result.write.parquet(arguments.save)
    else:
        result.show(arguments.show, truncate=40)


def _create_system(spark: SparkSession, arguments: argparse.Namespace) -> System:
    return System(spark, arguments.root, arguments.database)


def _topic(spark: SparkSession, feed: Feed, arguments: argparse.Namespace) -> Topic:
    if arguments.kafka:
        return KafkaTopic(
            spark, name=feed.topic, **json.loads(arguments.kafka.read_text())
        )
    return FolderTopic(spark, f"{arguments.root}/topics", feed.topic)


def _create_topics(
    spark: SparkSession, arguments: argparse.Namespace
) -> dict[Feed, Topic]:
    return {
        FEEDS[name]: _topic(spark, FEEDS[name], arguments)
        for name in arguments.feed or FEEDS
    }


def _create_view(
    spark: SparkSession, feed: Feed, arguments: argparse.Namespace
) -> BatchView | None:
    if arguments.view_log:
        return BatchView(
            AppendTable(spark, f"{arguments.view_log}/{feed.name}", VIEW_LOG)
        )
    return BatchView() if arguments.view else None


def _get_plan_options(plan: Callable[..., DataFrame]) -> dict[str, inspect.Parameter]:
    parameters = inspect.signature(plan, eval_str=True).parameters
    return {
        name: parameter
        for name, parameter in parameters.items()
        if parameter.kind is parameter.KEYWORD_ONLY
        and parameter.annotation in _PARAMETER_TYPES
    }


def _add_documented_subparser(
    subparsers: argparse.Action, name: str, function: Callable
) -> argparse.ArgumentParser:
    description = inspect.getdoc(function)
    return subparsers.add_parser(
        name,
        help=description.splitlines()[0].replace("%", "%%"),
        description=description,
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tickwatch", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default the one given to spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        command: Command,
        *,
        uses_tables: bool = True,
        uses_topics: bool = False,
        is_streaming: bool = True,
    ) -> Callable:
        subparser = _add_documented_subparser(
            subparsers, command.__name__.replace("_", "-"), command
        )
        subparser.set_defaults(command=command)
        add_arg = subparser.add_argument
        add_arg("--root", required=True, help="folder of the installation")
        if uses_tables:
            add_arg(
                "--database",
                type=_read_database,
                metavar="FILE",
                help="JSON with a JDBC url and options",
            )
        if uses_topics:
            add_arg(
                "--kafka",
                type=Path,
                metavar="FILE",
                help="JSON with servers and options; default: folders",
            )
        if uses_topics and is_streaming:
            trigger_kwargs = {
                "dest": "pace",
                "const": Pace.BACKLOG,
                "default": Pace.LIVE,
            }
            add_arg(
                "--backlog",
                action="store_const",
                help="handle what is there now, then stop",
                **trigger_kwargs,
            )
        return add_arg

    add_arg = add_command(load_listing)
    add_arg("file", help="CSV with the header Symbol,Name,Sector,Industry")

    add_arg = add_command(import_history)
    add_arg("data", help="folder with one <table>.parquet per table")

    add_arg = add_command(publish, uses_tables=False, uses_topics=True)
    add_arg("feed", choices=FEEDS)
    add_arg("--quotes", required=True, help="folder in which the vendor's quotes land")
    add_arg(
        "--subscriptions",
        required=True,
        help="the listing CSV for stocks; one channel per line for forex",
    )
    add_arg(
        "--skip",
        type=int,
        default=LISTING_SKIP,
        help="listed stocks to pass over; default: %(default)s",
    )
    add_arg(
        "--take",
        type=_count_or_all,
        default=LISTING_TAKE,
        help="stocks to publish, or all; default: %(default)s",
    )

    add_arg = add_command(consume, uses_topics=True)
    add_arg("--feed", choices=FEEDS, action="append", help="default: both")
    add_arg(
        "--factor",
        type=float,
        default=BAND_FACTOR,
        help="half-width of the band, in standard deviations",
    )
    add_arg(
        "--interval-ms",
        type=int,
        default=BATCH_MS,
        help="length of the intervals that quotes are differenced in",
    )
    add_arg(
        "--grace-ms",
        type=int,
        default=GRACE_MS,
        help="how long after its end an interval closes",
    )
    add_arg(
        "--view",
        action="store_true",
        help="print the first parsed, differenced and flagged rows of each batch",
    )
    add_arg(
        "--view-log",
        metavar="PATH",
        help="append those rows to a table per feed instead",
    )

    add_arg = add_command(warn, uses_topics=True)
    add_arg("--feed", choices=FEEDS, action="append", help="default: both")
    add_arg(
        "--factor",
        type=float,
        default=BAND_FACTOR,
        help="half-width of the band, in standard deviations",
    )

    add_arg = add_command(refresh)
    add_arg("feed", choices=FEEDS)
    add_arg(
        "--run-time",
        type=dt.datetime.fromisoformat,
        help="ISO 8601 with an offset; default: now",
    )
    add_arg("--min-samples", type=int, default=MIN_SAMPLES)

    add_arg = add_command(upkeep)
    add_arg("feed", choices=FEEDS)
    add_arg(
        "--before",
        type=dt.date.fromisoformat,
        help="first day to leave alone; default: today",
    )

    add_arg = add_command(reconcile, uses_topics=True, is_streaming=False)
    add_arg("feed", choices=FEEDS)
    add_arg(
        "--factor",
        type=float,
        default=BAND_FACTOR,
        help="half-width of the band, in standard deviations",
    )

    add_arg = add_command(overview)
    add_arg("since_date", help="YYYY-MM-DD")
    add_arg("--feed", choices=FEEDS, default=STOCK.name)
    add_arg("--intensity", type=float, default=BAND_FACTOR)
    add_arg("--zone", default=MARKET_ZONE)
    add_arg("--output", required=True)

    add_arg = add_command(chart)
    add_arg("code")
    add_arg("--feed", choices=FEEDS, default=STOCK.name)
    add_arg(
        "--price", choices=["bid_price", "mid_price", "ask_price"], default="ask_price"
    )
    add_arg("--output", required=True)

    _add_plan_subparsers(_add_documented_subparser(subparsers, "run", run))
    return parser


def _add_plan_subparsers(parser: argparse.ArgumentParser) -> None:
    subparsers = parser.add_subparsers(required=True, metavar="PLAN")
    for name, plan in get_all_plans().items():
        subparser = _add_documented_subparser(subparsers, name, plan)
        subparser.set_defaults(command=run, plan=plan)
        add_arg = subparser.add_argument
        add_arg(
            "--data",
            required=True,
            help="folder with one <table>.parquet per table, or root of an installation",
        )
        add_arg(
            "--save",
            metavar="PATH",
            help="write the whole result as Parquet instead of showing it",
        )
        add_arg("--show", type=int, default=20, metavar="ROWS")
        for key, parameter in _get_plan_options(plan).items():
            converter = _PARAMETER_TYPES[parameter.annotation]
            add_arg(
                f"--{key.replace('_', '-')}",
                type=converter,
                default=parameter.default,
                help="default: %(default)s",
            )
