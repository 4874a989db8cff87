"""Ingestion plans that publish vendor quotes to topics and parse topic messages into typed quotes."""

from pyspark.sql import DataFrame, SparkSession

from tickwatch.defaults import LISTING_SKIP, LISTING_TAKE
from tickwatch.feeds import FOREX, STOCK, Feed
from tickwatch.jobs import intake
from tickwatch.operators.companies import extract_listing_records
from tickwatch.operators.messages import parse_messages, preview_batches
from tickwatch.operators.subscriptions import (
    extract_forex_pairs,
    build_stock_subscriptions,
)
from tickwatch.scale.scratch import new_scratch_path
from tickwatch.sources.dataset import derive_load_name, read_table, read_tables
from tickwatch.sources.tables import AppendTable
from tickwatch.sources.topics import FolderTopic


def publish_stock_quotes(
    spark: SparkSession,
    data_dir: str,
    *,
    skip: int = LISTING_SKIP,
    take: int | None = LISTING_TAKE,
    output: str | None = None,
) -> DataFrame:
    """Publish quotes for listed stocks as keyed JSON and return the topic's records."""
    quotes_df, lines_df = read_tables(spark, data_dir, "stock_quotes", "listing_lines")
    return _publish(
        quotes_df,
        build_stock_subscriptions(extract_listing_records(lines_df), skip, take),
        STOCK,
        data_dir,
        output,
    )


def publish_forex_quotes(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Publish quotes for subscribed currency pairs as keyed JSON and return the topic's records."""
    quotes_df, channels_df = read_tables(
        spark, data_dir, "forex_quotes", "forex_channels"
    )
    return _publish(
        quotes_df, extract_forex_pairs(channels_df), FOREX, data_dir, output
    )


def _publish(
    quotes: DataFrame,
    subscriptions: DataFrame,
    feed: Feed,
    data_dir: str,
    output: str | None,
) -> DataFrame:
    spark = quotes.sparkSession
    topic = FolderTopic(spark, output or new_scratch_path(spark, "topics"), feed.topic)
    intake.publish_quotes(
        quotes, subscriptions, feed, topic, derive_load_name(data_dir)
    )
    return topic.read().drop("arrived_at")


def parse_stock_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid stock messages into typed quotes."""
    return parse_messages(
        read_table(spark, data_dir, "stock_messages"), STOCK.message_format
    ).drop("arrived_at")


def parse_forex_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid forex messages into typed quotes, converting timestamps to epoch ms."""
    return parse_messages(
        read_table(spark, data_dir, "forex_messages"), FOREX.message_format
    ).drop("arrived_at")


def quarantine_messages(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Quarantine invalid messages from both feeds with a rejection reason and return the quarantine table."""
    output_dir = output or new_scratch_path(spark, "quarantine")
    quarantine_table = AppendTable(
        spark, f"{output_dir}/messages", intake.QUARANTINE_SCHEMA
    )
    counts_table = AppendTable(
        spark, f"{output_dir}/counts", intake.QUARANTINE_COUNTS_SCHEMA
    )
    message_dfs = read_tables(spark, data_dir, "stock_messages", "forex_messages")
    intake.quarantine(
        *message_dfs, quarantine_table, counts_table, derive_load_name(data_dir)
    )
    return quarantine_table.read()


def batch_preview(spark: SparkSession, data_dir: str, *, size: int = 10) -> DataFrame:
    """Return the first `size` messages of each stock batch for manual inspection."""
    return preview_batches(
        read_table(spark, data_dir, "stock_messages"), STOCK.message_format, size
    )
