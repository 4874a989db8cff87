"""Publish quotes to topics and quarantine invalid messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwatch.feeds import FOREX, STOCK, Feed, union_feeds
from tickwatch.operators.messages import (
    decode_messages,
    encode_messages,
    filter_rejected_messages,
)
from tickwatch.operators.subscriptions import filter_subscribed
from tickwatch.scale.scratch import cached
from tickwatch.sources.tables import Sink
from tickwatch.sources.topics import Topic

QUARANTINE_SCHEMA = "feed string not null, seq bigint not null, reason string not null, msg_key string, msg_value string"
QUARANTINE_COUNTS_SCHEMA = (
    "feed string not null, reason string not null, n_messages bigint not null"
)


def publish_quotes(
    vendor_quotes: DataFrame,
    subscriptions: DataFrame,
    feed: Feed,
    topic: Topic,
    load_id: str | None = None,
) -> None:
    """Publish all quotes for subscribed instruments to a topic. Validation is left to consumers."""
    subscribed_quotes = filter_subscribed(
        vendor_quotes, subscriptions, feed.message_format.key_field
    )
    topic.publish(encode_messages(subscribed_quotes, feed.message_format), load_id)


def quarantine(
    stock_messages: DataFrame,
    forex_messages: DataFrame,
    quarantine_sink: Sink,
    counts_sink: Sink,
    load_id: str,
) -> None:
    """Store messages rejected during decoding, unchanged for replay, and write counts by feed and reason."""
    rejected_messages = union_feeds(
        filter_rejected_messages(decode_messages(stock_messages, STOCK.message_format)),
        filter_rejected_messages(decode_messages(forex_messages, FOREX.message_format)),
    )
    with cached(rejected_messages):
        quarantine_sink.append(rejected_messages, load_id)
        counts_sink.append(
            rejected_messages.groupBy("feed", "reason").agg(
                F.count("*").alias("n_messages")
            ),
            load_id,
        )
