"""Streaming publisher that forwards vendor quotes to the feed's topic as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwatch.feeds import Feed
from tickwatch.jobs.intake import publish_quotes
from tickwatch.sources.topics import Topic
from tickwatch.streaming.runtime import StreamJob


class PublisherJob(StreamJob):
    """Publishes a stream of vendor quotes, filtered to the subscribed instruments."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        feed: Feed,
        subscriptions: DataFrame,
        topic: Topic,
    ) -> None:
        super().__init__(spark, folder)
        self._feed = feed
        self._subscriptions = subscriptions
        self._topic = topic

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        publish_quotes(
            batch_df,
            self._subscriptions,
            self._feed,
            self._topic,
            self.shared_load(batch_id),
        )
