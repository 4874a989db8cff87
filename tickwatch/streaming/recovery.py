"""Fault injection for the live job: fail it mid-batch, then restart it to exercise recovery."""

from __future__ import annotations

from typing import Self

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from tickwatch.feeds import Feed
from tickwatch.sources.tables import Sink, Source
from tickwatch.streaming.feed import FeedJob
from tickwatch.streaming.replay import Replay, run_replay


class FailingSink:
    """A sink wrapper that simulates an outage after a given number of writes."""

    def __init__(self, table: Sink, fail_after_writes: int) -> None:
        self._table = table
        self._writes_left = fail_after_writes
        self.has_struck = False

    def create(self) -> Self:
        """Create the table if it does not exist."""
        self._table.create()
        return self

    def read(self) -> DataFrame:
        """Return the rows written before the outage."""
        return self._table.read()

    def append(self, df: DataFrame, load: int | str | None = None) -> None:
        """Append rows, or raise ConnectionError once the write limit is reached."""
        if self._writes_left == 0:
            self.has_struck = True
            raise ConnectionError(f"planned outage at load {load}")
        self._writes_left -= 1
        self._table.append(df, load)


def simulate_failure_and_recovery(
    spark: SparkSession,
    folder: str,
    feed: Feed,
    baselines: Source,
    replay: Replay,
    stop_at_batch: int,
) -> FeedJob:
    """Fail the job between a batch's price and anomaly writes, then restart it and run it to completion.

    The failure occurs at `stop_at_batch`, or earlier if no input would be left by then. It is skipped only if the
    replay has fewer than two chunks left. The restarted job shares state with the failed one only through `folder`.
    """
    restarted_job = FeedJob(spark, folder, feed, baselines, replay.intervals)
    max_failure_batch = len(replay.waiting()) - 2
    if max_failure_batch >= 0:
        failing_sink = FailingSink(
            restarted_job.anomalies, min(stop_at_batch, max_failure_batch)
        )
        try:
            run_replay(
                {
                    FeedJob(
                        spark,
                        folder,
                        feed,
                        baselines,
                        replay.intervals,
                        anomalies=failing_sink,
                    ): replay
                }
            )
        except StreamingQueryException:
            if not failing_sink.has_struck:
                raise
        else:
            raise RuntimeError("the job ran to its end without meeting the outage")
    run_replay({restarted_job: replay})
    return restarted_job
