"""Sessionizes the live job's anomalies into bursts, allowing for late-arriving quotes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwatch.defaults import BAND_FACTOR, BURST_GAP_MS, MINUTE_MS
from tickwatch.feeds import Feed
from tickwatch.operators.episodes import directed_moves, merge_bursts, single_bursts
from tickwatch.operators.quotes import is_late
from tickwatch.scale.overlap import run_concurrently
from tickwatch.scale.scratch import cached
from tickwatch.sources.tables import AppendTable, Source
from tickwatch.streaming.feed import FeedJob
from tickwatch.streaming.intervals import Intervals

_BURSTS_SCHEMA = "code string, direction int, start_time bigint, end_time bigint, n bigint, total_change double"
_LATE_COUNTS_SCHEMA = "code string, n_too_late bigint"


class BurstJob(FeedJob):
    """Extends the live feed job to maintain a table of anomaly bursts.

    A late anomaly may extend a burst or merge two, so a burst stays open until no record within `lateness_ms`
    can affect it. Expiry is based on arrival time: with an event-time watermark, a single future-dated
    quote would close every burst. Anomalies beyond the allowed lateness are counted in `too_late`.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        feed: Feed,
        baselines: Source,
        intervals: Intervals = Intervals(),
        *,
        factor: float = BAND_FACTOR,
        gap_ms: int = BURST_GAP_MS,
        lateness_ms: int = 10 * MINUTE_MS,
        min_count: int = 2,
    ) -> None:
        super().__init__(spark, folder, feed, baselines, intervals, factor=factor)
        self._gap_ms = gap_ms
        self._lateness_ms = lateness_ms
        self._min_count = min_count
        self.too_late = AppendTable(spark, f"{folder}/too_late", _LATE_COUNTS_SCHEMA)
        self._closed = AppendTable(spark, f"{folder}/closed_bursts", _BURSTS_SCHEMA)
        self._open = self.state_table("open_bursts", _BURSTS_SCHEMA)

    def store_anomalies(
        self, anomalies: DataFrame, batch_id: int, watermark_ms: int
    ) -> None:
        is_too_late = is_late(self._lateness_ms)
        with cached(anomalies):
            late_counts = (
                directed_moves(anomalies)
                .filter(is_too_late)
                .groupBy("code")
                .agg(F.count("*").alias("n_too_late"))
            )
            run_concurrently(
                self.spark,
                lambda: self.anomalies.append(anomalies, batch_id),
                lambda: self.too_late.append(late_counts, batch_id),
                lambda: self._extend_bursts(
                    anomalies.filter(~is_too_late), batch_id, watermark_ms
                ),
            )

    def _extend_bursts(
        self, anomalies: DataFrame, batch_id: int, watermark_ms: int
    ) -> None:
        partial_bursts = single_bursts(anomalies).unionByName(
            self._open.read(before=batch_id)
        )
        is_closed = F.col("end_time") < watermark_ms - self._lateness_ms - self._gap_ms
        with cached(merge_bursts(partial_bursts, self._gap_ms)) as bursts:
            self._closed.append(
                bursts.filter(is_closed & (F.col("n") >= self._min_count)), batch_id
            )
            self._open.replace(bursts.filter(~is_closed), batch_id)

    def bursts(self) -> DataFrame:
        """Return the closed and open bursts as of the last completed batch."""
        batch_id = self._open.newest_version()
        open_bursts = self._open.read_version(batch_id).filter(
            F.col("n") >= self._min_count
        )
        return (
            open_bursts
            if batch_id is None
            else self._closed.read(through=batch_id).unionByName(open_bursts)
        )
