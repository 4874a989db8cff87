"""End-to-end job that stores prices, refits baselines nightly and detects anomalies, from a cold start."""

from __future__ import annotations

import datetime as dt
import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwatch import schemas
from tickwatch.defaults import BAND_FACTOR, MARKET_ZONE, MIN_SAMPLES
from tickwatch.functions.clock import EPOCH_DAY, arrival_date
from tickwatch.functions.moments import MOMENTS_TYPE
from tickwatch.operators.baselines import merge_summaries, summarize_changes
from tickwatch.operators.changes import compute_batch_changes
from tickwatch.operators.detection import detect_against_moments
from tickwatch.scale.overlap import run_concurrently
from tickwatch.scale.scratch import cached
from tickwatch.sources.dated import ArrivalDatePartitionedTable
from tickwatch.sources.tables import AppendTable, SnapshotTable
from tickwatch.streaming.intervals import IntervalJob, Intervals, ClosedIntervalBatch

_BASELINES_SCHEMA = f"code string not null, moments {MOMENTS_TYPE}"
_ANOMALIES_SCHEMA = """
    seq bigint not null, time bigint not null, code string not null,
    percent_change double, n_baseline bigint, num_of_std_away double
"""


class DailyCycleJob(IntervalJob):
    """Processes a stream of cleaned quotes without requiring existing prices or baselines.

    The first batch of each arrival date refits the baselines from the stored prices and writes them as a full
    snapshot, versioned by epoch day, before scoring. Refits are incremental and read only the date partitions
    added since the previous refit. Quotes that arrive after their interval has closed go to `stragglers`.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        intervals: Intervals = Intervals(),
        *,
        factor: float = BAND_FACTOR,
        min_samples: int = MIN_SAMPLES,
        zone: str = MARKET_ZONE,
    ) -> None:
        super().__init__(spark, folder, intervals, schemas.QUOTES)
        self._factor = factor
        self._min_samples = min_samples
        self._zone = zone
        self.prices = ArrivalDatePartitionedTable(
            spark, f"{folder}/prices", schemas.LIVE_STOCK_PRICES, zone
        )
        self.baselines = SnapshotTable(spark, f"{folder}/baselines", _BASELINES_SCHEMA)
        self.anomalies = AppendTable(spark, f"{folder}/anomalies", _ANOMALIES_SCHEMA)
        self.stragglers = AppendTable(spark, f"{folder}/stragglers", schemas.QUOTES)

    def store(self, closed_batch: ClosedIntervalBatch, batch_id: int) -> None:
        run_concurrently(
            self.spark,
            lambda: self._store_moves(closed_batch.complete, batch_id),
            lambda: self.stragglers.append(closed_batch.stragglers, batch_id),
        )

    def _store_moves(self, quotes: DataFrame, batch_id: int) -> None:
        changes = compute_batch_changes(quotes, self.intervals.length_ms).select(
            *self.prices.schema.names
        )
        with cached(
            changes.withColumn("arrival_date", arrival_date(self._zone))
        ) as prices:
            self.prices.append(prices, batch_id)
            epoch_days = sorted(
                prices.agg(F.collect_set(F.unix_date("arrival_date"))).first()[0]
            )
            if not epoch_days:
                return
            daily_baselines = functools.reduce(
                DataFrame.unionByName, map(self._baselines_of, epoch_days)
            )
            join_keys = ["code", "arrival_date"]
            anomalies = detect_against_moments(
                prices, daily_baselines, join_keys, self._factor, self._min_samples
            )
            self.anomalies.append(anomalies, batch_id)

    def _baselines_of(self, epoch_day: int) -> DataFrame:
        """Return baselines over all prices that arrived before `epoch_day`, refitting them if needed."""
        last_refit_day = self.baselines.newest_version(before=epoch_day + 1)
        date = EPOCH_DAY + dt.timedelta(epoch_day)
        if last_refit_day != epoch_day:
            start_date = (
                None
                if last_refit_day is None
                else EPOCH_DAY + dt.timedelta(last_refit_day)
            )
            new_prices = self.prices.read(start_date, before=date)
            summaries = merge_summaries(
                self.baselines.read_version(last_refit_day),
                summarize_changes(new_prices),
            )
            self.baselines.replace(summaries, version=epoch_day)
        return self.baselines.read_version(epoch_day).withColumn(
            "arrival_date", F.lit(date)
        )
