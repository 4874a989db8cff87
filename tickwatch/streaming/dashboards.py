"""Streaming aggregations over anomalies. Spark manages their state and partially aggregates before the shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwatch.defaults import BAND_FACTOR, MARKET_ZONE, MINUTE_MS
from tickwatch.functions.clock import market_date
from tickwatch.operators.bubbles import above_intensity, bubble_axes
from tickwatch.operators.companies import with_company
from tickwatch.operators.episodes import directed_moves
from tickwatch.sources.folders import Folder
from tickwatch.sources.tables import AppendTable, KeyedTable, Source, create_empty_df
from tickwatch.streaming.runtime import StreamJob

_BUBBLES_SCHEMA = """
    trade_date date, name string, x double, y double, z bigint, last_time bigint,
    company_name string, industry string
"""
_WINDOWS_SCHEMA = (
    "code string, window_start bigint, n_up bigint, n_down bigint, total_change double"
)


class LiveBubblesJob(StreamJob):
    """Upserts one bubble chart row per trade date and code. Accepts out-of-order and arbitrarily late anomalies."""

    output_mode = "update"
    uses_state_store = True

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        companies: Source,
        intensity: float = BAND_FACTOR,
        zone: str = MARKET_ZONE,
    ) -> None:
        super().__init__(spark, folder)
        self._companies = companies
        self._intensity = intensity
        self._zone = zone
        self.bubbles = KeyedTable(
            spark, f"{folder}/bubbles", _BUBBLES_SCHEMA, ["trade_date", "name"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            above_intensity(stream, self._intensity)
            .groupBy(
                market_date("time", self._zone).alias("trade_date"),
                F.col("code").alias("name"),
            )
            .agg(*bubble_axes(), F.max("time").alias("last_time"))
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.bubbles.merge(
            with_company(batch_df, self._companies.read(), "name"), version=batch_id
        )


class SlidingPressureJob(StreamJob):
    """Writes the sliding windows in which a code's up and down move counts differ by at least `min_imbalance`.

    A window is finalized once the watermark, which trails the latest anomaly by `lateness_ms`, reaches its end.
    """

    uses_state_store = True

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        window_ms: int = 5 * MINUTE_MS,
        slide_ms: int = MINUTE_MS,
        min_imbalance: int = 3,
        lateness_ms: int = 10 * MINUTE_MS,
    ) -> None:
        super().__init__(spark, folder)
        self._window, self._slide, self._lateness = (
            f"{ms} milliseconds" for ms in (window_ms, slide_ms, lateness_ms)
        )
        self._min_imbalance = min_imbalance
        self.finished = AppendTable(spark, f"{folder}/windows", _WINDOWS_SCHEMA)

    def prepare(self, stream: DataFrame) -> DataFrame:
        moves = directed_moves(stream).withColumn("instant", F.timestamp_millis("time"))
        is_up = (F.col("direction") > 0).cast("int")
        windows = (
            moves.withWatermark("instant", self._lateness)
            .groupBy("code", F.window("instant", self._window, self._slide))
            .agg(F.sum(is_up), F.sum(1 - is_up), F.sum("percent_change"))
        )
        return self._leaning(windows)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.finished.append(batch_df, batch_id)

    def unfinished(self) -> DataFrame:
        """Read the open windows that currently meet the imbalance threshold from the state store."""
        if not Folder(self.spark, f"{self.checkpoint}/commits").names():
            return create_empty_df(self.spark, self.finished.schema)
        state_df = self.spark.read.format("statestore").load(self.checkpoint)
        sums = F.col("value").cast(
            "struct<n_up: bigint, n_down: bigint, total_change: double>"
        )
        return self._leaning(
            state_df.withColumn("sums", sums).select("key.code", "key.window", "sums.*")
        )

    def _leaning(self, windows: DataFrame) -> DataFrame:
        renamed_df = windows.toDF("code", "window", "n_up", "n_down", "total_change")
        imbalanced_df = renamed_df.filter(
            F.abs(F.col("n_up") - F.col("n_down")) >= self._min_imbalance
        )
        return imbalanced_df.withColumn(
            "window_start", F.unix_millis("window.start")
        ).select(*self.finished.schema.names)
