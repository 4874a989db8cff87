"""Online anomaly detection against incrementally updated baselines, with no scheduled refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwatch.defaults import BAND_FACTOR, MIN_SAMPLES
from tickwatch.functions.moments import MOMENTS_TYPE
from tickwatch.operators.baselines import (
    merge_summaries,
    summarize_changes,
    with_earlier_moments,
)
from tickwatch.operators.detection import detect_against_moments
from tickwatch.scale.scratch import cached
from tickwatch.sources.tables import AppendTable
from tickwatch.streaming.runtime import StreamJob

_PROCESSING_TIME_COLUMN = "processing_time"
_TOTALS_SCHEMA = f"code string, moments {MOMENTS_TYPE}"
_ANOMALIES_SCHEMA = "processing_time timestamp, code string, percent_change double, n_baseline bigint, num_of_std_away double"


class OnlineAnomaliesJob(StreamJob):
    """Scores each price row against all changes for the same code with a strictly earlier processing_time.

    State holds two summaries per code: one for the latest timestamp, which may receive more rows in the next
    batch, and one for all earlier timestamps.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        factor: float = BAND_FACTOR,
        min_samples: int = MIN_SAMPLES,
    ) -> None:
        super().__init__(spark, folder)
        self._factor = factor
        self._min_samples = min_samples
        self.anomalies = AppendTable(spark, f"{folder}/anomalies", _ANOMALIES_SCHEMA)
        self._totals = self.state_table(
            "totals", f"{_PROCESSING_TIME_COLUMN} timestamp, {_TOTALS_SCHEMA}"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(_PROCESSING_TIME_COLUMN, "code", "percent_change")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        keys = ["code", _PROCESSING_TIME_COLUMN]
        summaries = merge_summaries(
            self._totals.read(before=batch_id),
            summarize_changes(batch_df, _PROCESSING_TIME_COLUMN),
            keys,
        )
        with cached(
            with_earlier_moments(summaries, _PROCESSING_TIME_COLUMN)
        ) as running_summaries:
            baselines = running_summaries.filter(
                F.isnotnull(_PROCESSING_TIME_COLUMN)
            ).withColumn("moments", F.col("earlier"))
            anomalies = detect_against_moments(
                batch_df, baselines, keys, self._factor, self._min_samples
            )
            self.anomalies.append(anomalies, batch_id)
            self._totals.replace(_compact_summaries(running_summaries), batch_id)


def _compact_summaries(running_summaries: DataFrame) -> DataFrame:
    """Keep each code's latest summary and roll up earlier ones under a null timestamp, which sorts first."""
    latest = F.struct(_PROCESSING_TIME_COLUMN, "moments")
    earlier = F.struct(
        F.lit(None).cast("timestamp").alias(_PROCESSING_TIME_COLUMN),
        F.col("earlier").alias("moments"),
    )
    per_code_df = running_summaries.groupBy("code").agg(
        F.max_by(F.array(earlier, latest), _PROCESSING_TIME_COLUMN).alias("parts")
    )
    return per_code_df.select("code", F.inline("parts")).filter(F.isnotnull("moments"))
