"""Deduplicates redelivered messages in a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwatch import schemas
from tickwatch.defaults import REDELIVERY_MS
from tickwatch.operators.redeliveries import first_deliveries, sightings_of
from tickwatch.scale.joins import skew_safe_join
from tickwatch.scale.scratch import cached
from tickwatch.sources.tables import AppendTable
from tickwatch.streaming.runtime import StreamJob

_DEDUP_STATE_SCHEMA = "content binary, last_seen_us bigint"
_UNTIL_SEPARATOR = "-until-"


class MessageDeduplicationJob(StreamJob):
    """Drops a message if an identical one, whether kept or dropped, arrived at most `ttl_ms` before it.

    Unlike with dropDuplicatesWithinWatermark, every duplicate refreshes the TTL. Each batch writes its message
    digests once, to a load whose ID includes the batch's latest arrival time. Later batches join against only
    the loads still within the TTL, and expired loads are evicted.
    """

    def __init__(
        self, spark: SparkSession, folder: str, ttl_ms: int = REDELIVERY_MS
    ) -> None:
        super().__init__(spark, folder)
        self._memory_ms = ttl_ms
        self.kept = AppendTable(spark, f"{folder}/kept", schemas.MESSAGES)
        self.seen = AppendTable(spark, f"{folder}/state/seen", _DEDUP_STATE_SCHEMA)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        arrival_us = F.unix_micros("arrived_at")
        min_arrival_us, max_arrival_us = batch_df.agg(
            F.min(arrival_us), F.max(arrival_us)
        ).first()
        if max_arrival_us is None:
            return
        current_load = f"{batch_id}{_UNTIL_SEPARATOR}{max_arrival_us}"
        prior_loads = {
            load: int(load.partition(_UNTIL_SEPARATOR)[2])
            for load in self.seen.loads()
            if load != current_load
        }
        active_loads = [
            load
            for load, end_us in prior_loads.items()
            if end_us >= min_arrival_us - self._memory_ms * 1000
        ]
        with cached(sightings_of(batch_df, self._memory_ms)) as occurrences:
            self.seen.append(occurrences, current_load)
            matches = skew_safe_join(
                self.seen.read_loads(active_loads),
                self.seen.read_loads([current_load]),
                "content",
                "left_semi",
            )
            all_occurrences = occurrences.unionByName(matches, allowMissingColumns=True)
            self.kept.append(
                first_deliveries(all_occurrences, self._memory_ms), batch_id
            )
        self.seen.discard(prior_loads.keys() - active_loads)
