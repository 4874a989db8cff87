"""Buffers micro-batches into complete arrival intervals, which are closed based on wall-clock time.

Price changes are computed per interval, so without buffering they would depend on trigger timing.
"""

from __future__ import annotations

import json
import time
import uuid
from abc import abstractmethod
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tickwatch.defaults import BATCH_MS, GRACE_MS
from tickwatch.functions.clock import interval_start
from tickwatch.scale.overlap import run_concurrently
from tickwatch.scale.scratch import cached
from tickwatch.sources.folders import Folder
from tickwatch.streaming.runtime import Pace, StreamJob

# Optional stream column: the time each record was read from its topic, if later than its arrival time.
READ_AT_COLUMN = "read_at"

# Sentinel greater than any arrival time.
MAX_TIMESTAMP_MS = 2**62

_PROGRESS_ENTRIES_TO_RETAIN = 16


def now_ms() -> int:
    """Return the wall-clock time in epoch milliseconds."""
    return time.time_ns() // 1_000_000


class IntervalProgress(NamedTuple):
    """The watermark before which intervals are closed (`horizon`) and the latest arrival (`newest`), in epoch ms."""

    horizon: int = -MAX_TIMESTAMP_MS
    newest: int = -MAX_TIMESTAMP_MS - 1


class ClosedIntervalBatch(NamedTuple):
    """Records from newly closed intervals (`complete`) and late records for already closed ones (`stragglers`)."""

    complete: DataFrame
    stragglers: DataFrame
    horizon: int


@dataclass(frozen=True)
class Intervals:
    """Epoch-aligned arrival intervals. Each closes `grace_ms` after its end to allow for lagging partitions."""

    length_ms: int = BATCH_MS
    grace_ms: int = GRACE_MS
    clock: Callable[[], int] = now_ms

    def advance(
        self,
        progress: IntervalProgress,
        max_arrival_ms: int | None = None,
        max_read_ms: int | None = None,
    ) -> IntervalProgress:
        """Return the updated progress given a micro-batch's latest arrival and read times (None if it is empty).

        While a job is catching up, read time replaces wall-clock time, since older records may still be pending. For
        the same reason, an idle stream never closes intervals after the one containing the latest record.
        """
        now = self.clock()
        if max_read_ms is not None and max_read_ms < now - self.length_ms:
            now = max_read_ms
        max_arrival_ms = (
            progress.newest
            if max_arrival_ms is None
            else max(progress.newest, max_arrival_ms)
        )
        if max_arrival_ms < progress.horizon:
            return progress
        watermark_ms = (
            min(now - self.grace_ms, max_arrival_ms + self.length_ms)
            // self.length_ms
            * self.length_ms
        )
        return IntervalProgress(max(progress.horizon, watermark_ms), max_arrival_ms)

    def is_straggler(self, progress: IntervalProgress) -> Column:
        """Return a predicate matching late records, read at or after the close of their interval."""
        arrival_ms = F.unix_millis("arrived_at")
        close_ms = (
            interval_start(arrival_ms, self.length_ms) + self.length_ms + self.grace_ms
        )
        return (arrival_ms < progress.horizon) | (
            F.unix_millis(READ_AT_COLUMN) >= close_ms
        )


class IntervalJob(StreamJob):
    """A job that buffers records until their interval closes, then processes each complete interval once.

    Spark does not trigger a micro-batch without input, so the stream also monitors a heartbeat directory. Writing
    a file with no records there triggers a batch, which lets an idle feed's remaining intervals close.
    """

    def __init__(
        self, spark: SparkSession, folder: str, intervals: Intervals, schema: StructType
    ) -> None:
        super().__init__(spark, folder)
        self.intervals = intervals
        self._held = self.state_table("open_interval", schema)
        self._state = Folder(spark, f"{self.folder}/state")
        self._state.make("heartbeats")
        self._state.make("progress")
        self._notes: list[str] = []
        self._is_live = False

    def decode(self, stream: DataFrame) -> DataFrame:
        """Add any columns in the job's schema that are missing from the stream."""
        return stream

    @abstractmethod
    def store(self, closed_batch: ClosedIntervalBatch, batch_id: int) -> None:
        """Process the closed intervals and late records emitted by a micro-batch."""

    def prepare(self, stream: DataFrame) -> DataFrame:
        read_at = F.col(
            READ_AT_COLUMN if READ_AT_COLUMN in stream.columns else "arrived_at"
        ).alias(READ_AT_COLUMN)
        records = self.decode(stream).select(*self._held.schema.names, read_at)
        return records.union(
            self.spark.readStream.schema(records.schema).json(
                self._state.child("heartbeats")
            )
        )

    def start(
        self, stream: DataFrame, trigger_policy: Pace = Pace.LIVE
    ) -> StreamingQuery:
        self._is_live = trigger_policy is Pace.LIVE
        self._stay_awake(self._progress())
        return super().start(stream, trigger_policy)

    def wake(self) -> bool:
        progress = self._progress()
        can_advance = self.intervals.advance(progress) != progress
        if can_advance:
            self._beat()
        return can_advance

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        prev_progress = self._progress(before=batch_id)
        arrival_ms = F.unix_millis("arrived_at")
        with cached(batch_df):
            max_arrival_ms, max_read_ms = batch_df.agg(
                F.max(arrival_ms), F.max(F.unix_millis(READ_AT_COLUMN))
            ).first()
            # Persist progress before any output, so a retry closes the same intervals even if the clock has advanced.
            self._note(
                f"progress/batch={batch_id}",
                json.dumps(
                    self.intervals.advance(prev_progress, max_arrival_ms, max_read_ms)
                ),
            )
            progress = self._progress(before=batch_id + 1)
            if max_arrival_ms is not None or progress != prev_progress:
                is_late = self.intervals.is_straggler(prev_progress)
                records = (
                    batch_df.filter(~is_late)
                    .drop(READ_AT_COLUMN)
                    .unionByName(self._held.read(before=batch_id))
                )
                closed_batch = ClosedIntervalBatch(
                    records.filter(arrival_ms < progress.horizon),
                    batch_df.filter(is_late),
                    progress.horizon,
                )
                run_concurrently(
                    self.spark,
                    lambda: self.store(closed_batch, batch_id),
                    lambda: self._held.replace(
                        records.filter(arrival_ms >= progress.horizon), batch_id
                    ),
                )
        self._stay_awake(progress)

    def _progress(self, before: int | None = None) -> IntervalProgress:
        batch_ids = [
            n
            for n in self._state.within("progress").numbers("batch")
            if before is None or n < before
        ]
        return (
            IntervalProgress(
                *json.loads(self._state.read_text(f"progress/batch={batch_ids[-1]}"))
            )
            if batch_ids
            else IntervalProgress()
        )

    def _stay_awake(self, progress: IntervalProgress) -> None:
        if self._is_live and progress.newest >= progress.horizon:
            self._beat()

    def _beat(self) -> None:
        self._note(f"heartbeats/{uuid.uuid4().hex}.json", "\n")

    def _note(self, name: str, text: str) -> None:
        """Write a small state file if it does not exist, and prune the oldest files written by this instance."""
        if self._state.has(name):
            return
        self._state.write_once(name, text)
        self._notes.append(name)
        if len(self._notes) > _PROGRESS_ENTRIES_TO_RETAIN:
            self._state.remove(self._notes.pop(0))
