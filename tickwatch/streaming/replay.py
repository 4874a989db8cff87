"""Replays stored tables through the streaming jobs, for backfills or testing against historical data."""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from tickwatch.functions.clock import EPOCH_DAY, arrival_date
from tickwatch.scale.ranges import with_range_index
from tickwatch.scale.sizes import ConfigurableLimit, estimate_input_bytes, is_small
from tickwatch.sources.folders import Folder, generate_staging_name
from tickwatch.streaming.intervals import MAX_TIMESTAMP_MS, Intervals
from tickwatch.streaming.runtime import Pace, StreamJob, running

DEFAULT_CHUNKS = 2

# Target bytes per core for a micro-batch. Large tables are split into more chunks so that each can be cached.
CHUNK_BYTES_PER_CORE = ConfigurableLimit("spark.tickwatch.replayBytesPerCore", 64 << 20)

_MAX_CHUNKS = 2_000
_MIN_ROWS_PER_FILE = 10_000
_SAMPLES_PER_CHUNK = 100


class Replay:
    """Range-partitions a table by time into at least `pieces` chunks and delivers them to a file stream in order.

    Ties on time are broken by `seq`, if present. With `by_day`, chunks are also split at arrival date
    boundaries. Rows are copied to `folder` unchanged, across enough files for a micro-batch to be read in
    parallel. A new replay on the same folder resumes where the previous one stopped.
    """

    # For jobs that wait for complete intervals. The clock is in the far future because all replayed data is historical.
    intervals = Intervals(clock=lambda: MAX_TIMESTAMP_MS)

    def __init__(
        self,
        df: DataFrame,
        folder: str,
        pieces: int = DEFAULT_CHUNKS,
        time: str = "arrived_at",
        by_day: bool = False,
    ) -> None:
        spark = df.sparkSession
        self._folder = Folder(spark, folder)
        self._folder.make("delivered")
        if not self._folder.has("waiting") and (n_rows := df.count()):
            self._write_pieces(df, n_rows, pieces, time, by_day)
        reader = spark.readStream.schema(df.schema).option(
            "recursiveFileLookup", "true"
        )
        self.stream = reader.parquet(self._folder.child("delivered"))

    def _write_pieces(
        self, df: DataFrame, n_rows: int, pieces: int, time: str, by_day: bool
    ) -> None:
        cores = df.sparkSession.sparkContext.defaultParallelism
        chunks_by_size = (
            estimate_input_bytes(df)
            // (cores * CHUNK_BYTES_PER_CORE.of(df.sparkSession))
            + 1
        )
        pieces = min(_MAX_CHUNKS, max(pieces, chunks_by_size))

        epoch_time = (
            F.unix_micros(time)
            if df.schema[time].dataType == TimestampType()
            else F.col(time)
        )
        seq = F.col("seq") if "seq" in df.columns else F.lit(0).cast("long")
        sort_key = F.struct(epoch_time.alias("instant"), seq.alias("seq"))
        chunked_df = with_range_index(
            df,
            "piece",
            sort_key,
            _estimate_chunk_boundaries(df.select(sort_key), n_rows, pieces),
            pieces,
        )
        if by_day:
            chunked_df = chunked_df.withColumn(
                "piece",
                F.unix_date(arrival_date()).cast("long") * _MAX_CHUNKS + F.col("piece"),
            )
        if not is_small(df):
            # Avoid small files: with unsorted input, each task would otherwise write a file for every chunk.
            chunked_df = chunked_df.hint("rebalance", "piece")

        staging_dir = generate_staging_name()
        rows_per_file = max(_MIN_ROWS_PER_FILE, n_rows // (pieces * cores) + 1)
        chunked_df.write.partitionBy("piece").option(
            "maxRecordsPerFile", rows_per_file
        ).parquet(self._folder.child(staging_dir))
        self._folder.rename(staging_dir, "waiting")

    def waiting(self) -> list[int]:
        """List the IDs of the pending chunks, in delivery order."""
        return self._folder.within("waiting").numbers("piece")

    def next_day(self) -> dt.date | None:
        """Return the arrival date of the next chunk in a `by_day` replay, or None if no chunks remain."""
        return next(
            (
                EPOCH_DAY + dt.timedelta(chunk_id // _MAX_CHUNKS)
                for chunk_id in self.waiting()
            ),
            None,
        )

    def deliver(self) -> bool:
        """Move the next chunk into the stream's source directory. Return False if there was none."""
        pending_chunks = self.waiting()
        if pending_chunks:
            self._folder.rename(
                f"waiting/piece={pending_chunks[0]}", f"delivered/{pending_chunks[0]}"
            )
        return bool(pending_chunks)


def _estimate_chunk_boundaries(keys_df: DataFrame, n_rows: int, pieces: int) -> Column:
    """Estimate the lower bound of each chunk after the first, using a sample of bounded size."""
    sample_df = keys_df.sample(min(1.0, _SAMPLES_PER_CHUNK * pieces / n_rows), seed=0)
    sorted_keys = sorted(key for (key,) in sample_df.collect())
    bounds = sorted(
        {
            sorted_keys[len(sorted_keys) * chunk_id // pieces]
            for chunk_id in range(1, pieces)
        }
    )
    return F.from_json(
        F.lit(json.dumps([bound.asDict() for bound in bounds])),
        "array<struct<instant:long,seq:long>>",
    )


def run_replay(
    jobs: Mapping[StreamJob, Replay],
    downstream: Mapping[StreamJob, DataFrame] | None = None,
) -> None:
    """Run jobs concurrently over the remaining chunks of their replays, one micro-batch per chunk.

    `downstream` jobs consume the output of those jobs and catch up after each chunk. If any job fails, all are
    stopped and its error is raised.
    """
    streams = {job: replay.stream for job, replay in jobs.items()} | dict(
        downstream or {}
    )
    with running(streams, Pace.EAGER) as queries:
        while True:
            for query in queries:
                query.processAllAvailable()
            if not any([replay.deliver() for replay in jobs.values()]) and not any(
                [job.wake() for job in streams]
            ):
                return


def run_replay_by_day(
    job: StreamJob, replay: Replay, on_day_boundary: Callable[[dt.date], None]
) -> None:
    """Run a job over a `by_day` replay, calling `on_day_boundary` before and after each day that has input.

    The callback receives the date that is starting, once the job has written all earlier arrivals and no later ones.
    """
    with running({job: replay.stream}, Pace.EAGER) as [query]:
        query.processAllAvailable()
        while (day := replay.next_day()) is not None:
            on_day_boundary(day)
            while (replay.next_day() == day and replay.deliver()) or job.wake():
                query.processAllAvailable()
            on_day_boundary(day + dt.timedelta(1))
        if job.wake():
            query.processAllAvailable()
