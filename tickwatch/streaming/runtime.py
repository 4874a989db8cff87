"""Utilities for starting, monitoring and stopping streaming jobs."""

from __future__ import annotations

import uuid
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from enum import Enum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tickwatch.defaults import BATCH_MS
from tickwatch.scale.scratch import materialize, temporary_results
from tickwatch.scale.sizes import get_shuffle_partitions
from tickwatch.session import settings
from tickwatch.sources.folders import Folder
from tickwatch.sources.tables import SnapshotTable

_JOB_ID_FILE = "_job_id"
_POLL_SECONDS = 0.5
_MIN_STATE_PARTITIONS = 16

# Lets Spark coalesce a cached micro-batch to avoid writing one file per shuffle partition.
_COALESCE_CACHED_KEY = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"


class Pace(Enum):
    """Trigger settings that control when micro-batches run."""

    LIVE = {"processingTime": f"{BATCH_MS} milliseconds"}
    # Run a micro-batch as soon as input is available.
    EAGER = {"processingTime": "0 seconds"}
    # Process the input available at startup, then any time-based work that is due, and stop.
    BACKLOG = {"availableNow": True}


class StreamJob(ABC):
    """Base class for a streaming job that stores its checkpoint, state and (by default) output in one folder.

    After a failure, Spark replays the unfinished micro-batch with the same batch ID. To stay idempotent,
    `process` keys every write by that ID and reads state as it was before that batch.
    """

    output_mode = "append"
    # Set to True if `prepare` aggregates. Spark commits aggregation state only when the batch is computed,
    # so the batch is materialized once even if `process` skips all its writes as already completed.
    uses_state_store = False

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder)
        self.checkpoint = f"{folder}/checkpoint"
        job_folder = Folder(spark, self.folder)
        if job_folder.has(_JOB_ID_FILE) and not job_folder.has("checkpoint"):
            raise RuntimeError(
                f"{folder} has lost its checkpoint; start the job in a new folder"
            )
        job_folder.make("checkpoint")
        job_folder.write_once(_JOB_ID_FILE, uuid.uuid4().hex)
        self._id = job_folder.read_text(_JOB_ID_FILE)

    def shared_load(self, batch_id: int) -> str:
        """Return a load ID for the batch that is unique across jobs writing to the same table."""
        return f"{self._id}-{batch_id}"

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply transformations to the streaming DataFrame before `foreachBatch`."""
        return stream_df

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch of the prepared stream."""

    def wake(self) -> bool:
        """Request an extra micro-batch if time-based work is due, and return whether one was requested."""
        return False

    def start(self, stream_df: DataFrame, pace: Pace = Pace.LIVE) -> StreamingQuery:
        """Start the streaming query, resuming from the checkpoint if the job has run before."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Each streaming query has its own session, so this does not affect the caller's config.
            batch_df.sparkSession.conf.set(_COALESCE_CACHED_KEY, True)
            with temporary_results():
                self.process(
                    materialize(batch_df) if self.uses_state_store else batch_df,
                    batch_id,
                )

        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(process_batch)
        )
        with settings(self.spark, self._state_settings()):
            return (
                writer.option("checkpointLocation", self.checkpoint)
                .trigger(**pace.value)
                .start()
            )

    def state_table(self, name: str, schema: StructType | str) -> SnapshotTable:
        """Return a snapshot table that persists state between micro-batches.

        Unlike Spark's keyed state, a table does not force all of a hot instrument's rows through one task.
        """
        return SnapshotTable(self.spark, f"{self.folder}/state/{name}", schema, keep=8)

    def _state_settings(self) -> dict[str, str]:
        """Return config overrides that cap state store partitions at about one per core.

        Each state partition writes a file per batch, so the cap avoids creating thousands of small files.
        """
        if not self.uses_state_store:
            return {}
        max_partitions = max(
            self.spark.sparkContext.defaultParallelism, _MIN_STATE_PARTITIONS
        )
        return {
            "spark.sql.shuffle.partitions": str(
                min(max_partitions, get_shuffle_partitions(self.spark))
            )
        }


@contextmanager
def running(
    jobs: Mapping[StreamJob, DataFrame], pace: Pace = Pace.LIVE
) -> Iterator[list[StreamingQuery]]:
    """Run jobs concurrently on their input streams, yield their queries, and stop them all on exit."""
    with ExitStack() as stack:
        queries = []
        for job, stream_df in jobs.items():
            queries.append(job.start(stream_df, pace))
            stack.callback(queries[-1].stop)
        yield queries


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate, raising as soon as any of them fails."""
    active_queries = list(queries)
    while active_queries:
        active_queries = [
            query
            for query in active_queries
            if not query.awaitTermination(_POLL_SECONDS)
        ]


def run_jobs(jobs: Mapping[StreamJob, DataFrame], pace: Pace = Pace.LIVE) -> None:
    """Run jobs concurrently until they terminate. If one fails, stop the others and raise its error."""
    with running(jobs, pace) as queries:
        await_all(queries)
    if pace is Pace.BACKLOG:
        with running(
            {job: stream_df for job, stream_df in jobs.items() if job.wake()}, pace
        ) as queries:
            await_all(queries)
