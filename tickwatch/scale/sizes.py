"""Size thresholds for choosing between a standard and a skew-safe plan. They never affect results."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class ConfigurableLimit:
    """An integer limit that can be overridden through the Spark config entry `key`."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the session's configured value, or the default if it is unset."""
        return int(spark.conf.get(self.key, str(self.default)))


# One task sorts input of this size in under a second, so hot key detection and materialization are skipped.
SMALL_BYTES = ConfigurableLimit("spark.tickwatch.smallBytes", 2 << 20)

# A lookup table is broadcast only if its source files are no larger than this.
BROADCAST_BYTES = ConfigurableLimit("spark.tickwatch.broadcastBytes", 16 << 20)

# Broadcast threshold for the hot key rows of a lookup table that is too large to broadcast in full.
HOT_BROADCAST_BYTES = ConfigurableLimit("spark.tickwatch.hotBroadcastBytes", 16 << 20)

# Minimum number of rows per slice when splitting a hot key.
MIN_SLICE_ROWS = ConfigurableLimit("spark.tickwatch.minSliceRows", 16_384)

# Target row count for a task that sorts wide rows several times.
SORTED_ROWS_PER_TASK = ConfigurableLimit("spark.tickwatch.sortedRowsPerTask", 200_000)

# Caps the number of broadcast slice boundaries, carry-over values and hot keys, regardless of input size.
_MAX_SLICES = 65_536
SLICES_PER_PARTITION = 4

# Stored rows are narrower than this, so dividing a byte size by it underestimates the row count.
_WIDE_ROW_BYTES = 256

# Sampling must detect groups of this many rows, even if the input is very large or of unknown size.
_MAX_SKEW_THRESHOLD_ROWS = 250_000


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total size of a DataFrame's sources from plan statistics, without running a job.

    A cached DataFrame counts as a source. Spark reports the maximum possible size for a source of unknown
    size, such as a database table.
    """
    leaves = df.select("*")._jdf.queryExecution().withCachedData().collectLeaves()
    return sum(
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )


def is_input_within_limit(df: DataFrame, limit: ConfigurableLimit) -> bool:
    """Return whether the estimated input size is within a limit in bytes."""
    return estimate_input_bytes(df) <= limit.of(df.sparkSession)


def is_small(df: DataFrame) -> bool:
    """Return whether the input is small enough that the simplest plan is also the fastest."""
    return is_input_within_limit(df, SMALL_BYTES)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, preferring the AQE initial partition count if set."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def get_max_slices(spark: SparkSession, num_tasks: int | None = None) -> int:
    """Return the maximum useful slice count: a few per task, so that hash partitioning balances the load.

    `num_tasks` defaults to the shuffle partition count.
    """
    return min(
        _MAX_SLICES, SLICES_PER_PARTITION * (num_tasks or get_shuffle_partitions(spark))
    )


def estimate_sort_tasks(df: DataFrame) -> int | None:
    """Return a task count that satisfies `SORTED_ROWS_PER_TASK`, or None if one task is enough.

    Runs a count job unless the input is small.
    """
    spark = df.sparkSession
    required_tasks = (
        1 if is_small(df) else math.ceil(df.count() / SORTED_ROWS_PER_TASK.of(spark))
    )
    return (
        max(required_tasks, spark.sparkContext.defaultParallelism)
        if required_tasks > 1
        else None
    )


def get_min_slice_rows(df: DataFrame) -> int:
    """Return the row count below which a group needs no skew handling. This determines the sampling rate."""
    spark = df.sparkSession
    estimated_slice_rows = (
        estimate_input_bytes(df) // _WIDE_ROW_BYTES // get_max_slices(spark)
    )
    return max(
        MIN_SLICE_ROWS.of(spark), min(estimated_slice_rows, _MAX_SKEW_THRESHOLD_ROWS)
    )
