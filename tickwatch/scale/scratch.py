"""Materialize intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import functools
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tickwatch.scale.sizes import is_small
from tickwatch.sources.folders import Folder

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, with all tasks in one process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_scratch_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory for intermediate data. Only local mode falls back to a temp directory."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            f"set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    return _get_local_temp_dir().name


@functools.cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return the process-wide temporary directory, which is removed on exit."""
    return tempfile.TemporaryDirectory(prefix="tickwatch-", ignore_cleanup_errors=True)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the scratch directory."""
    return f"{get_scratch_dir(spark).rstrip('/')}/{_generate_unique_name(label)}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, truncating its lineage and giving Spark its actual size.

    The files are deleted when the enclosing `temporary_results` block exits, or otherwise at application exit.
    """
    spark = rows.sparkSession
    scratch_dir = Folder(spark, get_scratch_dir(spark))
    name = _generate_unique_name("intermediate")
    rows.write.parquet(scratch_dir.child(name))
    exit_stack = _cleanup_stack.get()
    if exit_stack is None:
        scratch_dir.remove_at_exit(name)
    else:
        exit_stack.callback(scratch_dir.remove, name)
    return spark.read.schema(rows.schema).parquet(scratch_dir.child(name))


def materialize_if_large(rows: DataFrame) -> DataFrame:
    """Materialize a reused DataFrame, unless it is small enough that recomputing it is cheaper."""
    return rows if is_small(rows) else materialize(rows)


@contextmanager
def temporary_results() -> Iterator[None]:
    """On exit, delete files written by `materialize` within the block, so streaming jobs do not leak them."""
    with ExitStack() as exit_stack:
        exit_stack.callback(_cleanup_stack.reset, _cleanup_stack.set(exit_stack))
        yield


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within a `with` block. Lineage is preserved, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _generate_unique_name(label: str) -> str:
    return f"tickwatch-{label}-{uuid.uuid4().hex}"
