"""Run independent Spark actions concurrently so that short jobs do not block each other."""

import contextvars
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> None:
    """Run all actions to completion, then re-raise the first exception in submission order, if any.

    The actions inherit the caller's job group, so stopping a streaming query also cancels them.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(
                contextvars.copy_context().run, inheritable_thread_target(spark)(action)
            )
            for action in actions
        ]
    for future in futures:
        future.result()
