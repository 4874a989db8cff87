"""Join a large, skewed fact table to a lookup table with a small, bounded number of rows per key."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwatch.scale.scratch import materialize
from tickwatch.scale.sizes import (
    BROADCAST_BYTES,
    HOT_BROADCAST_BYTES,
    get_max_slices,
    is_input_within_limit,
    get_min_slice_rows,
)

JoinType = Literal["inner", "left", "left_semi", "left_anti"]

_MIN_HOT_KEY_SAMPLES = 16
_SALT_COLUMN = "_join_salt"


def skew_safe_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: JoinType = "inner",
) -> DataFrame:
    """Equi-join without shuffling all the fact rows of a hot key to a single task.

    The lookup is broadcast if it is small enough, which avoids shuffling the fact table. A lookup
    aggregated from large sources is materialized first to measure its actual size. If it is still too
    large, hot keys are joined separately and the remaining keys use a shuffle join.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if not is_input_within_limit(lookup_df, BROADCAST_BYTES):
        lookup_df = materialize(lookup_df)
    if is_input_within_limit(lookup_df, BROADCAST_BYTES):
        return fact_df.join(F.broadcast(lookup_df), join_keys, how)

    hot_keys_df = F.broadcast(_find_hot_keys(fact_df, join_keys))
    hot_lookup_df = materialize(lookup_df.join(hot_keys_df, join_keys, "left_semi"))
    hot_joined_df = _broadcast_or_salted_join(
        fact_df.join(hot_keys_df, join_keys, "left_semi"), hot_lookup_df, join_keys, how
    )
    non_hot_joined_df = (
        fact_df.join(hot_keys_df, join_keys, "left_anti")
        .dropna(subset=join_keys)
        .join(lookup_df, join_keys, how)
    )
    joined_df = hot_joined_df.unionByName(non_hot_joined_df)
    if how in ("left", "left_anti"):
        # Null join keys never match, so these rows also bypass the shuffle.
        null_key_df = fact_df.filter(
            F.array_contains(F.array(*(F.isnull(key) for key in join_keys)), True)
        )
        joined_df = joined_df.unionByName(null_key_df, allowMissingColumns=True)
    return joined_df


def _broadcast_or_salted_join(
    fact_df: DataFrame, lookup_df: DataFrame, join_keys: list[str], how: JoinType
) -> DataFrame:
    """Broadcast the materialized lookup if it is small enough. Otherwise salt the fact rows by partition ID."""
    if is_input_within_limit(lookup_df, HOT_BROADCAST_BYTES):
        return fact_df.join(F.broadcast(lookup_df), join_keys, how)
    n_salts = get_max_slices(fact_df.sparkSession)
    salted_fact_df = fact_df.withColumn(_SALT_COLUMN, F.spark_partition_id() % n_salts)
    replicated_lookup_df = lookup_df.withColumn(
        _SALT_COLUMN, F.explode(F.sequence(F.lit(0), F.lit(n_salts - 1)))
    )
    return salted_fact_df.join(
        replicated_lookup_df.hint("merge"), [*join_keys, _SALT_COLUMN], how
    ).drop(_SALT_COLUMN)


def _find_hot_keys(fact_df: DataFrame, join_keys: list[str]) -> DataFrame:
    """Estimate the hot keys from a sample, and materialize them so every join branch sees the same set.

    At most `get_max_slices` keys are returned: any less frequent key is smaller than a slice and safe to shuffle.
    """
    hot_key_threshold = get_min_slice_rows(fact_df)
    sample_fraction = min(1.0, _MIN_HOT_KEY_SAMPLES / hot_key_threshold)
    key_counts_df = (
        fact_df.select(*join_keys)
        .sample(sample_fraction, seed=0)
        .groupBy(*join_keys)
        .count()
    )
    hot_keys_df = key_counts_df.filter(
        F.col("count") >= hot_key_threshold * sample_fraction
    ).orderBy(F.desc("count"))
    return materialize(
        hot_keys_df.limit(get_max_slices(fact_df.sparkSession)).select(*join_keys)
    )
