"""Sharding by weighted rendezvous hashing.

Each (record, shard) pair is scored with a hash, and the record is assigned to the highest-scoring shard (Thaler and
Ravishankar, 1998; weighting from Schindelhauer and Schomaker, 2005). A score is independent of the other shards, so
adding a shard only moves records into it, and removing a shard only moves the records that it held.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwatch.llm.rows import numbered, uniform


def rendezvous_shard(key: Column, weights: Sequence[float], seed: int = 0) -> Column:
    """Return a key's shard. Shard i gets `weights[i] / sum(weights)` of the keys on average; weight 0 disables it.

    Keys are hashed as strings, so a numeric key's data type does not matter. All null keys map to the same shard.
    """
    if not all(0 <= weight < math.inf for weight in weights) or not any(weights):
        raise ValueError(
            "weights must be finite and not negative, and one must be positive"
        )

    def score_shard(weight: Column, shard: Column) -> Column:
        score = -weight / F.log(uniform(F.lit(seed), key.cast("string"), shard))
        return F.struct(score.alias("height"), shard.alias("shard"))

    return F.array_max(
        F.transform(F.lit([float(weight) for weight in weights]), score_shard)
    )["shard"]


def assign_shards(
    records: DataFrame, weights: Sequence[float], key: str = "doc_id", seed: int = 0
) -> DataFrame:
    """Add `shard` and `slot`, a contiguous zero-based index within the shard, ordered by key with nulls first.

    Only the key is read, so any other column may be null, empty or long. Records with duplicate keys are all kept, in
    consecutive slots of one shard. Existing `shard` or `slot` columns are replaced. Empty input gives empty output.
    """
    sharded = records.withColumn("shard", rendezvous_shard(F.col(key), weights, seed))
    return numbered(sharded, "slot", [F.col(key)], within=F.col("shard"))


def find_reassigned_records(
    records: DataFrame,
    weights: Sequence[float],
    new_weights: Sequence[float],
    key: str = "doc_id",
    seed: int = 0,
) -> DataFrame:
    """Return the records whose shard changes under `new_weights`, with their `shard` and `new_shard`."""
    old, new = (
        rendezvous_shard(F.col(key), shard_weights, seed)
        for shard_weights in (weights, new_weights)
    )
    return records.withColumns({"shard": old, "new_shard": new}).filter(
        F.col("shard") != F.col("new_shard")
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the result of `assign_shards` to a new Parquet directory, partitioned by shard, sorting files by slot."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
