"""Tests for sharding with rendezvous hashing."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    make_documents_df,
    has_unchanged_extra_columns,
    edge_case_rows,
)
from tickwatch.llm.sharding import (
    assign_shards,
    find_reassigned_records,
    rendezvous_shard,
    write_shards,
)


def test_shard_sizes_are_proportional_to_weights(spark):
    counts = dict(
        spark.range(40_000)
        .groupBy(rendezvous_shard(F.col("id"), [1, 0, 3, 4]))
        .count()
        .collect()
    )
    assert counts.keys() == {0, 2, 3}
    assert all(
        math.isclose(counts[shard], n, rel_tol=0.05)
        for shard, n in [(0, 5000), (2, 15_000), (3, 20_000)]
    )


def test_resharding_only_moves_records_to_added_or_from_removed_shard(spark):
    records_df = spark.range(10_000)
    moved_on_add = find_reassigned_records(
        records_df, [1] * 4, [1] * 5, key="id"
    ).collect()
    assert {row.new_shard for row in moved_on_add} == {4} and math.isclose(
        len(moved_on_add), 2000, rel_tol=0.1
    )
    moved_on_remove = find_reassigned_records(
        records_df, [1] * 4, [1, 0, 1, 1], key="id"
    ).collect()
    assert {row.shard for row in moved_on_remove} == {1} and math.isclose(
        len(moved_on_remove), 2500, rel_tol=0.1
    )


def test_slots_are_contiguous_with_edge_case_rows_and_hot_key(
    spark, either_scale, tmp_path
):
    rows = edge_case_rows() + [
        (doc_id if doc_id % 3 else 5, "") for doc_id in range(900)
    ]
    assigned_df = assign_shards(
        make_documents_df(spark, rows).selectExpr(
            "*", "'old' AS shard", "'old' AS slot"
        ),
        [1, 1, 1],
    )
    write_shards(assigned_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    written_rows = written_df.orderBy("slot").collect()
    assert Counter((row.doc_id, row.text) for row in written_rows) == Counter(
        rows
    ) and has_unchanged_extra_columns(written_df)
    assert len({(row.doc_id, row.shard) for row in written_rows}) == len(
        {doc_id for doc_id, _ in rows}
    )
    for shard in range(3):
        slots, keys = zip(
            *((row.slot, row.doc_id) for row in written_rows if row.shard == shard),
            strict=True,
        )
        assert slots == tuple(range(len(slots)))
        assert list(keys) == sorted(
            keys, key=lambda key: -math.inf if key is None else key
        )


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(make_documents_df(spark, []), [1, 1]).isEmpty()


@pytest.mark.parametrize("weights", [[], [0], [1, -1], [math.nan]])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError, match="weights"):
        rendezvous_shard(F.col("doc_id"), weights)
