"""Tests for skew-safe joins, connected components and materialized intermediate results."""

import random
import threading
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tests.support import (
    LARGE_INPUT_CONF,
    assert_rows_equal,
    make_df,
    get_physical_plan,
)
from tickwatch.scale.components import connected_components
from tickwatch.scale.joins import skew_safe_join
from tickwatch.scale.overlap import run_concurrently
from tickwatch.scale.scratch import materialize, get_scratch_dir, temporary_results
from tickwatch.scale.sizes import HOT_BROADCAST_BYTES, MIN_SLICE_ROWS
from tickwatch.session import settings


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_safe_join_matches_regular_join(spark, either_scale, how):
    keys = (
        ["hot"] * 40
        + ["hot but unknown"] * 30
        + [None] * 20
        + ["cold", "cold", "unknown"]
    )
    facts = make_df(spark, "n int, key string", enumerate(keys))
    lookup = make_df(
        spark,
        "key string, detail int",
        [("hot", 1), ("cold", 2), ("unused", 3), (None, 4)],
    )
    assert_rows_equal(
        skew_safe_join(facts, lookup, "key", how), facts.join(lookup, "key", how)
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_uses_salted_join_when_hot_lookup_rows_exceed_broadcast_threshold(spark, how):
    facts = spark.range(400, numPartitions=4).selectExpr(
        "id", "if(id < 300, id % 2, id) AS key"
    )
    lookup = make_df(spark, "key bigint, detail int", [(0, 1), (0, 2), (399, 3)])
    with settings(spark, {**LARGE_INPUT_CONF, HOT_BROADCAST_BYTES.key: "-1"}):
        joined = skew_safe_join(facts, lookup, "key", how)
    assert "_join_salt" in get_physical_plan(joined)
    assert_rows_equal(joined, facts.join(lookup, "key", how))


def test_small_lookup_avoids_shuffling_fact_table(spark):
    lookup = make_df(spark, "id bigint, detail int", [(1, 1)])
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "hashpartitioning" not in get_physical_plan(
            skew_safe_join(spark.range(10**12), lookup, "id")
        )


def test_avoids_partition_skew_when_lookup_is_too_large_to_broadcast(spark):
    facts = spark.range(30_000, numPartitions=8).selectExpr(
        "if(id % 2 = 0, 0, id) AS key"
    )
    lookup = spark.range(30_000).selectExpr("id AS key")
    no_aqe_or_broadcast_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(
        spark,
        {**LARGE_INPUT_CONF, **no_aqe_or_broadcast_conf, MIN_SLICE_ROWS.key: "1000"},
    ):
        joined = skew_safe_join(facts, lookup, "key")
        assert "SortMergeJoin" in get_physical_plan(joined)
        partition_sizes = [
            row["count"]
            for row in joined.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 3000


def test_connected_components_handles_long_chains_and_large_star_graphs(spark):
    rng = random.Random(3)
    chain = rng.sample(range(1000, 2000), 120)
    star = list(range(200))
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((150, node) for node in star),
        (5001, 5000),
        (5000, 5001),
        (7, 7),
    ]
    expected = [
        (node, min(component))
        for component in (chain, star, [5000, 5001])
        for node in component
        if node != min(component)
    ]
    assert_rows_equal(
        connected_components(make_df(spark, "a int, b int", edges)), expected
    )


def test_temporary_results_use_checkpoint_dir_and_are_deleted_on_exit(spark):
    def get_first_input_file(df):
        return Path(urlparse(df.inputFiles()[0]).path)

    retained_file = get_first_input_file(materialize(spark.range(3)))
    with temporary_results():
        temp_file = get_first_input_file(materialize(spark.range(3)))
        assert temp_file.exists() and temp_file.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert retained_file.exists() and not temp_file.exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_checkpoint_dir_is_required_on_cluster(master):
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=r"spark\.checkpoint\.dir"):
        get_scratch_dir(fake_spark)


def test_actions_run_concurrently_and_propagate_exceptions(spark):
    barrier = threading.Barrier(2, timeout=30)
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, barrier.wait, barrier.wait, lambda: 1 / 0)
