"""Test that running aggregates are exact under any range partitioning and that tasks stay balanced under skew."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.support import (
    LARGE_INPUT_CONF,
    assert_rows_equal,
    make_df,
    get_physical_plan,
)
from tickwatch.scale.asof import asof_join
from tickwatch.scale.timeline import (
    Timeline,
    over_following_rows,
    max_before,
    min_before,
    last_before,
    sum_before,
)
from tickwatch.session import settings

# With partition coalescing disabled, a row's partition ID identifies the task that sorted it.
NO_COALESCE_CONF = {
    **LARGE_INPUT_CONF,
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}


def test_running_aggregates_match_python_reference(spark, either_scale):
    rng = random.Random(1)
    keys = ["hot"] * 6 + ["warm", "warm", "cold", None]
    # Values are sparse enough that some range partitions contain only nulls.
    rows = [
        (rng.choice(keys), n, rng.randint(-9, 9) if rng.random() < 0.05 else None)
        for n in range(900)
    ]
    rows.append(("hot", None, 5))

    rows_by_key = defaultdict(list)
    for row in sorted(rows, key=lambda row: -1 if row[1] is None else row[1]):
        rows_by_key[row[0]].append(row)
    expected = []
    for group in rows_by_key.values():
        for index, row in enumerate(group):
            preceding = [value for *_, value in group[:index] if value is not None]
            following = [value for *_, value in group[index + 1 :] if value is not None]
            preceding_aggs = (
                (preceding[-1], sum(preceding), max(preceding), min(preceding))
                if preceding
                else (None,) * 4
            )
            expected.append(
                (
                    *row,
                    *preceding_aggs,
                    *((following[0], sum(following)) if following else (None, None)),
                )
            )

    rng.shuffle(rows)
    timeline = Timeline(
        make_df(spark, "key string, n int, value int", rows), ["key"], ["n"]
    )
    timeline = timeline.add(
        a=last_before("value"),
        b=sum_before("value"),
        c=max_before("value"),
        d=min_before("value"),
    )
    assert_rows_equal(
        timeline.add(
            e=over_following_rows(last_before("value")),
            f=over_following_rows(sum_before("value")),
        ).rows,
        expected,
    )


def test_running_aggregates_can_be_chained(spark, either_scale):
    df = spark.range(300).withColumn("key", F.lit("hot"))
    result = (
        Timeline(df, ["key"], ["id"])
        .add(last=last_before("id"))
        .add(before_last=last_before("last"))
        .rows
    )
    assert_rows_equal(
        result.select("id", "before_last"),
        [(n, n - 2 if n >= 2 else None) for n in range(300)],
    )


@pytest.mark.parametrize(
    "time",
    ["id", "if(id < 57000, 1000000000 + id / 1e6, id * id)", "7"],
    ids=["steady", "flurry", "copies"],
)
def test_hot_key_is_balanced_across_tasks(spark, time):
    df = spark.range(60_000).selectExpr(
        "if(id % 2 = 0, -1, id % 501) AS key", f"{time} AS time"
    )
    with settings(spark, NO_COALESCE_CONF):
        numbered = (
            Timeline(df, ["key"], ["time"])
            .numbered("place")
            .withColumn("task", F.spark_partition_id())
        )
        pdf = numbered.toPandas()
    assert pdf.groupby("task").size().max() < 60_000 / 5
    assert sorted(pdf[pdf.key == -1].place) == list(range(1, 30_001))


def test_binary_search_shares_codegen_stage_with_range_boundary_join(spark):
    """Without whole-stage codegen, every row would get its own copy of its key's range boundaries."""
    df = spark.range(5000).selectExpr("id % 2 AS key", "id")
    with settings(spark, NO_COALESCE_CONF):
        plan = get_physical_plan(Timeline(df, ["key"], ["id"]).numbered("place"))
    search_nodes = [line for line in plan.splitlines() if "element_at" in line]
    assert search_nodes and all("*(" in line for line in search_nodes)


def test_asof_join_matches_latest_record_at_or_before_timestamp(spark, either_scale):
    rng = random.Random(2)
    history = [
        (rng.choice("aaab"), rng.randint(10, 60), rng.random()) for _ in range(300)
    ]
    left_rows = [(key, time) for key in "abc" for time in range(0, 70, 3)] * 2
    expected = [
        (
            key,
            time,
            *max(
                ((t, v) for k, t, v in history if k == key and t <= time),
                default=(None, None),
            ),
        )
        for key, time in left_rows
    ]
    left = make_df(spark, "key string, time int", left_rows)
    joined = asof_join(
        left,
        make_df(spark, "key string, time int, value double", history),
        ["key"],
        "time",
        "found",
    )
    assert_rows_equal(
        joined.select(
            "key", "time", F.col("found.time").alias("found_time"), "found.value"
        ),
        expected,
    )
