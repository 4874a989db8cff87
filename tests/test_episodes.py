"""Tests for directional runs, anomaly bursts, industry peers and co-moving groups."""

import random

import pytest

from tests.odd_market import write_tables
from tests.support import assert_matches_sql, assert_rows_equal, make_df
from tickwatch import schemas
from tickwatch.defaults import MINUTE_MS
from tickwatch.operators import comovement
from tickwatch.operators.comovement import find_co_moving_groups
from tickwatch.operators.peers import count_industry_peers
from tickwatch.plans.episodes_sql import CO_MOVING_GROUPS
from tickwatch.sources.dataset import read_table

PRICE_CHANGES_SCHEMA = "time bigint, code string, percent_change double"
TICKS = [
    (0, "A", 5.0),
    (1000, "A", 6.0),
    (2000, "A", 0.1),
    (11000, "A", 7.0),
    (12000, "A", -5.0),
    (22000, "A", 5.0),
]


def test_peer_count_includes_distinct_other_stocks_within_time_window(spark):
    companies = make_df(
        spark, schemas.COMPANIES, [(code, None, None, "Mining") for code in "ABC"]
    )
    anomalies = [
        (0, "A", 1.0),
        (1, "B", 1.0),
        (30_000, "B", 1.0),
        (30_001, "C", 1.0),
        (0, "C", -1.0),
        (0, "X", 1.0),
    ]
    peers = count_industry_peers(
        make_df(spark, PRICE_CHANGES_SCHEMA, anomalies), companies
    ).select("code", "time", "n_peers")
    assert_rows_equal(
        peers,
        [
            ("A", 0, 1),
            ("B", 1, 2),
            ("B", 30_000, 2),
            ("C", 30_001, 1),
            ("C", 0, 0),
            ("X", 0, None),
        ],
    )


@pytest.mark.parametrize("quiet_size", [0, 3, 1000])
def test_groups_are_independent_of_hot_slot_threshold(spark, tmp_path, quiet_size):
    rng = random.Random(5)
    rows = [
        (
            int(rng.expovariate(1 / 40)) * MINUTE_MS,
            f"S{stock}",
            rng.choice([1.0, 1.0, -1.0]),
            4.0,
        )
        for stock in range(120)
        for _ in range(rng.choice([1, 2, 2, 3, 5, 14]))
    ]
    co_moving_rows = [
        (minute * MINUTE_MS, f"TWIN{n}", 1.0, 4.0)
        for n in range(6)
        for minute in (0, 1, 900 + n // 2)
    ]
    data_dir = write_tables(tmp_path, stock_anomalies=rows + co_moving_rows)
    groups = find_co_moving_groups(
        read_table(spark, data_dir, "stock_anomalies"), quiet_size=quiet_size
    )
    assert_matches_sql(groups, data_dir, CO_MOVING_GROUPS)


def test_dense_distinct_histories_do_not_cause_join_explosion(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(8)
    join_results = []
    original_join = comovement._tile_meetings
    rows = [
        (minute * MINUTE_MS, f"S{stock}", 1.0, 4.0)
        for stock in range(400)
        for minute in rng.sample(range(320), rng.choice([3, 20, 50]))
    ]
    data_dir = write_tables(tmp_path, stock_anomalies=rows)
    monkeypatch.setattr(
        comovement,
        "_tile_meetings",
        lambda *args: join_results.append(original_join(*args)) or join_results[0],
    )
    assert_matches_sql(
        find_co_moving_groups(read_table(spark, data_dir, "stock_anomalies")),
        data_dir,
        CO_MOVING_GROUPS,
    )
    assert join_results[0].count() < len(rows) / 10


def test_stocks_sharing_one_hot_and_one_cold_slot_are_linked(spark):
    shock_rows = [(0, code, 1.0) for code in "ABCD"]
    later_rows = [
        (minute * MINUTE_MS, code, 1.0)
        for code, minute in {"A": 1, "B": 2, "C": 2, "D": 3}.items()
    ]
    groups = find_co_moving_groups(
        make_df(spark, PRICE_CHANGES_SCHEMA, shock_rows + later_rows), quiet_size=2
    )
    assert_rows_equal(
        groups,
        [
            ("A", 2, 0, "A", 1),
            ("B", 2, 1, "B", 2),
            ("C", 2, 1, "B", 2),
            ("D", 2, 0, "D", 1),
        ],
    )


def test_stocks_sharing_only_a_market_wide_shock_are_not_compared(spark):
    """Each stock has the market-wide shock slot, one slot shared with 19 other stocks, and 19 unique slots."""
    minutes_expr = (
        "concat(array(0L, 1 + id div 20), sequence(100000 + 19 * id, 100018 + 19 * id))"
    )
    anomalies = spark.range(60_000).selectExpr(
        f"explode({minutes_expr}) AS minute", "string(id) AS code"
    )
    anomalies = anomalies.selectExpr(
        "minute * 60000 AS time", "code", "1.0D AS percent_change"
    )
    assert_rows_equal(
        find_co_moving_groups(anomalies)
        .groupBy("n_slots", "n_links", "group_size")
        .count(),
        [(21, 0, 1, 60_000)],
    )


def test_market_wide_shock_links_are_counted_without_materializing_pairs(spark):
    anomalies = spark.range(100_000).selectExpr(
        "explode(array(0L, 60000L)) AS time",
        "format_string('S%06d', id) AS code",
        "-1.0D AS percent_change",
    )
    groups = (
        find_co_moving_groups(anomalies)
        .groupBy("n_slots", "n_links", "group_code", "group_size")
        .count()
    )
    assert_rows_equal(groups, [(2, 99_999, "S000000", 100_000, 100_000)])
