"""Tests for anomaly detection diagnostics, using series with known results."""

import itertools
import math

import numpy as np
import pytest

from tests.support import assert_rows_equal, make_df
from tickwatch.defaults import DAY_MS, HOUR_MS, MINUTE_MS
from tickwatch.operators.diagnostics import (
    compute_serial_correlation,
    compute_tails_by_horizon,
)
from tickwatch.operators.outcomes import detect_reversed_spikes, evaluate_sell_warnings
from tickwatch.operators.views import BAND_COUNTS_SQL, query_views

PRICES_SCHEMA = "time bigint, code string, mid_price double, percent_change double"


def make_prices_df(spark, mids_by_time):
    """Build a prices DataFrame for one stock from a mapping of timestamps to mid prices."""
    quote_pairs = itertools.pairwise(mids_by_time.items())
    rows = [
        (time, "A", mid, (mid - prev_mid) / prev_mid * 100)
        for (_, prev_mid), (time, mid) in quote_pairs
    ]
    return make_df(spark, PRICES_SCHEMA, rows)


@pytest.fixture
def baselines(spark):
    return make_df(spark, "code string, mean double, stdev double", [("A", 0.0, 1.0)])


def test_spike_requires_full_reversal_within_time_limit(spark, baselines):
    full_reversal = {1: 1000.0, 2: 101.0}
    partial_reversal = {4: 50.0, 5: 75.0}
    late_reversal = {7: 150.0, 10_008: 75.0}
    prices_df = make_prices_df(
        spark,
        {
            0: 100.0,
            **full_reversal,
            3: 100.0,
            **partial_reversal,
            6: 75.0,
            **late_reversal,
        },
    )
    assert_rows_equal(
        detect_reversed_spikes(prices_df, baselines), [(1, "A", 1000.0, 900.0, 2, 1.0)]
    )


def test_sell_warning_is_evaluated_against_later_same_day_prices(spark, baselines):
    first_day = {0: 100.0, 1: 90.0, 2: 80.0, 3: 40.0, 4: 70.0, 5: 65.0, 6: 60.0}
    second_day = {DAY_MS: 60.0, DAY_MS + 1: 30.0, DAY_MS + 2: 10.0}
    outcomes_df = evaluate_sell_warnings(
        make_prices_df(spark, first_day | second_day), baselines, zone="UTC"
    )
    assert_rows_equal(
        outcomes_df.drop("trade_date"),
        [("A", 2, 2, 80.0, -50.0, -25.0), ("A", 1, DAY_MS + 2, 10.0, None, None)],
    )


@pytest.fixture
def random_walk(spark):
    """Generate a random walk with one Laplace-distributed step per minute (excess kurtosis 3)."""
    mids = 100 * np.exp(np.cumsum(np.random.default_rng(9).laplace(0, 0.001, 60_000)))
    return make_prices_df(
        spark, {minute * MINUTE_MS: float(mid) for minute, mid in enumerate(mids)}
    )


def test_differencing_removes_random_walk_autocorrelation(random_walk):
    row = compute_serial_correlation(random_walk).first()
    assert row.price_correlation > 0.99 and abs(row.change_correlation) < 0.02


def test_sums_of_fat_tailed_steps_approach_normal_distribution(random_walk):
    stats_by_horizon = {
        row.horizon_ms: row for row in compute_tails_by_horizon(random_walk).collect()
    }
    minute_stats = stats_by_horizon[MINUTE_MS]
    hour_stats = stats_by_horizon[HOUR_MS]
    assert (minute_stats.excess_kurtosis, hour_stats.excess_kurtosis) == pytest.approx(
        (3, 3 / 60), abs=0.4
    )
    assert hour_stats.stdev == pytest.approx(
        minute_stats.stdev * math.sqrt(60), rel=0.1
    )


def test_band_counts_scale_to_billions_of_pairs_without_materializing_them(spark):
    n = 100_000
    prices_df = spark.range(n).selectExpr("'A' AS code", "double(id) AS percent_change")
    history_df = spark.range(n).selectExpr(
        "'A' AS code", "0D AS mean", "double(id) AS stdev"
    )
    assert_rows_equal(
        query_views(prices_df, history_df, BAND_COUNTS_SQL, {"factor": 1.0}),
        [("A", n * n, 0, 0, n * (n - 1) // 2)],
    )
