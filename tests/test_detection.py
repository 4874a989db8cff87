"""Tests for the core anomaly detection logic, using cases small enough to verify by hand."""

import math
import random
import re
import statistics

import pytest
from pyspark.sql import functions as F

from tests.support import (
    LARGE_INPUT_CONF,
    assert_rows_equal,
    from_epoch_ms,
    make_df,
    get_physical_plan,
)
from tickwatch import schemas
from tickwatch.operators import backtests
from tickwatch.operators.baselines import fit_baselines, get_latest_baselines
from tickwatch.operators.changes import compute_batch_changes, compute_percent_changes
from tickwatch.operators.clipping import fit_clipped_baselines
from tickwatch.operators.detection import detect_anomalies
from tickwatch.plans.inputs import load_prices_and_baselines, stock_quotes
from tickwatch.session import settings

PRICE_CHANGES_SCHEMA = "time bigint, code string, percent_change double"
QUOTES = [
    (seq, from_epoch_ms(time), time, "AAA", bid, ask)
    for seq, (time, bid, ask) in enumerate(
        [
            (1000, 99.0, 101.0),
            (2000, 101.0, 103.0),
            (11000, 50.0, 52.0),
            (12000, 0.0, 0.0),
            (13000, 9.0, 11.0),
        ]
    )
]


def make_price_changes_df(spark, **changes):
    return make_df(
        spark,
        PRICE_CHANGES_SCHEMA,
        [
            (n, code, x)
            for code, values in changes.items()
            for n, x in enumerate(values)
        ],
    )


def test_continuous_differencing_captures_jump_between_batches(spark):
    changes_df = compute_percent_changes(make_df(spark, schemas.QUOTES, QUOTES))
    assert_rows_equal(
        changes_df.select("time", "percent_change"),
        [(2000, 2.0), (11000, -50.0), (12000, -100.0)],
    )


def test_batched_differencing_drops_first_quote_of_each_batch(spark):
    changes_df = compute_batch_changes(make_df(spark, schemas.QUOTES, QUOTES))
    assert_rows_equal(
        changes_df.select("processing_time", "percent_change"),
        [(from_epoch_ms(10000), 2.0), (from_epoch_ms(20000), -100.0)],
    )


def test_baseline_requires_thirty_finite_changes(spark):
    prices_df = make_price_changes_df(
        spark, EVEN=[1.0, -1.0] * 15, FEW=[1.0] * 29 + [math.nan, math.inf, None]
    )
    assert_rows_equal(fit_baselines(prices_df), [("EVEN", 30, 0.0, math.sqrt(30 / 29))])


def test_constant_series_has_exact_mean_and_zero_stdev(spark):
    assert fit_baselines(
        make_price_changes_df(spark, FLAT=[0.1] * 70).repartition(7)
    ).first() == ("FLAT", 70, 0.1, 0.0)


def test_selects_latest_valid_baseline(spark):
    history = [
        (1, "A", 9.0, 9.0),
        (2, "A", 0.0, 5.0),
        (2, "A", 1.0, 1.0),
        (3, "A", math.nan, 1.0),
        (3, "B", 0.0, None),
    ]
    assert_rows_equal(
        get_latest_baselines(make_df(spark, schemas.STOCK_BASELINES, history)),
        [("A", 2, 1.0, 1.0)],
    )


def test_thresholds_are_strict_and_intensity_is_measured_from_zero(spark):
    baselines_df = make_df(
        spark,
        "code string, mean double, stdev double",
        [("A", 1.0, 0.5), ("FLAT", 0.5, 0.0)],
    )
    prices_df = make_price_changes_df(
        spark,
        A=[2.5, -0.5, 3.0, -1.0, math.nan, math.inf, None],
        FLAT=[0.5, 1.0],
        UNKNOWN=[99.0],
    )
    anomalies_df = detect_anomalies(prices_df, baselines_df).select(
        "code", "percent_change", "num_of_std_away"
    )
    assert_rows_equal(
        anomalies_df, [("A", 3.0, 6.0), ("A", -1.0, 2.0), ("FLAT", 1.0, None)]
    )
    assert_rows_equal(
        detect_anomalies(prices_df, baselines_df, factor=4).select("code"), [("FLAT",)]
    )


@pytest.mark.parametrize(
    ("n_refreshes", "max_listed"), [(3, 1000), (200, 1000), (200, 10)]
)
def test_asof_baseline_takes_effect_at_its_timestamp(spark, n_refreshes, max_listed):
    seconds = range(1, n_refreshes + 1)
    history = [
        (second, "A", mean, 1 / second) for second in seconds for mean in (-500.0, 0.0)
    ]
    times = [999, 1000, 1999, 2000, 10**9]
    prices_df = make_df(
        spark, PRICE_CHANGES_SCHEMA, [(time, "A", 10.0) for time in times]
    )
    anomalies_df = backtests.detect_asof_anomalies(
        prices_df,
        make_df(spark, schemas.STOCK_BASELINES, history),
        max_listed=max_listed,
    )
    expected_matches = zip(times[1:], [1, 1, 2, n_refreshes], strict=True)
    assert_rows_equal(
        anomalies_df,
        [(time, "A", 10.0, second, 10.0 * second) for time, second in expected_matches],
    )


def test_asof_join_with_a_year_of_baselines_does_not_shuffle_prices(spark):
    history_df = make_df(
        spark,
        schemas.STOCK_BASELINES,
        [(day, code, 0.0, 1.0) for day in range(365) for code in "AB"],
    )
    prices_df = spark.range(10**12).selectExpr(
        "id AS time", "char(65 + id % 2) AS code", "double(id) AS percent_change"
    )
    plan = get_physical_plan(backtests.detect_asof_anomalies(prices_df, history_df))
    assert "Exchange" not in plan[: plan.index("Range (")]


def test_outlier_outside_window_does_not_affect_rolling_stats(spark, either_scale):
    small_changes = [1e-4, -1e-4] * 30
    prices_df = make_price_changes_df(
        spark,
        CALM=[1e9, *small_changes, 1.0],
        STILL=[1e9, *[0.0] * 60, 1.0],
        STEADY=[*[100.1] * 61, 1.0],
    )
    stdev = statistics.stdev(small_changes[-40:])
    assert_rows_equal(
        backtests.detect_rolling_anomalies(prices_df, window_ms=40),
        [(61, "CALM", 1.0, 40, stdev, 1 / stdev)],
    )


@pytest.mark.parametrize(
    ("level", "wobble", "outlier"),
    [(-100.0, 2e-4, -95.0), (1.0, 2e-6, 6.0), (-100.0, 5e-4, 0.0)],
)
def test_small_variance_with_large_mean_is_not_treated_as_constant(
    spark, level, wobble, outlier
):
    history = [level + wobble, level - wobble] * 20
    stdev = statistics.stdev(history)
    anomalies_df = backtests.detect_rolling_anomalies(
        make_price_changes_df(spark, A=[*history, outlier])
    )
    assert_rows_equal(
        anomalies_df, [(40, "A", outlier, 40, stdev, abs(outlier) / stdev)]
    )


def test_rolling_window_partitions_scale_with_row_count_without_changing_results(spark):
    rng = random.Random(6)
    prices_df = make_price_changes_df(
        spark,
        **{
            code: [rng.gauss(0, 1) ** 3 for _ in range(n)]
            for code, n in [("HOT", 900), ("B", 100)]
        }
    )
    expected = [
        tuple(row)
        for row in backtests.detect_rolling_anomalies(
            prices_df, window_ms=450
        ).collect()
    ]
    with settings(
        spark, {**LARGE_INPUT_CONF, "spark.tickwatch.sortedRowsPerTask": "50"}
    ):
        moments_df = backtests._compute_trailing_moments(prices_df, 450)
        # 1,000 (code, time) rows plus 550 replicated rows, at 50 rows per task, give 31 partitions.
        assert re.search(
            r"hashpartitioning\(code#\d+, block#\d+L, _slice#\w+, 31\)",
            get_physical_plan(moments_df),
        )
        assert expected
        assert_rows_equal(
            backtests.detect_rolling_anomalies(prices_df, window_ms=450), expected
        )


def test_sigma_clipping_matches_reference_implementation(spark, either_scale):
    rng = random.Random(4)
    series = {
        "FAT": [rng.gauss(0, 1) / rng.random() for _ in range(400)],
        "NEVER_SETTLES": [0.0, 1.0] * 15 + [10.0**power for power in range(2, 16)],
        "ENDS_FLAT": [0.25] * 29 + [50.0],
        "CLEAN": [1.0, -1.0] * 20,
    }
    expected = []
    for code, values in series.items():
        retained, iterations = values, 0
        while iterations < 10:
            mean, stdev = statistics.fmean(retained), statistics.stdev(retained)
            inliers = [value for value in retained if abs(value - mean) <= 3 * stdev]
            if inliers == retained:
                break
            retained, iterations = inliers, iterations + 1
        expected.append(
            (
                code,
                len(values),
                len(retained),
                iterations,
                statistics.fmean(retained),
                statistics.stdev(retained),
            )
        )
    assert_rows_equal(
        fit_clipped_baselines(make_price_changes_df(spark, **series)), expected
    )


def test_percent_changes_are_invariant_to_price_scale_and_row_order(
    spark, odd_market, either_scale
):
    quotes_df = stock_quotes(spark, odd_market)
    rescaled_df = quotes_df.withColumns(
        {side: F.col(side) * 1024 for side in ("bid_price", "ask_price")}
    )
    shuffled_df = rescaled_df.repartition(5).sortWithinPartitions("ask_price")
    assert_rows_equal(
        *(
            compute_percent_changes(df).select("seq", "percent_change")
            for df in (shuffled_df, quotes_df)
        )
    )


def test_higher_threshold_flags_subset_of_anomalies(spark, odd_market):
    low_threshold_df, high_threshold_df = (
        detect_anomalies(*load_prices_and_baselines(spark, odd_market), factor)
        for factor in (3, 6)
    )
    assert (
        high_threshold_df.exceptAll(low_threshold_df).isEmpty()
        and 0 < high_threshold_df.count() < low_threshold_df.count()
    )
