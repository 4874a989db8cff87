"""Boundary-case tests for plans, using small inputs and hand-computed results."""

import datetime as dt
import math

from tests.odd_market import write_tables
from tests.support import assert_rows_equal, from_epoch_ms
from tickwatch.defaults import DAY_MS
from tickwatch.plans import changes, detection, episodes, quality, reports

DAY = dt.date(2024, 1, 29)
NEXT_DAY = dt.date(2024, 1, 30)
MIDNIGHT = 1_706_504_400_000
UNIT_BAND = [(1, "A", 5.0, 9.0), (2, "A", 0.0, 1.0), (3, "A", math.nan, 1.0)]


def price(time, code="A", change=0.0, mid=1.0):
    return time, code, mid, mid, mid, 0.0, 1.0, change


def make_quote(seq, time, mid, arrival_ms=0, ticker="A.NB", ask=None):
    return (
        seq,
        from_epoch_ms(arrival_ms),
        ticker,
        time,
        mid * 1e4,
        (mid if ask is None else ask) * 1e4,
        1,
        1,
        "k",
        None,
    )


def test_top_movers_rank_by_intensity_then_count_then_name(spark, tmp_path):
    anomalies = [
        ("B", 1.0, 8.0000001),
        ("A", 2.0, 8.0),
        ("C", 1.0, 4.0),
        ("C", 1.0, 4.0),
        ("D", 9.0, 7.0),
    ]
    anomalies += [
        ("EVEN", 1.0, 5.0),
        ("EVEN", -1.0, 5.0),
        ("WEAK", -1.0, 3.0),
        ("Z", -2.0, 3.5),
        ("Z", math.nan, 9.0),
    ]
    data_dir = write_tables(
        tmp_path,
        stock_anomalies=[
            (MIDNIGHT, "EARLY", 9.0, 99.0),
            *((MIDNIGHT + 1, *anomaly) for anomaly in anomalies),
        ],
        companies=[
            ("A", "Alpha", None, None),
            ("A", "Apex", None, None),
            ("A", None, "Ore", None),
        ],
    )
    assert_rows_equal(
        reports.top_movers(spark, data_dir, places=3),
        [
            (1, 1, "C", 2.0, 8.0, 2, None),
            (1, 2, "A", 2.0, 8.0, 1, "Apex"),
            (1, 3, "B", 1.0, 8.0000001, 1, None),
            (-1, 1, "Z", -2.0, -3.5, 1, None),
        ],
    )


def test_rollup_distinguishes_unknown_companies_from_totals(spark, tmp_path):
    anomalies = [("A", 1.0, 4.0), ("A", -3.0, 5.0), ("B", 2.0, 6.0), ("X", None, 7.0)]
    data_dir = write_tables(
        tmp_path,
        stock_anomalies=[(MIDNIGHT + 1, *anomaly) for anomaly in anomalies],
        companies=[("A", "Alpha", "Ore", "Gold"), ("B", "Beta", "Ore", None)],
    )
    assert_rows_equal(
        reports.sector_industry_rollup(spark, data_dir),
        [
            ("industry", "Ore", "Gold", 1, -2.0, -1.0, 2),
            ("industry", "Ore", None, 1, 2.0, 6.0, 1),
            ("industry", None, None, 1, 0.0, 0.0, 0),
            ("sector", "Ore", None, 2, 0.0, 5.0, 3),
            ("sector", None, None, 1, 0.0, 0.0, 0),
            ("market", None, None, 3, 0.0, 5.0, 3),
        ],
    )


def test_bubble_grid_counts_midnight_row_only_for_earlier_dates(spark, tmp_path):
    rows = [
        (MIDNIGHT + 1, "A", 1.0, 3.0),
        (MIDNIGHT + DAY_MS, "B", -2.0, 5.0),
        (MIDNIGHT + DAY_MS + 1, "B", 1.0, 4.0),
    ]
    assert_rows_equal(
        reports.bubble_grid(spark, write_tables(tmp_path, stock_anomalies=rows)),
        [
            (DAY, 3, "B", -1.0, -1.0, 2),
            (DAY, 4, "B", -2.0, -5.0, 1),
            (NEXT_DAY, 3, "B", 1.0, 4.0, 1),
        ],
    )


def test_ohlc_bars_break_ties_by_price_and_exclude_window_end(spark, tmp_path):
    ticks = [
        (0, 3.0, 5.0),
        (0, 3.1, 4.0),
        (9, 9.0, math.nan),
        (59_999, math.inf, 0.0),
        (59_999, 0.0, 2.0),
    ]
    prices = [
        price(time, "A", change, mid)
        for time, change, mid in [*ticks, (60_000, -4.0, 7.0)]
    ]
    data_dir = write_tables(
        tmp_path,
        stock_prices=[*prices, price(0, "B", 50.0)],
        stock_distributions=UNIT_BAND,
    )
    assert_rows_equal(
        reports.price_bars(spark, data_dir),
        [
            ("A", 0, 4.0, 5.0, 0.0, 2.0, 4, 1),
            ("A", 60_000, *[7.0] * 4, 1, 1),
            ("B", 0, *[1.0] * 4, 1, 0),
        ],
    )


def test_point_in_time_scoring_requires_thirty_changes_from_prior_days(spark, tmp_path):
    history = {
        "A": [1.0, -1.0] * 15,
        "FEW": [1.0, -1.0] * 14 + [0.0, math.nan],
        "FLAT": [0.1] * 30,
    }
    prices = [
        price(MIDNIGHT - 1, code, change)
        for code, values in history.items()
        for change in values
    ]
    prices += [
        price(MIDNIGHT, code, change) for code in history for change in (0.1, 3.06)
    ]
    data_dir = write_tables(
        tmp_path, stock_prices=[*prices, price(MIDNIGHT, "A", 3.05)]
    )
    stdev = math.sqrt(30 / 29)
    assert_rows_equal(
        detection.point_in_time_anomalies(spark, data_dir),
        [
            (MIDNIGHT, "A", 3.06, 30, stdev, 3.06 / stdev),
            (MIDNIGHT, "FLAT", 3.06, 30, 0.0, None),
        ],
    )


def test_log_returns_require_two_positive_mids_and_ignore_rounding_noise(
    spark, tmp_path
):
    mids = [1.0, 2.0, 2.0 + 1e-13, 0.0, 4.0]
    data_dir = write_tables(
        tmp_path, stock_quotes=[make_quote(seq, 7, mid) for seq, mid in enumerate(mids)]
    )
    returns_df = changes.log_returns(spark, data_dir).select(
        "seq", "lagged_price", "log_return"
    )
    assert_rows_equal(
        returns_df,
        [(1, 1.0, math.log(2)), (2, 2.0, 0.0), (3, 2.0, None), (4, 0.0, None)],
    )
    assert returns_df.filter("log_return = 0").count() == 1


def test_single_jump_in_thirty_returns_scores_sqrt_thirty_stdevs(spark, tmp_path):
    series = {
        "A": [1.0] * 30 + [math.e],
        "FEW": [0.0] + [1.0] * 29 + [math.e],
        "FLAT": [1.0] * 30 + [1 + 1e-13],
    }
    ticks = [
        (time, mid, 0, f"{code}.NB")
        for code, mids in series.items()
        for time, mid in enumerate(mids)
    ]
    data_dir = write_tables(
        tmp_path,
        stock_quotes=[make_quote(seq, *tick) for seq, tick in enumerate(ticks)],
    )
    assert_rows_equal(
        detection.log_return_anomalies(spark, data_dir),
        [(30, 30, "A", 1.0, math.sqrt(30))],
    )


def test_follow_through_window_excludes_anomaly_time_and_includes_horizon(
    spark, tmp_path
):
    ticks = [
        (0, -5.0, 100.0),
        (0, 0.0, 500.0),
        (10_001, 0.0, 1.0),
        (60_000, 0.0, 90.0),
        (60_001, 0.0, 120.0),
    ]
    prices = [
        price(time, "A", change, mid)
        for time, change, mid in [*ticks, (300_000, 0.0, 0.0)]
    ]
    data_dir = write_tables(
        tmp_path, stock_prices=prices, stock_distributions=UNIT_BAND
    )
    assert_rows_equal(
        episodes.anomaly_follow_through(spark, data_dir),
        [
            ("A", -1, 10_000, 1, 0, 0, None),
            ("A", -1, 60_000, 1, 1, 1, -10.0),
            ("A", -1, 300_000, 1, 1, 0, 20.0),
        ],
    )


def test_drawdown_peak_includes_tied_timestamps_and_resets_daily(spark, tmp_path):
    mids = [
        (1, 50.0),
        (1, 100.0),
        (2, 200.0),
        (3, 100.0),
        (4, 0.0),
        (DAY_MS, 10.0),
        (DAY_MS + 1, 20.0),
    ]
    data_dir = write_tables(
        tmp_path, stock_prices=[price(MIDNIGHT + time, mid=mid) for time, mid in mids]
    )
    assert_rows_equal(
        episodes.intraday_drawdowns(spark, data_dir),
        [
            ("A", DAY, 4, 50.0, MIDNIGHT + 1, 50.0, 100.0),
            ("A", NEXT_DAY, 2, 0.0, MIDNIGHT + DAY_MS, 10.0, 10.0),
        ],
    )


def test_feed_health_truncates_arrival_times_to_milliseconds(spark, tmp_path):
    quotes = [
        make_quote(1, MIDNIGHT, 1.0, MIDNIGHT + 10_000.5),
        make_quote(2, MIDNIGHT - 1, 2.0, MIDNIGHT + 10_000.75, ask=1.0),
        make_quote(3, None, 1.0, MIDNIGHT + 70_000),
        make_quote(4, MIDNIGHT, math.nan, MIDNIGHT + 70_001),
        make_quote(5, MIDNIGHT - 5, 1.0, MIDNIGHT + DAY_MS),
        make_quote(6, MIDNIGHT, 1.0, MIDNIGHT, ticker=None),
    ]
    assert_rows_equal(
        quality.feed_health(spark, write_tables(tmp_path, stock_quotes=quotes)),
        [("A.NB", DAY, 4, 2, 1, 2, 1, 60_000), ("A.NB", NEXT_DAY, 1, 0, 0, 1, 0, None)],
    )


def test_audit_applies_one_ppm_tolerance_and_checks_only_complete_rows(spark, tmp_path):
    valid = (9.0, 11.0, 10.000009, 2.0, 10.000009, 0.0)
    incomplete = (11.0, 9.0, math.nan, None, 0.0, 1.0)
    crossed = (11.0, 9.0, 10.0, 2.0, 8.0, 25.0)
    wrong_mid = (9.0, 11.0, 10.00002, 2.0, 0.0, 0.0)
    rows = [
        valid,
        valid,
        incomplete,
        incomplete,
        crossed,
        wrong_mid,
        (9.0, 11.0, 10.0, 2.0, 8.0, 20.0),
    ]
    data_dir = write_tables(tmp_path, stock_prices=[(1, "A", *row) for row in rows])
    assert_rows_equal(
        quality.audit_stored_prices(spark, data_dir), [("A", 7, 2, 2, 1, 1, 1, 2)]
    )


def test_jump_at_batch_boundary_is_counted_as_missed(spark, tmp_path):
    ticks = [(0, 100.0), (9999, 101.0), (10_000, 50.0), (10_001, 25.0)]
    quotes = [
        make_quote(seq, time, mid, time) for seq, (time, mid) in enumerate(ticks)
    ] + [make_quote(9, 0, 1.0, ticker="B.NB")]
    data_dir = write_tables(
        tmp_path, stock_quotes=quotes, stock_distributions=UNIT_BAND
    )
    assert_rows_equal(
        quality.batch_boundary_misses(spark, data_dir),
        [("A", 4, 3, 2, 2, 1, 1), ("B", 1, 0, 0, 0, 0, 0)],
    )


def test_threshold_sweep_uses_strict_bounds_and_returns_one_row_per_factor(
    spark, tmp_path
):
    prices = [price(MIDNIGHT, "A", change) for change in (4.0, -5.5, 0.0, math.inf)] + [
        price(MIDNIGHT, "B", 99.0)
    ]
    data_dir = write_tables(
        tmp_path, stock_prices=prices, stock_distributions=UNIT_BAND
    )
    flagged = [(DAY, 3, 3, 1, 1, 1), (DAY, 4, 3, 1, 0, 1), (DAY, 5, 3, 1, 0, 1)]
    assert_rows_equal(
        quality.threshold_sweep(spark, data_dir),
        flagged + [(DAY, factor, 3, 0, 0, 0) for factor in range(6, 11)],
    )


def test_drift_flags_stdev_above_twice_or_below_half_the_baseline(spark, tmp_path):
    stdevs = {"CALM": 2.5, "SAME": 0.625, "WILD": 0.25, "ZERO": 0.0}
    prices = [
        price(MIDNIGHT, code, change)
        for code in [*stdevs, "NEW"]
        for change in [1.0, -1.0] * 15 + [0.0]
    ]
    prices += [price(MIDNIGHT + DAY_MS, "WILD")] * 29 + [
        price(MIDNIGHT + DAY_MS, "ZERO", 0.1)
    ] * 30
    baselines = [(1, code, 0.0, stdev) for code, stdev in stdevs.items()]
    assert_rows_equal(
        quality.baseline_drift(
            spark,
            write_tables(tmp_path, stock_prices=prices, stock_distributions=baselines),
        ),
        [
            ("CALM", DAY, 31, 1.0, 2.5, 0.4, True),
            ("SAME", DAY, 31, 1.0, 0.625, 1.6, False),
            ("WILD", DAY, 31, 1.0, 0.25, 4.0, True),
            ("ZERO", DAY, 31, 1.0, 0.0, None, True),
            ("ZERO", NEXT_DAY, 30, 0.0, 0.0, None, False),
        ],
    )


def test_baseline_coverage_returns_first_matching_status(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        stock_prices=[
            price(0),
            *[price(0, "B")] * 30,
            *[price(0, "C")] * 29,
            price(0, "C", math.nan),
        ],
        stock_distributions=[*UNIT_BAND, (1, "B", None, 1.0)],
        forex_prices=[(from_epoch_ms(0), None, *[1.0] * 6)],
        forex_distributions=[(from_epoch_ms(0), "A", 0.0, 0.0)],
    )
    assert_rows_equal(
        quality.baseline_coverage(spark, data_dir),
        [
            ("stock", "A", 1, False, 2, "watched"),
            ("stock", "B", 30, True, 0, "needs_refresh"),
            ("stock", "C", 29, False, 0, "too_few"),
            ("forex", "A", 0, False, 1, "idle"),
        ],
    )


def test_cross_rate_uses_most_recent_route_from_strictly_earlier_quotes(
    spark, tmp_path
):
    ticks = [
        (1, "AAA/CCC", 9.0),
        (1, "AAA/CCC", 2.0),
        (2, "BBB/CCC", 4.0),
        (3, "CCC/BBB", 8.0),
        (3, "AAA/BBB", 1.0),
    ]
    ticks += [
        (4, "DDD/AAA", 0.5),
        (5, "DDD/BBB", 2.0),
        (6, "BBB/AAA", 0.5),
        (7, "AAA/AAA", 1.0),
        (7, "AAA/BBB", 0.0),
    ]
    quotes = [
        (seq, from_epoch_ms(0), from_epoch_ms(time).isoformat(), code, mid, mid)
        for seq, (time, code, mid) in enumerate(ticks)
    ]
    rates_df = changes.forex_cross_rates(
        spark, write_tables(tmp_path, forex_quotes=quotes)
    )
    assert_rows_equal(
        rates_df.select("seq", "via_currency", "age_ms", "implied_price", "ratio"),
        [
            *((seq, None, None, None, None) for seq in (0, 1, 2, 3, 5)),
            (4, "CCC", 2, 0.5, 2.0),
            (6, "AAA", 2, 0.5, 4.0),
            (7, "DDD", 2, 0.25, 2.0),
        ],
    )
