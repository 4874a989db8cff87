"""Tests that sketches and models meet their stated accuracy, measured against exact calculations."""

import datetime as dt
import math

import numpy as np
import pytest

from tests.support import assert_matches_sql, assert_rows_equal, make_df, run_sql
from tickwatch.models import behaviour, cold_start, continuation
from tickwatch.models.fat_tails import fit_fat_tails
from tickwatch.operators import sketches
from tickwatch.plans import estimates, estimates_sql
from tickwatch.plans.inputs import load_prices_and_baselines
from tickwatch.session import settings


@pytest.fixture(params=["busy_market", "odd_market", "empty_market"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def load_changes_by_code(data_dir):
    rows = run_sql(data_dir, estimates_sql.CHANGES_BY_CODE).to_pylist()
    return {row["code"]: np.array(row["changes"]) for row in rows}


def assert_quantile(estimate, values, quantile, rank_error):
    assert estimate in values
    assert np.sum(values < estimate) <= (quantile + rank_error) * len(values) + 1
    assert np.sum(values <= estimate) >= (quantile - rank_error) * len(values) - 1


def test_tail_limits_are_within_rank_error(spark, data_dir):
    changes = load_changes_by_code(data_dir)
    rows = estimates.approx_tail_limits(spark, data_dir).collect()
    assert {row.code: row.n for row in rows} == {
        code: len(values) for code, values in changes.items()
    }
    for code, _, *limits in rows:
        for limit, quantile in zip(limits, (0.00135, 0.5, 0.99865), strict=True):
            assert_quantile(limit, changes[code], quantile, 1e-4)


def test_tail_limits_are_within_rank_error_after_merging_many_sketches(spark):
    n = 1_000_000
    prices = spark.range(n, numPartitions=40).selectExpr(
        "'A' AS code", f"double(id * 7919 % {n}) AS percent_change"
    )
    for limit, quantile in zip(
        sketches.estimate_tail_limits(prices).first()[2:],
        (0.00135, 0.5, 0.99865),
        strict=True,
    ):
        assert_quantile(limit, np.arange(n), quantile, 1e-4)


def test_robust_baselines_are_within_rank_error_with_exact_counts(spark, data_dir):
    changes = load_changes_by_code(data_dir)
    rows = estimates.approx_robust_baselines(spark, data_dir).collect()
    assert {row.code: row.n for row in rows} == {
        code: len(values) for code, values in changes.items()
    }
    for row in rows:
        abs_deviations = np.abs(changes[row.code] - row.center)
        assert_quantile(row.center, changes[row.code], 0.5, 2e-3)
        assert_quantile(row.mad, abs_deviations, 0.5, 2e-3)
        assert row.robust_stdev == 1.4826 * row.mad
        assert row.n_outside == np.sum(abs_deviations > 3 * row.robust_stdev)


def test_feed_delay_percentiles_are_within_rank_error(spark, data_dir):
    hourly_rows = run_sql(data_dir, estimates_sql.DELAYS_BY_HOUR).to_pylist()
    delays = {
        (row["feed"], row["hour_start"]): np.array(row["delays"]) for row in hourly_rows
    }
    rows = estimates.approx_feed_delay(spark, data_dir).collect()
    assert {row[:2]: (row.n, row.max_ms) for row in rows} == {
        key: (len(v), v.max()) for key, v in delays.items()
    }
    for row in rows:
        for estimate, quantile in (
            (row.p50_ms, 0.5),
            (row.p95_ms, 0.95),
            (row.p99_ms, 0.99),
        ):
            assert_quantile(estimate, delays[row[:2]], quantile, 1e-3)


def test_anomaly_breadth_is_within_three_percent_of_exact_counts(spark, data_dir):
    exact_rows = run_sql(data_dir, estimates_sql.ANOMALY_MINUTES).to_pylist()
    rows = estimates.approx_anomaly_breadth(spark, data_dir).collect()
    assert sorted(row.trade_date for row in rows) == sorted(
        {row["trade_date"] for row in exact_rows}
    )
    for date, n_anomalies, *counts in rows:
        day_keys, week_keys = (
            [
                (row["code"], row["minute"])
                for row in exact_rows
                if date - dt.timedelta(days) < row["trade_date"] <= date
            ]
            for days in (1, 7)
        )
        expected = [
            len(set(keys))
            for window_keys in (day_keys, week_keys)
            for keys in (dict(window_keys), window_keys)
        ]
        assert n_anomalies == len(day_keys)
        assert counts == pytest.approx(expected, rel=0.03)


def t_log_likelihood(values, location, scale, dof):
    log_normalizer = (
        math.lgamma((dof + 1) / 2)
        - math.lgamma(dof / 2)
        - math.log(math.sqrt(dof * math.pi) * scale)
    )
    return (
        log_normalizer
        - (dof + 1) / 2 * np.log1p(((values - location) / scale) ** 2 / dof).mean()
    )


def max_t_log_likelihood(values):
    """Maximize the mean Student's t log-likelihood by compass search on raw values, independently of the fit under test."""
    params = (np.median(values), max(np.std(values), 1e-6), 5.0)
    best = t_log_likelihood(values, *params)
    step = 1.0
    while step > 0.01:
        location, scale, dof = params
        candidates = []
        for delta in (step, -step):
            candidates.append((location + delta * scale, scale, dof))
            candidates.append((location, max(scale * math.exp(delta), 1e-6), dof))
            candidates.append(
                (location, scale, min(max(dof * math.exp(delta), 2.0), 100.0))
            )
        log_likelihood, candidate = max(
            (t_log_likelihood(values, *candidate), candidate)
            for candidate in candidates
        )
        best, params, step = (
            (log_likelihood, candidate, step)
            if log_likelihood > best
            else (best, params, step / 2)
        )
    return best


def assert_best_fits(fits, changes):
    eligible_changes = {
        code: v
        for code, v in changes.items()
        if 2 * np.unique(v, return_counts=True)[1].max() < len(v)
    }
    rows = fits.collect()
    assert {row.code: row.n for row in rows} == {
        code: len(values) for code, values in eligible_changes.items()
    }
    for code, _, location, scale, dof, log_likelihood in rows:
        values = eligible_changes[code]
        assert (
            values.min() <= location <= values.max()
            and scale >= 1e-6
            and 2 <= dof <= 100
        )
        assert log_likelihood == pytest.approx(
            t_log_likelihood(values, location, scale, dof)
        )
        assert log_likelihood > max_t_log_likelihood(values) - 0.005, code


def test_fat_tail_fits_reach_maximum_likelihood(spark, data_dir):
    assert_best_fits(
        estimates.fit_fat_tails(spark, data_dir), load_changes_by_code(data_dir)
    )


def test_fat_tail_fits_handle_edge_case_distributions(spark):
    rng = np.random.default_rng(8)
    changes = {
        "normal": rng.normal(size=3000),
        "far from zero": 500 + 1e-3 * rng.standard_t(4, 500),
        "one bad quote": np.append(rng.normal(size=5000), 1e6),
        "two humps": np.append(rng.normal(-50, 0.01, 300), rng.normal(50, 0.01, 310)),
        "mostly noise": np.append(rng.normal(0, 1e-14, 680), rng.normal(size=320)),
        "all noise": rng.normal(0, 1e-14, 100),
        "three ticks": rng.choice([-0.1, 0.0, 0.1], 900),
        "just under half": np.append(np.zeros(500), rng.exponential(size=501)),
        "half at the bottom": np.append(np.zeros(500), rng.exponential(size=500)),
        "half at the top": np.append(np.zeros(15), -rng.exponential(size=15)),
    }
    rows = [
        (code, float(value)) for code, values in changes.items() for value in values
    ]
    assert_best_fits(
        fit_fat_tails(make_df(spark, "code string, percent_change double", rows)),
        changes,
    )


def assert_well_clustered(clustered):
    pdf = clustered.toPandas()
    features = pdf[list(behaviour.FEATURE_COLUMNS)]
    scaled_features = ((features - features.mean()) / features.std(ddof=0)).fillna(0)
    centroids = scaled_features.groupby(pdf.cluster_no).mean()
    assert list(centroids.index) == list(
        range(1, min(4, len(scaled_features.drop_duplicates())) + 1)
    )
    assert centroids.log_stdev.is_monotonic_increasing
    if len(pdf):
        distances = np.linalg.norm(
            scaled_features.to_numpy()[:, None] - centroids.to_numpy(), axis=2
        )
        assert np.sum(distances.argmin(axis=1) + 1 == pdf.cluster_no) >= 0.97 * len(pdf)


def test_clustering_converges_and_is_deterministic(spark, data_dir):
    clustered = estimates.cluster_codes_by_behaviour(spark, data_dir)
    assert_matches_sql(
        clustered.drop("cluster_no"), data_dir, estimates_sql.BEHAVIOUR_FEATURES
    )
    assert_well_clustered(clustered)
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert_rows_equal(
            estimates.cluster_codes_by_behaviour(spark, data_dir), clustered
        )


@pytest.mark.parametrize(
    "levels", [[1.0], [1.0, 2.0, 9.0], [0.0, 1e-3, 5.0, 1e3]], ids=len
)
def test_cluster_count_is_capped_by_distinct_points(spark, levels):
    rows = [
        (f"S{n}", level, 0.0, 0.5) for n, level in enumerate([levels[0]] * 200 + levels)
    ]
    features = make_df(
        spark,
        "code string, log_stdev double, share_outside double, share_still double",
        rows,
    )
    assert_well_clustered(behaviour.cluster_by_behaviour(features))


def test_cold_start_stdev_outperforms_constant_prediction(spark, data_dir):
    predicted = estimates.predict_cold_start_stdev(spark, data_dir)
    assert_matches_sql(
        predicted.drop("predicted_stdev"), data_dir, estimates_sql.QUOTE_PROFILES
    )
    pdf = predicted.toPandas()
    assert pdf.predicted_stdev.between(0, math.inf, inclusive="neither").all()
    log_stdevs = np.log(pdf.dropna()[["observed_stdev", "predicted_stdev"]])
    if len(log_stdevs):
        assert (
            (log_stdevs.predicted_stdev - log_stdevs.observed_stdev) ** 2
        ).mean() < log_stdevs.observed_stdev.var(ddof=0)


@pytest.mark.parametrize(
    ("training", "expected"),
    [
        ([], None),
        ([(1.0, -5.0, 0.3)], 0.3),
        ([(1.0, -5.0, 1.0), (1.0, -5.0, 4.0)], 2.0),
        ([(price, -price, math.exp(price)) for price in (1.0, 3.0, 4.0)], math.exp(2)),
    ],
    ids=["no example", "one example", "equal quotes", "spread follows price"],
)
def test_cold_start_predicts_stdev_for_new_stock(spark, training, expected):
    rows = [("NEW", 2.0, -2.0, None), *(("OLD", *example) for example in training)]
    profiles = make_df(
        spark,
        "code string, log_price double, log_spread double, observed_stdev double",
        rows,
    )
    predicted = (
        cold_start.predict_stdev(profiles)
        .filter("code = 'NEW'")
        .first()
        .predicted_stdev
    )
    assert predicted == (
        None if expected is None else pytest.approx(expected, rel=1e-3)
    )


def test_continuation_model_outperforms_base_rate_on_holdout_days(spark, data_dir):
    scored = estimates.predict_run_continuation(spark, data_dir)
    assert_matches_sql(
        scored.drop("probability"), data_dir, estimates_sql.CONTINUATION_LABELS
    )
    pdf = scored.toPandas()
    assert pdf.probability.between(0, 1).all()
    train = pdf[pdf.split == "train"]
    test = pdf[pdf.split == "test"]

    def brier_score_improvement(rows):
        return (
            (train.continued.mean() - rows.continued) ** 2
            - (rows.probability - rows.continued) ** 2
        ).mean()

    if len(train):
        assert brier_score_improvement(train) > 0
    if min(len(train), len(test)) >= 500:
        assert brier_score_improvement(test) > 0


def test_continuation_features_do_not_leak_future_data(spark, odd_market):
    prices, baselines = load_prices_and_baselines(spark, odd_market)
    before_cutoff = "time < 1710165600000"
    with_future = continuation.build_continuation_examples(prices, baselines).filter(
        before_cutoff
    )
    without_future = continuation.build_continuation_examples(
        prices.filter(before_cutoff), baselines
    )
    assert_rows_equal(with_future.drop("continued"), without_future.drop("continued"))


@pytest.mark.parametrize("continued", [False, True])
def test_continuation_model_trains_on_single_class_data(spark, tmp_path, continued):
    examples = make_df(
        spark,
        "continued boolean, signals array<double>",
        [(continued, [1.0]), (continued, [2.0])],
    )
    assert continuation.train_continuation(examples, str(tmp_path / "model"))
    scored = continuation.score_continuation(examples, str(tmp_path / "model"))
    assert_rows_equal(scored.select("probability"), [(float(continued),)] * 2)
