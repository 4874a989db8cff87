"""Compares price changes with baselines, then flags and scores those outside the band."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwatch.defaults import BAND_FACTOR, MIN_SAMPLES
from tickwatch.functions.bands import intensity, is_outside_band
from tickwatch.functions.moments import aggregate_moments
from tickwatch.functions.numbers import finite_or_null, is_finite
from tickwatch.operators.baselines import moments_to_baselines, with_control_limits
from tickwatch.operators.changes import compute_log_returns
from tickwatch.scale.joins import JoinType, skew_safe_join
from tickwatch.scale.scratch import materialize_if_large

# A log-return stdev below this threshold is floating-point noise from a constant price.
_FLAT_LOG_STDEV = 1e-12


def with_baselines(
    prices: DataFrame, baselines: DataFrame, how: JoinType = "left"
) -> DataFrame:
    """Join mean and stdev from `baselines`, which must have one row per code."""
    return skew_safe_join(
        prices, baselines.select("code", "mean", "stdev"), "code", how
    )


def flag_anomalies(
    df: DataFrame, factor: float = BAND_FACTOR, change_col: str = "percent_change"
) -> DataFrame:
    """Filter to rows outside the band and add num_of_std_away. The input must have mean and stdev columns."""
    outliers = df.filter(is_finite(change_col) & is_outside_band(factor, change_col))
    return outliers.withColumn("num_of_std_away", intensity(change_col))


def detect_anomalies(
    prices: DataFrame, baselines: DataFrame, factor: float = BAND_FACTOR
) -> DataFrame:
    """Return scored price rows that are strictly outside their code's band. Codes without a baseline are skipped."""
    return flag_anomalies(with_baselines(prices, baselines, "inner"), factor)


def detect_against_moments(
    prices: DataFrame,
    summaries: DataFrame,
    join_keys: Sequence[str],
    factor: float = BAND_FACTOR,
    min_samples: int = MIN_SAMPLES,
) -> DataFrame:
    """Like `detect_anomalies`, but derive baselines from `moments`, join on `join_keys` and add n_baseline."""
    baselines = moments_to_baselines(
        summaries.select(*join_keys, "moments"), min_samples=min_samples
    )
    return flag_anomalies(
        skew_safe_join(
            prices, baselines.withColumnRenamed("n", "n_baseline"), join_keys
        ),
        factor,
    )


def classify_prices(
    prices: DataFrame, baselines: DataFrame, factor: float = BAND_FACTOR
) -> DataFrame:
    """Return every price row with its control limits and a `band` label: below, inside, above or unscored."""
    limits = with_control_limits(with_baselines(prices, baselines), factor)
    change = finite_or_null("percent_change")
    band = (
        F.when(change.isNull() | F.isnull("stdev"), "unscored")
        .when(change < F.col("lower_limit"), "below")
        .when(change > F.col("upper_limit"), "above")
        .otherwise("inside")
    )
    return limits.select(
        "time",
        "code",
        change.alias("percent_change"),
        "lower_limit",
        "upper_limit",
        "stdev",
        band.alias("band"),
    )


def detect_log_return_anomalies(
    quotes: DataFrame, factor: float = BAND_FACTOR, min_samples: int = MIN_SAMPLES
) -> DataFrame:
    """Fit a baseline to each code's log returns and flag in-sample anomalies."""
    returns = (
        compute_log_returns(quotes)
        .filter(F.isnotnull("log_return"))
        .select("seq", "time", "code", "log_return")
    )
    returns = materialize_if_large(returns)
    summaries = returns.groupBy("code").agg(
        aggregate_moments("log_return").alias("moments")
    )
    baselines = moments_to_baselines(summaries, min_samples=min_samples).filter(
        F.col("stdev") >= _FLAT_LOG_STDEV
    )
    anomalies = flag_anomalies(
        with_baselines(returns, baselines, "inner"), factor, "log_return"
    )
    return anomalies.select(*returns.columns, "num_of_std_away")


def deduplicate_anomalies(anomalies: DataFrame) -> DataFrame:
    """Deduplicate on (time, code, percent_change), returning the maximum intensity and row count for each key."""
    grouped = anomalies.groupBy(
        "time", "code", finite_or_null("percent_change").alias("percent_change")
    )
    return grouped.agg(
        F.max(finite_or_null("num_of_std_away")).alias("num_of_std_away"),
        F.count("*").alias("n_copies"),
    )
