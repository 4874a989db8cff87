"""Measures how well the three-sigma model fits the data, to help tune detection sensitivity."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwatch.defaults import (
    BAND_FACTOR,
    DAY_MS,
    HOUR_MS,
    INTENSITY_CHOICES,
    MARKET_ZONE,
    MIN_SAMPLES,
    MINUTE_MS,
)
from tickwatch.functions.bands import is_outside_band, lower_limit, upper_limit
from tickwatch.functions.clock import (
    interval_start,
    market_date,
    format_time_of_day,
    wall_clock_ms,
)
from tickwatch.functions.numbers import is_finite
from tickwatch.operators.baselines import (
    moments_to_baselines,
    summarize_daily_changes,
    fit_baselines,
)
from tickwatch.operators.changes import filter_finite_changes
from tickwatch.operators.detection import with_baselines
from tickwatch.scale.timeline import Timeline, last_before

# Percent changes below this threshold are floating-point noise from an unchanged price.
_ZERO_TOLERANCE = 1e-9


def describe_changes(
    prices: DataFrame, factor: float = BAND_FACTOR, min_samples: int = MIN_SAMPLES
) -> DataFrame:
    """Compute n, stdev, excess_kurtosis, n_outside (in-sample outliers) and n_still (zero changes) per code."""
    changes = with_baselines(
        filter_finite_changes(prices), fit_baselines(prices, min_samples), "inner"
    )
    z_score = F.try_divide(F.col("percent_change") - F.col("mean"), "stdev")
    z_squared = z_score * z_score
    return changes.groupBy("code").agg(
        F.count("*").alias("n"),
        F.max("stdev").alias("stdev"),
        (
            F.try_divide(
                F.avg(z_squared * z_squared), F.avg(z_squared) * F.avg(z_squared)
            )
            - 3
        ).alias("excess_kurtosis"),
        F.count_if(is_outside_band(factor)).alias("n_outside"),
        F.count_if(F.abs("percent_change") < _ZERO_TOLERANCE).alias("n_still"),
    )


def compute_tail_diagnostics(
    prices: DataFrame, factor: float = BAND_FACTOR, min_samples: int = MIN_SAMPLES
) -> DataFrame:
    """Assess normality per code. A normal distribution has excess kurtosis 0 and 99.7% of values within three sigma."""
    share_inside = (F.col("n") - F.col("n_outside")) / F.col("n")
    return (
        describe_changes(prices, factor, min_samples)
        .drop("n_still")
        .withColumn("share_inside", share_inside)
    )


def compute_tails_by_horizon(
    prices: DataFrame,
    horizons_ms: Sequence[int] = (MINUTE_MS, 10 * MINUTE_MS, HOUR_MS),
    min_samples: int = MIN_SAMPLES,
) -> DataFrame:
    """Compute the stdev and excess kurtosis of log returns (in percent) for each code and horizon.

    Thinner tails at longer horizons show where the normal approximation starts to hold. Periods are epoch-aligned.
    Periods without ticks are excluded, as are changes of -100% or less, whose log return is undefined.
    """
    bucket_ms = math.gcd(*horizons_ms)
    bucket_returns = (
        filter_finite_changes(prices)
        .filter(F.col("percent_change") > -100)
        .groupBy("code", interval_start("time", bucket_ms).alias("time"))
        .agg(F.sum(F.log1p(F.col("percent_change") / 100) * 100).alias("move"))
    )
    periods = [
        F.struct(
            F.lit(horizon).alias("horizon_ms"),
            interval_start("time", horizon).alias("period"),
        )
        for horizon in horizons_ms
    ]
    period_returns = (
        bucket_returns.select("code", "move", F.inline(F.array(*periods)))
        .groupBy("code", "horizon_ms", "period")
        .agg(F.sum("move").alias("move"))
    )
    tail_stats = period_returns.groupBy("code", "horizon_ms").agg(
        F.count("*").alias("n_periods"),
        F.stddev_samp("move").alias("stdev"),
        F.when(F.stddev_samp("move") >= _ZERO_TOLERANCE, F.kurtosis("move")).alias(
            "excess_kurtosis"
        ),
    )
    return tail_stats.filter(F.col("n_periods") >= min_samples)


def compute_serial_correlation(
    prices: DataFrame, min_samples: int = MIN_SAMPLES
) -> DataFrame:
    """Compute the lag-1 autocorrelation of mid price and percent change for each code.

    A price_correlation near 1 with a change_correlation near 0 means that differencing has removed the trend.
    A clearly negative change_correlation suggests bad quotes or price bounce. Each is null for a constant series.
    """
    tick = F.struct("mid_price", "percent_change")
    ticks = (
        filter_finite_changes(prices)
        .filter(is_finite("mid_price"))
        .select("code", "time", "percent_change", "mid_price")
    )
    lagged = (
        Timeline(ticks, ["code"], ticks.columns[1:])
        .add(last=last_before(tick))
        .rows.filter(F.isnotnull("last"))
    )

    def autocorrelation(col_name: str) -> Column:
        stdev = F.stddev_pop(col_name)
        lag_stdev = F.stddev_pop(f"last.{col_name}")
        return F.when(
            F.least(stdev, lag_stdev) >= _ZERO_TOLERANCE,
            F.covar_pop(col_name, f"last.{col_name}") / (stdev * lag_stdev),
        )

    correlations = lagged.groupBy("code").agg(
        F.count("*").alias("n_pairs"),
        autocorrelation("mid_price").alias("price_correlation"),
        autocorrelation("percent_change").alias("change_correlation"),
    )
    return correlations.filter(F.col("n_pairs") >= min_samples)


def sweep_thresholds(
    prices: DataFrame,
    baselines: DataFrame,
    factors: Sequence[int] = INTENSITY_CHOICES,
    zone: str = MARKET_ZONE,
) -> DataFrame:
    """Count the changes and codes that would be flagged per day and band factor, evaluating all factors in one pass."""
    change = F.col("percent_change")
    breach_counts = [
        F.struct(
            F.lit(factor).alias("factor"),
            F.count_if(change < lower_limit(factor)).alias("n_below"),
            F.count_if(change > upper_limit(factor)).alias("n_above"),
        )
        for factor in factors
    ]
    counts_by_code = (
        with_baselines(filter_finite_changes(prices), baselines, "inner")
        .groupBy(market_date("time", zone).alias("trade_date"), "code")
        .agg(F.count("*").alias("n_scored"), F.array(*breach_counts).alias("breaches"))
        .select("trade_date", "n_scored", F.inline("breaches"))
    )
    return counts_by_code.groupBy("trade_date", "factor").agg(
        *(
            F.sum(col_name).alias(col_name)
            for col_name in ("n_scored", "n_below", "n_above")
        ),
        F.count_if(F.col("n_below") + F.col("n_above") > 0).alias("n_codes"),
    )


def detect_baseline_drift(
    prices: DataFrame,
    baselines: DataFrame,
    max_stdev_ratio: float = 2.0,
    min_samples: int = MIN_SAMPLES,
    zone: str = MARKET_ZONE,
) -> DataFrame:
    """Compare each code's daily volatility with its baseline and flag drift in either direction."""
    daily_stats = moments_to_baselines(
        summarize_daily_changes(prices, zone), min_samples=min_samples
    )
    daily_stats = daily_stats.select(
        "code", "trade_date", "n", F.col("stdev").alias("day_stdev")
    )
    day_stdev = F.col("day_stdev")
    baseline_stdev = F.col("stdev")
    return with_baselines(daily_stats, baselines, "inner").select(
        *daily_stats.columns,
        baseline_stdev.alias("baseline_stdev"),
        F.try_divide(day_stdev, baseline_stdev).alias("stdev_ratio"),
        (
            (day_stdev > baseline_stdev * max_stdev_ratio)
            | (day_stdev < baseline_stdev / max_stdev_ratio)
        ).alias("drifted"),
    )


def compute_intraday_profile(
    prices: DataFrame,
    baselines: DataFrame,
    slot_ms: int = 30 * MINUTE_MS,
    factor: float = BAND_FACTOR,
    zone: str = MARKET_ZONE,
) -> DataFrame:
    """Compute the mean absolute change and anomaly rate by time of day in the market's time zone."""
    slot_start = interval_start(
        F.pmod(wall_clock_ms("time", zone), F.lit(DAY_MS)), slot_ms
    )
    by_slot = with_baselines(filter_finite_changes(prices), baselines).groupBy(
        slot_start.alias("slot")
    )
    slot_stats = by_slot.agg(
        F.count("*").alias("n_changes"),
        F.avg(F.abs("percent_change")).alias("mean_abs_change"),
        F.count("stdev").alias("n_scored"),
        F.count_if(is_outside_band(factor)).alias("n_anomalies"),
    )
    hour_and_minute = F.substring_index(format_time_of_day(F.col("slot")), ":", 2)
    return slot_stats.withColumns(
        {
            "slot": hour_and_minute,
            "anomaly_rate": F.try_divide("n_anomalies", "n_scored"),
        }
    )
