"""Approximate aggregates from mergeable sketches. Sketches are shuffled instead of rows, so hot keys add no cost."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwatch.defaults import BAND_FACTOR, HOUR_MS, MARKET_ZONE, MIN_SAMPLES, MINUTE_MS
from tickwatch.functions.clock import interval_start, market_date
from tickwatch.operators.bubbles import above_intensity
from tickwatch.operators.changes import filter_finite_changes
from tickwatch.scale.joins import skew_safe_join

# The one-sided tail probability of a normal distribution beyond three standard deviations.
_THREE_SIGMA_TAIL = 0.00135

# The standard deviation of a normal distribution divided by its median absolute deviation.
_STDEV_PER_MAD = 1.4826

# 2^14 registers give distinct counts a standard error under 1%.
_HLL_PRECISION = 14


def _approx_quantiles(
    value: Column | str, quantiles: dict[str, float], rank_error: float
) -> list[Column]:
    """Build named quantile aggregates from one sketch, each with a relative rank error of at most `rank_error`."""
    estimates = F.percentile_approx(
        value, list(quantiles.values()), round(1 / rank_error)
    )
    return [estimates[index].alias(name) for index, name in enumerate(quantiles)]


def estimate_tail_limits(
    prices: DataFrame,
    tail: float = _THREE_SIGMA_TAIL,
    rank_error: float = 1e-4,
    min_samples: int = MIN_SAMPLES,
) -> DataFrame:
    """Estimate each code's median change and its limits at the `tail` and `1 - tail` quantiles."""
    quantiles = {"lower_limit": tail, "median_change": 0.5, "upper_limit": 1 - tail}
    limits = _approx_quantiles("percent_change", quantiles, rank_error)
    limits_by_code = (
        filter_finite_changes(prices)
        .groupBy("code")
        .agg(F.count("*").alias("n"), *limits)
    )
    return limits_by_code.filter(F.col("n") >= min_samples)


def estimate_robust_baselines(
    prices: DataFrame,
    factor: float = BAND_FACTOR,
    rank_error: float = 2e-3,
    min_samples: int = MIN_SAMPLES,
) -> DataFrame:
    """Estimate baselines from the median and the median absolute deviation, which are robust to bad quotes.

    Each estimate is carried forward as a grouping column, so the reported values match those used downstream.
    """
    changes = filter_finite_changes(prices).select("code", "percent_change")
    abs_deviation = F.abs(F.col("percent_change") - F.col("center"))
    medians = (
        changes.groupBy("code")
        .agg(
            F.count("*").alias("n"),
            *_approx_quantiles("percent_change", {"center": 0.5}, rank_error),
        )
        .filter(F.col("n") >= min_samples)
    )
    baselines = (
        skew_safe_join(changes, medians, "code")
        .groupBy(*medians.columns)
        .agg(*_approx_quantiles(abs_deviation, {"mad": 0.5}, rank_error))
        .withColumn("robust_stdev", F.col("mad") * _STDEV_PER_MAD)
    )
    n_outside = F.count_if(abs_deviation > F.col("robust_stdev") * factor)
    return (
        skew_safe_join(changes, baselines, "code")
        .groupBy(*baselines.columns)
        .agg(n_outside.alias("n_outside"))
    )


def estimate_anomaly_breadth(
    anomalies: DataFrame, intensity: float = BAND_FACTOR, zone: str = MARKET_ZONE
) -> DataFrame:
    """Estimate distinct codes and code-minutes with anomalies, per day and over a trailing seven-day window."""
    key_hashes = {
        "codes": F.xxhash64("code"),
        "code_minutes": F.xxhash64("code", interval_start("time", MINUTE_MS)),
    }
    daily_sketches = (
        above_intensity(anomalies, intensity)
        .groupBy(market_date("time", zone).alias("day"))
        .agg(
            F.count("*").alias("n"),
            *(
                F.hll_sketch_agg(key_hash, _HLL_PRECISION).alias(name)
                for name, key_hash in key_hashes.items()
            ),
        )
    )
    windowed_sketches = daily_sketches.withColumn(
        "age", F.explode(F.lit(list(range(7))))
    )

    def get_current_day_value(value: Column) -> Column:
        return F.max(F.when(F.col("age") == 0, value))

    totals = windowed_sketches.groupBy(
        F.date_add("day", "age").alias("trade_date")
    ).agg(
        get_current_day_value(F.col("n")).alias("n_anomalies"),
        *(
            get_current_day_value(F.hll_sketch_estimate(name)).alias(f"day_{name}")
            for name in key_hashes
        ),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"week_{name}")
            for name in key_hashes
        ),
    )
    return totals.filter(F.isnotnull("n_anomalies"))


def estimate_feed_delay(
    vendor_quotes: DataFrame, quote_time: Column, rank_error: float = 1e-3
) -> DataFrame:
    """Estimate feed latency percentiles in ms per arrival hour, excluding quotes with a null `quote_time`."""
    arrival_ms = F.unix_millis("arrived_at")
    delays = vendor_quotes.filter(quote_time.isNotNull()).select(
        interval_start(arrival_ms, HOUR_MS).alias("hour_start"),
        F.try_subtract(arrival_ms, quote_time).alias("delay"),
    )
    return delays.groupBy("hour_start").agg(
        F.count("*").alias("n"),
        *_approx_quantiles(
            "delay", {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}, rank_error
        ),
        F.max("delay").alias("max_ms"),
    )
