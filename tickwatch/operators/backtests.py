"""Backtests anomaly detection on stored price changes, using only data available at the time of each change."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwatch.defaults import BAND_FACTOR, DAY_MS, MARKET_ZONE, MIN_SAMPLES, SECOND_MS
from tickwatch.functions.bands import lower_limit, upper_limit
from tickwatch.functions.clock import interval_start, market_date
from tickwatch.functions.moments import merge_moments
from tickwatch.operators.baselines import (
    moments_to_baselines,
    summarize_daily_changes,
    summarize_changes,
    filter_valid_baselines,
    with_earlier_moments,
    with_running_moments,
)
from tickwatch.operators.changes import filter_finite_changes
from tickwatch.operators.detection import detect_against_moments, flag_anomalies
from tickwatch.scale.asof import asof_join
from tickwatch.scale.fence import with_columns_no_pushdown
from tickwatch.scale.joins import skew_safe_join
from tickwatch.scale.ranges import with_range_index
from tickwatch.scale.scratch import materialize_if_large
from tickwatch.scale.sizes import estimate_sort_tasks
from tickwatch.scale.timeline import Timeline

_MOVE_COLUMNS = ("time", "code", "percent_change")
_SCORE_COLUMNS = ("n_baseline", "stdev", "num_of_std_away")

# Maximum baselines per code to search as a single sorted array; enough for decades of nightly refreshes.
_MAX_BASELINES_PER_ARRAY = 16_384

# A trailing window with a stdev below this is treated as constant and is not used for scoring.
_FLAT_STDEV = 1e-6


def detect_asof_anomalies(
    prices: DataFrame,
    history: DataFrame,
    factor: float = BAND_FACTOR,
    max_listed: int = _MAX_BASELINES_PER_ARRAY,
) -> DataFrame:
    """Detect anomalies against the stored baseline in effect at each change. `history` timestamps are in seconds.

    Baselines are looked up by binary search. Codes with more than `max_listed` baselines fall back to a
    sort-based as-of join; this threshold affects performance only.
    """
    changes = filter_finite_changes(prices).select(*_MOVE_COLUMNS)
    baselines = (
        filter_valid_baselines(history)
        .select(
            "code",
            F.try_multiply("time", F.lit(SECOND_MS)).alias("time"),
            "mean",
            "stdev",
            F.col("time").alias("baseline_time"),
        )
        .dropna(subset="time")
    )
    counts = baselines.groupBy("code").count()
    max_count = counts.agg(F.max("count")).first()[0] or 0
    if max_count <= max_listed:
        matched = _binary_search_baselines(changes, baselines, max_count)
    else:
        fallback_codes = counts.filter(F.col("count") > max_listed)
        search_matches = _binary_search_baselines(
            changes,
            skew_safe_join(baselines, fallback_codes, "code", "left_anti"),
            max_listed,
        )
        fallback_changes, fallback_baselines = (
            skew_safe_join(df, fallback_codes, "code", "left_semi")
            for df in (changes, baselines)
        )
        matched = search_matches.unionByName(
            asof_join(fallback_changes, fallback_baselines, ["code"], "time", "found")
        )
    scored = matched.select(
        *_MOVE_COLUMNS, "found.mean", "found.stdev", "found.baseline_time"
    )
    return flag_anomalies(scored, factor).select(
        *_MOVE_COLUMNS, "baseline_time", "num_of_std_away"
    )


def _binary_search_baselines(
    changes: DataFrame, baselines: DataFrame, max_array_size: int
) -> DataFrame:
    sorted_baselines = F.sort_array(
        F.collect_list(F.struct("time", "mean", "stdev", "baseline_time"))
    )
    baseline_arrays = baselines.groupBy("code").agg(
        sorted_baselines.alias("listed"), sorted_baselines["time"].alias("starts")
    )
    indexed = with_range_index(
        skew_safe_join(changes, baseline_arrays, "code"),
        "n_begun",
        F.col("time"),
        F.col("starts"),
        max_array_size,
    )
    return with_columns_no_pushdown(
        indexed, {"found": F.get("listed", F.col("n_begun") - 1)}
    ).select(*_MOVE_COLUMNS, "found")


def detect_point_in_time_anomalies(
    prices: DataFrame,
    factor: float = BAND_FACTOR,
    min_samples: int = MIN_SAMPLES,
    zone: str = MARKET_ZONE,
) -> DataFrame:
    """Replay the nightly refresh: detect each day's anomalies against a baseline fitted on all earlier days."""
    daily_summaries = with_earlier_moments(
        summarize_daily_changes(prices, zone), "trade_date"
    )
    history = daily_summaries.withColumn("moments", F.col("earlier"))
    dated_prices = prices.withColumn("trade_date", market_date("time", zone))
    anomalies = detect_against_moments(
        dated_prices, history, ["code", "trade_date"], factor, min_samples
    )
    return anomalies.select(*_MOVE_COLUMNS, *_SCORE_COLUMNS)


def detect_rolling_anomalies(
    prices: DataFrame,
    window_ms: int = 7 * DAY_MS,
    factor: float = BAND_FACTOR,
    min_samples: int = MIN_SAMPLES,
) -> DataFrame:
    """Detect anomalies against each code's changes in the trailing `window_ms`, excluding the current timestamp."""
    changes = filter_finite_changes(prices).select(*_MOVE_COLUMNS)
    rolling_baselines = moments_to_baselines(
        _compute_trailing_moments(changes, window_ms), "window", min_samples
    )
    exceeds_limits = (F.col("moments.low") < lower_limit(factor)) | (
        F.col("moments.high") > upper_limit(factor)
    )
    candidates = rolling_baselines.filter(
        (F.col("stdev") >= _FLAT_STDEV) & exceeds_limits
    ).drop("moments")
    scored = skew_safe_join(
        changes, candidates.withColumnRenamed("n", "n_baseline"), ["code", "time"]
    )
    return flag_anomalies(scored, factor).select(*_MOVE_COLUMNS, *_SCORE_COLUMNS)


def _compute_trailing_moments(changes: DataFrame, window_ms: int) -> DataFrame:
    """For each (code, time), compute the `moments` of its own changes and those of its trailing `window`.

    A sliding frame would be recomputed for every row, and subtracting running sums risks catastrophic cancellation:
    one old bad quote could leave rounding errors larger than a low-volatility week's variance. Instead, time is
    split into blocks of the window length. Each window is then a prefix of its own block plus a suffix of the
    previous one, and both are running merges. The suffix comes from a copy of each (code, time) row, marked
    `is_echo` and shifted forward by one block.
    """
    is_shifted = F.col("is_echo")
    moments = F.col("moments")
    events = (
        materialize_if_large(summarize_changes(changes, "time"))
        .withColumn("is_echo", F.explode(F.lit([False, True])))
        .withColumn("time", F.col("time") + F.when(is_shifted, window_ms).otherwise(0))
        .withColumn("block", interval_start("time", window_ms))
        .filter(F.col("block") <= changes.agg(F.max("time")).scalar())
    )
    # Spark sizes tasks by compressed bytes, but each task here buffers its rows in four successively wider sorts.
    timeline = Timeline(
        events, ["code", "block"], ["time", "is_echo"], estimate_sort_tasks(events)
    )
    partial_moments = with_running_moments(
        timeline, F.when(~is_shifted, moments), F.when(is_shifted, moments)
    ).filter(~is_shifted)
    windows = with_columns_no_pushdown(
        partial_moments, {"window": merge_moments("later", "earlier")}
    )
    return windows.select("code", "time", "moments", "window")
