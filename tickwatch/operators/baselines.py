"""Fits and selects baselines: the mean and sample standard deviation of each instrument's changes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwatch.defaults import BAND_FACTOR, MARKET_ZONE, MIN_SAMPLES
from tickwatch.functions.bands import lower_limit, upper_limit
from tickwatch.functions.clock import market_date
from tickwatch.functions.moments import (
    make_moments,
    merge_moments,
    aggregate_moments,
    between_group_sum_of_squares,
    moments_to_statistics,
)
from tickwatch.functions.numbers import is_finite
from tickwatch.operators.changes import filter_finite_changes
from tickwatch.scale.scratch import materialize_if_large
from tickwatch.scale.timeline import (
    Timeline,
    over_following_rows,
    max_before,
    min_before,
    sum_before,
)


def summarize_changes(prices: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate finite changes into `moments`, grouped by code and `group_cols`."""
    return (
        filter_finite_changes(prices)
        .groupBy("code", *group_cols)
        .agg(aggregate_moments("percent_change").alias("moments"))
    )


def moments_to_baselines(
    summaries: DataFrame, moments_col: str = "moments", min_samples: int = MIN_SAMPLES
) -> DataFrame:
    """Replace `moments_col` with n, mean and stdev, keeping rows with at least `min_samples` changes."""
    return (
        summaries.select("*", *moments_to_statistics(moments_col))
        .drop(moments_col)
        .filter(F.col("n") >= min_samples)
    )


def fit_baselines(prices: DataFrame, min_samples: int = MIN_SAMPLES) -> DataFrame:
    """Compute (code, n, mean, stdev) over all history, including anomalies. Only partial aggregates are shuffled."""
    return moments_to_baselines(summarize_changes(prices), min_samples=min_samples)


def merge_summaries(
    earlier: DataFrame, later: DataFrame, keys: Sequence[str] = ("code",)
) -> DataFrame:
    """Merge the `moments` of two DataFrames by key."""
    joined = earlier.withColumnRenamed("moments", "earlier").join(
        later, list(keys), "full"
    )
    return joined.select(*keys, merge_moments("earlier", "moments").alias("moments"))


def summarize_daily_changes(prices: DataFrame, zone: str = MARKET_ZONE) -> DataFrame:
    """Return (code, trade_date, moments) for every day on which a code has a finite change."""
    return summarize_changes(
        prices.withColumn("trade_date", market_date("time", zone)), "trade_date"
    )


def with_earlier_moments(summaries: DataFrame, period_col: str) -> DataFrame:
    """Add `earlier` to (code, period, moments) rows: the merged moments of the code's prior periods, null if none."""
    timeline = Timeline(materialize_if_large(summaries), ["code"], [period_col])
    return with_running_moments(timeline, earlier=F.col("moments"))


def with_running_moments(
    timeline: Timeline, earlier: Column, later: Column | None = None
) -> DataFrame:
    """Add the `earlier` moments merged over preceding rows and, if given, the `later` moments over following rows.

    Each is null when there is nothing to merge. The merge uses running sums of non-negative terms, one per row.
    """
    moments_by_side = (
        {"earlier": earlier} if later is None else {"earlier": earlier, "later": later}
    )
    total_exprs, m2_exprs, merged_exprs = {}, {}, {}
    for side, row_moments in moments_by_side.items():
        n, total, low, high, m2 = (
            f"_{side}_{name}" for name in ("n", "total", "low", "high", "m2")
        )
        running_exprs = {
            n: sum_before(row_moments["n"]),
            total: sum_before(row_moments["n"] * row_moments["average"]),
            low: min_before(row_moments["low"]),
            high: max_before(row_moments["high"]),
        }
        average = F.col(total) / F.col(n)
        between_group_m2 = between_group_sum_of_squares(
            F.struct(F.col(n).alias("n"), average.alias("average")), row_moments
        )
        running_exprs[m2] = sum_before(
            row_moments["m2"] + F.coalesce(between_group_m2, F.lit(0.0))
        )
        if side == "later":
            running_exprs = {
                name: over_following_rows(expr) for name, expr in running_exprs.items()
            }
        m2_exprs[m2] = running_exprs.pop(m2)
        total_exprs |= running_exprs
        merged_exprs[side] = F.when(
            F.isnotnull(n),
            make_moments(F.col(n), average, F.col(m2), F.col(low), F.col(high)),
        )
    return (
        timeline.add(**total_exprs)
        .add(**m2_exprs)
        .rows.withColumns(merged_exprs)
        .drop(*total_exprs, *m2_exprs)
    )


def compute_cumulative_baselines(
    daily_summaries: DataFrame, min_samples: int = MIN_SAMPLES
) -> DataFrame:
    """Compute cumulative baselines from daily summaries, equivalent to a full refit at the end of each day."""
    cumulative = with_earlier_moments(daily_summaries, "trade_date").select(
        "code",
        "trade_date",
        F.col("moments.n").alias("n_new"),
        merge_moments("earlier", "moments").alias("moments"),
    )
    return moments_to_baselines(cumulative, min_samples=min_samples)


def filter_valid_baselines(history: DataFrame) -> DataFrame:
    """Keep the stored baselines whose mean and stdev are both finite."""
    return history.filter(is_finite("mean") & is_finite("stdev"))


def get_latest_baselines(history: DataFrame) -> DataFrame:
    """Return the latest valid baseline for each code, so that accumulated refreshes cannot cause join fan-out.

    Ties on time are broken by the highest mean, then the highest stdev.
    """
    latest = F.max(F.struct("time", "mean", "stdev"))
    return (
        filter_valid_baselines(history)
        .groupBy("code")
        .agg(latest.alias("newest"))
        .select("code", "newest.*")
    )


def with_control_limits(baselines: DataFrame, factor: float = BAND_FACTOR) -> DataFrame:
    """Add lower_limit and upper_limit."""
    return baselines.withColumns(
        {"lower_limit": lower_limit(factor), "upper_limit": upper_limit(factor)}
    )


def merge_baselines(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert baselines by code and record each `outcome`. An update applies unless the current baseline is newer."""
    baseline = F.struct("time", "mean", "stdev")
    old, new = F.col("old"), F.col("new")
    joined = current.select("code", baseline.alias("old")).join(
        updates.select("code", baseline.alias("new")), "code", "full"
    )
    outcome = (
        F.when(old.isNull(), "inserted")
        .when(old["time"] <= new["time"], "updated")
        .otherwise("kept")
    )
    selected_baseline = F.when(outcome == "kept", old).otherwise(new)
    return joined.withColumn("winner", selected_baseline).select(
        "code", "winner.*", outcome.alias("outcome")
    )
