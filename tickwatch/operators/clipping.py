"""Sigma clipping: iteratively refits baselines without outliers so that price shocks do not widen the band."""

from __future__ import annotations

import functools
import math

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tickwatch.defaults import BAND_FACTOR, MIN_SAMPLES
from tickwatch.functions.bands import lower_limit, upper_limit
from tickwatch.functions.moments import aggregate_moments, moments_to_statistics
from tickwatch.functions.numbers import zero_if_below
from tickwatch.operators.baselines import summarize_changes
from tickwatch.operators.changes import filter_finite_changes
from tickwatch.scale.joins import skew_safe_join
from tickwatch.scale.scratch import materialize

_NOISE_TOLERANCE = 1e-9


def fit_clipped_baselines(
    prices: DataFrame,
    factor: float = BAND_FACTOR,
    max_passes: int = 10,
    min_samples: int = MIN_SAMPLES,
) -> DataFrame:
    """Remove each code's outliers and refit its baseline until none remain or `max_passes` is reached.

    Removed values stay excluded, and a code's retained values always lie in a single interval. Each pass is
    therefore a scan and an aggregation over the unconverged codes; price rows are never shuffled or rewritten.
    n_rounds counts the passes that removed at least one value.
    """
    changes = filter_finite_changes(prices).select("code", "percent_change")
    initial_state = {
        "n_total": F.col("moments.n"),
        "floor": F.lit(-math.inf),
        "ceiling": F.lit(math.inf),
    }
    summaries = (
        summarize_changes(changes)
        .withColumns(initial_state)
        .filter(F.col("n_total") >= min_samples)
    )
    has_outliers = (F.col("moments.low") < lower_limit(factor)) | (
        F.col("moments.high") > upper_limit(factor)
    )

    final_fits = []
    for n_passes in range(max_passes + 1):
        observation = Observation()
        needs_refit = F.lit(n_passes < max_passes) & has_outliers.eqNullSafe(True)
        fits = summaries.select("*", *moments_to_statistics("moments")).withColumn(
            "goes_on", needs_refit
        )
        fits = materialize(
            fits.observe(observation, F.count_if("goes_on").alias("unsettled"))
        )
        final_fits.append(
            fits.filter(~F.col("goes_on")).withColumn("n_rounds", F.lit(n_passes))
        )
        if not observation.get["unsettled"]:
            break
        summaries = _clip_to_band(changes, fits.filter("goes_on"), factor)

    return functools.reduce(DataFrame.unionByName, final_fits).select(
        "code",
        "n_total",
        F.col("n").alias("n_kept"),
        "n_rounds",
        zero_if_below("mean", _NOISE_TOLERANCE).alias("mean"),
        zero_if_below("stdev", _NOISE_TOLERANCE).alias("stdev"),
    )


def _clip_to_band(changes: DataFrame, fits: DataFrame, factor: float) -> DataFrame:
    """Intersect each code's interval with its current band and recompute moments for the remaining changes."""
    intervals = fits.select(
        "code",
        "n_total",
        F.greatest("floor", lower_limit(factor)).alias("floor"),
        F.least("ceiling", upper_limit(factor)).alias("ceiling"),
    )
    is_in_bounds = F.col("percent_change").between(F.col("floor"), F.col("ceiling"))
    inliers_by_code = (
        skew_safe_join(changes, intervals, "code").filter(is_in_bounds).groupBy("code")
    )
    passthrough_cols = (F.max(name).alias(name) for name in intervals.columns[1:])
    return inliers_by_code.agg(
        aggregate_moments("percent_change").alias("moments"), *passthrough_cols
    )
