"""Fits a Student t distribution to each instrument's changes to capture their fat tails.

Fitting directly on the price table would scan it once per iteration. Instead, Spark aggregates each code into a
fine-grained histogram, the optimizer runs on that, and a final scan computes the exact likelihood.
"""

from __future__ import annotations

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwatch.defaults import MIN_SAMPLES
from tickwatch.functions.numbers import log_bin
from tickwatch.models import student_t
from tickwatch.operators.changes import filter_finite_changes
from tickwatch.scale.joins import skew_safe_join
from tickwatch.scale.sizes import get_shuffle_partitions

# Bin width grows by 10% of the distance from the median. Real data fills a few hundred bins, and the
# full range of doubles needs fewer than 15,000.
_BIN_GROWTH = 0.1

# Serialize the helper module with the tasks, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(student_t)


def fit_fat_tails(prices: DataFrame, min_samples: int = MIN_SAMPLES) -> DataFrame:
    """Fit a Student t distribution per code, returning n, location, scale, dof and mean_log_likelihood.

    Codes where a single value accounts for at least half the rows are excluded: no continuous density fits them.
    """
    changes = filter_finite_changes(prices).select("code", "percent_change")
    fits = _build_histograms(changes, min_samples).select(
        "code", _fit(F.col("bins.value"), F.col("bins.n")).alias("fit")
    )
    parameters = ["location", "scale", "dof"]

    residual = (F.col("percent_change") - F.col("location")) / F.col("scale")
    log_density = F.col("log_peak") - (F.col("dof") + 1) / 2 * F.log1p(
        residual * residual / F.col("dof")
    )
    return (
        skew_safe_join(changes, fits.select("code", "fit.*"), "code")
        .groupBy("code", *parameters)
        .agg(F.count("*").alias("n"), F.avg(log_density).alias("mean_log_likelihood"))
        .select("code", "n", *parameters, "mean_log_likelihood")
    )


def _build_histograms(changes: DataFrame, min_samples: int) -> DataFrame:
    """Build a histogram (code, bins) for each eligible code. Each bin holds its count `n` and mean `value`."""
    change = F.col("percent_change")
    # A value that accounts for half the rows must equal the first or second tercile, so only those need counting.
    quantiles = (
        changes.groupBy("code")
        .agg(
            F.count("*").alias("n"),
            F.percentile_approx(change, [1 / 3, 1 / 2, 2 / 3], 100).alias("marks"),
        )
        .filter(F.col("n") >= min_samples)
    )
    lower_tercile, median, upper_tercile = (F.col("marks")[index] for index in range(3))
    bins = (
        skew_safe_join(changes, quantiles.drop("n"), "code")
        .groupBy("code", log_bin(change - median, student_t.MIN_SCALE, _BIN_GROWTH))
        .agg(
            F.count("*").alias("n"),
            F.avg(change).alias("value"),
            F.count_if(change == lower_tercile).alias("n_lower"),
            F.count_if(change == upper_tercile).alias("n_upper"),
        )
    )
    has_no_dominant_value = F.greatest(F.sum("n_lower"), F.sum("n_upper")) * 2 < F.sum(
        "n"
    )
    # Histograms are small but expensive to fit, so use an explicit partition count rather than one based on size.
    return (
        bins.repartition(get_shuffle_partitions(changes.sparkSession), "code")
        .groupBy("code")
        .agg(
            F.collect_list(F.struct("value", "n")).alias("bins"),
            has_no_dominant_value.alias("is_varied"),
        )
        .filter("is_varied")
    )


def _fit(values: Column, counts: Column) -> Column:
    fit_histogram = student_t.fit_student_t

    @F.pandas_udf("location double, scale double, dof double, log_peak double")
    def fit_batch(values: pd.Series, counts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            map(fit_histogram, values, counts),
            columns=["location", "scale", "dof", "log_peak"],
        )

    return fit_batch(values, counts)
