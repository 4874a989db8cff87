"""Anomaly detection expressions that compare a price change with its baseline's `mean` and `stdev` columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickwatch.defaults import BAND_FACTOR
from tickwatch.functions.numbers import change_direction


def lower_limit(factor: float = BAND_FACTOR) -> Column:
    """Return the inclusive lower bound of the normal band."""
    return F.col("mean") - F.col("stdev") * factor


def upper_limit(factor: float = BAND_FACTOR) -> Column:
    """Return the inclusive upper bound of the normal band."""
    return F.col("mean") + F.col("stdev") * factor


def is_outside_band(
    factor: float = BAND_FACTOR, change_col: str = "percent_change"
) -> Column:
    """Return whether a change is strictly outside the band, or null if the change or baseline is missing."""
    change = F.col(change_col)
    return (change < lower_limit(factor)) | (change > upper_limit(factor))


def anomaly_direction(factor: float = BAND_FACTOR) -> Column:
    """Return 1 for an anomalous increase, -1 for an anomalous decrease and 0 otherwise."""
    return F.when(
        is_outside_band(factor), change_direction("percent_change")
    ).otherwise(0)


def intensity(change_col: str = "percent_change") -> Column:
    """Return the magnitude of a change in standard deviations, or null if the standard deviation is 0.

    The distance is measured from zero rather than from the mean, to reflect the price move an investor sees.
    """
    return F.try_divide(F.abs(change_col), "stdev")
