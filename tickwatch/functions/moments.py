"""Mergeable moments for computing the mean and standard deviation.

A moments struct holds the count `n`, the `average`, the sum of squared deviations `m2`, the minimum `low`
and the maximum `high`. Merging uses the parallel algorithm of Chan, Golub and LeVeque (1979), which only adds
non-negative terms and so avoids the catastrophic cancellation of the naive sum-of-squares formula. The minimum
and maximum identify a constant series, whose standard deviation must be exactly 0.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickwatch.functions.numbers import as_column, finite_or_null

MOMENTS_TYPE = (
    "struct<n: bigint, average: double, m2: double, low: double, high: double>"
)


def make_moments(
    n: Column, average: Column, m2: Column, low: Column, high: Column
) -> Column:
    """Build a moments struct from its fields."""
    return F.struct(
        n.alias("n"),
        average.alias("average"),
        m2.alias("m2"),
        low.alias("low"),
        high.alias("high"),
    )


def aggregate_moments(value: Column | str) -> Column:
    """Aggregate a column into a moments struct."""
    n = F.count(value)
    return make_moments(
        n, F.avg(value), F.var_pop(value) * n, F.min(value), F.max(value)
    )


def between_group_sum_of_squares(left: Column, right: Column) -> Column:
    """Return the sum of squared deviations contributed by the difference between two group means."""
    delta = right["average"] - left["average"]
    return delta * delta * left["n"] * (right["n"] / (left["n"] + right["n"]))


def merge_moments(left: Column | str, right: Column | str) -> Column:
    """Merge two moments structs, treating null as an empty group."""
    left, right = as_column(left), as_column(right)
    n = left["n"] + right["n"]
    merged = make_moments(
        n,
        left["average"] + (right["average"] - left["average"]) * (right["n"] / n),
        left["m2"] + right["m2"] + between_group_sum_of_squares(left, right),
        F.least(left["low"], right["low"]),
        F.greatest(left["high"], right["high"]),
    )
    return F.when(left.isNull(), right).when(right.isNull(), left).otherwise(merged)


def moments_to_statistics(moments: Column | str) -> list[Column]:
    """Derive the `n`, `mean` and sample `stdev` columns from a moments struct. A statistic that overflows is null."""
    moments = as_column(moments)
    is_constant = moments["low"] == moments["high"]
    stdev = F.sqrt(F.try_divide(moments["m2"], moments["n"] - 1))
    return [
        moments["n"].alias("n"),
        F.when(is_constant, moments["low"])
        .otherwise(finite_or_null(moments["average"]))
        .alias("mean"),
        F.when(is_constant, 0.0).otherwise(finite_or_null(stdev)).alias("stdev"),
    ]
