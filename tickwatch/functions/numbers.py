"""Numeric column expressions for prices and price changes."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

_DIGITS = r"\A\d+\z"
_DECIMAL_NUMBER = r"\A\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*\z"

# The stock vendor sends fixed-point prices with four implied decimal places.
_FIXED_POINT_SCALE = 10_000.0


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Return whether a value is finite (null for null). Uses a range check to allow predicate pushdown."""
    return as_column(value).between(-sys.float_info.max, sys.float_info.max)


def all_finite(*values: Column | str) -> Column:
    """Return whether all values are finite. The result is never null."""
    condition = is_finite(values[0])
    for value in values[1:]:
        condition &= is_finite(value)
    return F.coalesce(condition, F.lit(False))


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), as_column(value))


def zero_if_below(value: Column | str, tolerance: float) -> Column:
    """Replace values smaller in magnitude than `tolerance` with 0 to suppress floating-point noise."""
    return F.when(F.abs(value) < tolerance, 0.0).otherwise(as_column(value))


def change_direction(change: Column | str) -> Column:
    """Return 1 for an increase, -1 for a decrease and 0 for no change."""
    return F.signum(change).cast("int")


def percent_move(price: Column | str, base: Column | str) -> Column:
    """Return the percent change from `base` to `price`, or null if `base` is null or 0."""
    return F.try_divide(as_column(price) - as_column(base), base) * 100


def log_bin(value: Column | str, scale: float, growth_rate: float) -> Column:
    """Return a non-decreasing logarithmic bin index. Beyond `scale`, widths grow by about `growth_rate` per bin."""
    return F.signum(value) * F.rint(F.log1p(F.abs(value) / scale) / growth_rate)


def from_fixed_point(price: Column | str) -> Column:
    """Convert a fixed-point vendor price to currency units."""
    return as_column(price) / _FIXED_POINT_SCALE


def parse_number(text: Column | str) -> Column:
    """Parse a decimal string as a double, returning infinity on overflow and null for invalid input."""
    text = as_column(text)
    # Spark's cast also accepts Java literals such as 1d and 0x1p3, which are not valid numbers in a quote.
    return F.when(text.rlike(_DECIMAL_NUMBER), text).try_cast("double")


def parse_whole_number(text: Column | str) -> Column:
    """Parse a decimal string as a bigint, truncating toward zero; return null for invalid input or overflow."""
    text, magnitude = as_column(text), F.abs(parse_number(text))
    # Casting to decimal hangs or fails on extreme exponents, so check the magnitude first.
    truncated = F.when(magnitude < 1, 0).when(
        magnitude < 1e19, text.try_cast("decimal(38,19)").try_cast("bigint")
    )
    return F.when(text.rlike(_DIGITS), text.try_cast("bigint")).otherwise(truncated)
