"""Assign rows to ranges defined by sorted boundaries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_range_index(
    df: DataFrame,
    output_col: str,
    position: Column,
    boundaries: Column,
    max_boundaries: int,
) -> DataFrame:
    """Add `output_col`, the number of elements in the sorted array `boundaries` that are <= `position`.

    Uses a binary search with one projection per step. Unlike a higher-order function over the array, it
    supports code generation and costs O(log `max_boundaries`) per row.
    """
    df = df.withColumns({"_position": position, output_col: F.lit(0)})
    for bit in reversed(range(max_boundaries.bit_length())):
        probe_index = F.col(output_col) + (1 << bit)
        is_at_or_above_boundary = F.try_element_at(boundaries, probe_index) <= F.col(
            "_position"
        )
        df = df.withColumn(
            output_col,
            F.when(is_at_or_above_boundary, probe_index).otherwise(F.col(output_col)),
        )
    return df.drop("_position")
