"""Predicate pushdown barrier that prevents expensive columns from being evaluated more than once per row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_no_pushdown(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add columns like `withColumns`, but block pushdown of filters that reference them.

    Spark pushes a filter below a projection by inlining the projected expression at every reference in the
    filter. That re-parses a message for each predicate, and can grow the generated code beyond what the
    JVM will compile. A single-row generator blocks these filters while still letting others be pushed down.
    """
    passthrough_cols = [name for name in df.columns if name not in columns]
    return df.select(
        *passthrough_cols,
        F.inline(
            F.array(F.struct(*(expr.alias(name) for name, expr in columns.items())))
        )
    )
