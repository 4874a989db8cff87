"""As-of join, which Spark SQL does not provide natively."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwatch.scale.timeline import Timeline, max_before


def asof_join(
    df: DataFrame,
    history_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    output_col: str,
) -> DataFrame:
    """Add `output_col`, a struct of the latest `history_df` row with the same key at or before each row's time.

    The struct holds `time_col` and the other non-key columns of `history_df`, which break timestamp ties in
    descending order. It is null when no history row matches. Both sides are unioned into one timeline, so
    the cost is a sort of the combined rows, regardless of how many share a key.
    """
    value_cols = [
        column for column in history_df.columns if column not in (*keys, time_col)
    ]
    entries_df = history_df.select(
        *keys, time_col, F.struct(time_col, *value_cols).alias("_entry")
    )
    unioned_df = df.unionByName(entries_df, allowMissingColumns=True).withColumn(
        "_asks", F.isnull("_entry")
    )
    filled_df = (
        Timeline(unioned_df, keys, [time_col, "_asks"])
        .add(**{output_col: max_before("_entry")})
        .rows
    )
    return filled_df.filter("_asks").drop("_entry", "_asks")
