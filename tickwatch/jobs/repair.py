"""Repair a stored change table when late quotes arrive after subsequent changes have been computed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwatch.operators.changes import (
    compute_percent_changes,
    recompute_affected_changes,
)
from tickwatch.scale.scratch import materialize_if_large
from tickwatch.sources.tables import KeyedTable

_CHANGES_SCHEMA = """
    seq bigint not null, time bigint not null, code string not null,
    previous_seq bigint, lagged_price double, percent_change double, outcome string
"""


def open_change_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the change table keyed by `seq`. `outcome` is `kept` for original rows, else `inserted` or `updated`."""
    return KeyedTable(spark, path, _CHANGES_SCHEMA, ["seq"])


def store_changes(quotes: DataFrame, table: KeyedTable) -> None:
    """Compute percent changes and load them into an empty change table."""
    table.merge(compute_percent_changes(quotes).withColumn("outcome", F.lit("kept")))


def apply_late_quotes(
    late_quotes: DataFrame, existing_quotes: DataFrame, table: KeyedTable
) -> None:
    """Insert change rows for late quotes, and update or delete the rows of the quotes that follow them.

    `existing_quotes` must contain all other quotes. Only rows that differ from the stored ones are written, so
    the operation is idempotent.
    """
    recomputed = materialize_if_large(
        recompute_affected_changes(materialize_if_large(late_quotes), existing_quotes)
    )
    stored = table.read().select("seq", F.col("previous_seq").alias("stored_previous"))
    joined = recomputed.join(stored, "seq", "left")

    has_change = F.zeroifnull("lagged_price") != 0
    is_stored = F.isnotnull("stored_previous")
    needs_merge = F.when(
        is_stored, F.col("previous_seq") != F.col("stored_previous")
    ).otherwise(has_change)
    updates = joined.filter(needs_merge).withColumn(
        "outcome", F.when(is_stored, "updated").otherwise("inserted")
    )
    table.merge(updates, delete_if=~has_change)
