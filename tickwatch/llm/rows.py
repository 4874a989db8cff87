"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import contextvars
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tickwatch.scale.joins import skew_safe_join
from tickwatch.scale.scratch import materialize, temporary_results
from tickwatch.session import settings

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Once a result is on shared storage its upstream shuffle files are never read again, so clean them up immediately.
_MATERIALISE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def stored(rows: DataFrame) -> DataFrame:
    """Materialise a DataFrame to shared storage and clean up its shuffle files."""
    with settings(rows.sparkSession, _MATERIALISE_CONF):
        return materialize(rows)


def materialise_result(compute: Callable[[], DataFrame]) -> DataFrame:
    """Materialise the result of `compute` and delete any intermediate results that it materialised."""
    outer_context = contextvars.copy_context()
    with temporary_results():
        return outer_context.run(stored, compute())


def pack_row(rows: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a `row` struct to avoid name collisions, and add the given working columns."""
    return rows.select(
        F.struct("*").alias("row"),
        *(value.alias(name) for name, value in columns.items()),
    )


def unpack_row(packed: DataFrame, **outputs: Column) -> DataFrame:
    """Restore the columns nested by `pack_row` and add `outputs`, replacing any columns of the same name."""
    columns = {
        name.lower(): F.col("row")[name].alias(name)
        for name in packed.schema["row"].dataType.names
    }
    columns.update({name.lower(): value.alias(name) for name, value in outputs.items()})
    return packed.select(*columns.values())


def text_key(text: Column) -> Column:
    """Return a 96-bit hash of the text for use as a join key. Null is hashed as the empty string."""
    text = F.coalesce(text, F.lit(""))
    return F.struct(F.xxhash64(text).alias("high"), F.hash(text).alias("low"))


def document_key() -> Column:
    """Return a key that distinguishes documents even with null or duplicate ids, and sorts by `doc_id`, nulls last."""
    return F.struct(
        F.isnull("doc_id").alias("no_id"),
        F.col("doc_id"),
        text_key(F.col("text")).alias("text"),
    )


def uniform(*seeds: Column) -> Column:
    """Return a pseudo-random number in the open interval (0, 1), determined only by the seeds."""
    return (F.shiftrightunsigned(F.xxhash64(*seeds), 12) + 0.5) / float(1 << 52)


def numbered(
    rows: DataFrame,
    output_col: str,
    order_by: Sequence[Column],
    within: Column | None = None,
) -> DataFrame:
    """Add a contiguous zero-based row index, ascending by `order_by`, separately for each value of `within`.

    Unlike `row_number`, this distributes a large group over many tasks: rows are range-partitioned, and each
    partition is offset by the row count of the preceding ones. Ties get consecutive indices in arbitrary order.
    """
    group = F.struct((F.lit(0) if within is None else within).alias("value"))
    packed = pack_row(
        rows, group=group, rank=F.struct(*order_by), origin=F.spark_partition_id()
    )
    partitioned = packed.repartitionByRange(
        "group", "rank", "origin"
    ).sortWithinPartitions("group", "rank")
    position_cols = {
        "part": F.spark_partition_id(),
        "serial": F.monotonically_increasing_id(),
    }
    indexed = stored(partitioned.select("row", "group").withColumns(position_cols))
    partition_stats = indexed.groupBy("group", "part").agg(
        F.min("serial").alias("first"), F.count("*").alias("n")
    )
    n_preceding = F.sum("n").over(W.partitionBy("group").orderBy("part")) - F.col("n")
    offsets = partition_stats.select(
        "group", "part", (n_preceding - F.col("first")).alias("shift")
    )
    return unpack_row(
        skew_safe_join(indexed, offsets, ["group", "part"]),
        **{output_col: F.col("serial") + F.col("shift")},
    )
