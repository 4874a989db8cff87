"""Converts quotes into tick-to-tick changes, the approximately stationary series used for anomaly detection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwatch.defaults import BATCH_MS
from tickwatch.functions.clock import interval_start
from tickwatch.functions.numbers import is_finite, percent_move
from tickwatch.operators.quotes import with_mid_and_spread
from tickwatch.scale.fence import with_columns_no_pushdown
from tickwatch.scale.joins import skew_safe_join
from tickwatch.scale.ranges import with_range_index
from tickwatch.scale.scratch import materialize_if_large
from tickwatch.scale.timeline import Timeline, last_before


def with_previous_quote(
    quotes: DataFrame, partition_cols: Sequence[str] = ()
) -> DataFrame:
    """Add the mid price and spread, plus previous_seq, lagged_price and percent_change from the previous quote.

    Quotes are partitioned by code and `partition_cols`, and ordered by (time, seq). No rows are dropped;
    percent_change is null for the first quote in a partition and when the previous mid price is 0.
    """
    timeline = Timeline(
        with_mid_and_spread(quotes), [*partition_cols, "code"], ["time", "seq"]
    )
    lagged = timeline.add(
        previous_seq=last_before("seq"), lagged_price=last_before("mid_price")
    ).rows
    return lagged.withColumn(
        "percent_change", percent_move("mid_price", "lagged_price")
    )


def compute_percent_changes(
    quotes: DataFrame, partition_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute tick-to-tick percent changes, dropping quotes whose previous mid price is null or 0."""
    return with_previous_quote(quotes, partition_cols).filter(
        F.col("lagged_price") != 0
    )


def with_batch_end(quotes: DataFrame, batch_ms: int = BATCH_MS) -> DataFrame:
    """Add processing_time, the end of the micro-batch in which each quote arrived."""
    batch_start = interval_start(F.unix_millis("arrived_at"), batch_ms)
    return quotes.withColumn(
        "processing_time", F.timestamp_millis(batch_start + batch_ms)
    )


def compute_batch_changes(quotes: DataFrame, batch_ms: int = BATCH_MS) -> DataFrame:
    """Compute changes per micro-batch, as the streaming jobs store them. Drops each code's first quote per batch."""
    return compute_percent_changes(
        with_batch_end(quotes, batch_ms), ["processing_time"]
    )


def compute_log_returns(quotes: DataFrame) -> DataFrame:
    """Add log_return, which is null unless both mid prices are positive. Drops each code's first quote."""
    lagged = with_previous_quote(quotes).filter(F.isnotnull("lagged_price"))
    return lagged.withColumn("log_return", F.ln("mid_price") - F.ln("lagged_price"))


def filter_finite_changes(prices: DataFrame) -> DataFrame:
    """Keep the price rows that are valid for statistics: those with a non-null code and a finite change."""
    return prices.filter(F.isnotnull("code") & is_finite("percent_change"))


def recompute_affected_changes(
    late_quotes: DataFrame, existing_quotes: DataFrame
) -> DataFrame:
    """Recompute the changes for each late-arriving quote and the quote immediately after it.

    `late_quotes` and `existing_quotes` must be disjoint. Only the quotes near a late quote are re-sorted.
    """
    columns = ["seq", "time", "code", "bid_price", "ask_price"]
    neighbours = get_neighbouring_quotes(
        late_quotes, existing_quotes.select(*columns)
    ).withColumn("is_new", F.lit(False))
    merged = neighbours.unionByName(
        late_quotes.select(*columns, F.lit(True).alias("is_new"))
    )
    timeline = Timeline(with_mid_and_spread(merged), ["code"], ["time", "seq"])
    lagged = timeline.add(
        previous_seq=last_before("seq"),
        lagged_price=last_before("mid_price"),
        follows_new=last_before("is_new"),
    ).rows
    affected = lagged.filter(F.col("is_new") | F.col("follows_new")).drop(
        "is_new", "follows_new"
    )
    return affected.withColumn(
        "percent_change", percent_move("mid_price", "lagged_price")
    )


def get_neighbouring_quotes(
    late_quotes: DataFrame, existing_quotes: DataFrame, bucket_ms: int = BATCH_MS
) -> DataFrame:
    """Return the existing quotes in each (code, time bucket) with a late quote, plus the nearest on either side.

    Quotes outside those buckets are reduced to the first and last of each gap between buckets before any shuffle.
    """
    bucket = interval_start("time", bucket_ms)
    late_buckets = materialize_if_large(
        late_quotes.groupBy("code").agg(
            F.sort_array(F.collect_set(bucket)).alias("cells")
        )
    )
    max_buckets = late_buckets.agg(F.max(F.size("cells"))).first()[0] or 0
    indexed = with_range_index(
        skew_safe_join(existing_quotes, late_buckets, "code"),
        "gap",
        bucket,
        F.col("cells"),
        max_buckets,
    )
    indexed = with_columns_no_pushdown(
        indexed, {"within": F.get("cells", F.col("gap") - 1).eqNullSafe(bucket)}
    )

    quote = F.struct("time", "seq", "bid_price", "ask_price")
    gaps = indexed.filter(~F.col("within")).groupBy("code", "gap")
    gap_boundaries = gaps.agg(
        F.array_distinct(F.array(F.min(quote), F.max(quote))).alias("edges")
    )
    neighbours = materialize_if_large(gap_boundaries.select("code", F.inline("edges")))
    return indexed.filter(F.col("within")).select(*neighbours.columns).union(neighbours)
