"""Data quality checks for the feeds and stored tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickwatch import schemas
from tickwatch.defaults import BAND_FACTOR, BATCH_MS, LATE_MS, MARKET_ZONE, MIN_SAMPLES
from tickwatch.functions.bands import is_outside_band
from tickwatch.functions.clock import (
    arrival_date,
    format_local_time,
    utc_offset_minutes,
)
from tickwatch.functions.numbers import all_finite, is_finite, percent_move
from tickwatch.operators.changes import with_previous_quote, with_batch_end
from tickwatch.operators.detection import with_baselines
from tickwatch.scale.timeline import Timeline, max_before

# Tolerance between stored and recomputed values: relative for magnitudes above 1, otherwise absolute.
_TOLERANCE = 1e-6


def audit_prices(prices: DataFrame) -> DataFrame:
    """Count the stored rows per code that are duplicated, incomplete, crossed or have incorrect derived values."""
    bid, ask = F.col("bid_price"), F.col("ask_price")
    is_complete = all_finite(
        bid, ask, "mid_price", "bid_ask_spread", "lagged_price", "percent_change"
    )

    def is_mismatch(column_name: str, expected: Column) -> Column:
        return (
            F.abs(F.col(column_name) - expected)
            > F.greatest(F.lit(1.0), F.abs(expected)) * _TOLERANCE
        )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("copies")).otherwise(0))

    is_bad_change = (F.col("lagged_price") == 0) | is_mismatch(
        "percent_change", percent_move("mid_price", "lagged_price")
    )
    distinct_rows = prices.groupBy(*schemas.STOCK_PRICES.names).agg(
        F.count("*").alias("copies")
    )
    return distinct_rows.groupBy("code").agg(
        F.sum("copies").alias("n_rows"),
        F.sum(F.col("copies") - 1).alias("n_repeats"),
        count_rows_where(~is_complete).alias("n_incomplete"),
        count_rows_where(is_complete & (ask < bid)).alias("n_crossed"),
        count_rows_where(is_complete & is_mismatch("mid_price", (bid + ask) / 2)).alias(
            "n_bad_mid"
        ),
        count_rows_where(is_complete & is_mismatch("bid_ask_spread", ask - bid)).alias(
            "n_bad_spread"
        ),
        count_rows_where(is_complete & is_bad_change).alias("n_bad_change"),
    )


def summarize_feed_health(
    vendor_quotes: DataFrame, late_ms: int = LATE_MS, zone: str = MARKET_ZONE
) -> DataFrame:
    """Report unusable, crossed, late and out-of-order quotes and the longest gap, per ticker and arrival date."""
    keys = ["ticker", "arrival_date"]
    has_finite_prices = all_finite("bid_price_4d", "ask_price_4d")
    quotes = vendor_quotes.filter(F.isnotnull("ticker")).select(
        "ticker",
        arrival_date(zone).alias("arrival_date"),
        "arrived_at",
        "seq",
        "quote_time",
        (F.isnull("quote_time") | ~has_finite_prices).alias("unusable"),
        (has_finite_prices & (F.col("ask_price_4d") < F.col("bid_price_4d"))).alias(
            "crossed"
        ),
    )
    arrivals = Timeline(quotes, keys, ["arrived_at", "seq"]).add(
        newest_time=max_before("quote_time"), last_arrival=max_before("arrived_at")
    )
    return arrivals.rows.groupBy(*keys).agg(
        F.count("*").alias("n_quotes"),
        F.count_if("unusable").alias("n_unusable"),
        F.count_if("crossed").alias("n_crossed"),
        F.count_if(F.col("quote_time") < F.unix_millis("arrived_at") - late_ms).alias(
            "n_late"
        ),
        F.count_if(F.col("quote_time") < F.col("newest_time")).alias("n_out_of_order"),
        F.max(F.unix_millis("arrived_at") - F.unix_millis("last_arrival")).alias(
            "max_silence_ms"
        ),
    )


def compute_baseline_coverage(
    prices: DataFrame, history: DataFrame, min_samples: int = MIN_SAMPLES
) -> DataFrame:
    """Classify each code in either table as idle, watched, due for a refresh, or having too few changes."""
    changes = prices.select("code", is_finite("percent_change").alias("is_change"))
    baselines = history.select("code", all_finite("mean", "stdev").alias("is_baseline"))
    combined = changes.unionByName(baselines, allowMissingColumns=True).filter(
        F.isnotnull("code")
    )
    n_changes = F.count_if("is_change")
    n_baselines = F.count_if("is_baseline")
    is_eligible = n_changes >= min_samples
    status = (
        F.when(n_changes == 0, "idle")
        .when(n_baselines > 0, "watched")
        .when(is_eligible, "needs_refresh")
        .otherwise("too_few")
    )
    return combined.groupBy("code").agg(
        n_changes.alias("n_changes"),
        is_eligible.alias("eligible"),
        n_baselines.alias("n_baselines"),
        status.alias("status"),
    )


def count_batch_boundary_misses(
    quotes: DataFrame,
    baselines: DataFrame,
    batch_ms: int = BATCH_MS,
    factor: float = BAND_FACTOR,
) -> DataFrame:
    """Count the anomalies missed per code when changes are computed per arrival batch, not over the full history."""
    continuous = with_previous_quote(quotes).withColumnRenamed(
        "percent_change", "continuous_change"
    )
    combined = with_previous_quote(
        with_batch_end(continuous, batch_ms), ["processing_time"]
    )
    is_continuous_anomaly = is_outside_band(factor, "continuous_change")
    is_batch_anomaly = is_outside_band(factor)
    return (
        with_baselines(combined, baselines)
        .groupBy("code")
        .agg(
            F.count("*").alias("n_quotes"),
            F.count("continuous_change").alias("n_continuous"),
            F.count("percent_change").alias("n_batched"),
            F.count_if(is_continuous_anomaly).alias("n_continuous_anomalies"),
            F.count_if(is_batch_anomaly).alias("n_batched_anomalies"),
            F.count_if(
                is_continuous_anomaly & ~is_batch_anomaly.eqNullSafe(True)
            ).alias("n_missed"),
        )
    )


def summarize_stored_batches(
    forex_prices: DataFrame, zone: str = MARKET_ZONE
) -> DataFrame:
    """Return each stored forex batch with its size and its processing time in the market time zone."""
    batches = forex_prices.groupBy("processing_time").agg(
        F.count("*").alias("n_rows"), F.count_distinct("code").alias("n_codes")
    )
    processing_time_ms = F.unix_millis("processing_time")
    return batches.select(
        "processing_time",
        format_local_time(processing_time_ms, zone).alias("local_time"),
        utc_offset_minutes(processing_time_ms, zone).alias("utc_offset_minutes"),
        "n_rows",
        "n_codes",
    )


def describe_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Return one row per schema column with its type, required flag and null count."""
    columns = [
        F.struct(
            F.lit(column_no).alias("column_no"),
            F.lit(field.name).alias("column_name"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
            F.lit(not field.nullable).alias("required"),
            F.count("*").alias("n_rows"),
            F.count_if(F.isnull(field.name)).alias("n_null"),
        )
        for column_no, field in enumerate(schema, start=1)
    ]
    return df.agg(F.array(*columns).alias("columns")).select(F.inline("columns"))


def describe_days(df: DataFrame, zone: str = MARKET_ZONE) -> DataFrame:
    """Summarize a live table by trade_date: row and code counts, a checksum, and rows that arrived on a later day."""
    return df.groupBy("trade_date").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("code").alias("n_codes"),
        F.sum(F.abs("percent_change")).alias("sum_abs_change"),
        F.count_if(arrival_date(zone) > F.col("trade_date")).alias("n_late"),
    )
