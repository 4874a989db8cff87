"""Normalizes vendor quotes to a common schema: seq, arrived_at, time, code, bid_price and ask_price."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwatch import schemas
from tickwatch.defaults import LATE_MS
from tickwatch.functions.clock import parse_instant
from tickwatch.functions.labels import strip_feed_suffix
from tickwatch.functions.numbers import from_fixed_point, is_finite
from tickwatch.scale.fence import with_columns_no_pushdown


def clean_stock_quotes(vendor_quotes: DataFrame) -> DataFrame:
    """Normalize stock quotes, keeping those with a ticker, a timestamp and finite bid and ask prices."""
    valid_quotes = vendor_quotes.filter(
        F.isnotnull("ticker")
        & F.isnotnull("quote_time")
        & is_finite("bid_price_4d")
        & is_finite("ask_price_4d")
    )
    return valid_quotes.select(
        "seq",
        "arrived_at",
        F.col("quote_time").alias("time"),
        strip_feed_suffix("ticker").alias("code"),
        from_fixed_point("bid_price_4d").alias("bid_price"),
        from_fixed_point("ask_price_4d").alias("ask_price"),
    )


def clean_forex_quotes(vendor_quotes: DataFrame) -> DataFrame:
    """Normalize forex quotes, keeping those with a currency pair, a valid timestamp and finite bid and ask prices."""
    parsed_quotes = with_columns_no_pushdown(
        vendor_quotes, {"time": parse_instant("time")}
    )
    is_valid = (
        F.isnotnull("code")
        & is_finite("bid_price")
        & is_finite("ask_price")
        & F.isnotnull("time")
    )
    return parsed_quotes.filter(is_valid).select(*schemas.QUOTES.names)


def with_mid_and_spread(quotes: DataFrame) -> DataFrame:
    """Add mid_price and bid_ask_spread. A crossed quote keeps its negative spread."""
    bid, ask = F.col("bid_price"), F.col("ask_price")
    return quotes.withColumns(
        {"mid_price": (bid + ask) / 2, "bid_ask_spread": ask - bid}
    )


def is_late(allowed_lateness_ms: int = LATE_MS) -> Column:
    """Check whether a row arrived more than `allowed_lateness_ms` after its event time, at microsecond precision."""
    has_fractional_ms = F.pmod(F.unix_micros("arrived_at"), F.lit(1000)) > 0
    return (
        F.col("time")
        < F.unix_millis("arrived_at")
        + has_fractional_ms.cast("long")
        - allowed_lateness_ms
    )
