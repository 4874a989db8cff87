"""Builds feed subscription lists and reconciles them with the quotes received."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwatch.defaults import LISTING_SKIP, LISTING_TAKE
from tickwatch.functions.labels import add_feed_suffix, channel_code
from tickwatch.scale.joins import skew_safe_join


def build_stock_subscriptions(
    listings: DataFrame, skip: int = LISTING_SKIP, take: int | None = LISTING_TAKE
) -> DataFrame:
    """Return (list_no, symbol, ticker) for `take` listings after the first `skip`; `take=None` means no limit."""
    selected = listings.orderBy("line_no").offset(skip)
    if take is not None:
        selected = selected.limit(take)
    # An unpartitioned window is safe here: the input is limited to one exchange's symbols.
    list_no = F.row_number().over(Window.orderBy("line_no"))
    return selected.select(
        list_no.alias("list_no"), "symbol", add_feed_suffix("symbol").alias("ticker")
    )


def extract_forex_pairs(channels: DataFrame) -> DataFrame:
    """Return each distinct currency pair in a channel list with its entry count and first position."""
    pairs = channels.groupBy(channel_code("channel").alias("code"))
    return pairs.agg(
        F.count("*").alias("n_entries"), F.min("channel_no").alias("first_channel_no")
    )


def filter_subscribed(
    df: DataFrame, subscriptions: DataFrame, instrument_col: str
) -> DataFrame:
    """Keep the rows that match `subscriptions` on `instrument_col`."""
    subscribed = subscriptions.select(instrument_col).distinct()
    return skew_safe_join(df, subscribed, instrument_col, "left_semi").select(
        *df.columns
    )


def compute_subscription_coverage(
    vendor_quotes: DataFrame, subscriptions: DataFrame, instrument_col: str
) -> DataFrame:
    """List all subscribed or quoted instruments, to find subscriptions without quotes and vice versa."""
    instrument = F.col(instrument_col).alias("instrument")
    subscribed = subscriptions.select(
        instrument, F.lit(True).alias("subscribed")
    ).distinct()
    quote_stats = (
        vendor_quotes.filter(F.isnotnull(instrument_col))
        .groupBy(instrument)
        .agg(F.count("*").alias("n_quotes"), F.max("arrived_at").alias("last_arrival"))
    )
    return subscribed.join(quote_stats, "instrument", "full").fillna(
        {"subscribed": False, "n_quotes": 0}
    )
