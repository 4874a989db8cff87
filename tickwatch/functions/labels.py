"""Column expressions for instrument names, chart labels and colors."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickwatch.functions.numbers import as_column

# The stock vendor's channel names consist of the exchange symbol followed by this suffix.
FEED_SUFFIX = ".NB"


def add_feed_suffix(symbol: Column | str, suffix: str = FEED_SUFFIX) -> Column:
    """Convert an exchange symbol to the vendor's ticker by appending the feed suffix."""
    return F.concat(symbol, F.lit(suffix))


def strip_feed_suffix(ticker: Column | str, length: int = len(FEED_SUFFIX)) -> Column:
    """Remove a ticker's last `length` characters without validating them; return an empty string if none remain."""
    return F.left(ticker, F.length(ticker) - length)


def channel_code(channel: Column | str) -> Column:
    """Extract the instrument code from a channel name such as `provider:pair:AAA/BBB`."""
    return F.substring_index(channel, ":", -1)


def intensity_label(change: Column | str, intensity: Column | str) -> Column:
    """Build a chart label such as `+4`: `+` for an increase, otherwise `-`, followed by the truncated intensity."""
    sign = F.when(as_column(change) > 0, "+").otherwise("-")
    intensity = as_column(intensity)
    digits = F.coalesce(
        intensity.try_cast("bigint").cast("string"), F.format_string("%.0f", intensity)
    )
    return F.when(intensity.isNotNull(), F.concat(sign, digits))


def industry_color(industry: Column | str) -> Column:
    """Derive a semi-transparent color from a hash of the industry name, so it is consistent across reports."""
    industry = as_column(industry)
    digest = F.md5(industry)
    red, green, blue = (
        F.conv(F.substring(digest, start, 2), 16, 10) for start in (1, 3, 5)
    )
    return F.when(
        industry.isNotNull(), F.format_string("rgba(%s,%s,%s,0.5)", red, green, blue)
    )
