"""Timestamp, interval and market date helpers, independent of the system and session time zones."""

import datetime as dt
from zoneinfo import ZoneInfo, ZoneInfoNotFoundError

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickwatch.defaults import DAY_MS, HOUR_MS, MARKET_ZONE, MINUTE_MS, SECOND_MS
from tickwatch.functions.numbers import as_column

EPOCH_DAY = dt.date(1970, 1, 1)

_ISO_INSTANT = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)\z"


def parse_instant(text: Column | str) -> Column:
    """Parse an ISO 8601 timestamp with seconds and an offset to epoch ms; return null for any other input."""
    text = as_column(text)
    return F.unix_millis(F.when(text.rlike(_ISO_INSTANT), text).try_cast("timestamp"))


def interval_start(epoch_ms: Column | str, length_ms: int) -> Column:
    """Round a timestamp down to the start of its epoch-aligned interval."""
    epoch_ms = as_column(epoch_ms)
    return epoch_ms - F.pmod(epoch_ms, F.lit(length_ms))


def wall_clock_ms(epoch_ms: Column | str, zone: str = MARKET_ZONE) -> Column:
    """Convert a timestamp to wall-clock time in `zone`, as ms since 1970-01-01 00:00 local time."""
    return F.unix_millis(F.from_utc_timestamp(F.timestamp_millis(epoch_ms), zone))


def market_date(epoch_ms: Column | str, zone: str = MARKET_ZONE) -> Column:
    """Return the calendar date of a timestamp in `zone`."""
    return F.date_from_unix_date(
        F.floor(wall_clock_ms(epoch_ms, zone) / DAY_MS).cast("int")
    )


def arrival_date(zone: str = MARKET_ZONE) -> Column:
    """Return a feed record's arrival date in `zone`."""
    return market_date(F.unix_millis("arrived_at"), zone)


def format_time_of_day(local_ms: Column) -> Column:
    """Format a `wall_clock_ms` value as HH:mm:ss.SSS.

    Avoids date_format, which uses the session time zone and would shift times that fall in its DST gaps.
    """

    def format_component(unit_ms: int, cycle_ms: int, width: int) -> Column:
        return F.lpad(
            F.floor(F.pmod(local_ms, F.lit(cycle_ms)) / unit_ms).cast("string"),
            width,
            "0",
        )

    components = (
        format_component(HOUR_MS, DAY_MS, 2),
        format_component(MINUTE_MS, HOUR_MS, 2),
        format_component(SECOND_MS, MINUTE_MS, 2),
    )
    return F.concat(
        F.concat_ws(":", *components), F.lit("."), format_component(1, SECOND_MS, 3)
    )


def format_local_time(epoch_ms: Column | str, zone: str = MARKET_ZONE) -> Column:
    """Format a timestamp as yyyy-MM-dd HH:mm:ss.SSS in `zone`."""
    return F.concat(
        market_date(epoch_ms, zone).cast("string"),
        F.lit(" "),
        format_time_of_day(wall_clock_ms(epoch_ms, zone)),
    )


def utc_offset_minutes(epoch_ms: Column | str, zone: str = MARKET_ZONE) -> Column:
    """Return the UTC offset (local time minus UTC) of `zone` at a timestamp, in minutes."""
    return ((wall_clock_ms(epoch_ms, zone) - as_column(epoch_ms)) / MINUTE_MS).cast(
        "int"
    )


def midnight_ms(day: str | dt.date, zone: str = MARKET_ZONE) -> int:
    """Return the start of `day` (a date or YYYY-MM-DD string) in `zone` as epoch ms.

    Raises ValueError for a malformed date or an unknown time zone.
    """
    try:
        start = dt.datetime.strptime(str(day), "%Y-%m-%d").replace(
            tzinfo=ZoneInfo(zone)
        )
    except ZoneInfoNotFoundError as error:
        raise ValueError(f"unknown time zone {zone!r}") from error
    return int(start.timestamp()) * SECOND_MS
