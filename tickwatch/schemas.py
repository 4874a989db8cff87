"""Explicit schemas for the feeds, stored tables and reference lists. The library never infers a schema.

`time` is in epoch milliseconds, except in the baseline tables: stock baselines use epoch
seconds and forex baselines use a timestamp.
"""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_DOUBLE = DoubleType()
_INT = IntegerType()
_LONG = LongType()
_STRING = StringType()
_TIMESTAMP = TimestampType()


def _required_fields(**types: DataType) -> list[StructField]:
    return [
        StructField(name, data_type, nullable=False)
        for name, data_type in types.items()
    ]


def _nullable_fields(**types: DataType) -> list[StructField]:
    return [StructField(name, data_type) for name, data_type in types.items()]


# Every feed record has a unique sequence number and an arrival timestamp.
_ARRIVAL_FIELDS = _required_fields(seq=_LONG, arrived_at=_TIMESTAMP)
_TICK_FIELDS = _required_fields(time=_LONG, code=_STRING)
_BID_ASK_FIELDS = _nullable_fields(bid_price=_DOUBLE, ask_price=_DOUBLE)
_PRICE_FIELDS = _BID_ASK_FIELDS + _nullable_fields(
    mid_price=_DOUBLE, bid_ask_spread=_DOUBLE
)
_STOCK_CHANGE_FIELDS = _nullable_fields(lagged_price=_DOUBLE, percent_change=_DOUBLE)
_FOREX_CHANGE_FIELDS = _nullable_fields(
    lagged_mid_price=_DOUBLE, percent_change=_DOUBLE
)
_STATISTICS_FIELDS = _nullable_fields(mean=_DOUBLE, stdev=_DOUBLE)
_SCORE_FIELDS = _nullable_fields(percent_change=_DOUBLE, num_of_std_away=_DOUBLE)
_PROCESSING_TIME_FIELDS = _required_fields(processing_time=_TIMESTAMP)

STOCK_QUOTES = StructType(
    _ARRIVAL_FIELDS
    + _nullable_fields(
        ticker=_STRING, quote_time=_LONG, bid_price_4d=_DOUBLE, ask_price_4d=_DOUBLE
    )
    + _nullable_fields(bid_size=_INT, ask_size=_INT, venue=_STRING, note=_STRING)
)
FOREX_QUOTES = StructType(
    _ARRIVAL_FIELDS + _nullable_fields(time=_STRING, code=_STRING) + _BID_ASK_FIELDS
)
MESSAGES = StructType(
    _ARRIVAL_FIELDS + _nullable_fields(msg_key=_STRING, msg_value=_STRING)
)

# Common schema of both feeds after cleaning.
QUOTES = StructType(_ARRIVAL_FIELDS + _TICK_FIELDS + _BID_ASK_FIELDS)

# A decoded message holds either a quote, or null quote fields and a rejection reason.
DECODED_MESSAGES = StructType(
    _ARRIVAL_FIELDS
    + _nullable_fields(time=_LONG, code=_STRING)
    + _BID_ASK_FIELDS
    + _nullable_fields(reason=_STRING)
)

STOCK_PRICES = StructType(_TICK_FIELDS + _PRICE_FIELDS + _STOCK_CHANGE_FIELDS)
FOREX_PRICES = StructType(
    _PROCESSING_TIME_FIELDS
    + _nullable_fields(code=_STRING)
    + _PRICE_FIELDS
    + _FOREX_CHANGE_FIELDS
)
STOCK_BASELINES = StructType(_TICK_FIELDS + _STATISTICS_FIELDS)
FOREX_BASELINES = StructType(
    _required_fields(time=_TIMESTAMP, code=_STRING) + _STATISTICS_FIELDS
)
ANOMALIES = StructType(_TICK_FIELDS + _SCORE_FIELDS)

# Live jobs keep the arrival metadata to trace a stored row to its source message. It is null for imported history.
TRACE = StructType(_nullable_fields(seq=_LONG, arrived_at=_TIMESTAMP))
LIVE_STOCK_PRICES = StructType(TRACE.fields + STOCK_PRICES.fields)
LIVE_FOREX_PRICES = StructType(
    TRACE.fields
    + _PROCESSING_TIME_FIELDS
    + _TICK_FIELDS
    + _PRICE_FIELDS
    + _FOREX_CHANGE_FIELDS
)
LIVE_ANOMALIES = StructType(TRACE.fields + ANOMALIES.fields)

COMPANIES = StructType(
    _nullable_fields(
        symbol=_STRING, company_name=_STRING, sector=_STRING, industry=_STRING
    )
)
CURRENT_COMPANIES = StructType(
    _required_fields(symbol=_STRING)
    + COMPANIES.fields[1:]
    + _nullable_fields(outcome=_STRING)
)
LISTING_LINES = StructType(_required_fields(line_no=_LONG, line=_STRING))
LISTING_RECORDS = StructType(_required_fields(line_no=_LONG) + COMPANIES.fields)
FOREX_CHANNELS = StructType(_required_fields(channel_no=_LONG, channel=_STRING))
