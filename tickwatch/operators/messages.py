"""Encodes quotes as topic messages, and decodes messages into quotes or rejection reasons."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tickwatch import schemas
from tickwatch.defaults import BATCH_MS
from tickwatch.functions.clock import interval_start, parse_instant
from tickwatch.functions.labels import strip_feed_suffix
from tickwatch.functions.numbers import (
    all_finite,
    finite_or_null,
    from_fixed_point,
    parse_number,
    parse_whole_number,
)
from tickwatch.scale.fence import with_columns_no_pushdown
from tickwatch.scale.joins import skew_safe_join


@dataclass(frozen=True)
class MessageFormat:
    """The JSON message format of a quote feed."""

    key_field: str
    text_fields: Sequence[str]
    number_fields: Sequence[str]
    # Maps the required fields' raw strings to time, code, bid_price and ask_price. Invalid values become null.
    to_quote: Callable[[dict[str, Column]], dict[str, Column]]

    @property
    def required_fields(self) -> list[str]:
        """The fields that every quote must have."""
        return [*self.text_fields, *self.number_fields]


def _parse_stock_quote(fields: dict[str, Column]) -> dict[str, Column]:
    return {
        "time": parse_whole_number(fields["quote_time"]),
        "code": strip_feed_suffix(fields["ticker"]),
        "bid_price": from_fixed_point(parse_number(fields["bid_price_4d"])),
        "ask_price": from_fixed_point(parse_number(fields["ask_price_4d"])),
    }


def _parse_forex_quote(fields: dict[str, Column]) -> dict[str, Column]:
    return {
        "time": parse_instant(fields["time"]),
        "code": fields["code"],
        "bid_price": parse_number(fields["bid_price"]),
        "ask_price": parse_number(fields["ask_price"]),
    }


STOCK_FORMAT = MessageFormat(
    "ticker",
    ["ticker"],
    ["quote_time", "bid_price_4d", "ask_price_4d"],
    _parse_stock_quote,
)
FOREX_FORMAT = MessageFormat(
    "code", ["time", "code"], ["bid_price", "ask_price"], _parse_forex_quote
)


def encode_messages(
    vendor_quotes: DataFrame, message_format: MessageFormat
) -> DataFrame:
    """Serialize each vendor quote as a message keyed by instrument, with all vendor fields in a JSON object.

    JSON does not support NaN or infinity, so those values are serialized as null.
    """
    fields = [
        (
            finite_or_null(field.name).alias(field.name)
            if field.dataType == DoubleType()
            else field.name
        )
        for field in vendor_quotes.schema
        if field.name not in schemas.MESSAGES.names
    ]
    return vendor_quotes.select(
        "seq",
        "arrived_at",
        F.col(message_format.key_field).alias("msg_key"),
        F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).alias("msg_value"),
    )


def decode_messages(messages: DataFrame, message_format: MessageFormat) -> DataFrame:
    """Add time, code, bid_price and ask_price to valid messages, and a rejection `reason` to invalid ones.

    The reason is `malformed` if the payload is not exactly one JSON object, `missing_field` if a required field
    is absent or null, and otherwise `bad_value`. Numbers may be encoded as strings. Supports streaming DataFrames.
    """
    extracted = _with_field_texts(messages, message_format)
    quote_cols = message_format.to_quote(
        {name: F.col(f"_{name}") for name in message_format.required_fields}
    )
    decoded = with_columns_no_pushdown(extracted, quote_cols)
    is_valid = (
        F.isnotnull("time") & F.isnotnull("code") & all_finite("bid_price", "ask_price")
    )
    return decoded.select(
        *messages.columns,
        F.when(~is_valid, F.coalesce("reason", F.lit("bad_value"))).alias("reason"),
        *(F.when(is_valid, F.col(name)).alias(name) for name in quote_cols),
    )


def filter_valid_quotes(decoded: DataFrame) -> DataFrame:
    """Return the valid quotes from decoded messages. `reason` is not referenced, so Spark prunes its computation."""
    return decoded.filter(F.isnotnull("time")).select(*schemas.QUOTES.names)


def filter_rejected_messages(decoded: DataFrame) -> DataFrame:
    """Return the rejected messages unchanged, with their rejection reason."""
    return decoded.filter(F.isnotnull("reason")).select(
        *schemas.MESSAGES.names, "reason"
    )


def parse_messages(messages: DataFrame, message_format: MessageFormat) -> DataFrame:
    """Parse messages into quotes, dropping invalid messages."""
    return filter_valid_quotes(decode_messages(messages, message_format))


def preview_batches(
    messages: DataFrame,
    message_format: MessageFormat,
    limit: int = 10,
    batch_ms: int = BATCH_MS,
) -> DataFrame:
    """Decode the first `limit` messages of each arrival batch and include the batch's total message count.

    Spark applies the per-batch limit before the shuffle, and only the returned rows are decoded.
    """
    batched = messages.withColumn(
        "batch_start", interval_start(F.unix_millis("arrived_at"), batch_ms)
    )
    batch_window = Window.partitionBy("batch_start").orderBy("arrived_at", "seq")
    preview = batched.withColumn("row_no", F.row_number().over(batch_window)).filter(
        F.col("row_no") <= limit
    )
    batch_sizes = batched.groupBy("batch_start").agg(F.count("*").alias("batch_size"))
    return decode_messages(
        skew_safe_join(preview, batch_sizes, "batch_start"), message_format
    ).select(
        "batch_start",
        "row_no",
        "batch_size",
        "seq",
        "time",
        "code",
        "bid_price",
        "ask_price",
    )


def _with_field_texts(messages: DataFrame, message_format: MessageFormat) -> DataFrame:
    """Extract each required field as a `_<field>` string, and add a `reason` for malformed or incomplete messages.

    Text fields are parsed as variants to preserve their JSON type; non-string values become null.
    """
    field_types = dict.fromkeys(message_format.text_fields, "variant") | dict.fromkeys(
        message_format.number_fields, "string"
    )
    parsed_pair = F.col("_pair")
    parsed = messages.withColumn("_pair", _parse_with_marker(field_types))
    parsed = parsed.withColumn(
        "_body", F.when(_is_single_json_value(parsed_pair), F.get(parsed_pair, 0))
    )

    body = F.col("_body")
    raw_values = {name: body[name].try_cast("string") for name in field_types}
    has_null_field = F.greatest(*(value.isNull() for value in raw_values.values()))
    # from_json nulls a requested field that holds a malformed string and keeps parsing.
    # Reparse without the fields to distinguish malformed JSON from a missing field.
    null_field_reason = F.when(
        _is_single_json_value(_parse_with_marker({})), "missing_field"
    ).otherwise("malformed")
    reason = F.when(body.isNull(), "malformed").when(has_null_field, null_field_reason)
    for name in message_format.text_fields:
        raw_values[name] = F.when(
            F.schema_of_variant(body[name]) == "STRING", raw_values[name]
        )
    return parsed.select(
        *messages.columns,
        reason.alias("reason"),
        *(raw_values[name].alias(f"_{name}") for name in raw_values),
    )


def _parse_with_marker(field_types: Mapping[str, str]) -> Column:
    """Parse `[message, marker]` into two structs with the given fields.

    from_json ignores trailing content after the first value. Wrapping the message in an array forces a full parse.
    """
    fields_ddl = ", ".join(
        f"{name}: {data_type}"
        for name, data_type in {**field_types, "_marker": "string"}.items()
    )
    wrapped = F.concat(
        F.lit("["), "msg_value", F.lit(',{"_marker":"'), _build_marker(), F.lit('"}]')
    )
    return F.from_json(
        wrapped, f"array<struct<{fields_ddl}>>", {"allowSingleQuotes": "false"}
    )


def _is_single_json_value(parsed_pair: Column) -> Column:
    """Check that the marker is the second element, which means the message was exactly one complete JSON value."""
    return F.get(parsed_pair, 1)["_marker"] == _build_marker()


def _build_marker() -> Column:
    """Build the marker from a hash of the payload, so that the payload cannot spoof it."""
    return F.xxhash64("msg_value").cast("string")
