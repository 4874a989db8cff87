"""Tests for message publishing and decoding. The corrupt messages are synthetic test data."""

import json
import math
import random
import re
from decimal import Decimal

import pytest

from tests.support import (
    assert_rows_equal,
    from_epoch_ms,
    make_df,
    run_sql,
    collect_sorted_rows,
)
from tickwatch import schemas
from tickwatch.operators.messages import (
    FOREX_FORMAT,
    STOCK_FORMAT,
    decode_messages,
    encode_messages,
    parse_messages,
)
from tickwatch.operators.quotes import clean_forex_quotes, clean_stock_quotes
from tickwatch.plans import ingest
from tickwatch.plans.common_sql import PAIRS, TICKERS
from tickwatch.sources.dataset import read_table

QUOTE = {
    "ticker": "AAA.NB",
    "quote_time": 1000,
    "bid_price_4d": 990000,
    "ask_price_4d": 1010000,
}
TEXT = json.dumps(QUOTE)


def make_quote_json(**overrides):
    return json.dumps(QUOTE | overrides)


def decode(spark, payloads):
    messages = make_df(
        spark,
        schemas.MESSAGES,
        [
            (seq, from_epoch_ms(0), None, payload)
            for seq, payload in enumerate(payloads)
        ],
    )
    decoded = decode_messages(messages, STOCK_FORMAT).collect()
    return {
        row.msg_value: row.reason or (row.time, row.code, row.bid_price, row.ask_price)
        for row in decoded
    }


def test_equivalent_json_payloads_decode_identically(spark):
    payloads = [
        TEXT,
        f" \n{json.dumps(dict(reversed(QUOTE.items())), indent=2)}\t",
        make_quote_json(
            quote_time="1000.9", bid_price_4d="99e4", ask_price_4d=1010000.0
        ),
        make_quote_json(
            previous={"bid_price_4d": 1, "flags": ["]", None]},
            size=math.nan,
            _marker="1",
        ),
        TEXT.replace("AAA", "\\u0041AA"),
    ]
    assert decode(spark, payloads) == dict.fromkeys(
        payloads, (1000, "AAA", 99.0, 101.0)
    )


def test_payload_must_be_a_single_complete_json_object(spark):
    payloads = [
        None,
        "",
        "ping",
        "null",
        "12",
        '"text"',
        "[]",
        f"[{TEXT}]",
        TEXT[:-1],
        TEXT.replace('"', "'"),
    ]
    payloads += [
        TEXT + suffix
        for suffix in (" x", "}", "]", ",", TEXT, f",{TEXT}", ',{"_marker":"1"}]')
    ]
    assert decode(spark, payloads) == dict.fromkeys(payloads, "malformed")


def test_missing_field_takes_precedence_over_bad_value(spark):
    payloads = [
        "{}",
        make_quote_json(ticker=None),
        make_quote_json(quote_time=None, bid_price_4d="x"),
        json.dumps({"quote": QUOTE}),
    ]
    payloads.append(TEXT.replace("ticker", "Ticker"))
    assert decode(spark, payloads) == dict.fromkeys(payloads, "missing_field")


def test_invalid_field_values_are_rejected_as_bad_value(spark):
    payloads = [
        make_quote_json(ticker=value)
        for value in (123456, True, ["AAA.NB"], {"a": 1}, math.nan)
    ]
    payloads += [
        make_quote_json(bid_price_4d=value)
        for value in ("", "1,5", "NaN", "1e999", math.nan, -math.inf, True, [1])
    ]
    payloads.append(make_quote_json(quote_time=2**63))
    assert decode(spark, payloads) == dict.fromkeys(payloads, "bad_value")


def decode_in_python(payload):
    """Reference implementation of the decoding rules, using the standard library's JSON parser."""
    try:
        body = json.loads(payload, parse_float=Decimal, parse_int=Decimal)
    except ValueError:
        return "malformed"
    if not isinstance(body, dict):
        return "malformed"
    ticker, *numbers = fields = [body.get(name) for name in QUOTE]
    if None in fields:
        return "missing_field"
    decimal_pattern = r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*"
    if not isinstance(ticker, str) or not all(
        re.fullmatch(decimal_pattern, str(number), re.ASCII) for number in numbers
    ):
        return "bad_value"
    time = Decimal(numbers[0])
    bid = float(numbers[1])
    ask = float(numbers[2])
    if not (-(2**63) - 1 < time < 2**63 and math.isfinite(bid) and math.isfinite(ask)):
        return "bad_value"
    return int(time), ticker[:-3], bid / 10_000, ask / 10_000


def test_fuzzed_messages_match_python_reference_decoder(spark):
    rng = random.Random(10)
    seed_payloads = [
        TEXT,
        make_quote_json(
            quote_time="1000.5", bid_price_4d="-9.9e5", extra={"ticker": [1, None]}
        ),
    ]
    tokens = [
        *'{}[]",:\\ \n\t-+.eE019é📉',
        "null",
        "NaN",
        "-Infinity",
        "true",
        '"ticker":',
        "\\u0041",
        "/**/",
        "",
    ]
    payloads = set()
    for _ in range(20_000):
        payload = rng.choice(seed_payloads)
        for _ in range(rng.randint(1, 2)):
            start = rng.randint(0, len(payload))
            payload = (
                payload[:start]
                + rng.choice(tokens)
                + payload[start + rng.choice([0, 0, 1, 4, 6, 7]) :]
            )
        payloads.add(payload)
    decoded = decode(spark, payloads)
    assert {
        payload: result
        for payload, result in decoded.items()
        if result != decode_in_python(payload)
    } == {}
    assert decoded.keys() == payloads


def test_timestamps_preserve_64_bit_precision(spark):
    payload = make_quote_json(
        quote_time=2**63 - 1, ticker="AB", bid_price_4d=-10000, ask_price_4d=0
    )
    assert decode(spark, [payload]) == {payload: (2**63 - 1, "", -1.0, 0.0)}


@pytest.mark.parametrize(
    ("table", "message_format", "clean"),
    [
        ("stock_quotes", STOCK_FORMAT, clean_stock_quotes),
        ("forex_quotes", FOREX_FORMAT, clean_forex_quotes),
    ],
)
def test_encode_decode_round_trip_is_exact(
    spark, odd_market, table, message_format, clean
):
    quotes = read_table(spark, odd_market, table)
    assert collect_sorted_rows(
        parse_messages(encode_messages(quotes, message_format), message_format)
    ) == collect_sorted_rows(clean(quotes))


@pytest.mark.parametrize("data", ["market", "odd_market"])
@pytest.mark.parametrize(
    ("plan", "topic", "key", "subscribed"),
    [
        (
            ingest.publish_stock_quotes,
            "stock_topic",
            "ticker",
            f"WITH {TICKERS} FROM stock_quotes SEMI JOIN tickers",
        ),
        (
            ingest.publish_forex_quotes,
            "forex_topic",
            "code",
            f"WITH {PAIRS} FROM forex_quotes SEMI JOIN pairs",
        ),
    ],
    ids=["stock", "forex"],
)
def test_each_subscribed_quote_is_published_once_with_all_fields(
    spark, request, data, plan, topic, key, subscribed
):
    data_dir = request.getfixturevalue(data)
    expected = []
    for quote in (
        run_sql(data_dir, f"{subscribed} USING ({key}) ORDER BY seq")
        .drop_columns("arrived_at")
        .to_pylist()
    ):
        fields = {
            name: None if isinstance(v, float) and not math.isfinite(v) else v
            for name, v in quote.items()
        }
        expected.append((fields.pop("seq"), topic, quote[key], fields))
    assert expected
    assert [
        (*record, json.loads(value))
        for *record, value in collect_sorted_rows(plan(spark, data_dir))
    ] == expected


def test_quarantine_writes_counts_by_feed_and_reason(spark, odd_market, tmp_path):
    rejects = ingest.quarantine_messages(spark, odd_market, output=str(tmp_path))
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "counts")).drop("load"),
        rejects.groupBy("feed", "reason").count(),
    )
