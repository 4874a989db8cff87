"""Tests for column expressions."""

import datetime as dt
import math
import re

import pytest
from pyspark.sql import functions as F

from tests.support import make_df
from tickwatch.functions import clock, labels, numbers
from tickwatch.functions.moments import (
    merge_moments,
    aggregate_moments,
    moments_to_statistics,
)
from tickwatch.session import settings


def evaluate(spark, data_type, column_fn, inputs):
    df = make_df(spark, f"value {data_type}", [(value,) for value in inputs])
    return dict(df.select("value", column_fn(F.col("value"))).collect())


def assert_maps(spark, data_type, column_fn, expected):
    assert evaluate(spark, data_type, column_fn, expected) == expected


def test_all_finite_rejects_nan_infinity_and_null(spark):
    df = make_df(
        spark,
        "value double",
        [(v,) for v in (0.0, -1.7e308, math.nan, math.inf, -math.inf, None)],
    )
    assert [row[0] for row in df.select(numbers.all_finite("value")).collect()] == [
        True,
        True,
    ] + [False] * 4


def test_parse_number_accepts_only_decimal_notation(spark):
    expected = {"12": 12.0, "-1.5e2": -150.0, " .5 ": 0.5, "1e400": math.inf}
    invalid = dict.fromkeys(
        ["", "1,5", "1d", "0x1p3", "NaN", "Infinity", "true", "١٢", None]
    )
    assert_maps(spark, "string", numbers.parse_number, expected | invalid)


def test_parse_whole_number_truncates_toward_zero_within_64_bits(spark):
    expected = {
        "12.75": 12,
        "-12.75": -12,
        "1e3": 1000,
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
    }
    assert_maps(
        spark,
        "string",
        numbers.parse_whole_number,
        expected | dict.fromkeys([str(2**63), "1e30", "x"]),
    )


def test_parse_whole_number_handles_extreme_exponents(spark):
    expected = {
        "1e-2147483647": 0,
        "-1e-99999999": 0,
        "0e9999999": 0,
        "1e2147483647": None,
        "1e99999999999": None,
    }
    assert_maps(spark, "string", numbers.parse_whole_number, expected)


def test_parse_instant_requires_seconds_and_utc_offset(spark):
    expected = {
        "1970-01-01T00:00:01Z": 1000,
        "1970-01-01T05:30:01.2349999999+05:30": 1234,
        "1969-12-31T20:00:01.5-04:00": 1500,
    }
    invalid = [
        "2024-03-27",
        "2024-03-27T10:00:00",
        "2024-03-27 10:00:00Z",
        "2024-02-30T10:00:00Z",
    ]
    invalid += [
        "2024-03-27T24:00:00Z",
        "2024-03-27T10:00:60Z",
        "2024-03-27T10:00:00Z\n",
        "",
        None,
    ]
    assert_maps(spark, "string", clock.parse_instant, expected | dict.fromkeys(invalid))


@pytest.mark.parametrize("session_zone", ["UTC", "Europe/Berlin", "Pacific/Kiritimati"])
def test_market_time_is_independent_of_session_time_zone(spark, session_zone):
    def format_with_offset(millis):
        return F.concat_ws(
            " ", clock.format_local_time(millis), clock.utc_offset_minutes(millis)
        )

    with settings(spark, {"spark.sql.session.timeZone": session_zone}):
        expected = {
            1710046799999: "2024-03-09 23:59:59.999 -300",
            1710053999999: "2024-03-10 01:59:59.999 -300",
            1710054000000: "2024-03-10 03:00:00.000 -240",
            # This local time falls in Berlin's DST gap.
            1711866600000: "2024-03-31 02:30:00.000 -240",
            0: "1969-12-31 19:00:00.000 -300",
        }
        assert_maps(spark, "bigint", format_with_offset, expected)


def test_midnight_ms_respects_time_zone():
    assert clock.midnight_ms("2024-01-29") == 1706504400000
    assert clock.midnight_ms(dt.date(2024, 4, 1)) == 1711944000000
    assert clock.midnight_ms("1970-01-02", "UTC") == 86_400_000


def test_strip_feed_suffix_removes_last_three_characters(spark):
    assert_maps(
        spark,
        "string",
        labels.strip_feed_suffix,
        {"AAA.NB": "AAA", "ABCD": "A", "AB": "", "a 📉📉📉": "a "},
    )


def test_channel_code_extracts_text_after_last_colon(spark):
    assert_maps(
        spark,
        "string",
        labels.channel_code,
        {"x:pair:AAA/BBB": "AAA/BBB", "plain": "plain", "x:": ""},
    )


def test_intensity_label_truncates_intensity(spark):
    expected = {4.9: "+4", 0.2: "+0", 1e20: "+100000000000000000000", None: None}
    assert_maps(
        spark,
        "double",
        lambda value: labels.intensity_label(F.lit(1.0), value),
        expected,
    )
    expected_by_change = {-1.0: "-3", 0.0: "-3", None: "-3"}
    assert_maps(
        spark,
        "double",
        lambda value: labels.intensity_label(value, F.lit(3.5)),
        expected_by_change,
    )


def test_industry_colours_are_valid_and_distinct(spark):
    colours = evaluate(
        spark,
        "string",
        labels.industry_color,
        [None, "", *(f"Industry {n}" for n in range(200))],
    )
    assert colours.pop(None) is None
    assert len(set(colours.values())) == len(colours)
    for colour in colours.values():
        assert all(
            int(channel) < 256
            for channel in re.fullmatch(
                r"rgba\((\d+),(\d+),(\d+),0\.5\)", colour
            ).groups()
        )


def test_merge_moments_is_numerically_stable_for_large_values(spark):
    df = make_df(spark, "value double", [(1e9 + n % 3,) for n in range(30)])
    is_low = F.col("value") < 1e9 + 1
    merged = merge_moments(
        aggregate_moments(F.when(is_low, F.col("value"))),
        aggregate_moments(F.when(~is_low, F.col("value"))),
    )
    assert df.agg(*moments_to_statistics(merged)).first() == pytest.approx(
        (30, 1e9 + 1, math.sqrt(20 / 29)), rel=1e-6
    )
