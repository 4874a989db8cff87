"""Tests that batch jobs are idempotent and write their expected side outputs."""

import datetime as dt

import pytest

from tests.support import assert_rows_equal, from_epoch_ms, make_df
from tickwatch import schemas
from tickwatch.feeds import FOREX, STOCK
from tickwatch.jobs import repair
from tickwatch.jobs.rebuild import rebuild
from tickwatch.operators.changes import get_neighbouring_quotes
from tickwatch.operators.messages import parse_messages
from tickwatch.operators.quotes import is_late
from tickwatch.plans import baselines, changes, listings
from tickwatch.sources.dataset import read_table


def test_is_late_uses_sub_millisecond_precision(spark):
    delays_us = {1: 10_000_000, 2: 10_000_001, 3: 10_000_500}
    rows = [
        (
            seq,
            from_epoch_ms(5000) + dt.timedelta(microseconds=delay),
            5000,
            "A",
            1.0,
            1.0,
        )
        for seq, delay in delays_us.items()
    ]
    assert_rows_equal(
        make_df(spark, schemas.QUOTES, rows).filter(is_late()).select("seq"),
        [(2,), (3,)],
    )


def test_repair_selects_only_neighbours_of_late_quotes(spark):
    existing_quotes = make_df(
        spark,
        schemas.QUOTES,
        [(seq, from_epoch_ms(0), 1000 * seq, "A", 1.0, 1.0) for seq in range(10_000)],
    )
    late_quotes = make_df(
        spark, "code string, time bigint", [("A", 25_500), ("A", 9_000_500)]
    )
    expected_seqs = [0, *range(19, 31), *range(8999, 9011), 9999]
    assert_rows_equal(
        get_neighbouring_quotes(late_quotes, existing_quotes).select("seq"),
        [(seq,) for seq in expected_seqs],
    )


def test_run_time_must_be_timezone_aware(spark, odd_market):
    with pytest.raises(ValueError, match="no time zone"):
        baselines.refresh_stock_baselines(
            spark, odd_market, run_time=dt.datetime(2024, 3, 23)
        )


def test_rejected_listing_lines_preserve_line_numbers(spark, odd_market, tmp_path):
    listings.load_company_listing(spark, odd_market, output=str(tmp_path))
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "rejected_lines")).select(
            "line_no", "reason"
        ),
        [
            (10, "blank"),
            (19, "wrong_field_count"),
            (22, "wrong_field_count"),
            (25, "no_symbol"),
            (28, "no_symbol"),
        ],
    )


def test_late_quotes_insert_update_and_delete_only_affected_rows(spark, tmp_path):
    def make_quotes(mid_prices):
        return make_df(
            spark,
            schemas.QUOTES,
            [
                (time, from_epoch_ms(0), time, "A", mid, mid)
                for time, mid in mid_prices.items()
            ],
        )

    existing_quotes = make_quotes(
        {10: 100.0, 20: 110.0, 30: 121.0, 40: 0.0, 50: 60.0, 60: 30.0, 70: 15.0}
    )
    late_quotes = make_quotes({25: 0.0, 45: 50.0, 55: 20.0})
    table = repair.open_change_table(spark, str(tmp_path))
    repair.store_changes(existing_quotes, table)
    for _ in range(2):
        repair.apply_late_quotes(late_quotes, existing_quotes, table)
        assert_rows_equal(
            table.read().select("seq", "previous_seq", "percent_change", "outcome"),
            [
                (20, 10, 10.0, "kept"),
                (25, 20, -100.0, "inserted"),
                (40, 30, -100.0, "kept"),
                (50, 45, 20.0, "inserted"),
                (55, 50, -200 / 3, "inserted"),
                (60, 55, 50.0, "updated"),
                (70, 60, -50.0, "kept"),
            ],
        )
    assert spark.read.parquet(str(tmp_path / "patches")).count() == 5


@pytest.mark.parametrize("feed", [STOCK, FOREX], ids=lambda feed: feed.name)
def test_rebuild_records_message_counts_and_overwrites_previous_output(
    spark, odd_market, tmp_path, feed
):
    messages = read_table(spark, odd_market, f"{feed.name}_messages")
    tables = rebuild(messages, feed, str(tmp_path))
    n_messages = messages.count()
    n_valid = parse_messages(messages, feed.message_format).count()
    assert_rows_equal(tables.intake.read(), [(n_messages, n_messages - n_valid)])
    assert not tables.anomalies.read().isEmpty()

    tables = rebuild(
        make_df(spark, schemas.MESSAGES, [(1, from_epoch_ms(0), None, None)]),
        feed,
        str(tmp_path),
    )
    assert_rows_equal(tables.intake.read(), [(1, 1)])
    assert all(
        table.read().isEmpty()
        for table in (tables.prices, tables.baselines, tables.anomalies)
    )
