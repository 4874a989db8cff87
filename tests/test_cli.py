"""End-to-end tests for the command-line interface."""

import dataclasses
import json

import pyarrow.parquet as pq
import pytest

from tests.support import make_arrow_table, assert_rows_equal, from_epoch_ms
from tickwatch import schemas
from tickwatch.cli import main
from tickwatch.functions.clock import midnight_ms
from tickwatch.plans import reports
from tickwatch.plans.catalog import get_all_plans

LISTING = (
    'Symbol,Name,Sector,Industry\nSKIP,First,Ore,Mining\nAAA,"Alpha, Inc.",Ore,Mining\n'
)


def write_landing_quotes(landing_dir, day, mids):
    """Write a quote burst and a final quote an hour later for a subscribed and an unsubscribed instrument per feed."""
    times = [midnight_ms(day) + 1 + index for index in range(len(mids))] + [
        midnight_ms(day) + 3_600_000
    ]
    stock_rows, forex_rows = [], []
    for time, mid in zip(times, [*mids, 1.0], strict=True):
        for offset, (ticker, pair) in enumerate(
            [("AAA.NB", "AAA/BBB"), ("SKIP.NB", "XXX/YYY")]
        ):
            stock_rows.append(
                (
                    2 * time + offset,
                    from_epoch_ms(time),
                    ticker,
                    time,
                    mid * 1e4,
                    mid * 1e4,
                    1,
                    1,
                    "k",
                    None,
                )
            )
            forex_rows.append(
                (
                    2 * time + offset,
                    from_epoch_ms(time),
                    from_epoch_ms(time).isoformat(),
                    pair,
                    mid,
                    mid,
                )
            )
    for feed, rows, schema in [
        ("stock", stock_rows, schemas.STOCK_QUOTES),
        ("forex", forex_rows, schemas.FOREX_QUOTES),
    ]:
        (landing_dir / feed).mkdir(exist_ok=True)
        pq.write_table(
            make_arrow_table(rows, schema), landing_dir / feed / f"{day}.parquet"
        )


def test_run_passes_cli_options_as_plan_parameters(spark, odd_market, tmp_path):
    options = [
        "--since-date",
        "2024-02-06",
        "--intensity",
        "6.5",
        "--save",
        str(tmp_path / "out"),
    ]
    main(["run", "recent_anomalies", "--data", odd_market, *options], spark)
    expected_df = reports.recent_anomalies(
        spark, odd_market, since_date="2024-02-06", intensity=6.5
    )
    assert_rows_equal(spark.read.parquet(str(tmp_path / "out")), expected_df)


def test_help_lists_every_plan(capsys):
    with pytest.raises(SystemExit):
        main(["run", "--help"])
    assert set(get_all_plans()) <= set(capsys.readouterr().out.split())
