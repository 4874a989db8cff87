"""Tests for reports and their output files."""

import datetime as dt
import json

import pytest

from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    make_df,
    read_json_lines,
    collect_sorted_rows,
)
from tickwatch import schemas
from tickwatch.functions.clock import midnight_ms
from tickwatch.operators.charts import build_anomaly_flags, build_chart_points
from tickwatch.plans import reports
from tickwatch.plans.storage_sql import CHART_DOCUMENTS
from tickwatch.sources.chart_json import (
    describe_chart_documents,
    read_chart_document,
    write_chart_documents,
)
from tickwatch.sources.dataset import read_tables

MIDNIGHT = midnight_ms("2024-01-08")
ANOMALIES = [
    (MIDNIGHT, "AAA", 9.0, 9.0),
    (MIDNIGHT + 1, "AAA", 2.0, 4.9),
    (MIDNIGHT + 2, "AAA", -1.5, 3.5),
    (MIDNIGHT + 3, "AAA", 1.0, 3.0),
    (MIDNIGHT + 4, "ZZZ", -4.0, 8.0),
]


@pytest.mark.parametrize(
    "options",
    [
        {"since_date": "2024-02-30"},
        {"since_date": "yesterday"},
        {"intensity": "3 or 1=1"},
        {"intensity": float("nan")},
        {"zone": "Nowhere/Land"},
    ],
    ids=str,
)
def test_invalid_parameters_raise_value_error(spark, odd_market, options):
    with pytest.raises(ValueError):
        reports.recent_anomalies(spark, odd_market, **options)


def test_bubble_summary_is_written_sorted_by_name(spark, odd_market, tmp_path):
    summary = reports.bubble_summary(spark, odd_market, output=str(tmp_path / "out"))
    written = read_json_lines(tmp_path / "out")
    assert [bubble["name"] for bubble in written] == sorted(
        row.name for row in summary.collect()
    )
    assert_rows_equal(summary, [tuple(bubble.values()) for bubble in written])


def test_price_series_is_written_as_ordered_time_price_pairs(
    spark, odd_market, either_scale, tmp_path
):
    series = reports.ticker_price_series(
        spark, odd_market, output=str(tmp_path / "out")
    )
    assert read_json_lines(tmp_path / "out") == [
        [row.time, row.price] for row in series.orderBy("point_no").collect()
    ]


def test_anomaly_flags_are_written_as_json_objects(spark, odd_market, tmp_path):
    flags = reports.ticker_anomaly_flags(
        spark, odd_market, output=str(tmp_path / "out")
    )
    assert_rows_equal(
        flags,
        [
            (flag["x"], flag["title"], flag["text"])
            for flag in read_json_lines(tmp_path / "out")
        ],
    )


@pytest.mark.parametrize("ticker", ["zqvx", "ZQV%", "' OR ''='"])
def test_ticker_filter_uses_exact_literal_match(spark, odd_market, ticker):
    assert reports.ticker_page(spark, odd_market, ticker=ticker).isEmpty()


def render_chart_json(spark, output_dir, kind, code):
    fragments = read_chart_document(
        spark, str(output_dir), kind, code, dt.date(2024, 1, 8)
    )
    return json.loads("".join(fragment.text for fragment in fragments.collect()))


def test_reads_chart_document_by_kind_date_and_code(spark, tmp_path):
    points = make_df(
        spark,
        "code string, time bigint, price double",
        [('A"', MIDNIGHT, 1e-7), ('A"', MIDNIGHT, None)],
    )
    write_chart_documents(
        points,
        build_anomaly_flags(make_df(spark, schemas.ANOMALIES, ANOMALIES[-1:])),
        str(tmp_path / "c"),
    )
    assert render_chart_json(spark, tmp_path / "c", "series", 'A"') == [
        [MIDNIGHT, None],
        [MIDNIGHT, 1e-7],
    ]
    assert render_chart_json(spark, tmp_path / "c", "flags", "ZZZ") == [
        {"x": MIDNIGHT + 4, "title": "-8", "text": -4.0}
    ]


def test_document_split_across_files_forms_one_json_array(spark, tmp_path):
    points = spark.range(250_001).selectExpr(
        "'A' AS code", f"{MIDNIGHT} + id AS time", "1.5D AS price"
    )
    write_chart_documents(
        points,
        build_anomaly_flags(make_df(spark, schemas.ANOMALIES, [])),
        str(tmp_path / "c"),
    )
    files = sorted(
        tmp_path.glob("c/documents/kind=series/trade_date=2024-01-08/*/part-*")
    )
    assert len(files) == 2
    assert json.loads("".join(file.read_text() for file in files)) == [
        [MIDNIGHT + n, 1.5] for n in range(250_001)
    ]


def test_chart_documents_are_independent_of_file_boundaries(
    spark, odd_market, tmp_path
):
    prices, anomalies = read_tables(
        spark, odd_market, "stock_prices", "stock_anomalies"
    )
    write_chart_documents(
        build_chart_points(prices),
        build_anomaly_flags(anomalies),
        str(tmp_path / "c"),
        file_lines=25,
    )
    assert (
        max(
            len(file.read_bytes().splitlines())
            for file in tmp_path.glob("c/documents/*/*/*/part-*")
        )
        == 25
    )
    assert_matches_sql(
        describe_chart_documents(spark, str(tmp_path / "c")),
        odd_market,
        CHART_DOCUMENTS,
    )
