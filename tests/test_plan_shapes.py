"""Tests for physical plan properties that determine performance at scale."""

import re

import pytest

from tests.support import get_physical_plan
from tickwatch.plans import changes, detection, episodes, ingest, quality, reports
from tickwatch.session import settings


def test_report_filters_are_pushed_down_to_scan(spark, market):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert "GreaterThan(time,1707109200000)" in get_physical_plan(
            reports.recent_anomalies(spark, market)
        )
        assert (
            get_physical_plan(reports.ticker_page(spark, market)).count(
                "EqualTo(code,ZQVX)"
            )
            == 2
        )


def test_tail_diagnostics_prunes_unused_columns(spark, market):
    read_schemas = re.findall(
        r"ReadSchema: (\S+)", get_physical_plan(quality.tail_diagnostics(spark, market))
    )
    assert set(read_schemas) == {"struct<code:string,percent_change:double>"}


def test_messages_are_parsed_once_without_shuffle(spark, market):
    physical_plan = get_physical_plan(ingest.parse_stock_messages(spark, market))
    assert physical_plan.count("from_json") == 1 and "Exchange" not in physical_plan


def test_batch_preview_applies_window_group_limit_before_shuffle(spark, market):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_physical_plan(ingest.batch_preview(spark, market)),
    )


@pytest.mark.parametrize(
    ("plan", "shuffles"),
    [
        (changes.quote_mid_spread, 0),
        (changes.stock_changes, 1),
        (detection.prices_with_limits, 1),
        (episodes.intraday_drawdowns, 1),
        (episodes.anomaly_bursts, 2),
        (episodes.directional_runs, 2),
        (quality.feed_health, 1),
        (quality.batch_boundary_misses, 2),
        (reports.price_bars, 2),
    ],
    ids=lambda value: getattr(value, "__name__", value),
)
def test_plans_have_expected_shuffle_count_and_no_expensive_operators(
    spark, market, plan, shuffles
):
    physical_plan = get_physical_plan(plan(spark, market))
    assert len(re.findall(r"\bExchange ", physical_plan)) == shuffles
    assert not re.search(
        "Cartesian|NestedLoop|SinglePartition|Python|SortMergeJoin", physical_plan
    )
