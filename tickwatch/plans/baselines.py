"""Plans for fitting, refreshing and selecting baselines."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwatch import schemas
from tickwatch.defaults import BAND_FACTOR, LISTING_SKIP, LISTING_TAKE, MIN_SAMPLES
from tickwatch.functions.clock import market_date, midnight_ms
from tickwatch.jobs import refresh
from tickwatch.operators import clipping
from tickwatch.operators.baselines import (
    compute_cumulative_baselines,
    fit_baselines,
    get_latest_baselines,
    with_control_limits,
)
from tickwatch.operators.subscriptions import filter_subscribed
from tickwatch.plans.inputs import load_prices_and_baselines
from tickwatch.plans.listings import stock_subscription_list
from tickwatch.scale.scratch import new_scratch_path
from tickwatch.sources.dataset import read_table, read_tables
from tickwatch.sources.tables import AppendTable, SnapshotTable

_RUN_TIME = dt.datetime(2024, 3, 23, 6, tzinfo=dt.UTC)


def refresh_stock_baselines(
    spark: SparkSession,
    data_dir: str,
    *,
    run_time: dt.datetime = _RUN_TIME,
    output: str | None = None,
) -> DataFrame:
    """Append newly fitted stock baselines to a copy of the stored ones, and return that table."""
    prices, stored_baselines = read_tables(
        spark, data_dir, "stock_prices", "stock_distributions"
    )
    history = AppendTable(
        spark,
        output or new_scratch_path(spark, "stock-baselines"),
        schemas.STOCK_BASELINES,
    )
    history.append(stored_baselines, load="initial")
    refresh.append_baselines(fit_baselines(prices), history, run_time)
    return history.read()


def refresh_forex_baselines(
    spark: SparkSession,
    data_dir: str,
    *,
    run_time: dt.datetime = _RUN_TIME,
    output: str | None = None,
) -> DataFrame:
    """Atomically replace a copy of the stored forex baselines with newly fitted ones, and return that table."""
    prices, stored_baselines = read_tables(
        spark, data_dir, "forex_prices", "forex_distributions"
    )
    table = SnapshotTable(
        spark,
        output or new_scratch_path(spark, "forex-baselines"),
        schemas.FOREX_BASELINES,
    )
    table.replace(stored_baselines, version=0)
    refresh.replace_baselines(fit_baselines(prices), table, run_time)
    return table.read()


def upsert_current_baselines(
    spark: SparkSession,
    data_dir: str,
    *,
    run_time: dt.datetime = _RUN_TIME,
    output: str | None = None,
) -> DataFrame:
    """Upsert newly fitted baselines into a table with one current baseline per stock, and return that table."""
    prices, current_baselines = load_prices_and_baselines(spark, data_dir)
    table = SnapshotTable(
        spark,
        output or new_scratch_path(spark, "current-baselines"),
        refresh.CURRENT_BASELINES,
    )
    table.replace(current_baselines.withColumn("outcome", F.lit(None)), version=0)
    refresh.upsert_baselines(fit_baselines(prices), table, run_time)
    return table.read()


def incremental_baselines(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Compute each stock's cumulative end-of-day baselines from stored daily totals.

    Earlier days are aggregated first; the last day is then appended separately to simulate a nightly run.
    """
    prices = read_table(spark, data_dir, "stock_prices")
    totals = AppendTable(
        spark, output or new_scratch_path(spark, "daily-totals"), refresh.DAILY_TOTALS
    )
    last_day = prices.agg(market_date(F.max("time"))).first()[0]
    if last_day is not None:
        is_history = F.col("time") < midnight_ms(last_day)
        refresh.add_daily_totals(prices.filter(is_history), totals)
        refresh.add_daily_totals(prices.filter(~is_history), totals)
    return compute_cumulative_baselines(totals.read())


def subscribed_baselines(
    spark: SparkSession,
    data_dir: str,
    *,
    min_samples: int = MIN_SAMPLES,
    skip: int = LISTING_SKIP,
    take: int | None = LISTING_TAKE,
) -> DataFrame:
    """Fit baselines for subscribed stocks and return them with their sample sizes, without storing them."""
    codes = stock_subscription_list(spark, data_dir, skip=skip, take=take).select(
        F.col("symbol").alias("code")
    )
    return fit_baselines(
        filter_subscribed(read_table(spark, data_dir, "stock_prices"), codes, "code"),
        min_samples,
    )


def latest_control_limits(
    spark: SparkSession, data_dir: str, *, factor: float = BAND_FACTOR
) -> DataFrame:
    """Return each stock's latest valid baseline with its control limits."""
    return with_control_limits(
        get_latest_baselines(read_table(spark, data_dir, "stock_distributions")), factor
    )


def clipped_baselines(
    spark: SparkSession, data_dir: str, *, max_passes: int = 10
) -> DataFrame:
    """Fit each stock's baseline with iterative sigma clipping, dropping anomalies on each pass."""
    return clipping.fit_clipped_baselines(
        read_table(spark, data_dir, "stock_prices"), max_passes=max_passes
    )
