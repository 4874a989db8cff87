"""User-facing reports: the bubble chart overview and per-ticker charts."""

from pyspark.sql import DataFrame, SparkSession

from tickwatch.defaults import MARKET_ZONE
from tickwatch.feeds import STOCK
from tickwatch.functions.clock import midnight_ms
from tickwatch.jobs.rebuild import rebuild
from tickwatch.operators import bubbles, charts
from tickwatch.plans.inputs import load_prices_and_baselines
from tickwatch.scale.scratch import materialize_if_large, new_scratch_path
from tickwatch.sources.chart_json import write_json_objects, write_json_series
from tickwatch.sources.dataset import read_table, read_tables

_DEFAULT_SINCE_DATE = "2024-01-29"
_DEFAULT_TICKER = "ZQVX"


def bubble_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    since_date: str = _DEFAULT_SINCE_DATE,
    intensity: float = 3,
    zone: str = MARKET_ZONE,
    output: str | None = None,
) -> DataFrame:
    """Return one bubble per stock with anomalies since `since_date`, and write them as JSON sorted by name."""
    anomalies = recent_anomalies(
        spark, data_dir, since_date=since_date, intensity=intensity, zone=zone
    )
    summary = materialize_if_large(
        bubbles.bubble_summary(anomalies, read_table(spark, data_dir, "companies"))
    )
    write_json_objects(
        summary.orderBy("name"), output or new_scratch_path(spark, "bubbles")
    )
    return summary


def recent_anomalies(
    spark: SparkSession,
    data_dir: str,
    *,
    since_date: str = "2024-02-05",
    intensity: float = 4,
    zone: str = MARKET_ZONE,
) -> DataFrame:
    """Return stored anomalies since `since_date` that exceed the `intensity` threshold."""
    anomalies = read_table(
        spark, data_dir, "stock_anomalies", after_ms=midnight_ms(since_date, zone)
    )
    return bubbles.above_intensity(anomalies, intensity)


def top_movers(
    spark: SparkSession,
    data_dir: str,
    *,
    since_date: str = _DEFAULT_SINCE_DATE,
    intensity: float = 3,
    places: int = 10,
) -> DataFrame:
    """Return bubbles for the top upward and downward movers since `since_date`."""
    anomalies = recent_anomalies(
        spark, data_dir, since_date=since_date, intensity=intensity
    )
    return bubbles.top_movers(
        anomalies, read_table(spark, data_dir, "companies"), places
    )


def sector_industry_rollup(
    spark: SparkSession,
    data_dir: str,
    *,
    since_date: str = _DEFAULT_SINCE_DATE,
    intensity: float = 3,
) -> DataFrame:
    """Roll up bubble metrics since `since_date` to the industry, sector and market levels."""
    anomalies = recent_anomalies(
        spark, data_dir, since_date=since_date, intensity=intensity
    )
    return bubbles.rollup_bubbles(anomalies, read_table(spark, data_dir, "companies"))


def bubble_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bubbles for every selectable combination of start date and intensity."""
    return bubbles.bubble_grid(read_table(spark, data_dir, "stock_anomalies"))


def messages_to_bubbles(
    spark: SparkSession,
    data_dir: str,
    *,
    since_date: str = "2024-04-01",
    intensity: float = 3,
    output: str | None = None,
) -> DataFrame:
    """Rebuild prices, baselines and anomalies from the raw stock messages, and return the bubble summary."""
    messages, companies = read_tables(spark, data_dir, "stock_messages", "companies")
    tables = rebuild(messages, STOCK, output or new_scratch_path(spark, "rebuild"))
    anomalies = bubbles.recent_anomalies(tables.anomalies.read(), since_date, intensity)
    return bubbles.bubble_summary(anomalies, companies).drop("color")


def ticker_page(
    spark: SparkSession, data_dir: str, *, ticker: str | None = _DEFAULT_TICKER
) -> DataFrame:
    """Return the stored prices and anomalies for `ticker`, or for all tickers if it is None."""
    return charts.build_ticker_page(
        *read_tables(spark, data_dir, "stock_prices", "stock_anomalies"), ticker
    )


def ticker_price_series(
    spark: SparkSession,
    data_dir: str,
    *,
    ticker: str = _DEFAULT_TICKER,
    price: str = "ask_price",
    output: str | None = None,
) -> DataFrame:
    """Return the price time series for a ticker, and write it as JSON pairs."""
    prices = charts.filter_by_ticker(
        read_table(spark, data_dir, "stock_prices"), ticker
    )
    series = materialize_if_large(
        charts.build_price_series(prices, price).select("point_no", "time", "price")
    )
    write_json_series(series, output or new_scratch_path(spark, "series"))
    return series


def ticker_anomaly_flags(
    spark: SparkSession,
    data_dir: str,
    *,
    ticker: str = _DEFAULT_TICKER,
    output: str | None = None,
) -> DataFrame:
    """Return the anomaly flags for a ticker's chart, and write them as JSON objects."""
    anomalies = charts.filter_by_ticker(
        read_table(spark, data_dir, "stock_anomalies"), ticker
    )
    flags = charts.build_anomaly_flags(anomalies).drop("code")
    write_json_objects(flags, output or new_scratch_path(spark, "flags"))
    return flags


def price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each stock's prices into one-minute OHLC bars with anomaly counts."""
    return charts.build_ohlc_bars(*load_prices_and_baselines(spark, data_dir))
