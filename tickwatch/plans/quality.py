"""Data quality checks, and diagnostics for the detection method's assumptions."""

from pyspark.sql import DataFrame, SparkSession

from tickwatch.defaults import MARKET_ZONE
from tickwatch.feeds import union_feeds
from tickwatch.operators import diagnostics, quality
from tickwatch.operators.baselines import get_latest_baselines
from tickwatch.plans.inputs import load_prices_and_baselines, stock_quotes
from tickwatch.sources.dataset import read_table, read_tables


def audit_stored_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the derived columns of stored stock prices against their formulas."""
    return quality.audit_prices(read_table(spark, data_dir, "stock_prices"))


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize stock feed quality per ticker and day."""
    return quality.summarize_feed_health(read_table(spark, data_dir, "stock_quotes"))


def baseline_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which instruments in each feed have enough history for a baseline and which are unmonitored."""
    return union_feeds(
        quality.compute_baseline_coverage(
            *read_tables(spark, data_dir, "stock_prices", "stock_distributions")
        ),
        quality.compute_baseline_coverage(
            *read_tables(spark, data_dir, "forex_prices", "forex_distributions")
        ),
    )


def batch_boundary_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the price changes and anomalies missed by differencing only within each arrival batch."""
    baselines_df = get_latest_baselines(
        read_table(spark, data_dir, "stock_distributions")
    )
    return quality.count_batch_boundary_misses(
        stock_quotes(spark, data_dir), baselines_df
    )


def market_local_time(
    spark: SparkSession, data_dir: str, *, zone: str = MARKET_ZONE
) -> DataFrame:
    """Summarize stored forex batches in the market's time zone."""
    return quality.summarize_stored_batches(
        read_table(spark, data_dir, "forex_prices"), zone
    )


def tail_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far each stock's price changes deviate from a normal distribution."""
    return diagnostics.compute_tail_diagnostics(
        read_table(spark, data_dir, "stock_prices")
    )


def tails_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each stock's price changes approach normality over horizons of minutes and hours."""
    return diagnostics.compute_tails_by_horizon(
        read_table(spark, data_dir, "stock_prices")
    )


def serial_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure lag-1 autocorrelation of each stock's price changes, which the bands assume are independent."""
    return diagnostics.compute_serial_correlation(
        read_table(spark, data_dir, "stock_prices")
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the price changes and stocks that each threshold would flag per day."""
    return diagnostics.sweep_thresholds(*load_prices_and_baselines(spark, data_dir))


def baseline_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each stock's daily volatility with its stored baseline."""
    return diagnostics.detect_baseline_drift(
        *load_prices_and_baselines(spark, data_dir)
    )


def intraday_anomaly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize price change magnitude and anomaly rate for each half hour of the trading day."""
    return diagnostics.compute_intraday_profile(
        *load_prices_and_baselines(spark, data_dir)
    )
