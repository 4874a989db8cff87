"""Anomaly detection plans for each type of baseline."""

from pyspark.sql import DataFrame, SparkSession

from tickwatch import schemas
from tickwatch.defaults import BAND_FACTOR, DAY_MS
from tickwatch.feeds import FOREX
from tickwatch.operators import backtests, detection
from tickwatch.plans.inputs import load_prices_and_baselines, stock_quotes
from tickwatch.scale.scratch import new_scratch_path
from tickwatch.sources.dataset import derive_load_name, read_table, read_tables
from tickwatch.sources.tables import AppendTable, SnapshotTable


def detect_anomalies(
    spark: SparkSession,
    data_dir: str,
    *,
    factor: float = BAND_FACTOR,
    output: str | None = None
) -> DataFrame:
    """Append stock price changes outside their latest baseline's band to the anomaly table and return it."""
    table = AppendTable(
        spark, output or new_scratch_path(spark, "anomalies"), schemas.ANOMALIES
    )
    table.append(
        detection.detect_anomalies(*load_prices_and_baselines(spark, data_dir), factor),
        derive_load_name(data_dir),
    )
    return table.read()


def detect_forex_anomalies(
    spark: SparkSession, data_dir: str, *, factor: float = BAND_FACTOR
) -> DataFrame:
    """Return stored forex price changes outside their pair's band, with the batch processing time."""
    anomalies_df = detection.detect_anomalies(
        *load_prices_and_baselines(spark, data_dir, FOREX), factor
    )
    return anomalies_df.select(
        "processing_time", "code", "percent_change", "num_of_std_away"
    )


def prices_with_limits(
    spark: SparkSession, data_dir: str, *, factor: float = BAND_FACTOR
) -> DataFrame:
    """Return every stored tick with its control limits, for use in control charts."""
    return detection.classify_prices(
        *load_prices_and_baselines(spark, data_dir), factor
    )


def asof_anomalies(
    spark: SparkSession, data_dir: str, *, factor: float = BAND_FACTOR
) -> DataFrame:
    """Detect anomalies against the stored baseline in effect as of each tick's event time."""
    return backtests.detect_asof_anomalies(
        *read_tables(spark, data_dir, "stock_prices", "stock_distributions"), factor
    )


def point_in_time_anomalies(
    spark: SparkSession, data_dir: str, *, factor: float = BAND_FACTOR
) -> DataFrame:
    """Backtest the nightly refresh by detecting anomalies against baselines fitted on prior days only."""
    return backtests.detect_point_in_time_anomalies(
        read_table(spark, data_dir, "stock_prices"), factor
    )


def rolling_baseline_anomalies(
    spark: SparkSession, data_dir: str, *, days: int = 7, factor: float = BAND_FACTOR
) -> DataFrame:
    """Detect anomalies against each stock's rolling `days`-day baseline, which adapts to changing volatility."""
    return backtests.detect_rolling_anomalies(
        read_table(spark, data_dir, "stock_prices"), days * DAY_MS, factor
    )


def log_return_anomalies(
    spark: SparkSession, data_dir: str, *, factor: float = BAND_FACTOR
) -> DataFrame:
    """Detect anomalies directly from quotes, using log returns instead of percent changes."""
    return detection.detect_log_return_anomalies(stock_quotes(spark, data_dir), factor)


def deduplicate_anomalies(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Remove duplicate anomalies caused by retried writes, then write and return the deduplicated table."""
    deduplicated_df = detection.deduplicate_anomalies(
        read_table(spark, data_dir, "stock_anomalies")
    )
    table = SnapshotTable(
        spark,
        output or new_scratch_path(spark, "clean-anomalies"),
        deduplicated_df.schema,
    )
    table.replace(deduplicated_df)
    return table.read()
