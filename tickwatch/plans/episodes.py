"""Plans for anomaly episodes: runs, bursts, subsequent price changes and co-moving stocks."""

from pyspark.sql import DataFrame, SparkSession

from tickwatch.defaults import BURST_GAP_MS
from tickwatch.operators import comovement, episodes, outcomes
from tickwatch.operators.peers import count_industry_peers
from tickwatch.plans.inputs import load_prices_and_baselines
from tickwatch.sources.dataset import read_table, read_tables


def directional_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive anomalous ticks in the same direction, which indicate an extreme event."""
    return episodes.directional_runs(*load_prices_and_baselines(spark, data_dir))


def anomaly_bursts(
    spark: SparkSession, data_dir: str, *, gap_ms: int = BURST_GAP_MS
) -> DataFrame:
    """Sessionize stored anomalies into same-direction bursts, splitting on gaps longer than `gap_ms`."""
    return episodes.anomaly_bursts(
        read_table(spark, data_dir, "stock_anomalies"), gap_ms
    )


def anomaly_follow_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure price continuation after anomalies to assess whether acting on them is profitable."""
    return outcomes.compute_follow_through(*load_prices_and_baselines(spark, data_dir))


def reversed_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find anomalies reversed by the next tick, which are false positives caused by a single bad quote."""
    return outcomes.detect_reversed_spikes(*load_prices_and_baselines(spark, data_dir))


def sell_warning_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the remaining intraday decline after a stock's first downward run of the day triggers a warning."""
    return outcomes.evaluate_sell_warnings(*load_prices_and_baselines(spark, data_dir))


def intraday_drawdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum drawdown per stock and trading day."""
    return outcomes.compute_intraday_drawdowns(
        read_table(spark, data_dir, "stock_prices")
    )


def industry_peer_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each anomaly, count the industry peers with a concurrent anomaly in the same direction."""
    return count_industry_peers(
        *read_tables(spark, data_dir, "stock_anomalies", "companies")
    )


def co_moving_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of stocks whose anomalies repeatedly co-occur."""
    return comovement.find_co_moving_groups(
        read_table(spark, data_dir, "stock_anomalies")
    )
