"""Plans based on sketches and fitted models. Results are approximate, with accuracy documented per plan."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwatch.feeds import union_feeds
from tickwatch.functions.clock import midnight_ms, parse_instant
from tickwatch.models import behaviour, cold_start, continuation, fat_tails
from tickwatch.operators import sketches
from tickwatch.plans.inputs import load_prices_and_baselines
from tickwatch.scale.scratch import materialize, new_scratch_path
from tickwatch.sources.dataset import read_table, read_tables


def approx_tail_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the empirical limits covering 99.73% of each stock's price changes, within 0.01% rank error."""
    return sketches.estimate_tail_limits(read_table(spark, data_dir, "stock_prices"))


def approx_robust_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each stock's median and median absolute deviation, within 0.2% rank error."""
    return sketches.estimate_robust_baselines(
        read_table(spark, data_dir, "stock_prices")
    )


def approx_anomaly_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate anomaly breadth per day and trailing week, with a standard error under 1%."""
    return sketches.estimate_anomaly_breadth(
        read_table(spark, data_dir, "stock_anomalies")
    )


def approx_feed_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly latency percentiles for both feeds, within 0.1% rank error."""
    stock_quotes_df, forex_quotes_df = read_tables(
        spark, data_dir, "stock_quotes", "forex_quotes"
    )
    return union_feeds(
        sketches.estimate_feed_delay(stock_quotes_df, F.col("quote_time")),
        sketches.estimate_feed_delay(forex_quotes_df, parse_instant("time")),
    )


def fit_fat_tails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a Student's t-distribution to each stock's price changes, within 0.01 of the optimal mean log-likelihood."""
    return fat_tails.fit_fat_tails(read_table(spark, data_dir, "stock_prices"))


def cluster_codes_by_behaviour(
    spark: SparkSession, data_dir: str, *, n_clusters: int = 4
) -> DataFrame:
    """Cluster stocks by volatility, tail weight and share of ticks with no price change."""
    features_df = behaviour.compute_behaviour_features(
        read_table(spark, data_dir, "stock_prices")
    )
    return behaviour.cluster_by_behaviour(features_df, n_clusters)


def predict_run_continuation(
    spark: SparkSession,
    data_dir: str,
    *,
    test_from: str = "2024-03-18",
    output: str | None = None
) -> DataFrame:
    """Train a model on data before `test_from`, save and reload it, and score each anomaly's continuation probability."""
    split = F.when(F.col("time") < midnight_ms(test_from), "train").otherwise("test")
    examples_df = continuation.build_continuation_examples(
        *load_prices_and_baselines(spark, data_dir)
    )
    examples_df = materialize(examples_df.withColumn("split", split))
    model_path = output or new_scratch_path(spark, "continuation-model")
    is_trained = continuation.train_continuation(
        examples_df.filter(F.col("split") == "train"), model_path
    )
    scored_df = continuation.score_continuation(
        examples_df, model_path if is_trained else None
    )
    return scored_df.select(
        "code", "time", "percent_change", "split", "continued", "probability"
    )


def predict_cold_start_stdev(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a fallback standard deviation for every stock from its price level and spread."""
    return cold_start.predict_stdev(
        cold_start.compute_quote_profiles(read_table(spark, data_dir, "stock_prices"))
    )
