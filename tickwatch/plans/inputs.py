"""Input loaders shared by several plans."""

from pyspark.sql import DataFrame, SparkSession

from tickwatch.feeds import STOCK, Feed
from tickwatch.operators.baselines import get_latest_baselines
from tickwatch.operators.quotes import clean_stock_quotes
from tickwatch.sources.dataset import read_table, read_tables


def stock_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and clean the vendor's stock quotes."""
    return clean_stock_quotes(read_table(spark, data_dir, "stock_quotes"))


def load_prices_and_baselines(
    spark: SparkSession, data_dir: str, feed: Feed = STOCK
) -> tuple[DataFrame, DataFrame]:
    """Load a feed's stored prices and the latest valid baseline for each code."""
    prices_df, baseline_history_df = read_tables(
        spark, data_dir, f"{feed.name}_prices", f"{feed.name}_distributions"
    )
    return prices_df, get_latest_baselines(baseline_history_df)
