"""Plans for computing price changes over the full quote history."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tickwatch.defaults import BATCH_MS
from tickwatch.feeds import FOREX, STOCK
from tickwatch.functions.numbers import zero_if_below
from tickwatch.jobs import repair
from tickwatch.jobs.refresh import run_stamp
from tickwatch.operators import changes
from tickwatch.operators.cross_rates import compute_cross_rates
from tickwatch.operators.messages import parse_messages
from tickwatch.operators.quotes import clean_forex_quotes, is_late, with_mid_and_spread
from tickwatch.plans.inputs import stock_quotes
from tickwatch.scale.scratch import materialize_if_large, new_scratch_path
from tickwatch.sources.dataset import read_table

_RUN_TIME = dt.datetime(2024, 3, 30, 6, tzinfo=dt.UTC)

# Log returns below this magnitude are treated as floating-point noise.
_MIN_LOG_RETURN = 1e-12


def quote_mid_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned stock quotes with their mid price and spread."""
    return with_mid_and_spread(stock_quotes(spark, data_dir)).drop("arrived_at")


def stock_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute tick-to-tick percent changes for each stock, ignoring batch boundaries."""
    return STOCK.price_rows(
        changes.compute_percent_changes(stock_quotes(spark, data_dir))
    ).drop("arrived_at")


def forex_changes(
    spark: SparkSession, data_dir: str, *, run_time: dt.datetime = _RUN_TIME
) -> DataFrame:
    """Compute tick-to-tick percent changes for each currency pair, with `run_time` as the processing time."""
    percent_changes = changes.compute_percent_changes(
        clean_forex_quotes(read_table(spark, data_dir, "forex_quotes"))
    )
    return FOREX.price_rows(
        percent_changes.withColumn("processing_time", run_stamp(run_time))
    ).drop("arrived_at")


def forex_cross_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each forex quote with the cross rate implied by two other pairs, to find off-market quotes."""
    return compute_cross_rates(
        clean_forex_quotes(read_table(spark, data_dir, "forex_quotes"))
    )


def micro_batch_changes(
    spark: SparkSession, data_dir: str, *, batch_ms: int = BATCH_MS
) -> DataFrame:
    """Reproduce the streaming job's price rows from stock messages in one batch run, to backfill an outage."""
    quotes = parse_messages(
        read_table(spark, data_dir, "stock_messages"), STOCK.message_format
    )
    return STOCK.price_rows(
        changes.compute_batch_changes(materialize_if_large(quotes), batch_ms)
    ).drop("arrived_at")


def log_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute tick-to-tick log returns for each stock."""
    log_return = zero_if_below("log_return", _MIN_LOG_RETURN)
    return changes.compute_log_returns(stock_quotes(spark, data_dir)).select(
        "seq",
        "time",
        "code",
        "mid_price",
        "lagged_price",
        log_return.alias("log_return"),
    )


def merge_late_quotes(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Store the changes from on-time quotes, merge in the late-arriving quotes, and return the corrected table."""
    quotes = stock_quotes(spark, data_dir)
    on_time_quotes = quotes.filter(~is_late())
    late_quotes = quotes.filter(is_late())
    table = repair.open_change_table(
        spark, output or new_scratch_path(spark, "changes")
    )
    repair.store_changes(on_time_quotes, table)
    repair.apply_late_quotes(late_quotes, on_time_quotes, table)
    return table.read()
