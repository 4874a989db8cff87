"""The long-term price archive, partitioned by trading day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwatch import schemas
from tickwatch.defaults import MARKET_ZONE
from tickwatch.functions.numbers import finite_or_null
from tickwatch.sources.dated import DatePartitionedTable


class PriceArchive:
    """Stock prices partitioned by `trade_date`. Date filters prune partitions and `code` filters skip row groups."""

    def __init__(self, spark: SparkSession, path: str, zone: str = MARKET_ZONE) -> None:
        self._table = DatePartitionedTable(spark, path, schemas.STOCK_PRICES, zone)

    def append(self, prices_df: DataFrame, load: str | None = None) -> None:
        """Append price rows unchanged, creating the archive if needed. Named loads are idempotent."""
        self._table.append(prices_df, load, in_order=True)

    def read(self) -> DataFrame:
        """Read the archived rows, including the `trade_date` partition column."""
        return self._table.read_dated()

    def manifest(self) -> DataFrame:
        """Return summary statistics for each date partition, with a checksum over its finite percent changes."""
        finite_change = finite_or_null("percent_change")
        return (
            self.read()
            .groupBy("trade_date")
            .agg(
                F.count("*").alias("n_rows"),
                F.count_distinct("code").alias("n_codes"),
                F.min("time").alias("first_time"),
                F.max("time").alias("last_time"),
                F.count(finite_change).alias("n_changes"),
                F.zeroifnull(F.sum(F.abs(finite_change))).alias("sum_abs_change"),
            )
        )
