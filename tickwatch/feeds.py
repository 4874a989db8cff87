"""Stock and forex feed definitions. Both feeds share all processing downstream of decoding."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickwatch import schemas
from tickwatch.operators.messages import FOREX_FORMAT, STOCK_FORMAT, MessageFormat


@dataclass(frozen=True, eq=False)
class Feed:
    """Feed-specific configuration: topic, message format and price table schema."""

    name: str
    topic: str
    message_format: MessageFormat
    price_schema: StructType
    lagged_column: str

    def price_rows(self, changes: DataFrame) -> DataFrame:
        """Project price changes onto this feed's price table schema."""
        return changes.withColumnRenamed("lagged_price", self.lagged_column).select(
            *self.price_schema.names
        )


STOCK = Feed(
    "stock", "stock_topic", STOCK_FORMAT, schemas.LIVE_STOCK_PRICES, "lagged_price"
)
FOREX = Feed(
    "forex", "forex_topic", FOREX_FORMAT, schemas.LIVE_FOREX_PRICES, "lagged_mid_price"
)

FEEDS = {feed.name: feed for feed in (STOCK, FOREX)}


def union_feeds(stock: DataFrame, forex: DataFrame) -> DataFrame:
    """Union the stock and forex results, adding the feed name as the first column."""
    return stock.select(F.lit(STOCK.name).alias("feed"), "*").unionByName(
        forex.select(F.lit(FOREX.name).alias("feed"), "*")
    )
