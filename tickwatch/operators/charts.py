"""Builds the datasets for a stock's price chart: price series, anomaly flags and one-minute OHLC bars."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwatch.defaults import BAND_FACTOR, MINUTE_MS
from tickwatch.functions.bands import is_outside_band
from tickwatch.functions.clock import interval_start
from tickwatch.functions.labels import intensity_label
from tickwatch.functions.numbers import finite_or_null, is_finite
from tickwatch.operators.detection import with_baselines
from tickwatch.scale.timeline import Timeline


def filter_by_ticker(df: DataFrame, ticker: str | None) -> DataFrame:
    """Return the rows whose code exactly matches `ticker`, or all rows if `ticker` is None."""
    return df if ticker is None else df.filter(F.col("code") == ticker)


def build_ticker_page(
    prices: DataFrame, anomalies: DataFrame, ticker: str | None
) -> DataFrame:
    """Union a stock's stored price and anomaly rows, adding a `kind` column that identifies the source."""
    price_rows = filter_by_ticker(prices, ticker).select(
        F.lit("price").alias("kind"), "*"
    )
    anomaly_rows = filter_by_ticker(anomalies, ticker).select(
        F.lit("anomaly").alias("kind"), "*"
    )
    return price_rows.unionByName(anomaly_rows, allowMissingColumns=True)


def build_chart_points(prices: DataFrame, price_col: str = "ask_price") -> DataFrame:
    """Return (code, time, price) for each price row. Non-finite prices become null and render as chart gaps."""
    return prices.select("code", "time", finite_or_null(price_col).alias("price"))


def build_price_series(prices: DataFrame, price_col: str = "ask_price") -> DataFrame:
    """Return chart points with point_no, a row number per code ordered by time and price."""
    return Timeline(
        build_chart_points(prices, price_col), ["code"], ["time", "price"]
    ).numbered("point_no")


def build_anomaly_flags(anomalies: DataFrame) -> DataFrame:
    """Return one chart flag per anomaly: code, x (time), title (a label such as `+4`) and text (percent change)."""
    change = finite_or_null("percent_change")
    title = intensity_label(change, finite_or_null("num_of_std_away"))
    return anomalies.select(
        "code", F.col("time").alias("x"), title.alias("title"), change.alias("text")
    )


def build_ohlc_bars(
    prices: DataFrame,
    baselines: DataFrame,
    bar_ms: int = MINUTE_MS,
    factor: float = BAND_FACTOR,
) -> DataFrame:
    """Aggregate ask prices into OHLC bars per code, with tick and anomaly counts for each bar."""
    ticks = with_baselines(prices.filter(is_finite("ask_price")), baselines)
    tick = F.struct("time", "ask_price")
    return ticks.groupBy("code", interval_start("time", bar_ms).alias("bar_start")).agg(
        F.min(tick)["ask_price"].alias("open_price"),
        F.max("ask_price").alias("high_price"),
        F.min("ask_price").alias("low_price"),
        F.max(tick)["ask_price"].alias("close_price"),
        F.count("*").alias("n_ticks"),
        F.count_if(is_finite("percent_change") & is_outside_band(factor)).alias(
            "n_anomalies"
        ),
    )
