"""Price outcome metrics: anomaly follow-through, spike reversals, sell warnings and drawdowns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwatch.defaults import (
    BAND_FACTOR,
    BURST_GAP_MS,
    MARKET_ZONE,
    MINUTE_MS,
    SECOND_MS,
)
from tickwatch.functions.bands import anomaly_direction, is_outside_band
from tickwatch.functions.clock import market_date
from tickwatch.functions.numbers import is_finite, percent_move, zero_if_below
from tickwatch.operators.changes import filter_finite_changes
from tickwatch.operators.detection import with_baselines
from tickwatch.operators.episodes import run_warnings
from tickwatch.scale.asof import asof_join
from tickwatch.scale.joins import skew_safe_join
from tickwatch.scale.scratch import materialize_if_large
from tickwatch.scale.timeline import (
    Timeline,
    over_following_rows,
    max_before,
    last_before,
)

HORIZONS_MS = (10 * SECOND_MS, MINUTE_MS, 5 * MINUTE_MS)

# Moves and averages below these thresholds (in percent) are treated as floating-point noise.
_MIN_MOVE = 1e-6
_MIN_AVERAGE = 1e-9

# Stored prices have no sequence number, so timestamp ties are broken by value.
_TICK_ORDER = ("time", "percent_change", "mid_price")


def _filter_valid_prices(prices: DataFrame) -> DataFrame:
    return prices.filter(is_finite("mid_price") & (F.col("mid_price") > 0))


def _get_ticks_with_direction(
    prices: DataFrame, baselines: DataFrame, factor: float
) -> DataFrame:
    """Return ticks that have a valid price, a finite change and a baseline, with their anomaly `direction`."""
    scored = with_baselines(
        filter_finite_changes(_filter_valid_prices(prices)), baselines, "inner"
    )
    return scored.select(
        "code", *_TICK_ORDER, anomaly_direction(factor).alias("direction")
    )


def compute_follow_through(
    prices: DataFrame,
    baselines: DataFrame,
    horizons_ms: Sequence[int] = HORIZONS_MS,
    factor: float = BAND_FACTOR,
) -> DataFrame:
    """Compute continuation counts and the mean move after an anomaly, per code, direction and horizon.

    Each move is measured to the last price after the anomaly and within the horizon. An as-of join
    looks up that price, so the cost does not depend on the number of ticks in the horizon.
    """
    anomalies = materialize_if_large(
        _get_ticks_with_direction(prices, baselines, factor).filter("direction != 0")
    )
    lookups = anomalies.select(
        "code",
        "direction",
        F.col("time").alias("anomaly_time"),
        F.col("mid_price").alias("anomaly_price"),
        F.explode(F.lit(list(horizons_ms))).alias("horizon_ms"),
    ).withColumn("time", F.col("anomaly_time") + F.col("horizon_ms"))
    joined = asof_join(
        lookups,
        _filter_valid_prices(prices).select("code", "time", "mid_price"),
        ["code"],
        "time",
        "later",
    )

    move = F.when(
        F.col("later.time") > F.col("anomaly_time"),
        percent_move("later.mid_price", "anomaly_price"),
    )
    return joined.groupBy("code", "direction", "horizon_ms").agg(
        F.count("*").alias("n_anomalies"),
        F.count(move).alias("n_followed"),
        F.count_if(move * F.col("direction") > _MIN_MOVE).alias("n_continued"),
        zero_if_below(F.avg(move), _MIN_AVERAGE).alias("mean_move"),
    )


def detect_reversed_spikes(
    prices: DataFrame,
    baselines: DataFrame,
    gap_ms: int = BURST_GAP_MS,
    factor: float = BAND_FACTOR,
) -> DataFrame:
    """Return anomalies that are reversed by the next tick, which suggests a single bad quote.

    The next tick must occur within `gap_ms` and be an anomaly in the opposite direction, and the two changes
    must compound to a net_change inside the band.
    """
    tick = F.struct("time", "percent_change", "direction")
    timeline = Timeline(
        _get_ticks_with_direction(prices, baselines, factor), ["code"], _TICK_ORDER
    )
    is_reversal = (F.col("direction") * F.col("next.direction") < 0) & (
        F.col("next.time") - F.col("time") <= gap_ms
    )
    change = F.col("percent_change")
    next_change = F.col("next.percent_change")
    spikes = (
        timeline.add(next=over_following_rows(last_before(tick)))
        .rows.filter(is_reversal)
        .select(
            "time",
            "code",
            "mid_price",
            change,
            F.col("next.time").alias("reversed_at"),
            (change + next_change + change * next_change / 100).alias("net_change"),
        )
    )
    return (
        with_baselines(spikes, baselines, "inner")
        .filter(~is_outside_band(factor, "net_change"))
        .select(*spikes.columns)
    )


def evaluate_sell_warnings(
    prices: DataFrame,
    baselines: DataFrame,
    factor: float = BAND_FACTOR,
    zone: str = MARKET_ZONE,
) -> DataFrame:
    """Return the first downward-run warning per code and day, with the subsequent moves to the low and close.

    move_to_low and move_to_close are percentages of the warning price, so a negative value is a loss that
    selling would have avoided. Both are null if the warning occurred on the day's last tick.
    """
    keys = ["code", "trade_date"]
    trade_date = market_date("time", zone).alias("trade_date")
    first_warning = F.min(F.struct("position", "time", "mid_price"))
    daily_warnings = materialize_if_large(
        run_warnings(_get_ticks_with_direction(prices, baselines, factor), _TICK_ORDER)
        .filter("direction < 0")
        .groupBy("code", trade_date)
        .agg(
            F.count("*").alias("n_warnings"),
            first_warning["time"].alias("warning_time"),
            first_warning["mid_price"].alias("warning_price"),
        )
    )
    post_warning_prices = (
        skew_safe_join(
            _filter_valid_prices(prices).select(
                "code", trade_date, "time", "mid_price"
            ),
            daily_warnings,
            keys,
        )
        .filter(F.col("time") > F.col("warning_time"))
        .groupBy(*keys)
        .agg(
            F.min("mid_price").alias("low"),
            F.max(F.struct("time", "mid_price"))["mid_price"].alias("close"),
        )
    )
    return daily_warnings.join(post_warning_prices, keys, "left").select(
        *daily_warnings.columns,
        percent_move("low", "warning_price").alias("move_to_low"),
        percent_move("close", "warning_price").alias("move_to_close"),
    )


def compute_intraday_drawdowns(prices: DataFrame, zone: str = MARKET_ZONE) -> DataFrame:
    """Return the maximum drawdown per code and day, with the first tick that reaches it."""
    keys = ["code", "trade_date"]
    mid = F.col("mid_price")
    # Break timestamp ties by descending price so that simultaneous ticks share the same peak.
    ticks = _filter_valid_prices(prices).select(
        "code",
        market_date("time", zone).alias("trade_date"),
        "time",
        mid,
        (-mid).alias("dearest_first"),
    )
    peaks = (
        Timeline(ticks, keys, ["time", "dearest_first"])
        .add(earlier_peak=max_before(mid))
        .rows
    )
    peak = F.greatest("earlier_peak", mid)
    drawdown = F.struct(
        ((peak - mid) / peak * 100).alias("max_drawdown"),
        (-F.col("time")).alias("earliness"),
        F.col("time").alias("trough_time"),
        mid.alias("trough_price"),
        peak.alias("peak_price"),
    )
    daily_drawdowns = peaks.groupBy(*keys).agg(
        F.count("*").alias("n_ticks"), F.max(drawdown).alias("worst")
    )
    return daily_drawdowns.select(*keys, "n_ticks", "worst.*").drop("earliness")
