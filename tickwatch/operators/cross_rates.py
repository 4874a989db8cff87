"""Compares each forex quote with the cross rate implied by two other currency pairs.

Three currencies that are all quoted against each other form a triangle. Its three pairs share one timeline, which
provides an as-of lookup of the other two pairs for every quote. Each quote is sorted once per triangle it
belongs to, which avoids a join against the quote history.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwatch.scale.joins import skew_safe_join
from tickwatch.scale.scratch import materialize, materialize_if_large
from tickwatch.scale.timeline import Timeline, last_before

# Canonical pair key: the two currencies in alphabetical order, regardless of quote direction.
_PAIR_KEYS = ["low", "high"]


def compute_cross_rates(quotes: DataFrame) -> DataFrame:
    """Compute the cross rate via a third currency for each clean quote with positive prices and an AAA/BBB code.

    Both legs use the latest quotes strictly before the current one. The route whose older leg is most recent is
    selected, with ties broken alphabetically by intermediate currency. `ratio` is the mid price divided by the
    implied price. The ratio and route columns are null if no route exists.
    """
    base = F.substring("code", 1, 3)
    counter = F.substring("code", 5, 3)
    is_pair = F.col("code").rlike(r"\A[A-Z]{3}/[A-Z]{3}\z") & (base != counter)
    mid = ((F.col("bid_price") + F.col("ask_price")) / 2).alias("mid_price")
    valid_quotes = quotes.filter(
        is_pair & (F.least("bid_price", "ask_price") > 0)
    ).select("seq", "time", "code", mid)
    currency_cols = {
        "base": base,
        "low": F.least(base, counter),
        "high": F.greatest(base, counter),
    }
    pair_quotes = materialize_if_large(valid_quotes).withColumns(currency_cols)

    route = F.col("route")
    is_forward = F.col("base") == F.col("low")
    first_leg = F.when(is_forward, route["low_leg"]).otherwise(route["high_leg"])
    second_leg = F.when(is_forward, route["high_leg"]).otherwise(route["low_leg"])
    implied_price = _get_rate_from(first_leg, F.col("base")) * _get_rate_from(
        second_leg, route["via"]
    )
    return skew_safe_join(
        pair_quotes,
        materialize(_select_best_routes(pair_quotes)),
        [*_PAIR_KEYS, "time"],
        "left",
    ).select(
        *valid_quotes.columns,
        route["via"].alias("via_currency"),
        route["age_ms"].alias("age_ms"),
        implied_price.alias("implied_price"),
        F.try_divide("mid_price", implied_price).alias("ratio"),
    )


def _get_rate_from(leg: Column, currency: Column) -> Column:
    """Return the exchange rate from `currency` to the leg's other currency, inverting the quote if needed."""
    return F.when(leg["base"] == currency, leg["mid_price"]).otherwise(
        1 / leg["mid_price"]
    )


def _select_best_routes(pair_quotes: DataFrame) -> DataFrame:
    """Return (low, high, time, route) with the best route for each pair and quote timestamp that has one."""
    last_quote = F.max_by(F.struct("time", "base", "mid_price"), "seq").alias("quote")
    deduplicated = materialize_if_large(
        pair_quotes.groupBy(*_PAIR_KEYS, "time").agg(last_quote)
    )
    lagged = materialize_if_large(
        Timeline(deduplicated, _PAIR_KEYS, ["time"])
        .add(earlier=last_before("quote"))
        .rows
    )

    # Each side of a triangle is indexed by its opposite vertex.
    vertices = F.sort_array(F.array(*_PAIR_KEYS, "via"))
    sides = skew_safe_join(
        lagged, _find_intermediate_currencies(deduplicated), _PAIR_KEYS
    ).withColumns(
        {
            "triangle": F.array_join(vertices, ""),
            "side": F.array_position(vertices, F.col("via")),
        }
    )
    asof_cols = {
        f"side_{n}": last_before(
            F.when(F.col("side") == n, F.struct("quote", "earlier"))
        )
        for n in (1, 2, 3)
    }
    asof_quotes = Timeline(sides, ["triangle"], ["time", "side"]).add(**asof_cols).rows

    def get_opposite_leg(currency_col: str) -> Column:
        latest = F.element_at(
            F.array(*asof_cols),
            F.array_position(vertices, F.col(currency_col)).cast("int"),
        )
        return F.when(
            latest["quote"]["time"] < F.col("time"), latest["quote"]
        ).otherwise(latest["earlier"])

    legs = {"low_leg": get_opposite_leg("high"), "high_leg": get_opposite_leg("low")}
    age_ms = F.col("time") - F.least("low_leg.time", "high_leg.time")
    routes = (
        asof_quotes.withColumns(legs)
        .dropna(subset=list(legs))
        .groupBy(*_PAIR_KEYS, "time")
    )
    return routes.agg(
        F.min(F.struct(age_ms.alias("age_ms"), "via", *legs)).alias("route")
    )


def _find_intermediate_currencies(pair_quotes: DataFrame) -> DataFrame:
    """Return (low, high, via) for each triangle of a pair. Set sizes are bounded by the 26^3 possible currencies."""
    pairs = pair_quotes.select(*_PAIR_KEYS).distinct()
    neighbors = (
        pairs.union(pairs.select("high", "low"))
        .groupBy("low")
        .agg(F.collect_set("high"))
    )
    joined = pairs.join(neighbors.toDF("low", "of_low"), "low").join(
        neighbors.toDF("high", "of_high"), "high"
    )
    return joined.select(
        *_PAIR_KEYS, F.explode(F.array_intersect("of_low", "of_high")).alias("via")
    )
