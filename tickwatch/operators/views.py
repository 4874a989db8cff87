"""SQL access to prices and baselines."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

# Counts each code's band breaches against all of its stored baselines without a many-to-many join. Lower-side
# values are negated so that, on either side, a change breaches every limit that sorts before it. Changes inside
# the narrowest band breach nothing and are skipped. The rest are sorted together with the limits in narrow bins.
BAND_COUNTS_SQL = """
WITH bands AS (
    SELECT *, abs(mean) < double('inf') AND abs(stdev) < double('inf') AS usable FROM distributions
),
changes AS (
    SELECT code, if(abs(percent_change) < double('inf'), percent_change, NULL) AS change FROM prices
),
limits AS (
    SELECT code, side, side * mean + :factor * stdev AS level
    FROM bands LATERAL VIEW explode(array(-1, 1)) AS side
    WHERE usable
),
levels AS (
    SELECT code, side, level, signum(level) * rint(100 * log1p(1e6 * abs(level))) AS bin,
           count_if(is_limit) AS n_limits, count_if(NOT is_limit) AS n_changes
    FROM (
        SELECT code, side, level, true AS is_limit FROM limits
        UNION ALL
        SELECT code, side, side * change, false
        FROM changes JOIN (SELECT code, side, min(level) AS narrowest FROM limits GROUP BY ALL) USING (code)
        WHERE side * change > narrowest
    )
    GROUP BY code, side, level
),
bins AS (
    SELECT code, side, bin, sum(n_changes) AS n_changes, sum(n_changes * n_passed) AS n_breaches_within,
           sum(sum(n_limits)) OVER (PARTITION BY code, side ORDER BY bin) - sum(n_limits) AS n_lower_limits
    FROM (
        SELECT *, sum(n_limits) OVER (PARTITION BY code, side, bin ORDER BY level) - n_limits AS n_passed FROM levels
    )
    GROUP BY code, side, bin
),
breaches AS (
    SELECT code, sum(n_breaches) FILTER (WHERE side < 0) AS n_below, sum(n_breaches) FILTER (WHERE side > 0) AS n_above
    FROM (SELECT *, n_breaches_within + n_changes * n_lower_limits AS n_breaches FROM bins)
    GROUP BY code
)
SELECT code, n_rows * coalesce(n_bands, 1) AS n_pairs, n_pairs - n_changes * coalesce(n_usable, 0) AS n_unscored,
       coalesce(n_below, 0) AS n_below, coalesce(n_above, 0) AS n_above
FROM (SELECT code, count(*) AS n_rows, count(change) AS n_changes FROM changes GROUP BY code)
LEFT JOIN (SELECT code, count(*) AS n_bands, count_if(usable) AS n_usable FROM bands GROUP BY code) USING (code)
LEFT JOIN breaches USING (code)
"""


def query_views(
    prices: DataFrame,
    history: DataFrame,
    sql: str,
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Register the temporary views `prices` and `distributions` and run a SQL query against them.

    Values are bound as named parameters (`:name`), never interpolated into the query text.
    """
    prices.createOrReplaceTempView("prices")
    history.createOrReplaceTempView("distributions")
    return prices.sparkSession.sql(sql, args=dict(parameters or {}))
