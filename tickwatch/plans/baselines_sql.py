"""DuckDB reference queries for the `baselines` plans."""

from tickwatch.plans.common_sql import (
    BASELINES,
    CHANGES,
    FITS,
    IS_OUTSIDE_BAND,
    TICKERS,
    TRADE_DATE,
    baseline_aggregates,
)

REFRESHED_STOCK_BASELINES = f"""
WITH {CHANGES}, {FITS}
SELECT time, code, mean, stdev FROM stock_distributions
UNION ALL
SELECT 1711173600, code, mean, stdev FROM fits
"""

REFRESHED_FOREX_BASELINES = f"""
WITH changes AS (FROM forex_prices WHERE code IS NOT NULL AND isfinite(percent_change)), {FITS}
SELECT TIMESTAMPTZ '2024-03-23 06:00:00+00' AS time, code, mean, stdev FROM fits
"""

CURRENT_BASELINES = f"""
WITH {CHANGES}, {FITS}, {BASELINES},
applied AS (
    SELECT code, CAST(1711173600 AS BIGINT) AS time, fits.mean, fits.stdev,
           CASE WHEN baseline_time IS NULL THEN 'inserted' ELSE 'updated' END AS outcome
    FROM fits LEFT JOIN baselines USING (code) WHERE baseline_time IS NULL OR baseline_time <= 1711173600
)
FROM applied
UNION ALL
SELECT *, 'kept' FROM baselines ANTI JOIN applied USING (code)
"""

DAILY_BASELINES = f"""
WITH {CHANGES}, dated AS (SELECT code, {TRADE_DATE} AS day, percent_change FROM changes),
days AS (SELECT code, day AS trade_date, count(*) AS n_new FROM dated GROUP BY ALL)
SELECT code, trade_date, n_new, {baseline_aggregates()}
FROM days JOIN dated USING (code) WHERE day <= trade_date
GROUP BY code, trade_date, n_new HAVING count(*) >= 30
"""

SUBSCRIBED_BASELINES = (
    f"WITH {CHANGES}, {FITS}, {TICKERS} FROM fits SEMI JOIN tickers ON code = symbol"
)

LATEST_CONTROL_LIMITS = f"""
WITH {BASELINES}
SELECT code, baseline_time AS time, mean, stdev, mean - 3 * stdev AS lower_limit, mean + 3 * stdev AS upper_limit
FROM baselines
"""

_CLIPPING_PASSES = ",".join(f"""
    kept_{step + 1} AS MATERIALIZED (
        SELECT code, percent_change
        FROM kept_{step} JOIN (SELECT code, {baseline_aggregates()} FROM kept_{step} GROUP BY code) USING (code)
        WHERE NOT {IS_OUTSIDE_BAND}
    )""" for step in range(10))
_DISTINCT_SIZES = " UNION ".join(
    f"SELECT code, count(*) AS n FROM kept_{step} GROUP BY code" for step in range(11)
)

CLIPPED_BASELINES = f"""
WITH {CHANGES}, {FITS},
kept_0 AS (SELECT code, percent_change FROM changes SEMI JOIN fits USING (code)), {_CLIPPING_PASSES},
history AS (SELECT code, max(n) AS n_total, count(*) - 1 AS shrinks FROM ({_DISTINCT_SIZES}) GROUP BY code)
SELECT code, n_total, n AS n_kept, CAST(shrinks AS INT) AS n_rounds,
       CASE WHEN abs(mean) < 1e-9 THEN 0 ELSE mean END AS mean, CASE WHEN stdev < 1e-9 THEN 0 ELSE stdev END AS stdev
FROM history JOIN (SELECT code, {baseline_aggregates()} FROM kept_10 GROUP BY code) USING (code)
"""
