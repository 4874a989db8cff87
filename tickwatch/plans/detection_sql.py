"""DuckDB reference queries for the `detection` plans."""

from tickwatch.plans.common_sql import (
    BASELINES,
    CHANGES,
    FOREX_BASELINES,
    INTENSITY,
    IS_OUTSIDE_BAND,
    QUOTES,
    TRADE_DATE,
    finite_or_null,
    build_changes_query,
    baseline_aggregates,
)

ANOMALIES = f"""
WITH {CHANGES}, {BASELINES}
SELECT time, code, percent_change, {INTENSITY} FROM changes JOIN baselines USING (code) WHERE {IS_OUTSIDE_BAND}
"""

FOREX_ANOMALIES = f"""
WITH {FOREX_BASELINES}
SELECT processing_time, code, percent_change, {INTENSITY}
FROM forex_prices JOIN forex_baselines USING (code) WHERE isfinite(percent_change) AND {IS_OUTSIDE_BAND}
"""

PRICES_WITH_LIMITS = f"""
WITH {BASELINES},
limits AS (
    SELECT time, code, {finite_or_null("percent_change")} AS percent_change,
           mean - 3 * stdev AS lower_limit, mean + 3 * stdev AS upper_limit, stdev
    FROM stock_prices LEFT JOIN baselines USING (code)
)
SELECT *, CASE WHEN percent_change IS NULL OR stdev IS NULL THEN 'unscored'
               WHEN percent_change < lower_limit THEN 'below'
               WHEN percent_change > upper_limit THEN 'above' ELSE 'inside' END AS band
FROM limits
"""

ASOF_ANOMALIES = f"""
WITH {CHANGES},
numbered AS MATERIALIZED (SELECT row_number() OVER () AS row_no, * FROM changes),
matched AS (
    SELECT c.time, c.code, percent_change, d.time AS baseline_time, mean, stdev
    FROM numbered c JOIN stock_distributions d ON c.code = d.code AND d.time * 1000 <= c.time
    WHERE isfinite(mean) AND isfinite(stdev)
    QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY d.time DESC, mean DESC, stdev DESC) = 1
)
SELECT time, code, percent_change, baseline_time, {INTENSITY} FROM matched WHERE {IS_OUTSIDE_BAND}
"""

POINT_IN_TIME_ANOMALIES = f"""
WITH {CHANGES},
scored AS (
    SELECT time, code, percent_change, {baseline_aggregates(over="OVER earlier_days")} FROM changes
    WINDOW earlier_days AS (
        PARTITION BY code ORDER BY {TRADE_DATE} RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING
    )
)
SELECT time, code, percent_change, n AS n_baseline, stdev, {INTENSITY} FROM scored WHERE n >= 30 AND {IS_OUTSIDE_BAND}
"""

ROLLING_ANOMALIES = f"""
WITH {CHANGES},
scored AS (
    SELECT time, code, percent_change, {baseline_aggregates(over="OVER last_week")} FROM changes
    WINDOW last_week AS (PARTITION BY code ORDER BY time RANGE BETWEEN 604800000 PRECEDING AND 1 PRECEDING)
)
SELECT time, code, percent_change, n AS n_baseline, stdev, {INTENSITY}
FROM scored WHERE n >= 30 AND stdev >= 1e-6 AND {IS_OUTSIDE_BAND}
"""

LOG_RETURN_ANOMALIES = f"""
WITH {QUOTES},
logged AS (
    SELECT seq, time, code,
           CASE WHEN mid_price > 0 AND lagged_price > 0 THEN ln(mid_price) - ln(lagged_price) END AS log_return
    FROM ({build_changes_query("quotes")})
),
fits AS (SELECT code, {baseline_aggregates("log_return")} FROM logged GROUP BY code)
SELECT seq, time, code, log_return, abs(log_return) / stdev AS num_of_std_away
FROM logged JOIN fits USING (code)
WHERE n >= 30 AND stdev >= 1e-12 AND (log_return < mean - 3 * stdev OR log_return > mean + 3 * stdev)
"""

DISTINCT_ANOMALIES = f"""
SELECT time, code, {finite_or_null("percent_change")} AS percent_change,
       max({finite_or_null("num_of_std_away")}) AS num_of_std_away, count(*) AS n_copies
FROM stock_anomalies GROUP BY 1, 2, 3
"""
