"""DuckDB reference queries for the `estimates` plans: their exact outputs, and ground truth for the approximations."""

from tickwatch.plans.common_sql import (
    ANOMALY_DIRECTION,
    BASELINES,
    CHANGES,
    FITS,
    IS_OUTSIDE_BAND,
    STRONG_ANOMALIES,
    TRADE_DATE,
    iso_to_epoch_ms,
    interval_start,
    baseline_aggregates,
)

CHANGES_BY_CODE = f"""
WITH {CHANGES} SELECT code, list(percent_change) AS changes FROM changes GROUP BY code HAVING count(*) >= 30
"""

DELAYS_BY_HOUR = f"""
WITH timed AS (
    SELECT 'stock' AS feed, epoch_ms(arrived_at) AS arrival, quote_time FROM stock_quotes
    UNION ALL
    SELECT 'forex', epoch_ms(arrived_at), {iso_to_epoch_ms("time")} FROM forex_quotes
)
SELECT feed, {interval_start("arrival", 3600000)} AS hour_start, list(arrival - quote_time) AS delays
FROM timed WHERE quote_time IS NOT NULL GROUP BY ALL
"""

ANOMALY_MINUTES = f"""
WITH {STRONG_ANOMALIES} SELECT {TRADE_DATE} AS trade_date, code, {interval_start("time", 60000)} AS minute FROM strong
"""

BEHAVIOUR_FEATURES = f"""
WITH {CHANGES}, {FITS}
SELECT code, ln(stdev) AS log_stdev, count(*) FILTER ({IS_OUTSIDE_BAND}) / n AS share_outside,
       count(*) FILTER (abs(percent_change) < 1e-9) / n AS share_still
FROM changes JOIN fits USING (code) WHERE stdev > 0 GROUP BY code, n, stdev
"""

QUOTE_PROFILES = f"""
WITH {CHANGES},
profiles AS (
    SELECT code, avg(ln(ask_price)) AS log_price, avg(ln((ask_price - bid_price) / ask_price)) AS log_spread,
           {baseline_aggregates()}
    FROM changes WHERE isfinite(ask_price) AND 0 < bid_price AND bid_price < ask_price GROUP BY code
)
SELECT code, n, log_price, log_spread, CASE WHEN n >= 30 AND stdev > 0 THEN stdev END AS observed_stdev FROM profiles
"""

CONTINUATION_LABELS = f"""
WITH {CHANGES}, {BASELINES},
instants AS (SELECT code, time, max(percent_change) AS percent_change FROM changes GROUP BY ALL),
marked AS (SELECT *, {ANOMALY_DIRECTION} AS direction FROM instants JOIN baselines USING (code))
SELECT code, time, percent_change, CASE WHEN time < 1710734400000 THEN 'train' ELSE 'test' END AS split,
       coalesce(lead(direction) OVER ticks = direction AND lead(time) OVER ticks <= time + 10000, false) AS continued
FROM marked WINDOW ticks AS (PARTITION BY code ORDER BY time) QUALIFY direction <> 0
"""
