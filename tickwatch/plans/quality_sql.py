"""DuckDB SQL reference queries for the `quality` plans."""

from tickwatch.plans.common_sql import (
    ARRIVAL_BATCH,
    ARRIVAL_DATE,
    BASELINES,
    CHANGES,
    FITS,
    IS_OUTSIDE_BAND,
    QUOTES,
    TRADE_DATE,
    build_changes_query,
    to_market_time,
    baseline_aggregates,
)


def _is_mismatch(actual: str, expected: str) -> str:
    return f"abs({actual} - ({expected})) > 1e-6 * greatest(1, abs({expected}))"


def _correlation(current_col: str, lagged_col: str) -> str:
    return f"CASE WHEN least(stddev_pop({current_col}), stddev_pop({lagged_col})) >= 1e-9 THEN corr({current_col}, {lagged_col}) END"


PRICE_AUDIT = f"""
WITH marked AS (
    SELECT *, row_number() OVER (PARTITION BY p) > 1 AS is_repeat,
           coalesce(isfinite(bid_price) AND isfinite(ask_price) AND isfinite(mid_price) AND isfinite(bid_ask_spread)
                    AND isfinite(lagged_price) AND isfinite(percent_change), false) AS complete
    FROM stock_prices p
)
SELECT code, count(*) AS n_rows, count(*) FILTER (is_repeat) AS n_repeats,
       count(*) FILTER (NOT complete) AS n_incomplete,
       count(*) FILTER (complete AND ask_price < bid_price) AS n_crossed,
       count(*) FILTER (complete AND {_is_mismatch("mid_price", "(bid_price + ask_price) / 2")}) AS n_bad_mid,
       count(*) FILTER (complete AND {_is_mismatch("bid_ask_spread", "ask_price - bid_price")}) AS n_bad_spread,
       count(*) FILTER (complete AND (
           lagged_price = 0 OR {_is_mismatch("percent_change", "(mid_price - lagged_price) / lagged_price * 100")}
       )) AS n_bad_change
FROM marked GROUP BY code
"""

FEED_HEALTH = f"""
WITH dated AS (SELECT *, {ARRIVAL_DATE} AS arrival_date FROM stock_quotes WHERE ticker IS NOT NULL),
marked AS (
    SELECT *, coalesce(isfinite(bid_price_4d) AND isfinite(ask_price_4d), false) AS priced,
           max(quote_time) OVER arrivals AS newest_time,
           epoch_ms(arrived_at) - lag(epoch_ms(arrived_at)) OVER arrivals AS silence
    FROM dated WINDOW arrivals AS (PARTITION BY ticker, arrival_date ORDER BY arrived_at, seq)
)
SELECT ticker, arrival_date, count(*) AS n_quotes, count(*) FILTER (quote_time IS NULL OR NOT priced) AS n_unusable,
       count(*) FILTER (priced AND ask_price_4d < bid_price_4d) AS n_crossed,
       count(*) FILTER (quote_time < epoch_ms(arrived_at) - 10000) AS n_late,
       count(*) FILTER (quote_time < newest_time) AS n_out_of_order, max(silence) AS max_silence_ms
FROM marked GROUP BY ALL
"""

BASELINE_COVERAGE = """
WITH mentions AS (
    SELECT 'stock' AS feed, code, isfinite(percent_change) AS is_change, false AS is_baseline FROM stock_prices
    UNION ALL SELECT 'forex', code, isfinite(percent_change), false FROM forex_prices
    UNION ALL SELECT 'stock', code, false, isfinite(mean) AND isfinite(stdev) FROM stock_distributions
    UNION ALL SELECT 'forex', code, false, isfinite(mean) AND isfinite(stdev) FROM forex_distributions
)
SELECT feed, code, count(*) FILTER (is_change) AS n_changes, n_changes >= 30 AS eligible,
       count(*) FILTER (is_baseline) AS n_baselines,
       CASE WHEN n_changes = 0 THEN 'idle' WHEN n_baselines > 0 THEN 'watched'
            WHEN eligible THEN 'needs_refresh' ELSE 'too_few' END AS status
FROM mentions WHERE code IS NOT NULL GROUP BY feed, code
"""

BATCH_BOUNDARY_MISSES = f"""
WITH {QUOTES}, {BASELINES},
continuous AS (SELECT *, {IS_OUTSIDE_BAND} AS flagged FROM ({build_changes_query("quotes")}) LEFT JOIN baselines USING (code)),
batched AS (
    SELECT *, {IS_OUTSIDE_BAND} AS flagged FROM ({build_changes_query("quotes", f"code, {ARRIVAL_BATCH}")}) LEFT JOIN baselines USING (code)
)
SELECT c.code, count(*) AS n_quotes, count(c.percent_change) AS n_continuous, count(b.percent_change) AS n_batched,
       count(*) FILTER (c.flagged) AS n_continuous_anomalies, count(*) FILTER (b.flagged) AS n_batched_anomalies,
       count(*) FILTER (c.flagged AND b.flagged IS NOT TRUE) AS n_missed
FROM continuous c JOIN batched b USING (seq) GROUP BY c.code
"""

LOCAL_BATCH_TIMES = f"""
WITH clocks AS (SELECT *, {to_market_time("epoch_us(processing_time) // 1000")} AS clock FROM forex_prices)
SELECT processing_time, strftime(clock, '%Y-%m-%d %H:%M:%S.%g') AS local_time,
       CAST((epoch_ms(clock) - epoch_ms(processing_time)) / 60000 AS INT) AS utc_offset_minutes,
       count(*) AS n_rows, count(DISTINCT code) AS n_codes
FROM clocks GROUP BY processing_time, clock
"""

TAIL_DIAGNOSTICS = f"""
WITH {CHANGES}, {FITS}
SELECT code, n, stdev,
       CASE WHEN stdev > 0 THEN avg(pow(percent_change - mean, 4)) / pow(avg(pow(percent_change - mean, 2)), 2) - 3
       END AS excess_kurtosis,
       count(*) FILTER ({IS_OUTSIDE_BAND}) AS n_outside, (n - n_outside) / n AS share_inside
FROM changes JOIN fits USING (code) GROUP BY code, n, stdev
"""

TAILS_BY_HORIZON = f"""
WITH {CHANGES},
periods AS (
    SELECT code, horizon_ms, sum(100 * ln(1 + percent_change / 100)) AS growth
    FROM (SELECT *, unnest([60000, 600000, 3600000]) AS horizon_ms FROM changes WHERE percent_change > -100)
    GROUP BY code, horizon_ms, floor(time / horizon_ms)
)
SELECT code, horizon_ms, count(*) AS n_periods, stddev_samp(growth) AS stdev,
       CASE WHEN stdev >= 1e-9 THEN avg(deviation ^ 4) / avg(deviation ^ 2) ^ 2 - 3 END AS excess_kurtosis
FROM (SELECT *, growth - avg(growth) OVER (PARTITION BY code, horizon_ms) AS deviation FROM periods)
GROUP BY code, horizon_ms HAVING count(*) >= 30
"""

SERIAL_CORRELATION = f"""
WITH {CHANGES},
paired AS (
    SELECT *, lag(mid_price) OVER in_order AS last_price, lag(percent_change) OVER in_order AS last_change
    FROM changes WHERE isfinite(mid_price)
    WINDOW in_order AS (PARTITION BY code ORDER BY time, percent_change, mid_price)
)
SELECT code, count(*) AS n_pairs, {_correlation("mid_price", "last_price")} AS price_correlation,
       {_correlation("percent_change", "last_change")} AS change_correlation
FROM paired WHERE last_price IS NOT NULL GROUP BY code HAVING count(*) >= 30
"""

THRESHOLD_SWEEP = f"""
WITH {CHANGES}, {BASELINES},
tried AS (SELECT *, unnest([3, 4, 5, 6, 7, 8, 9, 10]) AS factor FROM changes JOIN baselines USING (code)),
marked AS (
    SELECT *, percent_change < mean - factor * stdev AS below, percent_change > mean + factor * stdev AS above
    FROM tried
)
SELECT {TRADE_DATE} AS trade_date, factor, count(*) AS n_scored, count(*) FILTER (below) AS n_below,
       count(*) FILTER (above) AS n_above, count(DISTINCT code) FILTER (below OR above) AS n_codes
FROM marked GROUP BY ALL
"""

BASELINE_DRIFT = f"""
WITH {CHANGES}, {BASELINES},
days AS (SELECT code, {TRADE_DATE} AS trade_date, {baseline_aggregates()} FROM changes GROUP BY 1, 2)
SELECT code, trade_date, n, days.stdev AS day_stdev, baselines.stdev AS baseline_stdev,
       day_stdev / nullif(baseline_stdev, 0) AS stdev_ratio,
       day_stdev > 2 * baseline_stdev OR day_stdev < baseline_stdev / 2 AS drifted
FROM days JOIN baselines USING (code) WHERE n >= 30
"""

INTRADAY_PROFILE = f"""
WITH {CHANGES}, {BASELINES}
SELECT strftime(time_bucket(INTERVAL 30 MINUTE, {to_market_time("time")}), '%H:%M') AS slot, count(*) AS n_changes,
       avg(abs(percent_change)) AS mean_abs_change, count(stdev) AS n_scored,
       count(*) FILTER ({IS_OUTSIDE_BAND}) AS n_anomalies, n_anomalies / nullif(n_scored, 0) AS anomaly_rate
FROM changes LEFT JOIN baselines USING (code) GROUP BY slot
"""
