"""DuckDB SQL reference queries that compute the final `streams` results over the full tables."""

from tickwatch.plans.common_sql import (
    ANOMALY_DIRECTION,
    ARRIVAL_BATCH,
    ARRIVAL_DATE,
    BASELINES,
    BUBBLE_AXES,
    BURSTS,
    CHANGES,
    COMPANY,
    FITS,
    FOREX_BASELINES,
    FOREX_DECODED,
    INTENSITY,
    MOVES,
    IS_OUTSIDE_BAND,
    QUOTES,
    STOCK_DECODED,
    STRONG_ANOMALIES,
    TICKERS,
    TRADE_DATE,
    interval_start,
    build_changes_query,
    baseline_aggregates,
)


def _build_batch_changes_query(source: str) -> str:
    return f"FROM ({build_changes_query(source, f'code, {ARRIVAL_BATCH}')}) WHERE lagged_price <> 0"


STOCK_JOB = f"""{STOCK_DECODED}, {BASELINES},
stock_ticks AS ({_build_batch_changes_query("stock_parsed")}),
stock_flagged AS (SELECT *, {INTENSITY} FROM stock_ticks JOIN baselines USING (code) WHERE {IS_OUTSIDE_BAND})"""

FOREX_JOB = f"""{FOREX_DECODED}, {FOREX_BASELINES},
forex_ticks AS ({_build_batch_changes_query("forex_parsed")}),
forex_flagged AS (SELECT *, {INTENSITY} FROM forex_ticks JOIN forex_baselines USING (code) WHERE {IS_OUTSIDE_BAND})"""

_CONTINUOUS = f"""{QUOTES},
ranked AS (SELECT *, row_number() OVER (PARTITION BY code ORDER BY time, seq) AS tick_no FROM quotes),
in_order AS (FROM ranked QUALIFY tick_no = max(tick_no) OVER (PARTITION BY code ORDER BY arrived_at, seq)),
continuous AS (FROM ({build_changes_query("in_order")}) WHERE lagged_price <> 0)"""

_PRICE_COLUMNS = "bid_price, ask_price, mid_price, bid_ask_spread"
_ANOMALY_COLUMNS = "seq, time, code, percent_change, num_of_std_away"

LIVE_STOCK_PRICES = f"""
WITH {STOCK_JOB} SELECT seq, time, code, {_PRICE_COLUMNS}, lagged_price, percent_change FROM stock_ticks
"""

LIVE_FOREX_PRICES = f"""
WITH {FOREX_JOB}
SELECT seq, timezone('UTC', epoch_ms({ARRIVAL_BATCH} + 10000)) AS processing_time, time, code, {_PRICE_COLUMNS},
       lagged_price AS lagged_mid_price, percent_change
FROM forex_ticks
"""

LIVE_STOCK_ANOMALIES = f"WITH {STOCK_JOB} SELECT {_ANOMALY_COLUMNS} FROM stock_flagged"

LIVE_FOREX_ANOMALIES = f"WITH {FOREX_JOB} SELECT {_ANOMALY_COLUMNS} FROM forex_flagged"

FEED_STAGES = " UNION ALL ".join(
    f"SELECT '{feed}' AS feed, '{stage}' AS stage, arrived_at FROM {feed}_{stage}"
    for feed in ("stock", "forex")
    for stage in ("decoded", "parsed", "ticks", "flagged")
)

FEED_RECONCILIATION = f"""
WITH {STOCK_JOB}, {FOREX_JOB}
SELECT feed, {ARRIVAL_DATE} AS arrival_date, count(*) FILTER (stage = 'decoded') AS n_messages,
       n_messages - count(*) FILTER (stage = 'parsed') AS n_rejected,
       count(*) FILTER (stage = 'parsed') - count(*) FILTER (stage = 'ticks') AS n_undifferenced,
       count(*) FILTER (stage = 'ticks') AS n_prices, count(*) FILTER (stage = 'flagged') AS n_anomalies
FROM ({FEED_STAGES}) GROUP BY feed, arrival_date
"""

SUBSCRIBED_ANOMALIES = f"""
WITH {QUOTES}, {TICKERS}, {BASELINES},
published AS (FROM quotes WHERE seq IN (SELECT seq FROM stock_quotes SEMI JOIN tickers USING (ticker))),
ticks AS ({_build_batch_changes_query("published")})
SELECT seq, time, code, percent_change, {INTENSITY} FROM ticks JOIN baselines USING (code) WHERE {IS_OUTSIDE_BAND}
"""

RECOVERED_TABLES = f"""
WITH {STOCK_JOB}
SELECT 'anomalies' AS table_name, {_ANOMALY_COLUMNS} FROM stock_flagged
UNION ALL
SELECT 'prices', seq, time, code, percent_change, NULL FROM stock_ticks
"""

LIVE_BURSTS_SQL = f"""
WITH {STOCK_JOB},
moves AS (
    SELECT *, CAST(sign(percent_change) AS INT) AS direction FROM stock_flagged
    WHERE percent_change <> 0 AND CAST(time AS HUGEINT) * 1000 >= epoch_us(arrived_at) - 600000000
), {BURSTS}
FROM bursts
"""

DAILY_CYCLE_ANOMALIES_SQL = f"""
WITH {QUOTES}, ticks AS ({_build_batch_changes_query("quotes")}),
scored AS (
    SELECT seq, time, code, percent_change, {baseline_aggregates(over="OVER earlier_days")} FROM ticks
    WINDOW earlier_days AS (
        PARTITION BY code ORDER BY {ARRIVAL_DATE} RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING
    )
)
SELECT seq, time, code, percent_change, n AS n_baseline, {INTENSITY} FROM scored WHERE n >= 30 AND {IS_OUTSIDE_BAND}
"""

CONTINUOUS_CHANGES_SQL = f"""
WITH {_CONTINUOUS} SELECT seq, time, code, mid_price, lagged_price, percent_change FROM continuous
"""

RUN_WARNINGS_SQL = f"""
WITH {_CONTINUOUS}, {BASELINES},
marked AS (SELECT *, {ANOMALY_DIRECTION} AS direction FROM continuous JOIN baselines USING (code))
SELECT seq, code, direction, lag(time) OVER ticks AS start_time, time,
       lag(percent_change) OVER ticks + percent_change AS total_change
FROM marked WINDOW ticks AS (PARTITION BY code ORDER BY time, seq)
QUALIFY direction <> 0 AND lag(direction) OVER ticks = direction AND lag(direction, 2, 0) OVER ticks <> direction
"""

DEDUPLICATED_MESSAGES_SQL = """
SELECT seq, arrived_at, msg_key, msg_value FROM stock_messages
QUALIFY coalesce(
    epoch_us(arrived_at) - lag(epoch_us(arrived_at)) OVER (PARTITION BY msg_key, msg_value ORDER BY arrived_at, seq)
        > 600000000,
    true
)
"""

ONLINE_ANOMALIES_SQL = f"""
WITH scored AS (
    SELECT processing_time, code, percent_change, {baseline_aggregates(over="OVER earlier")}
    FROM forex_prices WHERE code IS NOT NULL AND isfinite(percent_change)
    WINDOW earlier AS (
        PARTITION BY code ORDER BY epoch_us(processing_time) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT processing_time, code, percent_change, n AS n_baseline, {INTENSITY} FROM scored WHERE n >= 30 AND {IS_OUTSIDE_BAND}
"""

RUNNING_BASELINES_SQL = f"WITH {CHANGES}, {FITS} FROM fits"

DAILY_BUBBLES_SQL = f"""
WITH {STRONG_ANOMALIES}, {COMPANY}
SELECT {TRADE_DATE} AS trade_date, code AS name, {BUBBLE_AXES}, max(time) AS last_time, company_name, industry
FROM strong LEFT JOIN company ON code = symbol GROUP BY ALL
"""

SLIDING_PRESSURE_SQL = f"""
WITH {MOVES},
placed AS (SELECT *, {interval_start("time", 60000)} - 60000 * unnest([0, 1, 2, 3, 4]) AS window_start FROM moves)
SELECT code, window_start, count(*) FILTER (direction = 1) AS n_up, count(*) FILTER (direction = -1) AS n_down,
       sum(percent_change) AS total_change
FROM placed GROUP BY code, window_start HAVING abs(n_up - n_down) >= 3
"""
