"""DuckDB reference queries for the `episodes` plans."""

from tickwatch.plans.common_sql import (
    ANOMALY_DIRECTION,
    BASELINES,
    BURSTS,
    CHANGES,
    COMPANY,
    MOVES,
    TRADE_DATE,
    interval_start,
)

_VALID_PRICES = (
    "priced AS (FROM stock_prices WHERE isfinite(mid_price) AND mid_price > 0)"
)

DIRECTIONAL_RUNS = f"""
WITH {CHANGES}, {BASELINES},
ticks AS (
    SELECT code, time, percent_change, {ANOMALY_DIRECTION} AS direction,
           row_number() OVER (PARTITION BY code ORDER BY time, percent_change) AS tick_no
    FROM changes JOIN baselines USING (code)
),
islands AS (
    SELECT *, tick_no - row_number() OVER (PARTITION BY code, direction ORDER BY tick_no) AS island
    FROM ticks WHERE direction <> 0
)
SELECT code, row_number() OVER (PARTITION BY code ORDER BY min(tick_no)) AS run_no, direction,
       min(time) AS start_time, max(time) AS end_time, count(*) AS n, sum(percent_change) AS total_change
FROM islands GROUP BY code, direction, island HAVING count(*) >= 2
"""

ANOMALY_BURSTS = f"WITH {MOVES}, {BURSTS} FROM bursts"

FOLLOW_THROUGH = f"""
WITH {_VALID_PRICES}, {BASELINES},
anomalies AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, *
    FROM (
        SELECT code, time, mid_price, {ANOMALY_DIRECTION} AS direction, unnest([10000, 60000, 300000]) AS horizon_ms
        FROM priced JOIN baselines USING (code) WHERE isfinite(percent_change)
    )
    WHERE direction <> 0
),
followed AS (
    SELECT a.code, direction, horizon_ms, (p.mid_price - a.mid_price) / a.mid_price * 100 AS step
    FROM anomalies a LEFT JOIN priced p ON p.code = a.code AND p.time > a.time AND p.time <= a.time + horizon_ms
    QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY p.time DESC, p.mid_price DESC) = 1
)
SELECT code, direction, horizon_ms, count(*) AS n_anomalies, count(step) AS n_followed,
       count(*) FILTER (step * direction > 1e-6) AS n_continued,
       CASE WHEN abs(avg(step)) < 1e-9 THEN 0 ELSE avg(step) END AS mean_move
FROM followed GROUP BY ALL
"""

_TICKS_WITH_DIRECTION = f"""{_VALID_PRICES}, {BASELINES},
ticks AS (
    SELECT *, {ANOMALY_DIRECTION} AS direction FROM priced JOIN baselines USING (code) WHERE isfinite(percent_change)
)"""
_TICK_WINDOW = (
    "WINDOW in_order AS (PARTITION BY code ORDER BY time, percent_change, mid_price)"
)

REVERSED_SPIKES = f"""
WITH {_TICKS_WITH_DIRECTION},
paired AS (
    SELECT *, lead(time) OVER in_order AS reversed_at, lead(direction) OVER in_order AS next_direction,
           lead(percent_change) OVER in_order AS next_change
    FROM ticks {_TICK_WINDOW}
)
SELECT time, code, mid_price, percent_change, reversed_at,
       percent_change + next_change + percent_change * next_change / 100 AS net_change
FROM paired
WHERE direction * next_direction = -1 AND reversed_at - time <= 10000
  AND net_change BETWEEN mean - 3 * stdev AND mean + 3 * stdev
"""

SELL_WARNING_OUTCOMES = f"""
WITH {_TICKS_WITH_DIRECTION},
warnings AS (
    FROM ticks {_TICK_WINDOW}
    QUALIFY direction = -1 AND lag(direction) OVER in_order = -1 AND lag(direction, 2, 0) OVER in_order <> -1
),
warned AS (
    SELECT code, {TRADE_DATE} AS trade_date, count(*) AS n_warnings, min(time) AS warning_time,
           first(mid_price ORDER BY time, percent_change, mid_price) AS warning_price
    FROM warnings GROUP BY ALL
)
SELECT warned.*, (min(mid_price) - warning_price) / warning_price * 100 AS move_to_low,
       (last(mid_price ORDER BY time, mid_price) - warning_price) / warning_price * 100 AS move_to_close
FROM warned LEFT JOIN priced ON priced.code = warned.code AND {TRADE_DATE} = trade_date AND time > warning_time
GROUP BY warned.code, trade_date, n_warnings, warning_time, warning_price
"""

INTRADAY_DRAWDOWNS = f"""
WITH {_VALID_PRICES},
peaks AS (
    SELECT code, {TRADE_DATE} AS trade_date, time, mid_price,
           max(mid_price) OVER (PARTITION BY code, trade_date ORDER BY time) AS peak
    FROM priced
)
SELECT code, trade_date, count(*) OVER (PARTITION BY code, trade_date) AS n_ticks,
       (peak - mid_price) / peak * 100 AS max_drawdown,
       time AS trough_time, mid_price AS trough_price, peak AS peak_price
FROM peaks QUALIFY row_number() OVER (PARTITION BY code, trade_date ORDER BY max_drawdown DESC, time) = 1
"""

INDUSTRY_PEERS = f"""
WITH {MOVES}, {COMPANY},
placed AS (SELECT DISTINCT code, time, direction, industry FROM moves LEFT JOIN company ON code = symbol)
SELECT a.code, a.time, a.direction, a.industry,
       CASE WHEN a.industry IS NOT NULL THEN count(DISTINCT b.code) END AS n_peers
FROM placed a LEFT JOIN placed b
    ON a.industry = b.industry AND a.direction = b.direction AND a.code <> b.code
    AND b.time >= a.time - 30000 AND b.time <= a.time + 30000
GROUP BY a.code, a.time, a.direction, a.industry
"""

CO_MOVING_GROUPS = f"""
WITH RECURSIVE {MOVES},
slots AS (SELECT DISTINCT code, {interval_start("time", 60000)} AS minute_start, direction FROM moves),
sizes AS (SELECT code, count(*) AS n_slots FROM slots GROUP BY code),
sized AS (FROM slots JOIN sizes USING (code)),
links AS (
    SELECT a.code, b.code AS other FROM sized a JOIN sized b USING (minute_start, direction) WHERE a.code <> b.code
    GROUP BY a.code, b.code, a.n_slots, b.n_slots
    HAVING count(*) >= 2 AND 10 * count(*) >= a.n_slots + b.n_slots - count(*)
),
reach(code, other) AS (
    SELECT code, code FROM sizes
    UNION
    SELECT reach.code, links.other FROM reach JOIN links ON reach.other = links.code
)
SELECT code, n_slots, (SELECT count(*) FROM links WHERE links.code = sizes.code) AS n_links, group_code, group_size
FROM sizes JOIN (SELECT code, min(other) AS group_code, count(*) AS group_size FROM reach GROUP BY code) USING (code)
"""
