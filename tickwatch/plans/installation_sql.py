"""DuckDB reference queries for the `installation` plans, computed over the full tables."""

from tickwatch.plans.common_sql import (
    ARRIVAL_BATCH,
    ARRIVAL_DATE,
    BUBBLE_AXES,
    CHANGES,
    COMPANY,
    FITS,
    IS_OUTSIDE_BAND,
    STRONG_ANOMALIES,
    TRADE_DATE,
    finite_or_null,
    build_changes_query,
)
from tickwatch.plans.episodes_sql import DIRECTIONAL_RUNS
from tickwatch.plans.streams_sql import DEDUPLICATED_MESSAGES_SQL, STOCK_JOB

_NEW_PRICES = """
    SELECT time, code, bid_price, ask_price, mid_price, bid_ask_spread, lagged_price, percent_change FROM stock_ticks
"""
_ALL_ANOMALIES = """stock_anomalies AS (
    FROM main.stock_anomalies UNION ALL SELECT time, code, percent_change, num_of_std_away FROM stock_flagged
)"""
_BUBBLES = f"""{STRONG_ANOMALIES},
bubbles AS (SELECT code, {BUBBLE_AXES} FROM strong WHERE time > 1708664400000 GROUP BY code)"""

INSTALLED_REPORTS = f"""
WITH {STOCK_JOB}, stock_prices AS (FROM main.stock_prices UNION ALL {_NEW_PRICES}), {_ALL_ANOMALIES}, {_BUBBLES},
{COMPANY},
places AS (
    SELECT code, row_number() OVER (PARTITION BY sign(y) ORDER BY abs(round(y, 6)) DESC, z DESC, code) AS place
    FROM bubbles WHERE round(y, 6) <> 0 QUALIFY place <= 10
),
series AS (
    SELECT code, count(*) AS n_prices, max(time) AS last_time,
           last({finite_or_null("ask_price")} ORDER BY time, {finite_or_null("ask_price")} NULLS FIRST) AS last_price
    FROM stock_prices GROUP BY code
)
SELECT code AS name, x, y, z, company_name, CAST(place AS INT) AS place, coalesce(n_prices, 0) AS n_prices,
       n_anomalies, coalesce(n_runs, 0) AS n_runs, last_time, last_price
FROM bubbles LEFT JOIN company ON code = symbol LEFT JOIN places USING (code) LEFT JOIN series USING (code)
JOIN (SELECT code, count(*) AS n_anomalies FROM stock_anomalies GROUP BY code) USING (code)
LEFT JOIN (SELECT code, count(*) AS n_runs FROM ({DIRECTIONAL_RUNS}) GROUP BY code) USING (code)
"""

ADOPTED_DATABASE = f"""
WITH {CHANGES}, {FITS},
stock_distributions AS (FROM main.stock_distributions UNION ALL SELECT 1711173600, code, mean, stdev FROM fits),
{STOCK_JOB}, {_ALL_ANOMALIES}, {_BUBBLES},
counts AS (
    SELECT code, count(*) FILTER (kind = 'price') AS n_prices, count(*) FILTER (kind = 'baseline') AS n_baselines,
           count(*) FILTER (kind = 'anomaly') AS n_anomalies
    FROM (
        SELECT code, 'price' AS kind FROM stock_prices UNION ALL SELECT code, 'price' FROM stock_ticks
        UNION ALL SELECT code, 'baseline' FROM stock_distributions UNION ALL SELECT code, 'anomaly' FROM stock_anomalies
    )
    GROUP BY code
)
SELECT counts.*, stdev, coalesce(x, 0) AS x, coalesce(y, 0) AS y, coalesce(z, 0) AS z
FROM counts LEFT JOIN baselines USING (code) LEFT JOIN bubbles USING (code)
"""

COMPACTED_DAYS = f"""
WITH {STOCK_JOB},
filed AS (
    SELECT *, {TRADE_DATE} AS trade_date, {ARRIVAL_DATE} AS arrival_date
    FROM (
        SELECT 'prices' AS table_name, * FROM stock_ticks
        UNION ALL BY NAME SELECT 'anomalies' AS table_name, * FROM stock_flagged
    )
)
SELECT table_name, trade_date, count(*) AS n_rows, count(DISTINCT code) AS n_codes,
       sum(abs(percent_change)) AS sum_abs_change, count(*) FILTER (arrival_date > trade_date) AS n_late,
       CAST(count(DISTINCT greatest(trade_date, arrival_date))
            FILTER (trade_date <= (SELECT max({ARRIVAL_DATE}) FROM stock_messages)) AS INT) AS n_compactions
FROM filed GROUP BY table_name, trade_date
"""

LIVE_DIFFERENCES = f"""
WITH {STOCK_JOB},
delivered AS (FROM stock_parsed SEMI JOIN ({DEDUPLICATED_MESSAGES_SQL}) USING (seq)),
live AS (SELECT *, {IS_OUTSIDE_BAND} AS flagged FROM stock_ticks LEFT JOIN baselines USING (code)),
rebuilt AS (
    SELECT *, {IS_OUTSIDE_BAND} AS flagged FROM ({build_changes_query("delivered")}) LEFT JOIN baselines USING (code)
    WHERE lagged_price <> 0
)
SELECT seq, time, code,
       CASE WHEN l.percent_change IS NULL THEN 'missing' WHEN r.percent_change IS NULL THEN 'surplus'
            WHEN abs(l.percent_change - r.percent_change) > 1e-9 THEN 'changed' END AS status,
       l.percent_change AS live_change, r.percent_change AS rebuilt_change,
       CASE WHEN l.flagged AND r.flagged THEN 'keep' WHEN r.flagged THEN 'raise' WHEN l.flagged THEN 'withdraw'
            ELSE 'none' END AS alert
FROM live l FULL JOIN rebuilt r USING (seq, time, code) WHERE status IS NOT NULL
"""

BATCH_VIEW = f"""
WITH {STOCK_JOB},
staged AS (
    SELECT 'parsed' AS stage, * FROM (SELECT seq, arrived_at FROM stock_messages)
    LEFT JOIN (SELECT seq, time, code, bid_price, ask_price FROM stock_parsed) USING (seq)
    UNION ALL BY NAME SELECT 'differenced' AS stage, * FROM stock_ticks
    UNION ALL BY NAME SELECT 'flagged' AS stage, * FROM stock_flagged
)
SELECT {ARRIVAL_BATCH} AS batch_start, stage,
       CAST(row_number() OVER (PARTITION BY batch_start, stage ORDER BY arrived_at, seq) AS INT) AS row_no,
       count(*) OVER (PARTITION BY batch_start, stage) AS n_rows,
       seq, time, code, bid_price, ask_price, percent_change, num_of_std_away
FROM staged QUALIFY row_no <= CASE WHEN stage = 'parsed' THEN 10 ELSE 20 END
"""
