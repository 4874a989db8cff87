"""DuckDB reference queries for the `changes` plans."""

from tickwatch.plans.common_sql import (
    ARRIVAL_BATCH,
    QUOTES,
    STOCK_DECODED,
    iso_to_epoch_ms,
    build_changes_query,
)

_PRICE_COLUMNS = "bid_price, ask_price, mid_price, bid_ask_spread"

QUOTE_MID_SPREAD = f"WITH {QUOTES} SELECT seq, time, code, {_PRICE_COLUMNS} FROM ({build_changes_query('quotes')})"

STOCK_CHANGES = f"""
WITH {QUOTES}
SELECT seq, time, code, {_PRICE_COLUMNS}, lagged_price, percent_change FROM ({build_changes_query("quotes")}) WHERE lagged_price <> 0
"""

FOREX_CHANGES = f"""
WITH timed AS (SELECT * REPLACE ({iso_to_epoch_ms("time")} AS time) FROM forex_quotes),
quotes AS (FROM timed WHERE time IS NOT NULL AND code IS NOT NULL AND isfinite(bid_price) AND isfinite(ask_price))
SELECT seq, TIMESTAMPTZ '2024-03-30 06:00:00+00' AS processing_time, time, code, {_PRICE_COLUMNS},
       lagged_price AS lagged_mid_price, percent_change
FROM ({build_changes_query("quotes")}) WHERE lagged_price <> 0
"""

BATCH_CHANGES = f"""
WITH {STOCK_DECODED}
SELECT seq, time, code, {_PRICE_COLUMNS}, lagged_price, percent_change
FROM ({build_changes_query("stock_parsed", f"code, {ARRIVAL_BATCH}")}) WHERE lagged_price <> 0
"""

LOG_RETURNS = f"""
WITH {QUOTES},
logged AS (
    SELECT *, CASE WHEN mid_price > 0 AND lagged_price > 0 THEN ln(mid_price) - ln(lagged_price) END AS step
    FROM ({build_changes_query("quotes")}) WHERE lagged_price IS NOT NULL
)
SELECT seq, time, code, mid_price, lagged_price, CASE WHEN abs(step) < 1e-12 THEN 0 ELSE step END AS log_return
FROM logged
"""

REPAIRED_CHANGES = f"""
WITH {QUOTES},
punctual AS (FROM quotes WHERE CAST(time AS HUGEINT) * 1000 >= epoch_us(arrived_at) - 10000000),
first_table AS (FROM ({build_changes_query("punctual")}) WHERE lagged_price <> 0),
final_table AS (FROM ({build_changes_query("quotes")}) WHERE lagged_price <> 0)
SELECT b.seq, b.time, b.code, b.previous_seq, b.lagged_price, b.percent_change,
       CASE WHEN a.seq IS NULL THEN 'inserted' WHEN a.previous_seq <> b.previous_seq THEN 'updated'
            ELSE 'kept' END AS outcome
FROM final_table b LEFT JOIN first_table a ON a.seq = b.seq
"""

CROSS_RATES = f"""
WITH timed AS (SELECT * REPLACE ({iso_to_epoch_ms("time")} AS time) FROM forex_quotes),
rated AS (
    SELECT seq, time, code, (bid_price + ask_price) / 2 AS mid_price, code[1:3] AS a, code[5:7] AS b FROM timed
    WHERE time IS NOT NULL AND regexp_full_match(code, '[A-Z]{{3}}/[A-Z]{{3}}') AND a <> b
      AND isfinite(bid_price) AND isfinite(ask_price) AND bid_price > 0 AND ask_price > 0
),
rates AS MATERIALIZED (
    FROM (
        SELECT a, b, time, seq, mid_price AS rate FROM rated UNION ALL SELECT b, a, time, seq, 1 / mid_price FROM rated
    )
    QUALIFY row_number() OVER (PARTITION BY a, b, time ORDER BY seq DESC) = 1
),
routes AS (
    SELECT q.seq, q.via, q.time - least(x.time, y.time) AS age_ms, x.rate * y.rate AS implied_price
    FROM (FROM rated JOIN (SELECT DISTINCT a, b AS via FROM rates) USING (a)) q
    ASOF JOIN rates x ON x.a = q.a AND x.b = q.via AND q.time > x.time
    ASOF JOIN rates y ON y.a = q.via AND y.b = q.b AND q.time > y.time
    QUALIFY row_number() OVER (PARTITION BY q.seq ORDER BY age_ms, q.via) = 1
)
SELECT seq, time, code, mid_price, via AS via_currency, age_ms, implied_price, mid_price / implied_price AS ratio
FROM rated LEFT JOIN routes USING (seq)
"""
