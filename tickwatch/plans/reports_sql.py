"""DuckDB SQL reference queries for the `reports` plans."""

from tickwatch.plans.common_sql import (
    BASELINES,
    BUBBLE_AXES,
    COMPANY,
    FITS,
    INDUSTRY_COLOR,
    INTENSITY,
    IS_OUTSIDE_BAND,
    STOCK_DECODED,
    STRONG_ANOMALIES,
    TRADE_DATE,
    finite_or_null,
    interval_start,
    build_changes_query,
)

_RECENT_STRONG_ANOMALIES = (
    f"{STRONG_ANOMALIES}, recent AS (FROM strong WHERE time > 1706504400000)"
)
_BUBBLES = f"bubbles AS (SELECT code AS name, {BUBBLE_AXES} FROM recent GROUP BY code)"

BUBBLE_SUMMARY = f"""
WITH {_RECENT_STRONG_ANOMALIES}, {_BUBBLES}, {COMPANY}
SELECT bubbles.*, company_name, sector, industry, {INDUSTRY_COLOR} AS color
FROM bubbles LEFT JOIN company ON name = symbol
"""

RECENT_ANOMALIES = """
SELECT time, code, percent_change, num_of_std_away FROM stock_anomalies
WHERE time > 1707109200000 AND isfinite(num_of_std_away) AND num_of_std_away > 4
"""

TOP_MOVERS = f"""
WITH {_RECENT_STRONG_ANOMALIES}, {_BUBBLES}, {COMPANY}
SELECT CAST(sign(round(y, 6)) AS INT) AS direction,
       CAST(row_number() OVER (PARTITION BY direction ORDER BY abs(round(y, 6)) DESC, z DESC, name) AS INT) AS place,
       bubbles.*, company_name
FROM bubbles LEFT JOIN company ON name = symbol WHERE direction <> 0 QUALIFY place <= 10
"""

SECTOR_INDUSTRY_ROLLUP = f"""
WITH {_RECENT_STRONG_ANOMALIES}, {COMPANY}
SELECT ['industry', 'sector', 'market'][1 + grouping(sector) + grouping(industry)] AS grain, sector, industry,
       count(DISTINCT code) AS n_codes, {BUBBLE_AXES}
FROM recent LEFT JOIN company ON code = symbol GROUP BY ROLLUP (sector, industry) HAVING count(*) > 0
"""

BUBBLE_GRID = f"""
WITH {STRONG_ANOMALIES},
choices AS (
    SELECT since_date, epoch_ms(timezone('America/New_York', CAST(since_date AS TIMESTAMP))) AS midnight,
           unnest([3, 4, 5, 6, 7, 8, 9, 10]) AS intensity
    FROM (SELECT DISTINCT {TRADE_DATE} AS since_date FROM stock_anomalies)
)
SELECT since_date, intensity, code AS name, {BUBBLE_AXES}
FROM choices JOIN strong ON time > midnight AND num_of_std_away > intensity GROUP BY ALL
"""

REBUILT_BUBBLES = f"""
WITH {STOCK_DECODED}, {COMPANY}, changes AS (FROM ({build_changes_query("stock_parsed")}) WHERE lagged_price <> 0), {FITS},
flagged AS (SELECT time, code, percent_change, {INTENSITY} FROM changes JOIN fits USING (code) WHERE {IS_OUTSIDE_BAND}),
recent AS (FROM flagged WHERE time > 1711944000000 AND num_of_std_away > 3), {_BUBBLES}
SELECT bubbles.*, company_name, sector, industry FROM bubbles LEFT JOIN company ON name = symbol
"""

TICKER_PAGE = """
SELECT 'price' AS kind, * FROM stock_prices WHERE code = 'ZQVX'
UNION ALL BY NAME
SELECT 'anomaly' AS kind, * FROM stock_anomalies WHERE code = 'ZQVX'
"""

TICKER_PRICE_SERIES = f"""
SELECT row_number() OVER (ORDER BY time, price NULLS FIRST) AS point_no, time, price
FROM (SELECT time, {finite_or_null("ask_price")} AS price FROM stock_prices WHERE code = 'ZQVX')
"""

TICKER_ANOMALY_FLAGS = f"""
SELECT time AS x,
       CASE WHEN {finite_or_null("percent_change")} > 0 THEN '+' ELSE '-' END
           || CAST(trunc({finite_or_null("num_of_std_away")}) AS HUGEINT) AS title,
       {finite_or_null("percent_change")} AS text
FROM stock_anomalies WHERE code = 'ZQVX'
"""

PRICE_BARS = f"""
WITH {BASELINES}
SELECT code, {interval_start("time", 60000)} AS bar_start,
       first(ask_price ORDER BY time, ask_price) AS open_price, max(ask_price) AS high_price,
       min(ask_price) AS low_price, last(ask_price ORDER BY time, ask_price) AS close_price,
       count(*) AS n_ticks, count(*) FILTER (isfinite(percent_change) AND {IS_OUTSIDE_BAND}) AS n_anomalies
FROM stock_prices LEFT JOIN baselines USING (code) WHERE isfinite(ask_price) GROUP BY ALL
"""
