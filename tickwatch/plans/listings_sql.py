"""DuckDB reference queries for the `listings` plans."""

from tickwatch.plans.common_sql import COMPANY, INDUSTRY_COLOR, PAIRS, RECORDS, TICKERS

LISTING_RECORDS = f"WITH {RECORDS} FROM records"

MERGED_COMPANIES = f"""
WITH {COMPANY}, {RECORDS},
listed AS (FROM records QUALIFY line_no = max(line_no) OVER (PARTITION BY symbol))
SELECT l.symbol, l.company_name, l.sector, l.industry,
       CASE WHEN c.symbol IS NULL THEN 'inserted'
            WHEN l.company_name IS DISTINCT FROM c.company_name OR l.sector IS DISTINCT FROM c.sector
                 OR l.industry IS DISTINCT FROM c.industry THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM listed l LEFT JOIN company c ON l.symbol = c.symbol
UNION ALL
SELECT *, 'unlisted' FROM company ANTI JOIN listed USING (symbol)
"""

STOCK_SUBSCRIPTIONS = f"WITH {TICKERS} FROM tickers"

FOREX_PAIRS = f"WITH {PAIRS} FROM pairs"

SUBSCRIPTION_COVERAGE = f"""
WITH {TICKERS}, {PAIRS},
mentions AS (
    SELECT 'stock' AS feed, ticker AS instrument, arrived_at FROM stock_quotes
    UNION ALL SELECT 'forex', code, arrived_at FROM forex_quotes
    UNION ALL SELECT 'stock', ticker, NULL FROM tickers
    UNION ALL SELECT 'forex', code, NULL FROM pairs
)
SELECT feed, instrument, bool_or(arrived_at IS NULL) AS subscribed, count(arrived_at) AS n_quotes,
       max(arrived_at) AS last_arrival
FROM mentions WHERE instrument IS NOT NULL GROUP BY ALL
"""

INDUSTRY_PALETTE = f"""
SELECT industry, count(DISTINCT symbol) AS n_symbols, {INDUSTRY_COLOR} AS color
FROM companies WHERE industry IS NOT NULL GROUP BY industry
"""
