"""DuckDB reference queries for the `ingest` plans."""

from tickwatch.plans.common_sql import ARRIVAL_BATCH, FOREX_DECODED, STOCK_DECODED

PARSED_STOCK_MESSAGES = f"WITH {STOCK_DECODED} SELECT seq, time, code, bid_price, ask_price FROM stock_parsed"

PARSED_FOREX_MESSAGES = f"WITH {FOREX_DECODED} SELECT seq, time, code, bid_price, ask_price FROM forex_parsed"

QUARANTINED_MESSAGES = f"""
WITH {STOCK_DECODED}, {FOREX_DECODED}
SELECT 'stock' AS feed, seq, reason, msg_key, msg_value FROM stock_decoded WHERE reason IS NOT NULL
UNION ALL
SELECT 'forex', seq, reason, msg_key, msg_value FROM forex_decoded WHERE reason IS NOT NULL
"""

BATCH_PREVIEW = f"""
WITH {STOCK_DECODED},
numbered AS (
    SELECT {ARRIVAL_BATCH} AS batch_start,
           CAST(row_number() OVER (PARTITION BY batch_start ORDER BY arrived_at, seq) AS INT) AS row_no,
           count(*) OVER (PARTITION BY batch_start) AS batch_size, seq
    FROM stock_messages
)
SELECT numbered.*, time, code, bid_price, ask_price
FROM numbered LEFT JOIN stock_parsed USING (seq) WHERE row_no <= 10
"""
