"""DuckDB SQL reference queries for the `storage` plans."""

from tickwatch.plans.common_sql import TRADE_DATE, finite_or_null
from tickwatch.plans.detection_sql import ANOMALIES

_PRICE_COLUMNS = [
    "bid_price",
    "ask_price",
    "mid_price",
    "bid_ask_spread",
    "lagged_price",
    "percent_change",
]
_VALUE_COLUMNS = {
    "stock_prices": _PRICE_COLUMNS,
    "stock_distributions": ["mean", "stdev"],
    "stock_anomalies": ["percent_change", "num_of_std_away"],
}
_KEY_TYPES = {"time": "bigint", "code": "string"}

TABLE_COLUMNS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, {column_no} AS column_no, '{column}' AS column_name,
           '{_KEY_TYPES.get(column, "double")}' AS data_type, {column in _KEY_TYPES} AS required,
           count(*) AS n_rows, count(*) - count({column}) AS n_null
    FROM {table}"""
    for table, value_cols in _VALUE_COLUMNS.items()
    for column_no, column in enumerate([*_KEY_TYPES, *value_cols], start=1)
)

ARCHIVE_MANIFEST = f"""
SELECT {TRADE_DATE} AS trade_date, count(*) AS n_rows, count(DISTINCT code) AS n_codes,
       min(time) AS first_time, max(time) AS last_time, count({finite_or_null("percent_change")}) AS n_changes,
       coalesce(sum(abs({finite_or_null("percent_change")})), 0) AS sum_abs_change
FROM stock_prices GROUP BY ALL
"""

EXPORTED_PRICES = f"""
SELECT time, code, {", ".join(f"{finite_or_null(column)} AS {column}" for column in _PRICE_COLUMNS)} FROM stock_prices
"""

CHART_DOCUMENTS = f"""
WITH items AS (
    SELECT 'series' AS kind, code, time, {finite_or_null("ask_price")} AS item FROM stock_prices
    UNION ALL
    SELECT 'flags', code, time, {finite_or_null("percent_change")} FROM stock_anomalies
)
SELECT kind, code, {TRADE_DATE} AS trade_date, count(*) AS n_items,
       min(time) AS first_time, first(item ORDER BY time, item NULLS FIRST) AS first_item_value,
       max(time) AS last_time, last(item ORDER BY time, item NULLS FIRST) AS last_item_value
FROM items GROUP BY ALL
"""

ANOMALIES_PER_CODE = f"""
SELECT code, count(*) AS n_anomalies, count(*) - count(num_of_std_away) AS n_null_intensity,
       min(time) AS first_time, max(time) AS last_time, max(num_of_std_away) AS max_intensity
FROM ({ANOMALIES}) GROUP BY code
"""

BAND_COUNTS = """
WITH paired AS (
    SELECT code, percent_change, mean, stdev,
           coalesce(isfinite(percent_change) AND isfinite(mean) AND isfinite(stdev), false) AS scored
    FROM stock_prices LEFT JOIN stock_distributions USING (code)
)
SELECT code, count(*) AS n_pairs, count(*) FILTER (NOT scored) AS n_unscored,
       count(*) FILTER (scored AND percent_change < mean - 3 * stdev) AS n_below,
       count(*) FILTER (scored AND percent_change > mean + 3 * stdev) AS n_above
FROM paired GROUP BY code
"""
