"""DuckDB SQL fragments shared by the reference queries of several plans."""


def to_market_date(epoch_ms: str) -> str:
    """Return SQL that converts an epoch ms expression to a New York date."""
    return f"CAST({to_market_time(epoch_ms)} AS DATE)"


def to_market_time(epoch_ms: str) -> str:
    """Return SQL that converts an epoch ms expression to New York local time."""
    return f"timezone('America/New_York', timezone('UTC', epoch_ms({epoch_ms})))"


def interval_start(epoch_ms: str, interval_ms: int) -> str:
    """Return SQL that floors an epoch ms expression to the start of its epoch-aligned interval."""
    return f"(CAST(floor({epoch_ms} / {interval_ms}) AS BIGINT) * {interval_ms})"


def finite_or_null(expr: str) -> str:
    """Return SQL that replaces non-finite values with null."""
    return f"(CASE WHEN isfinite({expr}) THEN {expr} END)"


def iso_to_epoch_ms(expr: str) -> str:
    """Return SQL that parses an ISO 8601 timestamp with seconds and an offset to epoch ms, or null if invalid."""
    pattern = (
        r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)"
    )
    truncated = rf"regexp_replace({expr}, '(\.\d{{3}})\d+', '\1')"
    return f"(CASE WHEN regexp_full_match({expr}, '{pattern}') THEN epoch_ms(TRY_CAST({truncated} AS TIMESTAMPTZ)) END)"


def baseline_aggregates(column: str = "percent_change", over: str = "") -> str:
    """Return SQL for the n, mean and stdev aggregates, optionally over a window."""
    is_constant = f"min({column}) {over} = max({column}) {over}"
    return f"""count({column}) {over} AS n,
        CASE WHEN {is_constant} THEN min({column}) {over} ELSE avg({column}) {over} END AS mean,
        CASE WHEN {is_constant} THEN 0 ELSE stddev_samp({column}) {over} END AS stdev"""


def build_changes_query(source: str, partition_by: str = "code") -> str:
    """Build a query that adds mid price, spread and percent change from the previous quote to `source`."""
    return f"""
    SELECT *, (mid_price - lagged_price) / nullif(lagged_price, 0) * 100 AS percent_change
    FROM (
        SELECT *, lag(mid_price) OVER ticks AS lagged_price, lag(seq) OVER ticks AS previous_seq
        FROM (SELECT *, (bid_price + ask_price) / 2 AS mid_price, ask_price - bid_price AS bid_ask_spread FROM {source})
        WINDOW ticks AS (PARTITION BY {partition_by} ORDER BY time, seq)
    )"""


def _extract_string(field: str) -> str:
    return f"(CASE WHEN json_type(body, '$.{field}') = 'VARCHAR' THEN body ->> '$.{field}' END)"


def _extract_number(field: str) -> str:
    text = f"(body ->> '$.{field}')"
    pattern = r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*"
    return finite_or_null(
        f"TRY_CAST(CASE WHEN regexp_full_match({text}, '{pattern}') THEN {text} END AS DOUBLE)"
    )


def _build_decode_query(
    table: str, required_fields: list[str], time: str, code: str, bid: str, ask: str
) -> str:
    has_missing_field = " OR ".join(
        f"(body ->> '$.{field}') IS NULL" for field in required_fields
    )
    return f"""
    SELECT *, CASE WHEN body IS NULL THEN 'malformed' WHEN {has_missing_field} THEN 'missing_field'
                   WHEN time IS NULL OR code IS NULL OR bid_price + ask_price IS NULL THEN 'bad_value' END AS reason
    FROM (
        SELECT *, {time} AS time, {code} AS code, {bid} AS bid_price, {ask} AS ask_price
        FROM (
            SELECT *, CASE WHEN regexp_matches(msg_value, '^\\s*\\{{') AND json_valid(msg_value)
                           THEN msg_value END AS body
            FROM {table}
        )
    )"""


ARRIVAL_BATCH = interval_start("epoch_ms(arrived_at)", 10000)
ARRIVAL_DATE = to_market_date("epoch_ms(arrived_at)")
TRADE_DATE = to_market_date("time")
IS_OUTSIDE_BAND = (
    "(percent_change < mean - 3 * stdev OR percent_change > mean + 3 * stdev)"
)
INTENSITY = "abs(percent_change) / nullif(stdev, 0) AS num_of_std_away"
ANOMALY_DIRECTION = (
    f"CAST(CASE WHEN {IS_OUTSIDE_BAND} THEN sign(percent_change) ELSE 0 END AS INT)"
)
BUBBLE_AXES = f"""coalesce(sum({finite_or_null("percent_change")}), 0) AS x,
    coalesce(sum(num_of_std_away * sign({finite_or_null("percent_change")})), 0) AS y,
    count({finite_or_null("percent_change")}) AS z"""
INDUSTRY_COLOR = """'rgba(' || CAST('0x' || md5(industry)[1:2] AS INT)
    || ',' || CAST('0x' || md5(industry)[3:4] AS INT)
    || ',' || CAST('0x' || md5(industry)[5:6] AS INT) || ',0.5)'"""

_STOCK_DECODE_QUERY = _build_decode_query(
    "stock_messages",
    ["ticker", "quote_time", "bid_price_4d", "ask_price_4d"],
    f"TRY_CAST(trunc({_extract_number('quote_time')}) AS BIGINT)",
    f"left({_extract_string('ticker')}, -3)",
    f"{_extract_number('bid_price_4d')} / 10000",
    f"{_extract_number('ask_price_4d')} / 10000",
)
_FOREX_DECODE_QUERY = _build_decode_query(
    "forex_messages",
    ["time", "code", "bid_price", "ask_price"],
    iso_to_epoch_ms(_extract_string("time")),
    _extract_string("code"),
    _extract_number("bid_price"),
    _extract_number("ask_price"),
)
STOCK_DECODED = f"stock_decoded AS ({_STOCK_DECODE_QUERY}), stock_parsed AS (FROM stock_decoded WHERE reason IS NULL)"
FOREX_DECODED = f"forex_decoded AS ({_FOREX_DECODE_QUERY}), forex_parsed AS (FROM forex_decoded WHERE reason IS NULL)"

QUOTES = """quotes AS (
    SELECT seq, arrived_at, quote_time AS time, left(ticker, -3) AS code,
           bid_price_4d / 10000 AS bid_price, ask_price_4d / 10000 AS ask_price
    FROM stock_quotes
    WHERE ticker IS NOT NULL AND quote_time IS NOT NULL AND isfinite(bid_price_4d) AND isfinite(ask_price_4d)
)"""

CHANGES = "changes AS (FROM stock_prices WHERE isfinite(percent_change))"

FITS = f"fits AS (SELECT code, {baseline_aggregates()} FROM changes GROUP BY code HAVING count(*) >= 30)"

BASELINES = """baselines AS (
    SELECT code, time AS baseline_time, mean, stdev FROM stock_distributions WHERE isfinite(mean) AND isfinite(stdev)
    QUALIFY row_number() OVER (PARTITION BY code ORDER BY time DESC, mean DESC, stdev DESC) = 1
)"""

FOREX_BASELINES = """forex_baselines AS (
    SELECT code, mean, stdev FROM forex_distributions WHERE isfinite(mean) AND isfinite(stdev)
)"""

MOVES = """moves AS (
    SELECT *, CAST(sign(percent_change) AS INT) AS direction
    FROM stock_anomalies WHERE isfinite(percent_change) AND percent_change <> 0
)"""

STRONG_ANOMALIES = "strong AS (FROM stock_anomalies WHERE isfinite(num_of_std_away) AND num_of_std_away > 3)"

COMPANY = """company AS (
    FROM companies WHERE symbol IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY symbol ORDER BY company_name DESC NULLS LAST, sector DESC NULLS LAST, industry DESC NULLS LAST
    ) = 1
)"""

_CSV_FIELD = '("(?:[^"]|"")*"|[^,"][^,]*|)'
_CSV_RECORD = "^" + ",".join([_CSV_FIELD] * 4) + "$"
_UNQUOTED_FIELD = """nullif(CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END, '')"""
RECORDS = f"""records AS (
    SELECT line_no, fields[1] AS symbol, fields[2] AS company_name, fields[3] AS sector, fields[4] AS industry
    FROM (
        SELECT line_no, [{_UNQUOTED_FIELD} FOR field IN [parts.a, parts.b, parts.c, parts.d]] AS fields
        FROM (SELECT line_no, regexp_extract(line, '{_CSV_RECORD}', ['a', 'b', 'c', 'd']) AS parts FROM listing_lines)
    )
    WHERE line_no > (SELECT min(line_no) FROM listing_lines) AND fields[1] IS NOT NULL
)"""

TICKERS = f"""{RECORDS}, tickers AS (
    SELECT CAST(row_number() OVER (ORDER BY line_no) - 1 AS INT) AS list_no, symbol, symbol || '.NB' AS ticker
    FROM records QUALIFY list_no BETWEEN 1 AND 2499
)"""

PAIRS = """pairs AS (
    SELECT string_split(channel, ':')[-1] AS code, count(*) AS n_entries, min(channel_no) AS first_channel_no
    FROM forex_channels GROUP BY ALL
)"""

# Requires a `moves` CTE with a `direction` column.
BURSTS = """bursts AS (
    SELECT code, direction, min(time) AS start_time, max(time) AS end_time, count(*) AS n,
           sum(percent_change) AS total_change
    FROM (
        SELECT *, count_if(pause > 10000) OVER (PARTITION BY code, direction ORDER BY time) AS burst
        FROM (SELECT *, time - lag(time, 1, time) OVER (PARTITION BY code, direction ORDER BY time) AS pause FROM moves)
    )
    GROUP BY code, direction, burst HAVING count(*) >= 2
)"""
