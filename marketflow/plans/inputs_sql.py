"""Shared CTEs and expressions for the DuckDB reference SQL."""

_SPLIT = """
    CASE WHEN idx < floor(n * 0.7::DOUBLE) THEN 'train'
         WHEN idx < floor(n * 0.7::DOUBLE) + floor(n * 0.15::DOUBLE) THEN 'validation'
         ELSE 'test' END"""


def series_cte(
    source_sql: str, partition_by: str, order_by: str, price_col: str
) -> str:
    """Build the ``series`` CTE: index, split and scale each partition, and add each row's lookback window."""
    return f"""
    indexed AS (
        SELECT *, row_number() OVER ordered - 1 AS idx, count(*) OVER whole AS n,
               min({price_col}) OVER whole AS lo, max({price_col}) OVER whole AS hi,
               lag({price_col}) OVER ordered AS last_close,
               list({price_col}) OVER (ordered ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING) AS before
        FROM ({source_sql})
        WINDOW whole AS (PARTITION BY {partition_by}), ordered AS (PARTITION BY {partition_by} ORDER BY {order_by})),
    divided AS (SELECT *, {_SPLIT} AS split, {scaled(price_col)} AS scaled FROM indexed),
    series AS (SELECT *, idx - min(idx) OVER (PARTITION BY {partition_by}, split) AS split_idx FROM divided)"""


def scaled(value: str, lo: str = "lo", hi: str = "hi") -> str:
    """Return SQL that min-max scales ``value``, yielding 0.5 if the bounds are equal."""
    return f"CASE WHEN {hi} = {lo} THEN 0.5::DOUBLE ELSE ({value} - {lo}) / ({hi} - {lo}) END"


def date(text: str) -> str:
    """Return SQL that parses ``text`` as a yyyy-MM-dd date, yielding NULL if it is invalid."""
    return rf"CASE WHEN regexp_full_match({text}, '\d{{4}}-\d\d-\d\d') THEN try_cast({text} AS DATE) END"


NUMBER_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
INTEGER_PATTERN = r"[+-]?\d{1,18}"


def _field(name: str) -> str:
    return f"nullif(fields[list_position(header, '{name}')], '')"


def _number(name: str, pattern: str = NUMBER_PATTERN, sql_type: str = "DOUBLE") -> str:
    text = f"trim({_field(name)}, ' ')"
    value = f"try_cast({text} AS {sql_type})"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') AND isfinite({value}) THEN {value} END"


FILE_LINES = rf"""
    texts AS (
        SELECT file_name, arrived_at, regexp_split_to_array(csv_text, '\r?\n') AS lines
        FROM market_files WHERE ends_with(file_name, '.csv')),
    raw_lines AS (
        SELECT file_name, arrived_at, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM texts),
    cut_lines AS (
        SELECT *, [CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END
                   FOR f IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
        FROM raw_lines WHERE line <> ''),
    headers AS (SELECT file_name, fields AS header FROM cut_lines WHERE line_no = 1),
    lines AS (
        SELECT *, {_field("Symbol")} AS symbol, {date(_field("Date"))} AS trade_date,
               {_number("Open")} AS open_price, {_number("High")} AS high_price, {_number("Low")} AS low_price,
               {_number("Close")} AS close_price, {_number("Volume", INTEGER_PATTERN, "BIGINT")} AS volume
        FROM cut_lines JOIN headers USING (file_name) WHERE line_no > 1),
    valid_lines AS (SELECT * FROM lines WHERE trade_date IS NOT NULL AND close_price IS NOT NULL)"""

VALID_BARS = "SELECT * FROM daily_bars WHERE symbol IS NOT NULL AND trade_date IS NOT NULL AND isfinite(close_price)"
VALID_TICKS = "SELECT DISTINCT * FROM ticks WHERE symbol IS NOT NULL AND ts IS NOT NULL AND isfinite(price)"
ON_TIME = "received_at <= ts + INTERVAL 10 MINUTES"

CLOSE_SERIES = series_cte(VALID_BARS, "symbol", "trade_date, bar_id", "close_price")
TICK_SERIES = series_cte(VALID_TICKS, "symbol", "ts, tick_id", "price")
SCALERS = f"""
    scalers AS (SELECT symbol, min(close_price) AS lo, max(close_price) AS hi FROM ({VALID_BARS}) GROUP BY ALL)"""


def ledger(orders_sql: str, partition_by: str, order_by: str) -> str:
    """Build the ``ledger`` CTE of positions and rewards; ``orders_sql`` must provide ``action`` and ``price``."""
    window = f"WINDOW book AS (PARTITION BY {partition_by} ORDER BY {order_by})"
    return f"""
    sided AS (
        SELECT *, coalesce(last_value(CASE action WHEN 1 THEN 1 WHEN 2 THEN 0 END IGNORE NULLS) OVER book, 0) AS held
        FROM ({orders_sql}) {window}),
    changed AS (SELECT *, held - lag(held, 1, 0) OVER book AS change FROM sided {window}),
    ledger AS (
        SELECT *, last_value(CASE WHEN change = 1 THEN price END IGNORE NULLS) OVER book AS entry_price,
               CASE WHEN change = -1 THEN price - entry_price ELSE 0 END AS reward
        FROM changed {window})"""


N_TRADES = "count(*) FILTER (change = -1) AS n_trades"
QUOTED_SIGNALS = """
    SELECT DISTINCT *, quoted_price AS price, CASE WHEN isfinite(quoted_price) THEN action_code END AS action
    FROM trade_signals"""
