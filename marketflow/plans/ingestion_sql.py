"""DuckDB reference SQL for the ingestion queries."""

from marketflow.plans.inputs_sql import (
    FILE_LINES,
    INTEGER_PATTERN,
    NUMBER_PATTERN,
    VALID_BARS,
    date,
)

READ_MARKET_CSV = f"""
    WITH {FILE_LINES}
    SELECT file_name, symbol, trade_date, open_price, high_price, low_price, close_price, volume FROM lines"""

READ_CSV_COLUMNS = f"""
    WITH {FILE_LINES},
    named AS (SELECT file_name, unnest(list_distinct(header)) AS column_name FROM headers),
    cells AS (
        SELECT file_name, line_no, column_name, fields[list_position(header, column_name)] AS cell,
               trim(cell, ' ') AS bare,
               CASE WHEN regexp_full_match(bare, '{INTEGER_PATTERN}') THEN bare::BIGINT END AS as_bigint,
               CASE WHEN regexp_full_match(bare, '{NUMBER_PATTERN}') AND isfinite(try_cast(bare AS DOUBLE))
                    THEN bare::DOUBLE END AS as_double,
               {date("cell")} AS as_date
        FROM named JOIN lines USING (file_name) WHERE column_name <> '' AND cell <> ''),
    types AS (
        SELECT column_name,
               CASE WHEN column_name = 'Date' THEN 'date' WHEN column_name IN ('Close', 'Adj Close') THEN 'double'
                    WHEN count(as_bigint) = count(*) THEN 'bigint' WHEN count(as_double) = count(*) THEN 'double'
                    WHEN count(as_date) = count(*) THEN 'date' ELSE 'string' END AS column_type
        FROM cells GROUP BY column_name)
    SELECT file_name, line_no, column_name, column_type,
           CASE column_type WHEN 'bigint' THEN as_bigint END AS bigint_value,
           CASE column_type WHEN 'double' THEN as_double END AS double_value,
           CASE column_type WHEN 'date' THEN as_date END AS date_value,
           CASE column_type WHEN 'string' THEN cell END AS string_value
    FROM cells JOIN types USING (column_name)"""

INFER_CSV_SCHEMAS = f"""
    WITH {FILE_LINES},
    named AS (SELECT file_name, unnest(header) AS column_name, generate_subscripts(header, 1) AS place FROM headers),
    cells AS (
        SELECT file_name, place, column_name, trim(nullif(fields[place], ''), ' ') AS cell
        FROM named LEFT JOIN lines USING (file_name)),
    typed AS (
        SELECT file_name, (place - 1)::INT AS column_no, column_name, count(cell) AS n_values,
               CASE WHEN count(cell) = 0 THEN NULL
                    WHEN bool_and(regexp_full_match(cell, '{INTEGER_PATTERN}')) THEN 'bigint'
                    WHEN bool_and(regexp_full_match(lower(cell), '{NUMBER_PATTERN}|nan|[+-]?(inf|infinity)')) THEN 'double'
                    WHEN count({date("cell")}) = count(cell) THEN 'date'
                    ELSE 'string' END AS inferred_type
        FROM cells GROUP BY file_name, place, column_name),
    usual AS (
        SELECT column_name, inferred_type AS usual_type FROM typed WHERE inferred_type IS NOT NULL
        GROUP BY column_name, inferred_type
        QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, inferred_type) = 1)
    SELECT typed.*, coalesce(inferred_type <> usual_type, false) AS drifted
    FROM typed LEFT JOIN usual USING (column_name)"""

CLEAN_PRICES = f"""
    WITH {FILE_LINES}
    SELECT file_name, line_no, trade_date, close_price,
           CASE WHEN trade_date IS NULL THEN 'bad_date' WHEN close_price IS NULL THEN 'bad_close'
                ELSE 'kept' END AS verdict
    FROM lines"""

AUDIT_MARKET_FILES = f"""
    WITH {FILE_LINES},
    counted AS (SELECT file_name, count(*) AS n FROM lines GROUP BY ALL),
    spans AS (
        SELECT file_name, count(*) AS n, min(trade_date) AS first_date, max(trade_date) AS last_date
        FROM valid_lines GROUP BY ALL)
    SELECT file_name,
           CASE WHEN NOT ends_with(file_name, '.csv') THEN 'ignored' WHEN counted.n IS NULL THEN 'empty'
                WHEN NOT list_has_all(header, ['Date', 'Close']) THEN 'missing_column' ELSE 'ok' END AS status,
           coalesce(counted.n, 0) AS n_lines, coalesce(spans.n, 0) AS n_valid, first_date, last_date,
           nullif(first(file_name) OVER (PARTITION BY csv_text ORDER BY arrived_at, file_name), file_name) AS copy_of
    FROM market_files
    LEFT JOIN headers USING (file_name) LEFT JOIN counted USING (file_name) LEFT JOIN spans USING (file_name)"""

UPSERT_DAILY_CLOSES = f"""
    WITH {FILE_LINES},
    kept AS (SELECT symbol, trade_date, arg_max(close_price, bar_id) AS old FROM ({VALID_BARS}) GROUP BY ALL),
    delivered AS (
        SELECT symbol, trade_date, last(close_price ORDER BY arrived_at, close_price) AS new
        FROM valid_lines WHERE symbol IS NOT NULL GROUP BY ALL)
    SELECT symbol, trade_date, coalesce(new, old) AS close_price,
           CASE WHEN old IS NULL THEN 'inserted' WHEN new <> old THEN 'updated' ELSE 'unchanged' END AS outcome
    FROM kept FULL JOIN delivered USING (symbol, trade_date)"""

PRICE_HISTORY_PROFILE = """
    WITH dated AS (SELECT *, CASE WHEN isfinite(close_price) THEN trade_date END AS usable_date FROM daily_bars),
    gaps AS (
        SELECT *, usable_date - lag(usable_date) OVER (PARTITION BY symbol ORDER BY usable_date) AS gap FROM dated)
    SELECT symbol, count(*) AS n_rows, count(usable_date) AS n_usable,
           count(usable_date) - count(DISTINCT usable_date) AS n_repeated,
           count(usable_date) FILTER (close_price <= 0) AS n_not_positive,
           min(usable_date) AS first_date, max(usable_date) AS last_date,
           max(nullif(gap, 0))::INT AS longest_gap_days
    FROM gaps GROUP BY symbol"""

SINE_PRICE_TABLE = """
    WITH symbols AS (SELECT DISTINCT symbol FROM daily_bars WHERE symbol IS NOT NULL)
    SELECT *, 100 + 10 * sin(100 * idx / 999) AS price FROM (SELECT symbol, unnest(range(1000)) AS idx FROM symbols)"""
