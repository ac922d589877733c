"""DuckDB reference SQL for the streaming jobs' output tables after all input has been processed."""

from marketflow.plans.inputs_sql import (
    FILE_LINES,
    N_TRADES,
    ON_TIME,
    QUOTED_SIGNALS,
    SCALERS,
    VALID_BARS,
    VALID_TICKS,
    ledger,
    series_cte,
)

STREAM_MARKET_FILES = f"WITH {FILE_LINES} SELECT file_name, symbol, trade_date, close_price FROM valid_lines"

STREAM_CLEAN_TICKS = f"""
    SELECT DISTINCT tick_id, symbol, ts, CASE WHEN isfinite(price) THEN price END AS price,
           CASE WHEN symbol IS NULL OR ts IS NULL OR isfinite(ticks.price) IS NOT TRUE THEN 'invalid'
                WHEN {ON_TIME} THEN 'accepted' ELSE 'late' END AS verdict
    FROM ticks"""

STREAM_DAILY_BARS = f"""
    SELECT symbol, ts::DATE AS trade_date, first(price ORDER BY ts, tick_id) AS open_price, max(price) AS high_price,
           min(price) AS low_price, last(price ORDER BY ts, tick_id) AS close_price,
           sum(coalesce(quantity, 0))::BIGINT AS volume, count(*) AS n_ticks
    FROM ({VALID_TICKS}) GROUP BY ALL"""

STREAM_SCALER_DRIFT = f"""
    WITH {SCALERS}
    SELECT symbol, count(*) AS n_ticks, count(*) FILTER (price < lo OR price > hi) AS n_outside,
           min(ts) FILTER (price < lo OR price > hi) AS first_outside_ts,
           least(min(price), lo) AS new_lo, greatest(max(price), hi) AS new_hi
    FROM ({VALID_TICKS}) LEFT JOIN scalers USING (symbol) GROUP BY symbol, lo, hi"""

STREAM_FORECAST_SCORES = f"""
    WITH {series_cte(f"{VALID_TICKS} AND {ON_TIME}", "symbol", "ts, tick_id", "price")}
    SELECT symbol, date_trunc('hour', ts) AS hour_start, count(*) AS n_forecasts,
           round(sqrt(avg((mean - price) ** 2)), 9) AS rmse, round(avg(abs(mean - price)), 9) AS mae,
           count(*) FILTER ((mean - last_close > 1e-8) = (price - last_close > 1e-8)) AS n_correct
    FROM (SELECT *, list_avg(before) AS mean FROM series WHERE idx >= 60) GROUP BY ALL"""

STREAM_SIGNAL_LEDGER = f"""
    WITH {ledger(f"{QUOTED_SIGNALS} WHERE {ON_TIME}", "strategy, symbol", "ts, signal_id")}
    SELECT strategy, symbol, count(*) AS n_signals, {N_TRADES}, round(sum(reward), 6) AS total_profit,
           last(held ORDER BY ts, signal_id) AS end_position,
           CASE WHEN end_position = 1 THEN last(entry_price ORDER BY ts, signal_id) END AS entry_price
    FROM ledger GROUP BY strategy, symbol"""

STREAM_SIGNAL_FILLS = f"""
    WITH orders AS (SELECT DISTINCT * FROM trade_signals WHERE action_code IN (1, 2) AND {ON_TIME}),
    quotes AS ({VALID_TICKS} AND {ON_TIME})
    SELECT signal_id, orders.symbol, action_code, tick_id, quotes.ts AS fill_ts, price AS fill_price,
           CASE WHEN isfinite(quoted_price) THEN round(price - quoted_price, 6) END AS slippage
    FROM orders LEFT JOIN quotes
    ON quotes.symbol = orders.symbol AND quotes.ts BETWEEN orders.ts AND orders.ts + INTERVAL 5 MINUTES
    QUALIFY row_number() OVER (PARTITION BY signal_id ORDER BY quotes.ts, tick_id) = 1"""

STREAM_REPLAY_BUFFER = f"""
    SELECT action_id, symbol, episode, bar_id, action_code, row_number() OVER newest_first::INT AS recency
    FROM agent_actions JOIN ({VALID_BARS}) USING (bar_id)
    WINDOW newest_first AS (PARTITION BY symbol ORDER BY episode DESC, trade_date DESC, bar_id DESC, action_id DESC)
    QUALIFY recency <= 10000"""
