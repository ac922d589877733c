"""DuckDB reference SQL for the backtesting queries."""

from marketflow.plans.inputs_sql import (
    CLOSE_SERIES,
    N_TRADES,
    QUOTED_SIGNALS,
    TICK_SERIES,
    VALID_TICKS,
    ledger,
)

_BOOK_WINDOW_SPEC = ("strategy, symbol", "ts, signal_id")
_QUOTED_LEDGER = ledger(QUOTED_SIGNALS, *_BOOK_WINDOW_SPEC)
_PROFIT = "round(sum(reward), 6) AS profit"
_BASELINE = "round(arg_max(price, idx) - arg_min(price, idx), 6) AS baseline_profit"
_LOGGED_STEPS = """
    SELECT *, action_code AS action, close_price AS price
    FROM agent_actions JOIN series USING (bar_id) WHERE idx BETWEEN 60 AND n - 2
    QUALIFY action_id = max(action_id) OVER (PARTITION BY episode, bar_id)"""
_EPISODE_LEDGER = f"{CLOSE_SERIES}, {ledger(_LOGGED_STEPS, 'symbol, episode', 'idx')}"

POSITIONS = f"""
    WITH {ledger("SELECT DISTINCT *, action_code AS action, 0 AS price FROM trade_signals", *_BOOK_WINDOW_SPEC)}
    SELECT signal_id, strategy, symbol, held AS position_after, change AS position_change FROM ledger"""

TRADE_REWARDS = f"""
    WITH {_QUOTED_LEDGER}
    SELECT signal_id AS entry_signal_id, strategy, symbol, ts AS entry_ts, price AS entry_price,
           lead(signal_id) OVER book AS exit_signal_id, lead(ts) OVER book AS exit_ts,
           lead(price) OVER book AS exit_price, round(coalesce(exit_price - price, 0), 6) AS reward
    FROM ledger WHERE change <> 0
    WINDOW book AS (PARTITION BY strategy, symbol ORDER BY ts, signal_id) QUALIFY change = 1"""

CUMULATIVE_PROFIT = f"""
    WITH {_QUOTED_LEDGER}
    SELECT signal_id, strategy, symbol, ts, round(reward, 6) AS reward,
           round(sum(reward) OVER (PARTITION BY strategy, symbol ORDER BY ts, signal_id), 6) AS total_profit
    FROM ledger"""

STRATEGY_SCORECARD = f"""
    WITH {_QUOTED_LEDGER},
    running AS (SELECT *, sum(reward) OVER (PARTITION BY strategy ORDER BY ts, signal_id) AS so_far FROM ledger),
    peaks AS (
        SELECT *, greatest(max(so_far) OVER (PARTITION BY strategy ORDER BY ts, signal_id), 0) AS peak FROM running)
    SELECT strategy, {N_TRADES}, avg((reward > 0)::INT) FILTER (change = -1) AS win_rate, {_PROFIT},
           round(max(peak - so_far), 6) AS max_drawdown
    FROM peaks GROUP BY strategy"""

BACKTEST_SIGNALS_ON_TICKS = f"""
    WITH market AS (SELECT symbol, ts, arg_max(price, tick_id) AS price FROM ({VALID_TICKS}) GROUP BY ALL),
    priced AS (
        SELECT signals.*, price, CASE WHEN price IS NOT NULL THEN action_code END AS action
        FROM (SELECT DISTINCT * FROM trade_signals) AS signals
        ASOF LEFT JOIN market ON signals.symbol = market.symbol AND signals.ts >= market.ts),
    {ledger("FROM priced", *_BOOK_WINDOW_SPEC)}
    SELECT strategy, symbol, count(*) AS n_signals, count(price) AS n_priced, {N_TRADES}, {_PROFIT},
           last(held ORDER BY ts, signal_id) AS end_position
    FROM ledger GROUP BY ALL"""

BACKTEST_FORECAST_TRENDS = f"""
    WITH {CLOSE_SERIES},
    calls AS (
        SELECT *, close_price AS price,
               CASE WHEN scaled_prediction * (hi - lo) + lo - last_close > 1e-8 THEN 1 ELSE 2 END AS action
        FROM forecast_log JOIN series USING (bar_id) WHERE isfinite(scaled_prediction) AND idx BETWEEN 60 AND n - 2
        QUALIFY forecast_id = max(forecast_id) OVER (PARTITION BY forecaster, bar_id)),
    {ledger("FROM calls", "forecaster, symbol", "idx")}
    SELECT forecaster, symbol, count(*) AS n_steps, {N_TRADES}, {_PROFIT}, {_BASELINE} FROM ledger GROUP BY ALL"""

HINDSIGHT_BEST_PROFIT = f"""
    WITH {TICK_SERIES},
    steps AS (
        SELECT *, price - lag(price) OVER ordered AS rise, price - min(price) OVER ordered AS gain
        FROM series WHERE idx BETWEEN 60 AND n - 2 WINDOW ordered AS (PARTITION BY symbol ORDER BY idx))
    SELECT symbol, count(*) AS n_steps, round(coalesce(sum(rise) FILTER (rise > 0), 0), 6) AS best_profit,
           round(max(gain), 6) AS best_single_trade, {_BASELINE}
    FROM steps GROUP BY ALL"""

AUDIT_TRADING_STEPS = f"""
    WITH {CLOSE_SERIES},
    logged AS (
        SELECT symbol, episode, n, idx, count(*) AS n_logged
        FROM agent_actions JOIN series USING (bar_id) GROUP BY ALL),
    expected AS (
        SELECT *, unnest(range(60, n - 1)) AS idx, true AS is_step
        FROM (SELECT DISTINCT symbol, episode, n FROM logged))
    SELECT symbol, episode, count(is_step) AS n_expected, count(*) FILTER (n_logged IS NULL) AS n_missing,
           coalesce(sum(n_logged - 1) FILTER (is_step), 0)::BIGINT AS n_repeated,
           coalesce(sum(n_logged) FILTER (is_step IS NULL), 0)::BIGINT AS n_stray,
           min(idx) FILTER (n_logged IS NULL) AS first_missing_idx,
           count(n_logged) FILTER (is_step AND idx = n - 2) > 0 AS reached_end
    FROM expected FULL JOIN logged USING (symbol, episode, n, idx) GROUP BY symbol, episode"""

TRANSITIONS = f"""
    WITH {_EPISODE_LEDGER}
    SELECT symbol, episode, idx, before || [0.0::DOUBLE] AS state_vec,
           CASE WHEN action IN (1, 2) THEN action ELSE 0 END AS action_code, round(reward, 6) AS reward,
           before[2:] || [price, 0.0] AS next_state_vec, idx = n - 2 AS is_done
    FROM ledger"""

EPISODE_SCORES = f"""
    WITH {_EPISODE_LEDGER}
    SELECT symbol, episode, count(*) AS n_steps, {N_TRADES}, {_PROFIT}, arg_max(held, idx) AS end_position,
           pow(0.995::DOUBLE, least(episode, 919)) AS epsilon
    FROM ledger GROUP BY symbol, episode"""

PROFIT_COMPARISON = f"""
    WITH {_EPISODE_LEDGER},
    latest AS (SELECT * FROM ledger QUALIFY episode = max(episode) OVER (PARTITION BY symbol)),
    standings AS (
        SELECT dates.trade_date, symbol, sum(reward) AS realised, arg_max(price, idx) - arg_min(price, idx) AS gain
        FROM (SELECT DISTINCT trade_date FROM latest) AS dates JOIN latest ON latest.trade_date <= dates.trade_date
        GROUP BY ALL)
    SELECT trade_date, round(sum(realised), 6) AS profit_dqn, round(sum(gain), 6) AS profit_baseline
    FROM standings GROUP BY ALL"""
