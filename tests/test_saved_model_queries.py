"""Check queries that apply saved models against NumPy reference implementations."""

from __future__ import annotations

import math

import numpy as np

from marketflow.plans.ingestion_sql import UPSERT_DAILY_CLOSES
from marketflow.plans.inputs_sql import VALID_BARS
from tests.brute_force import (
    WINDOW,
    PriceHistory,
    action_values,
    load_close_histories,
    load_saved_model,
    trade,
)
from tests.helpers import assert_same_rows, runs, fetch_sql_rows

FORECASTERS = ("main", "compact", "brief")


def forecaster(data, name):
    return load_saved_model(data, "forecaster_models", name)


def expected_greedy_account(data, history, steps):
    states = history.states(forecaster(data, "compact"), steps)
    actions = action_values(
        load_saved_model(data, "policy_models", "online"), states
    ).argmax(axis=1)
    rewards, n_trades, end_position = trade(actions, history.prices[steps])
    return history.symbol, len(steps), n_trades, sum(rewards), end_position


@runs("market_states")
def test_market_states(data, result):
    model = forecaster(data, "compact")
    expected = []
    for history in load_close_histories(data):
        steps = range(WINDOW, len(history) - 1)
        for idx, state in zip(steps, history.states(model, steps)):
            expected.append(
                (
                    history.ids[idx],
                    history.symbol,
                    idx,
                    history.prices[idx],
                    list(state),
                    idx == steps[-1],
                )
            )
    assert_same_rows(result, expected)


@runs("backtest_saved_policy")
def test_backtest_saved_policy(data, result):
    expected = []
    for history in load_close_histories(data):
        if steps := range(WINDOW, len(history) - 1):
            baseline = history.prices[steps[-1]] - history.prices[steps[0]]
            expected.append((*expected_greedy_account(data, history, steps), baseline))
    assert_same_rows(result, expected)


def expected_greedy_actions(data, history, steps):
    states = history.states(forecaster(data, "main"), steps)
    return (
        action_values(load_saved_model(data, "policy_models", "online"), states)
        .argmax(axis=1)
        .tolist()
    )


@runs("policy_profit_by_period")
def test_policy_profit_by_period(data, result):
    expected = []
    for history in load_close_histories(data):
        bounds = [
            0,
            int(0.7 * len(history)),
            int(0.7 * len(history)) + int(0.15 * len(history)),
            len(history),
        ]
        for split, start, end in zip(
            ("train", "validation", "test"), bounds, bounds[1:]
        ):
            if steps := range(max(start, WINDOW), min(end, len(history) - 1)):
                prices = history.prices[steps]
                rewards, n_trades, position = trade(
                    expected_greedy_actions(data, history, steps), prices
                )
                metrics = n_trades, sum(rewards), position, prices[-1] - prices[0]
                expected.append((history.symbol, split, len(steps), *metrics))
    assert_same_rows(result, expected, 1e-6)


@runs("nightly_trading_update")
def test_nightly_trading_update(data, result):
    ordered_aggs = ", ".join(
        f"list({name} ORDER BY trade_date)" for name in ("trade_date", "close_price")
    )
    merged_sql = f"""
        WITH first AS (SELECT symbol, arg_max(close_price, bar_id) AS close FROM ({VALID_BARS}) GROUP BY 1, trade_date)
        SELECT symbol, {ordered_aggs}, lo, hi FROM ({UPSERT_DAILY_CLOSES})
        JOIN (SELECT symbol, min(close) AS lo, max(close) AS hi FROM first GROUP BY 1) USING (symbol) GROUP BY ALL"""
    expected = []
    for symbol, days, closes, lo, hi in fetch_sql_rows(data, merged_sql):
        history = PriceHistory(symbol, [], days, np.array(closes), lo, hi)
        if steps := [
            step for step in range(WINDOW, len(days)) if days[step].year >= 2024
        ]:
            actions = expected_greedy_actions(data, history, steps)
            totals = np.cumsum(trade(actions, history.prices[steps])[0])
            expected += [
                (symbol, days[step], closes[step], *rest)
                for step, *rest in zip(steps, actions, totals)
            ]
    assert expected
    assert_same_rows(result, expected, 1e-6)
