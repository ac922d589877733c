"""Tests for the ledger, trading states, experience and as-of joins, using hand-computed and exhaustive cases."""

from __future__ import annotations

import random
from datetime import datetime
from itertools import accumulate, product
from math import nan

import pytest
from pyspark.sql import functions as F

from marketflow.operators import episodes, ledger
from marketflow.operators.asof import with_nearest_tick
from marketflow.operators.forecasts import build_trading_steps
from marketflow.operators.preparation import prepare
from marketflow.operators.series import Series
from tests.brute_force import trade
from tests.helpers import (
    collect_by_symbol,
    assert_same_rows,
    collect_sorted_rows,
    make_series,
    make_df,
)

PRICES = [10, 11, 12, 13, 12, 15, 14, 16, 13, 17, 18, 20]
ACTIONS = dict(zip(range(3, 11), [2, 1, 1, 2, 1, 2, 1, 0], strict=True))


def test_ledger_matches_brute_force_for_all_seven_action_sequences(spark, either_way):
    rows, expected = [], []
    for book_id, actions in enumerate(product(range(3), repeat=7)):
        rewards, _, _ = trade(actions, PRICES[:7])
        rows += [
            (book_id, time, action, PRICES[time]) for time, action in enumerate(actions)
        ]
        expected += [
            (book_id, time, *amounts)
            for time, amounts in enumerate(zip(rewards, accumulate(rewards)))
        ]
    series = Series.of(
        make_df(spark, rows, "book INT, time INT, action_code INT, price DOUBLE"),
        ["book"],
        ["time"],
    )
    result = ledger.with_rewards(series)
    assert_same_rows(
        result.rows.select("book", "time", "reward", "total_profit"), expected
    )


def test_unknown_actions_and_invalid_prices_are_treated_as_hold(spark, either_way):
    actions = F.lit([1, 1, 7, None, 2, 2])[F.col("time")]
    result = ledger.with_rewards(
        make_series(spark, only=[None, 5, 6, 7, nan, 9]), actions
    )
    assert collect_by_symbol(result, "position_after") == {"only": [0, 1, 1, 1, 1, 0]}
    assert collect_by_symbol(result, "reward") == {"only": [0, 0, 0, 0, 0, 4]}


def test_episode_with_gain_loss_and_open_position(spark, either_way):
    prices = prepare(make_series(spark, only=PRICES))
    action_log = [(time, 1, time, ACTIONS.get(time, 1)) for time in range(12)] + [
        (-1, 1, 6, 0)
    ]
    actions_df = make_df(
        spark, action_log, "action_id INT, episode INT, time INT, action_code INT"
    )
    steps = episodes.logged_steps(actions_df, prices, "time", window_len=3)

    assert collect_sorted_rows(ledger.backtest(steps)) == [("only", 1, 8, 2, -1, 1, 5)]
    experience = collect_sorted_rows(episodes.experience(steps, prices, window_len=3))
    assert [row[5] for row in experience] == [0, 0, 0, 2, 0, -3, 0, 0]
    assert experience[0] == (
        "only",
        1,
        3,
        [10, 11, 12, 0],
        2,
        0,
        [11, 12, 13, 0],
        False,
    )
    assert experience[-1] == (
        "only",
        1,
        10,
        [16, 13, 17, 0],
        0,
        0,
        [13, 17, 18, 0],
        True,
    )


def test_trading_steps_default_forecast_to_zero_and_exclude_last_price(
    spark, either_way
):
    steps = build_trading_steps(
        prepare(make_series(spark, long=PRICES[:6], short=PRICES[:4])),
        None,
        window_len=3,
    )
    assert collect_sorted_rows(steps.rows, "symbol", "idx", "state_vec", "is_done") == [
        ("long", 3, [10, 11, 12, 0], False),
        ("long", 4, [11, 12, 13, 0], True),
    ]


@pytest.mark.parametrize(
    ("ahead", "matches"), [(False, [None, 2, 2, 3]), (True, [1, 1, 3, None])]
)
def test_asof_join_includes_equal_timestamps_in_both_directions(
    spark, either_way, ahead, matches
):
    def make_ts(hour):
        return datetime(2024, 1, 1, hour)

    orders = [(hour, "A", make_ts(hour)) for hour in (1, 2, 2, 3, 5)]
    ticks = [
        (1, "A", make_ts(2), 1.0),
        (2, "A", make_ts(2), 2.0),
        (3, "A", make_ts(4), 3.0),
    ]
    ticks += [(4, "B", make_ts(0), 9.0), (5, "B", make_ts(9), 9.0)]
    matched_df = with_nearest_tick(
        make_df(spark, orders, "signal_id BIGINT, symbol STRING, ts TIMESTAMP_NTZ"),
        make_df(
            spark,
            ticks,
            "tick_id BIGINT, symbol STRING, ts TIMESTAMP_NTZ, price DOUBLE",
        ),
        ahead,
    )
    assert [
        tick_id
        for _, tick_id in collect_sorted_rows(matched_df, "signal_id", "tick.tick_id")
    ] == matches
