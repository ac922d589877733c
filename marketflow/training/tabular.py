"""Tabular Q-values over patterns of recent price moves, as an interpretable check on the trained network."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketflow.functions.policy import DISCOUNT
from marketflow.session import create_local_df

PATTERN_MOVES = 8

_VALUE_SCHEMA = "state_pattern INT, action_code INT, n_rows BIGINT, q_value DOUBLE"


def encode_move_pattern(state_col: str, window_len: int) -> Column:
    """Encode a state's latest moves as a bitmask (1 = increase). Bit 0 compares the forecast with the last price."""
    up_moves = (
        F.get(state_col, window_len - bit) > F.get(state_col, window_len - bit - 1)
        for bit in range(PATTERN_MOVES)
    )
    return sum(
        (is_up.cast("int") * 2**bit for bit, is_up in enumerate(up_moves)), F.lit(0)
    )


def solve_pattern_values(
    transitions: DataFrame, window_len: int, discount: float = DISCOUNT
) -> DataFrame:
    """Compute the ``q_value`` of each (pattern, action) pair observed in the valid transitions.

    A single aggregation reduces any number of transitions to counts per pattern, action and next pattern:
    at most 256 x 3 x 257 rows. The Bellman equations are solved on the driver using that small table.
    """
    transition_stats = transitions.groupBy(
        encode_move_pattern("state_vec", window_len).alias("state_pattern"),
        "action_code",
        F.when(F.col("is_done"), 2**PATTERN_MOVES)
        .otherwise(encode_move_pattern("next_state_vec", window_len))
        .alias("next"),
    ).agg(F.count("*").alias("n_rows"), F.sum("reward").alias("reward"))
    q_table = _run_value_iteration(transition_stats.toArrow().to_pandas(), discount)
    return create_local_df(
        transitions.sparkSession, q_table.to_dict("records"), _VALUE_SCHEMA
    )


def _run_value_iteration(
    transition_stats: pd.DataFrame, discount: float
) -> pd.DataFrame:
    by_state_action = transition_stats.groupby(
        ["state_pattern", "action_code"], as_index=False
    )
    state_actions = by_state_action[["n_rows", "reward"]].sum()
    n_rows = state_actions["n_rows"].to_numpy()
    patterns = state_actions["state_pattern"].to_numpy()
    mean_reward = state_actions["reward"].to_numpy() / n_rows
    # The extra last column is the terminal state. Like any pattern with no observed action, its value is 0.
    transition_probs = np.zeros((len(state_actions), 2**PATTERN_MOVES + 1))
    transition_probs[by_state_action.ngroup(), transition_stats["next"]] = (
        transition_stats["n_rows"]
    )
    transition_probs /= n_rows[:, None]

    q_values = np.zeros(len(state_actions))
    # Each iteration shrinks the error by the discount factor, so this many converge to machine precision.
    for _ in range(int(np.log(np.finfo(float).eps) / np.log(discount)) + 1):
        state_values = np.zeros(transition_probs.shape[1])
        state_values[patterns] = -np.inf
        np.maximum.at(state_values, patterns, q_values)
        q_values = mean_reward + discount * transition_probs @ state_values
    return state_actions.assign(q_value=q_values)
