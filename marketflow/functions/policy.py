"""Q-learning expressions: exploration, greedy action selection, Bellman targets and loss."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketflow.functions.columns import ColumnOrName, column
from marketflow.functions.draws import uniform, uniform_below

# Action codes, in the order of a policy's outputs.
HOLD = 0
BUY = 1
SELL = 2
ACTIONS = {"hold": HOLD, "buy": BUY, "sell": SELL}

# Discount factor (gamma): the weight of the next state's value relative to the immediate reward.
DISCOUNT = 0.95


@dataclass(frozen=True)
class Exploration:
    """Epsilon-greedy schedule: the rate is multiplied by ``decay`` after each episode while above ``floor``."""

    start: float = 1.0
    decay: float = 0.995
    floor: float = 0.01

    @property
    def n_decays(self) -> int:
        """Number of decay steps until the rate is at or just below the floor."""
        if self.start <= self.floor or self.decay == 1:
            return 0
        return math.ceil(math.log(self.floor / self.start, self.decay))

    def rate(self, episode: int) -> float:
        """Return the exploration rate for a single episode. Scalar equivalent of ``during``."""
        return self.start * self.decay ** min(episode - 1, self.n_decays)

    def after(self, episode: ColumnOrName) -> Column:
        """Return the exploration rate after ``episode`` (1-based) ends."""
        return self.start * F.pow(
            F.lit(self.decay), F.least(episode, F.lit(self.n_decays))
        )

    def during(self, episode: ColumnOrName) -> Column:
        """Return the exploration rate used during ``episode`` (1-based)."""
        return self.after(column(episode) - 1)


def random_action(rate: ColumnOrName, seed: int, *key_cols: ColumnOrName) -> Column:
    """Return a uniformly sampled action with probability ``rate``, otherwise null."""
    should_explore = uniform(seed, "explore", *key_cols) < column(rate)
    return F.when(
        should_explore, uniform_below(len(ACTIONS), seed, "action", *key_cols)
    )


def greedy_action(action_values: ColumnOrName) -> Column:
    """Return the action with the highest Q-value, breaking ties by lowest action code."""
    return (F.array_position(action_values, F.array_max(action_values)) - 1).cast("int")


def action_value_columns(action_values: ColumnOrName) -> list[Column]:
    """Unpack an array of Q-values into the columns ``q_hold``, ``q_buy`` and ``q_sell``."""
    return [
        F.get(action_values, code).alias(f"q_{name}") for name, code in ACTIONS.items()
    ]


def bellman_target(
    reward: ColumnOrName,
    is_done: ColumnOrName,
    next_value: ColumnOrName,
    discount: float = DISCOUNT,
) -> Column:
    """Return the reward plus the discounted next-state value, or just the reward for a terminal step."""
    reward = column(reward)
    return F.when(column(is_done), reward).otherwise(
        reward + discount * column(next_value)
    )


def td_loss(error: ColumnOrName) -> Column:
    """Return the squared TD error averaged over all outputs. Only the chosen action contributes any error."""
    error = column(error)
    return error * error / len(ACTIONS)
