"""Naive single-machine reference implementations used to verify the library's results."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow.parquet as pq

from marketflow.plans.inputs_sql import ON_TIME, VALID_BARS, VALID_TICKS
from tests.helpers import fetch_sql_rows

WINDOW = 60


def load_saved_model(data_dir: str, table: str, model_name: str) -> dict:
    """Return the named model's row from a table of saved models."""
    return next(
        row
        for row in pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
        if row["model_name"] == model_name
    )


def lstm_output(tensors: dict, windows: np.ndarray) -> np.ndarray:
    """Run a textbook forward pass through two stacked LSTM layers and a linear output layer."""
    units = np.size(tensors["dense_weights"])
    inputs = [windows[:, [step]] for step in range(windows.shape[1])]
    for layer in "12":
        kernel, recurrent = (
            np.reshape(tensors[name + layer], (-1, 4 * units))
            for name in ("kernel", "recurrent")
        )
        hidden = cell = np.zeros((len(windows), units))
        for step, value in enumerate(inputs):
            i, f, g, o = np.hsplit(
                value @ kernel + hidden @ recurrent + tensors["bias" + layer], 4
            )
            cell = cell / (1 + np.exp(-f)) + np.tanh(g) / (1 + np.exp(-i))
            inputs[step] = hidden = np.tanh(cell) / (1 + np.exp(-o))
    return inputs[-1] @ np.ravel(tensors["dense_weights"]) + tensors["dense_bias"]


def action_values(tensors: dict, states: np.ndarray) -> np.ndarray:
    """Compute Q-values with a three-layer ReLU network."""
    for layer in "123":
        bias = tensors["bias" + layer]
        states = states @ np.reshape(tensors["weights" + layer], (-1, len(bias))) + bias
        states = states if layer == "3" else np.maximum(states, 0)
    return states


def trade(
    actions: Sequence[int | None], prices: Sequence[float]
) -> tuple[list[float], int, int]:
    """Simulate a trading account. Return the per-step rewards, trade count and final position."""
    entry_price, rewards, n_trades = None, [], 0
    for action, price in zip(actions, prices, strict=True):
        rewards.append(0.0)
        if action == 1 and entry_price is None:
            entry_price = price
        elif action == 2 and entry_price is not None:
            rewards[-1] = float(price - entry_price)
            entry_price = None
            n_trades = n_trades + 1
    return rewards, n_trades, int(entry_price is not None)


def label(price: float, previous_price: float) -> str:
    """Return the trend label for a price relative to the previous one."""
    return "Hausse" if price > previous_price else "Baisse"


def root_mean_square(errors: np.ndarray) -> float:
    """Return the root mean square error (RMSE)."""
    return math.sqrt(np.mean(np.square(errors)))


@dataclass
class PriceHistory:
    """One symbol's time-ordered prices and their min-max scaling range."""

    symbol: str
    ids: list[int]
    times: list
    prices: np.ndarray
    lo: float
    hi: float

    def __len__(self) -> int:
        return len(self.prices)

    def scale(self, values: np.ndarray) -> np.ndarray:
        """Apply min-max scaling to prices."""
        return (
            np.full_like(values, 0.5)
            if self.hi == self.lo
            else (values - self.lo) / (self.hi - self.lo)
        )

    def windowed(self, split: str) -> np.ndarray:
        """Return the indices in ``split`` whose lookback window lies entirely within that split."""
        validation_start = int(0.7 * len(self))
        test_start = validation_start + int(0.15 * len(self))
        bounds = [0, validation_start, test_start, len(self)]
        split_index = ["train", "validation", "test"].index(split)
        return np.arange(bounds[split_index] + WINDOW, bounds[split_index + 1])

    def windows(self, indices: Sequence[int], window_len: int = WINDOW) -> np.ndarray:
        """Return the lookback window of prices preceding each index."""
        return np.array([self.prices[i - window_len : i] for i in indices]).reshape(
            -1, window_len
        )

    def forecast(self, model: dict, indices: Sequence[int]) -> np.ndarray:
        """Predict the price at each index with a saved forecaster."""
        scaled_predictions = lstm_output(
            model, self.scale(self.windows(indices, model["window_len"]))
        )
        return scaled_predictions * (self.hi - self.lo) + self.lo

    def states(self, model: dict, indices: Sequence[int]) -> np.ndarray:
        """Build the policy's state vector (lookback window plus forecast) at each index."""
        return np.column_stack(
            [self.windows(indices, model["window_len"]), self.forecast(model, indices)]
        )


def _load_histories(
    data_dir: str, source_sql: str, id_col: str, time_col: str, price_col: str
) -> list[PriceHistory]:
    agg_exprs = ", ".join(
        f"list({name} ORDER BY {time_col}, {id_col})"
        for name in (id_col, time_col, price_col)
    )
    return [
        PriceHistory(symbol, ids, times, np.array(prices), min(prices), max(prices))
        for symbol, ids, times, prices in fetch_sql_rows(
            data_dir, f"SELECT symbol, {agg_exprs} FROM ({source_sql}) GROUP BY symbol"
        )
    ]


def load_close_histories(data_dir: str) -> list[PriceHistory]:
    """Load each symbol's valid daily closing prices."""
    return _load_histories(data_dir, VALID_BARS, "bar_id", "trade_date", "close_price")


def load_live_histories(data_dir: str) -> list[PriceHistory]:
    """Load the on-time ticks of each symbol that has daily closes, using the closes' scaling range."""
    ranges = {
        history.symbol: {"lo": history.lo, "hi": history.hi}
        for history in load_close_histories(data_dir)
    }
    tick_histories = _load_histories(
        data_dir, f"{VALID_TICKS} AND {ON_TIME}", "tick_id", "ts", "price"
    )
    return [
        replace(history, **ranges[history.symbol])
        for history in tick_histories
        if history.symbol in ranges
    ]


def build_scaled_examples(
    histories: list[PriceHistory], split: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the scaled windows and labels for one split across all histories."""
    windows = [
        history.scale(history.windows(history.windowed(split))) for history in histories
    ]
    labels = [
        history.scale(history.prices[history.windowed(split)]) for history in histories
    ]
    return np.concatenate(windows), np.concatenate(labels)
