"""Resource usage and correctness tests for training and scoring workloads. All prices are synthetic."""

from __future__ import annotations

import tracemalloc
from functools import partial
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from marketflow.models.lstm import LstmForecaster, BackpropThroughTime
from marketflow.models.optimizer import descend_together, init_optimizer_state
from marketflow.models.qnetwork import Backpropagation, QNetwork
from marketflow.operators.forecasts import forecast_marked, with_forecasts
from marketflow.operators.preparation import prepare
from tests.brute_force import lstm_output
from tests.helpers import assert_same_rows, collect_sorted_rows, make_series, make_df


def prices(*shape):
    return np.random.default_rng(shape).random(shape)


def test_batched_policy_replica_training_matches_individual_training():
    def make_batches(sizes):
        return (
            (prices(size, 61), np.arange(size) % 3, prices(size) * len(sizes))
            for size in sizes
        )

    policy = QNetwork.untrained(60)
    schedules = [[32] * 5, [32, 32, 7], [], [32] * 9]
    train = partial(
        descend_together,
        init_optimizer_state(policy.weights),
        partial(Backpropagation, policy),
    )
    for sizes, (n_examples, loss, state) in zip(
        schedules, train(list(map(make_batches, schedules))), strict=True
    ):
        [expected] = train([make_batches(sizes)])
        assert (n_examples, loss, state[-1]) == (sum(sizes), expected[1], len(sizes))
        assert np.array_equal(state, expected[2])


def measure_peak_bytes(func):
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_full_size_forecaster_reuses_buffers_across_batches():
    model = LstmForecaster.untrained(60)
    objective = BackpropThroughTime(model, 0.2, model.weights[None], 32, np.float32)
    batch = (
        prices(32, 60),
        prices(32),
        model.dropout_draws(32, np.random.default_rng(0)),
    )
    first_gradient = objective([batch])[1].copy()
    assert measure_peak_bytes(lambda: objective([batch])) < 2**20
    assert np.array_equal(objective([batch])[1], first_gradient)


def test_gradients_overwrite_derivative_buffers_in_place():
    model = LstmForecaster.untrained(60)
    batch = (
        prices(32, 60),
        prices(32),
        model.dropout_draws(32, np.random.default_rng(0)),
    )
    build_objective = partial(
        BackpropThroughTime, model, 0.2, np.tile(model.weights, (2, 1)), 32, np.float32
    )
    assert measure_peak_bytes(build_objective) < 23 * 2**20
    _, expected = model.loss_and_gradient(*batch[:2], 0.2, np.random.default_rng(0))
    assert np.allclose(
        build_objective()([batch, batch])[1], expected, rtol=0, atol=1e-6
    )


@pytest.mark.parametrize("in_segments", [True, False])
def test_forecast_marked_matches_full_series_forecasts(spark, in_segments):
    model = LstmForecaster.untrained(4, 3)
    series = prepare(
        make_series(
            spark, a=prices(1_100), b=prices(4), flat=[2.0] * 9, unscaled=prices(9)
        )
    )
    series = series.with_columns(is_new=F.col("idx") % 7 > 0)
    scalers_df = (
        series.rows.where("symbol != 'unscaled'")
        .select("symbol", "lo", "hi")
        .distinct()
    )
    forecaster = (
        model if in_segments else SimpleNamespace(window_len=4, predict=model.predict)
    )
    actual_df = forecast_marked(series, "is_new", scalers_df, forecaster)
    expected_df = with_forecasts(series, model).rows.where(
        "is_new AND idx >= 4 AND symbol != 'unscaled'"
    )
    assert_same_rows(
        actual_df, collect_sorted_rows(expected_df, *actual_df.columns), 1e-13
    )


def test_scoring_uses_bounded_memory_and_handles_extreme_prices(monkeypatch):
    monkeypatch.setattr("marketflow.models.lstm.keep_scratch_memory", lambda: None)
    model = LstmForecaster.untrained(60)
    windows = prices(64, 60)
    assert measure_peak_bytes(lambda: model.forecast(windows)) < 2**21
    extreme_windows = np.array([[1e9] * 60, [-1e9] * 60, [0.5] * 59 + [1e6]])
    with np.errstate(over="ignore"):
        expected = lstm_output(model.tensors(), extreme_windows)
    assert model.forecast(extreme_windows) == pytest.approx(expected, abs=1e-13)


def make_segment_only_forecaster(model):
    """Wrap the model to expose segment scoring but not single-window scoring."""
    return SimpleNamespace(
        window_len=model.window_len, predict_along=model.predict_along
    )


def greedy_action_codes(model, policy, values, lo, hi):
    """Return the policy's greedy action for each price with a full lookback window."""
    windows = np.lib.stride_tricks.sliding_window_view(values[:-1], model.window_len)
    predicted = (
        lstm_output(model.tensors(), (windows - lo) / (hi - lo)) * (hi - lo) + lo
    )
    return (
        policy.evaluate(np.column_stack([windows, predicted])).argmax(axis=1).tolist()
    )


def test_segment_and_single_state_actions_break_ties_identically(spark):
    policy = QNetwork.untrained(2)
    values = [1.0, 2.0, 3.0, 4.0]
    forecasts = [2.5, float("nan"), None]
    policy.weights[:] = 0
    policy.tensors()["bias3"][1:] = 1
    df = make_df(
        spark, [(values, forecasts)], "prices ARRAY<DOUBLE>, forecasts ARRAY<DOUBLE>"
    )
    states = [
        F.concat(F.slice("prices", start, 2), F.slice("forecasts", start, 1))
        for start in (1, 2, 3)
    ]
    actual_df = df.select(
        policy.best_action_along("prices", "forecasts"),
        F.array(*map(policy.best_action, states)),
    )
    assert tuple(actual_df.first()) == ([1, 0, 0], [1, 0, 0])
