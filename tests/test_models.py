"""Test the networks' numerical correctness and the model store."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from marketflow.models.linear import LinearForecaster
from marketflow.models.lstm import LstmForecaster
from marketflow.models.optimizer import train_epoch, init_optimizer_state, get_weights
from marketflow.models.qnetwork import QNetwork
from marketflow.models.store import Models, ModelStore
from tests.brute_force import action_values, lstm_output
from tests.helpers import assert_same_rows, make_df

RNG = np.random.default_rng(3)


def assert_gradient_matches_finite_differences(model, loss_and_gradient):
    def compute_loss(delta):
        return loss_and_gradient(replace(model, weights=model.weights + delta))[0]

    numerical_gradient = [
        (compute_loss(delta) - compute_loss(-delta)) / 2e-6
        for delta in 1e-6 * np.eye(len(model.weights))
    ]
    assert loss_and_gradient(model)[1] == pytest.approx(numerical_gradient, abs=1e-8)


def test_default_networks_have_expected_parameter_counts():
    assert len(LstmForecaster.untrained(60).weights) == 49_985
    assert len(QNetwork.untrained(60).weights) == 6_147


def test_lstm_forward_pass_matches_reference():
    model = LstmForecaster.untrained(9, 64)
    windows = RNG.normal(size=(150, 9))
    assert model.forecast(windows) == pytest.approx(
        lstm_output(model.tensors(), windows), abs=1e-13
    )


def test_q_network_forward_pass_matches_reference():
    model = QNetwork.untrained(4)
    states = RNG.normal(size=(20, 5))
    assert model.evaluate(states) == pytest.approx(
        action_values(model.tensors(), states)
    )


@pytest.mark.parametrize("dropout", [0.0, 0.2])
def test_lstm_gradient_matches_finite_differences(dropout):
    windows = RNG.random((4, 5))
    labels = RNG.random(4)
    assert_gradient_matches_finite_differences(
        LstmForecaster.untrained(5, 3),
        lambda model: model.loss_and_gradient(
            windows, labels, dropout, np.random.default_rng(1)
        ),
    )


def test_q_network_gradient_matches_finite_differences():
    batch = RNG.normal(size=(6, 4)), RNG.integers(3, size=6), RNG.normal(size=6)
    assert_gradient_matches_finite_differences(
        QNetwork.untrained(3, (6, 5)), lambda model: model.loss_and_gradient(*batch)
    )


def test_adam_first_step_equals_learning_rate_and_training_converges():
    def objective(weights, _):
        return float(np.sum((weights - [1, -2]) ** 2)), 2 * (weights - [1, -2])

    initial_state = init_optimizer_state(np.zeros(2))
    assert get_weights(
        train_epoch(initial_state, objective, np.arange(32))[0]
    ) == pytest.approx([0.001, -0.001], rel=1e-4)
    assert get_weights(
        train_epoch(initial_state, objective, np.arange(900), 1, 0.05)[0]
    ) == pytest.approx([1, -2], abs=1e-4)
    assert not initial_state.any()


def test_forecasters_return_null_for_incomplete_windows(spark):
    lstm = LstmForecaster.untrained(2, 3)
    linear = LinearForecaster(np.array([0.5, 10.0, 1.0]))
    windows = make_df(
        spark,
        enumerate([None, [1.0], [0.25, 0.75], []]),
        "place INT, history ARRAY<DOUBLE>",
    )
    predictions = windows.coalesce(1).select(
        "place", lstm.predict(F.col("history")), linear.predict(F.col("history"))
    )
    full_window_row = (2, lstm.forecast(np.array([[0.25, 0.75]]))[0], 8.25)
    assert_same_rows(
        predictions, [full_window_row, *((idx, None, None) for idx in (0, 1, 3))]
    )


def test_saving_existing_name_overwrites_only_that_model(spark, tmp_path):
    store = ModelStore(spark, str(tmp_path))
    lstm = LstmForecaster.untrained(7, 3)
    linear = LinearForecaster(RNG.random(5))
    policy = QNetwork.untrained(7, (4,))
    for name, model in [("007", lstm), ("a/b", lstm), ("a/b", policy), ("a/b", linear)]:
        store.save(name, model)

    models = store.load()
    assert set(models.forecasters()) == {"007", "a/b"}
    loaded_models = [
        models.forecaster("007"),
        models.forecaster("a/b"),
        models.policy("a/b"),
    ]
    for loaded, saved in zip(loaded_models, [lstm, linear, policy], strict=True):
        assert (type(loaded), loaded.window_len) == (type(saved), saved.window_len)
        assert np.array_equal(loaded.weights, saved.weights)


def test_loading_corrupt_or_missing_model_raises(spark, tmp_path):
    store = ModelStore(spark, str(tmp_path))
    store.save("only", LstmForecaster.untrained(7, 3))
    tensors = store.load().tensors
    with pytest.raises(SparkRuntimeException, match="do not fit its shape"):
        Models(tensors.withColumn("weights", F.slice("weights", 1, 2))).forecaster(
            "only"
        )
    with pytest.raises(ValueError, match="expected the tensors"):
        Models(tensors.where("tensor != 'bias2'")).forecaster("only")
    with pytest.raises(LookupError, match="no saved policy"):
        store.load().policy("only")
