"""Trading policy Q-network: a ReLU network that maps a state to Q-values for hold, buy and sell."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import batched, pairwise

import numpy as np
from pyspark.sql import Column

from marketflow.functions.columns import ColumnOrName
from marketflow.functions.draws import SEED
from marketflow.functions.policy import ACTIONS, greedy_action
from marketflow.models.arrays import (
    Shape,
    aligned_zeros,
    unflatten_weights,
    flatten,
    map_rows,
    map_windows,
)
from marketflow.models.optimizer import Batch

HIDDEN_UNITS = (64, 32)


def tensor_shapes(
    window_len: int, hidden_units: tuple[int, ...] = HIDDEN_UNITS
) -> dict[str, Shape]:
    """Return the tensor shapes by name, in storage order. The input state is a price window plus one forecast."""
    shapes: dict[str, Shape] = {}
    for layer, (n_inputs, n_outputs) in enumerate(
        pairwise([window_len + 1, *hidden_units, len(ACTIONS)]), 1
    ):
        shapes |= {
            f"weights{layer}": (n_inputs, n_outputs),
            f"bias{layer}": (n_outputs,),
        }
    return shapes


@dataclass(frozen=True, eq=False)
class QNetwork:
    """Estimates the three Q-values for a state in price units. ``weights`` holds all tensors as one flat vector."""

    window_len: int
    hidden_units: tuple[int, ...]
    weights: np.ndarray

    @property
    def state_len(self) -> int:
        """Length of the state vector."""
        return self.window_len + 1

    @classmethod
    def untrained(
        cls,
        window_len: int,
        hidden_units: tuple[int, ...] = HIDDEN_UNITS,
        seed: int = SEED,
    ) -> QNetwork:
        """Create a network with each layer's weights and biases drawn uniformly from +/- ``1 / sqrt(fan_in)``."""
        rng = np.random.default_rng(seed)
        matrix_shapes = [
            shape
            for shape in tensor_shapes(window_len, hidden_units).values()
            if len(shape) == 2
        ]
        layers = [
            rng.uniform(-1, 1, (fan_in + 1) * fan_out) / math.sqrt(fan_in)
            for fan_in, fan_out in matrix_shapes
        ]
        return cls(window_len, hidden_units, np.concatenate(layers))

    @classmethod
    def from_tensors(
        cls, window_len: int, tensors: Mapping[str, np.ndarray]
    ) -> QNetwork:
        """Build a network from named tensors, as returned by ``tensors()``."""
        hidden_units = tuple(
            len(tensors[f"bias{layer}"]) for layer in range(1, len(tensors) // 2)
        )
        return cls(
            window_len,
            hidden_units,
            flatten(tensors, tensor_shapes(window_len, hidden_units)),
        )

    def tensors(self) -> dict[str, np.ndarray]:
        """Return the weight and bias tensors by name."""
        return unflatten_weights(
            self.weights, tensor_shapes(self.window_len, self.hidden_units)
        )

    def action_values(self, state: ColumnOrName) -> Column:
        """Return an array of Q-values for each state, or null if the state has the wrong length."""
        return map_rows(self.evaluate, state, self.state_len)

    def best_action(self, state: ColumnOrName) -> Column:
        """Return the code of the action with the highest Q-value."""
        return greedy_action(self.action_values(state))

    def best_action_along(
        self, prices: ColumnOrName, forecasts: ColumnOrName
    ) -> Column:
        """Return the greedy action for each sliding window of a price array, given one forecast per window."""

        def select_actions(windows: np.ndarray, predictions: np.ndarray) -> np.ndarray:
            return self.evaluate(np.column_stack([windows, predictions])).argmax(axis=1)

        return map_windows(select_actions, prices, self.window_len, forecasts).cast(
            "ARRAY<INT>"
        )

    def evaluate(self, inputs: np.ndarray) -> np.ndarray:
        """Run a forward pass on a matrix of states and return the Q-values for each row."""
        *hidden_layers, (output_matrix, output_bias) = batched(
            self.tensors().values(), 2
        )
        for matrix, bias in hidden_layers:
            inputs = np.maximum(inputs @ matrix + bias, 0.0)
        return inputs @ output_matrix + output_bias

    def loss_and_gradient(
        self, states: np.ndarray, actions: np.ndarray, targets: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return a batch's mean ``td_loss`` against fixed targets, and its gradient with respect to ``weights``."""
        [loss], [gradient] = Backpropagation(self, self.weights[None], len(actions))(
            [(states, actions, targets)]
        )
        return loss, gradient


class Backpropagation:
    """Computes ``loss_and_gradient`` for network replicas, one per row of ``weights``, which callers update in place.

    Batches are small enough that NumPy call overhead dominates, so all buffers are preallocated. Each bias is stored
    right after its weight matrix and is treated as an extra matrix row with a constant input of 1.
    """

    def __init__(self, network: QNetwork, weights: np.ndarray, batch_size: int) -> None:
        sizes = [network.state_len, *network.hidden_units, len(ACTIONS)]
        n_replicas = len(weights)
        shapes = {
            str(layer): (n_inputs + 1, n_outputs)
            for layer, (n_inputs, n_outputs) in enumerate(pairwise(sizes))
        }

        def allocate(n_rows: int) -> np.ndarray:
            # Rows are the outermost axis, so all rows except the constant bias input are contiguous across replicas.
            return aligned_zeros((n_rows, n_replicas, batch_size), weights.dtype)

        self._gradients = aligned_zeros(weights.shape, weights.dtype)
        matrices, gradients = (
            unflatten_weights(flat, shapes).values()
            for flat in (weights, self._gradients)
        )
        inputs = [allocate(size + 1) for size in sizes]
        deltas = [allocate(size) for size in sizes]
        for values in inputs:
            values[-1] = 1
        self._states = inputs[0][:-1].transpose(1, 2, 0)
        self._values = inputs[-1][:-1]
        self._errors = deltas[-1]
        self._hidden = [
            (values[:-1], delta, allocate(len(delta)))
            for values, delta in zip(inputs[1:-1], deltas[1:])
        ]
        inputs, deltas = (
            [values.swapaxes(0, 1) for values in buffers]
            for buffers in (inputs, deltas)
        )
        self._forward = [
            (matrix.mT, x_in, x_out[:, :-1])
            for matrix, x_in, x_out in zip(matrices, inputs, inputs[1:])
        ]
        self._backward = [
            (w[:, :-1], d_out, d_in)
            for w, d_in, d_out in zip(matrices, deltas, deltas[1:])
        ][1:]
        self._by_weights = [
            (x_in, d_out.mT, gradient)
            for x_in, d_out, gradient in zip(inputs, deltas[1:], gradients)
        ]
        self._one_hot = np.eye(len(ACTIONS), dtype=weights.dtype)

    def __call__(self, batches: Sequence[Batch]) -> tuple[list[float], np.ndarray]:
        states, actions, targets = zip(*batches)
        for replica, batch_states in enumerate(states):
            self._states[replica] = batch_states
        for matmul_args, (activations, _, zeros) in zip(self._forward, self._hidden):
            np.matmul(*matmul_args)
            np.maximum(activations, zeros, out=activations)
        np.matmul(*self._forward[-1])
        errors = np.subtract(self._values, np.array(targets), out=self._errors)
        errors *= self._one_hot.take(np.array(actions), axis=1)
        replica_errors = errors.swapaxes(0, 1).reshape(len(batches), -1)
        n_values = replica_errors.shape[1]
        losses = [
            total / n_values
            for total in np.vecdot(replica_errors, replica_errors).tolist()
        ]

        errors *= 2 / n_values
        for matmul_args, (activations, delta, zeros) in zip(
            reversed(self._backward), reversed(self._hidden)
        ):
            np.matmul(*matmul_args)
            delta *= activations > zeros
        for matmul_args in self._by_weights:
            np.matmul(*matmul_args)
        return losses, self._gradients


def best_actions(policies: Sequence[QNetwork], state: ColumnOrName) -> Column:
    """Return an array with each policy's greedy action, sending the states to the Python worker only once."""

    def select_actions(states: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [policy.evaluate(states).argmax(axis=1) for policy in policies]
        ).astype(float)

    return map_rows(select_actions, state, policies[0].state_len).cast("ARRAY<INT>")
