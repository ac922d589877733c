"""Recurrent forecaster with two stacked LSTM layers and one linear output.

Arrays are laid out as (time, feature, example), which keeps each gate's block contiguous. Stored weights
use the gate order input (i), forget (f), candidate (g), output (o).
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column

from marketflow.functions.draws import SEED
from marketflow.models.arrays import (
    Shape,
    aligned_zeros,
    unflatten_weights,
    flatten,
    keep_scratch_memory,
    map_rows,
    map_windows,
)
from marketflow.models.optimizer import Batch

UNITS = 64

# Number of gate activations per inference batch, sized to fit in a CPU core's cache.
_CACHED_GATES = 16_384
# Up to this many multiplications, BLAS on recent CPUs runs a matmul without first packing its operands.
_MAX_DIRECT_MATMUL_SIZE = 1_000_000

# sigmoid(z) = 1 / (1 + 2 ** (_SIGMOID_POWER * z)), and tanh(z) = 1 - 2 / (1 + 2 ** (_TANH_POWER * z)).
# In double precision, exp2 costs a third to a half as much as tanh.
_SIGMOID_POWER = -1 / math.log(2)
_TANH_POWER = 2 / math.log(2)


def tensor_shapes(units: int) -> dict[str, Shape]:
    """Return the shapes of the network's tensors, in storage order."""
    gates = 4 * units
    return {
        "kernel1": (1, gates),
        "recurrent1": (units, gates),
        "bias1": (gates,),
        "kernel2": (units, gates),
        "recurrent2": (units, gates),
        "bias2": (gates,),
        "dense_weights": (units, 1),
        "dense_bias": (1,),
    }


@dataclass(frozen=True, eq=False)
class LstmForecaster:
    """Predicts the next scaled price from the previous ``window_len``. ``weights`` holds all tensors as one vector."""

    window_len: int
    units: int
    weights: np.ndarray

    @classmethod
    def untrained(
        cls, window_len: int, units: int = UNITS, seed: int = SEED
    ) -> LstmForecaster:
        """Initialize a model with Glorot input weights, orthogonal recurrent weights and a forget gate bias of 1."""
        rng = np.random.default_rng(seed)
        shapes = tensor_shapes(units)
        tensors = {name: np.zeros(shape) for name, shape in shapes.items()}
        for name in ("kernel1", "kernel2", "dense_weights"):
            tensors[name] = rng.uniform(-1, 1, shapes[name]) * math.sqrt(
                6 / sum(shapes[name])
            )
        for layer in (1, 2):
            tensors[f"recurrent{layer}"] = np.linalg.qr(
                rng.normal(size=(4 * units, units))
            ).Q.T
            tensors[f"bias{layer}"][units : 2 * units] = 1.0
        return cls.from_tensors(window_len, tensors)

    @classmethod
    def from_tensors(
        cls, window_len: int, tensors: Mapping[str, np.ndarray]
    ) -> LstmForecaster:
        """Build a forecaster from named tensors, as returned by ``tensors()``."""
        units = len(tensors["dense_weights"])
        return cls(window_len, units, flatten(tensors, tensor_shapes(units)))

    def tensors(self) -> dict[str, np.ndarray]:
        """Return the weights as named tensors."""
        return unflatten_weights(self.weights, tensor_shapes(self.units))

    def predict(self, scaled_history: Column) -> Column:
        """Forecast from a column of windows. Returns null for incomplete windows."""
        return map_rows(
            lambda windows: self.forecast(windows)[:, None],
            scaled_history,
            self.window_len,
        )[0]

    def predict_along(self, scaled_prices: Column) -> Column:
        """Forecast from every sliding window in an array column of at least ``window_len`` consecutive prices."""
        return map_windows(self.forecast, scaled_prices, self.window_len)

    def forecast(self, windows: np.ndarray) -> np.ndarray:
        """Return the forecast for each row of a matrix of windows, without dropout."""
        keep_scratch_memory()
        *layers, dense = _split_layers(self.weights, self.units)
        lower, upper = (
            _split_gates(layer, _SIGMOID_POWER, _TANH_POWER) for layer in layers
        )
        forecasts = np.empty(len(windows))
        batch_size = max(1, _CACHED_GATES // (4 * self.units))
        for start in range(0, len(windows), batch_size):
            last_hidden = _last_outputs(
                lower, upper, windows[start : start + batch_size]
            )
            forecasts[start : start + batch_size] = dense[:-1] @ last_hidden + dense[-1]
        return forecasts

    def dropout_draws(self, n_examples: int, rng: np.random.Generator) -> np.ndarray:
        """Sample uniform dropout noise for every time step of the lower layer and the last step of the upper layer."""
        return rng.random((self.window_len + 1, self.units, n_examples), np.float32)

    def loss_and_gradient(
        self,
        windows: np.ndarray,
        labels: np.ndarray,
        dropout: float,
        rng: np.random.Generator,
    ) -> tuple[float, np.ndarray]:
        """Return a batch's mean squared error and its gradient w.r.t. ``weights``, with dropout after each layer."""
        objective = BackpropThroughTime(self, dropout, self.weights[None], len(windows))
        [loss], [gradient] = objective(
            [(windows, labels, self.dropout_draws(len(windows), rng))]
        )
        return loss, gradient


def _split_layers(weights: np.ndarray, units: int) -> list[np.ndarray]:
    # A layer's kernel, recurrent weights and bias are adjacent, so they form one matrix over (x, h, 1).
    layer_shapes = {
        "lower": (units + 2, 4 * units),
        "upper": (2 * units + 1, 4 * units),
        "dense": (units + 1,),
    }
    return list(unflatten_weights(weights, layer_shapes).values())


def _split_gates(
    layer: np.ndarray, sigmoid_scale: float, candidate_scale: float = 1
) -> np.ndarray:
    """Split a layer into one scaled matrix per gate: the sigmoid gates (input, forget, output), then the candidate."""
    w_i, w_f, w_g, w_o = np.split(layer.mT, 4, axis=-2)
    matrices = aligned_zeros((*layer.shape[:-2], 4, *w_i.shape[-2:]), layer.dtype)
    np.stack([w_i, w_f, w_o, w_g], axis=-3, out=matrices)
    matrices[..., :3, :, :] *= sigmoid_scale
    matrices[..., 3, :, :] *= candidate_scale
    return matrices


def _group_gate_matrices(matrices: np.ndarray, n_examples: int) -> np.ndarray:
    """Fuse adjacent gate matrices to minimize the number of direct (unpacked) matmuls per time step."""
    group_size = next(
        (
            size
            for size in (4, 2)
            if size * matrices[0].size * n_examples <= _MAX_DIRECT_MATMUL_SIZE
        ),
        1,
    )
    return matrices.reshape(4 // group_size, -1, matrices.shape[-1])


def _last_outputs(
    lower: np.ndarray, upper: np.ndarray, windows: np.ndarray
) -> np.ndarray:
    """Return the upper layer's final hidden state per window. Only the current step is stored, so it stays in cache."""
    shape = units, n_examples = lower.shape[1], len(windows)
    lower_in, upper_in = (
        aligned_zeros((layer.shape[-1], n_examples), layer.dtype)
        for layer in (lower, upper)
    )
    lower_in[-1] = upper_in[-1] = 1
    gates, cells = (aligned_zeros((count, *shape), lower.dtype) for count in (4, 2))
    i, f, o, g = gates
    lower, upper = (_group_gate_matrices(layer, n_examples) for layer in (lower, upper))

    # Gates are stored as their denominators, and cell states are pre-scaled by _TANH_POWER.
    def run_step(
        matrices: np.ndarray, stacked: np.ndarray, cell: np.ndarray
    ) -> np.ndarray:
        np.matmul(matrices, stacked, gates.reshape(len(matrices), -1, n_examples))
        np.add(np.exp2(gates, gates), 1.0, gates)
        np.subtract(_TANH_POWER, np.divide(2 * _TANH_POWER, g, g), g)
        cell /= f
        cell += np.divide(g, i, g)
        tanh_cell = np.add(np.exp2(cell, g), 1.0, g)
        np.subtract(1.0, np.divide(2.0, tanh_cell, tanh_cell), tanh_cell)
        return np.divide(tanh_cell, o, stacked[-units - 1 : -1])

    # Overflow is safe: an infinite denominator correctly saturates the sigmoid at 0 or the tanh at 1.
    with np.errstate(over="ignore"):
        for prices in windows.T:
            lower_in[0] = prices
            upper_in[:units] = run_step(lower, lower_in, cells[0])
            run_step(upper, upper_in, cells[1])
    return upper_in[units:-1]


class BackpropThroughTime:
    """Backpropagation over fixed-size batches for model replicas, one per row of ``weights``.

    A batch holds windows, labels and ``dropout_draws``. All replicas' examples share the same arrays, so only the
    matmuls are replica-specific. Buffers are preallocated, and ``weights`` may be updated in place between calls.
    """

    def __init__(
        self,
        model: LstmForecaster,
        dropout: float,
        weights: np.ndarray,
        batch_size: int,
        dtype: type | None = None,
    ) -> None:
        self._precision = dtype or weights.dtype.type
        self._weights = weights
        self._units = model.units
        self._dropout = dropout
        shape = (model.units, len(weights), batch_size)
        self._lower = _UnrolledLayer(
            model.window_len, shape, self._precision, is_upper=False
        )
        self._upper = _UnrolledLayer(
            model.window_len, shape, self._precision, is_upper=True
        )
        self._kept = aligned_zeros((model.window_len + 1, *shape), self._precision)
        self._gradients = aligned_zeros(weights.shape, self._precision)

    def __call__(self, batches: Sequence[Batch]) -> tuple[list[float], np.ndarray]:
        dtype, dropout_mask = self._precision, self._kept
        lower, upper, dense = _split_layers(self._weights.astype(dtype), self._units)
        grad_lower, grad_upper, grad_dense = _split_layers(self._gradients, self._units)
        for replica, (windows, _, noise) in enumerate(batches):
            self._lower.inputs[:, 0, replica] = windows.T
            dropout_mask[:, :, replica] = noise >= self._dropout
        dropout_mask /= dtype(1 - self._dropout)

        np.multiply(
            self._lower.forward(lower), dropout_mask[:-1], out=self._upper.inputs
        )
        outputs = self._upper.forward(upper)[-1]
        losses = []
        grad_last_hidden = np.empty_like(outputs)
        for replica, (_, labels, _) in enumerate(batches):
            last_hidden = outputs[:, replica] * dropout_mask[-1, :, replica]
            errors = (
                dense[replica, :-1] @ last_hidden
                + dense[replica, -1]
                - labels.astype(dtype)
            )
            grad_forecast = errors * (2 / len(errors))
            grad_last_hidden[:, replica] = dense[replica, :-1, None] * grad_forecast
            grad_dense[replica, :-1], grad_dense[replica, -1] = (
                last_hidden @ grad_forecast,
                grad_forecast.sum(),
            )
            losses.append(float(np.mean(errors * errors)))

        self._upper.backward(upper, grad_upper, grad_last_hidden * dropout_mask[-1])
        self._upper.by_inputs *= dropout_mask[:-1]
        self._lower.backward(lower, grad_lower, 0, self._upper.by_inputs)
        return losses, self._gradients


class _UnrolledLayer:
    """An LSTM layer unrolled over time, with per-step outputs of ``shape`` (unit, replica, example).

    The lower layer reads one price per step. The upper layer reads the lower layer's outputs, and exposes the
    gradients w.r.t. those inputs as ``by_inputs``.
    """

    def __init__(self, n_steps: int, shape: Shape, dtype: type, is_upper: bool) -> None:
        units, n_replicas, n_examples = shape
        n_inputs, self._n_flows = (units, 2) if is_upper else (1, 1)
        n_stacked = n_inputs + units + 1
        self._stacked = aligned_zeros(
            (n_steps + 1, n_stacked, n_replicas, n_examples), dtype
        )
        self._stacked[:, -1] = 1
        self.inputs, self._outputs = (
            self._stacked[:-1, :n_inputs],
            self._stacked[1:, n_inputs:-1],
        )
        # Local derivatives per step: w.r.t. the four gates in storage order, then dh/dc and dc/dc_prev.
        self._slopes = aligned_zeros((n_steps, 6, *shape), dtype)
        self._steps = list(
            zip(
                self._stacked.swapaxes(1, 2),
                self._outputs,
                *self._slopes.swapaxes(0, 1),
            )
        )
        self._scratch = aligned_zeros((10, *shape), dtype)
        # The backward pass overwrites a step's derivatives with its gate, input and previous hidden state gradients.
        self._steps_back = [
            (
                derivs[:3],
                *derivs[3:],
                _view_per_replica(derivs[:4]),
                derivs[-self._n_flows :].swapaxes(1, 2),
            )
            for derivs in self._slopes
        ]
        self.by_inputs = self._slopes[:, 4] if is_upper else None
        self._all_stacked = aligned_zeros((n_stacked, n_steps, n_examples), dtype)
        self._all_by_gates = aligned_zeros((4 * units, n_steps, n_examples), dtype)

    def forward(self, weights: np.ndarray) -> np.ndarray:
        """Run the forward pass on ``inputs``, computing each step's derivatives while its gates are still in cache."""
        gates = self._scratch[:4]
        sigmoids = self._scratch[:3]
        complements = self._scratch[4:7]
        i, f, o, g, one_minus_i, one_minus_f, one_minus_o, cell, tanh_cell, tmp = (
            self._scratch
        )
        half, one = (np.array(value, gates.dtype) for value in (0.5, 1))
        # sigmoid(z) = tanh(z / 2) / 2 + 1 / 2, so one tanh call covers all four gates.
        matrices = _split_gates(weights, 0.5).swapaxes(0, 1)
        preactivations = gates.swapaxes(1, 2)
        cell[:] = 0
        for (
            stacked,
            hidden,
            dc_di,
            dc_df,
            dc_dg,
            dh_do,
            dh_dc,
            dc_dc_prev,
        ) in self._steps:
            np.matmul(matrices, stacked, preactivations)
            np.tanh(gates, gates)
            sigmoids *= half
            sigmoids += half
            np.subtract(one, sigmoids, complements)
            cell *= f
            np.multiply(cell, one_minus_f, dc_df)
            cell += np.multiply(i, g, tmp)
            np.multiply(tmp, one_minus_i, dc_di)
            np.multiply(o, np.tanh(cell, tanh_cell), hidden)
            np.multiply(hidden, one_minus_o, dh_do)
            np.multiply(i, np.subtract(one, np.square(g, tmp), tmp), dc_dg)
            np.multiply(o, np.subtract(one, np.square(tanh_cell, tmp), tmp), dh_dc)
            dc_dc_prev[:] = f
        return self._outputs

    def backward(
        self,
        weights: np.ndarray,
        grad_weights: np.ndarray,
        grad_last_hidden: np.ndarray | float,
        grad_outputs: np.ndarray | None = None,
    ) -> None:
        """Fill ``grad_weights`` from the final and per-step output gradients. Call only once per ``forward``."""
        grad_hidden, grad_cell, tmp = self._scratch[:3]
        units, n_replicas, n_examples = tmp.shape
        n_stacked, n_gates = weights.shape[1:]
        matrices = (
            weights[:, -self._n_flows * units - 1 : -1]
            .reshape(n_replicas, -1, units, n_gates)
            .swapaxes(0, 1)
        )
        grad_hidden[:], grad_cell[:] = grad_last_hidden, 0
        for step in reversed(range(len(self._slopes))):
            (
                grad_cell_gates,
                grad_output_gate,
                dh_dc,
                dc_dc_prev,
                grad_gates,
                grad_stacked,
            ) = self._steps_back[step]
            if grad_outputs is not None:
                grad_hidden += grad_outputs[step]
            grad_cell += np.multiply(grad_hidden, dh_dc, tmp)
            grad_cell_gates *= grad_cell
            grad_output_gate *= grad_hidden
            grad_cell *= dc_dc_prev
            np.matmul(matrices, grad_gates, grad_stacked)
            grad_hidden = dc_dc_prev  # The matmul overwrote this buffer with the previous hidden state's gradient.
        all_grad_gates = self._slopes[:, :4].reshape(
            -1, n_gates, n_replicas, n_examples
        )
        for replica, grad_layer in enumerate(grad_weights):
            _gather_steps(self._stacked[:-1, :, replica], self._all_stacked)
            _gather_steps(all_grad_gates[:, :, replica], self._all_by_gates)
            np.matmul(
                self._all_stacked.reshape(n_stacked, -1),
                self._all_by_gates.reshape(n_gates, -1).T,
                grad_layer,
            )


def _gather_steps(values: np.ndarray, out: np.ndarray) -> None:
    """Transpose (time, feature, example) to (feature, time, example), copying each row of examples as one block."""
    block_dtype = np.dtype((np.void, values.shape[-1] * values.itemsize))
    out.view(block_dtype)[..., 0] = values.view(block_dtype)[..., 0].T


def _view_per_replica(values: np.ndarray) -> np.ndarray:
    """View (..., replica, example) as one (feature, example) matrix per replica."""
    return values.reshape(-1, *values.shape[-2:]).swapaxes(0, 1)
