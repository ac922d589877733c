"""Linear forecaster, a lightweight alternative to the LSTM."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from marketflow.models.arrays import Shape, unflatten_weights, flatten


def _tensor_shapes(window_len: int) -> dict[str, Shape]:
    return {"intercept": (1,), "lag_weights": (window_len,)}


@dataclass(frozen=True, eq=False)
class LinearForecaster:
    """Autoregressive model: ``weights[0]`` is the intercept and ``weights[k]`` multiplies the scaled price at lag k."""

    weights: np.ndarray

    @property
    def window_len(self) -> int:
        """The number of lags."""
        return len(self.weights) - 1

    @classmethod
    def from_tensors(
        cls, window_len: int, tensors: Mapping[str, np.ndarray]
    ) -> LinearForecaster:
        """Build a forecaster from named tensors, as returned by ``tensors()``."""
        return cls(flatten(tensors, _tensor_shapes(window_len)))

    def tensors(self) -> dict[str, np.ndarray]:
        """Return the weights as named tensors."""
        return unflatten_weights(self.weights, _tensor_shapes(self.window_len))

    def predict(self, scaled_history: Column) -> Column:
        """Forecast from a column of windows without a Python UDF. Returns null for incomplete windows."""
        intercept, *lag_weights = self.weights.tolist()
        terms = F.zip_with(
            scaled_history,
            F.lit(lag_weights[::-1]),
            lambda price, weight: price * weight,
        )
        return F.aggregate(terms, F.lit(intercept), lambda acc, term: acc + term)
