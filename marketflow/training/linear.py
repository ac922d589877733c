"""Single-pass, closed-form training of the linear forecaster."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketflow.models.arrays import as_matrix
from marketflow.models.linear import LinearForecaster

RIDGE_PENALTY = 0.01


def fit_linear(
    examples: DataFrame, window_len: int, penalty: float = RIDGE_PENALTY
) -> tuple[LinearForecaster, int] | None:
    """Fit a ridge regression of ``label`` on ``history``. Return the model and example count, or None for empty input.

    Minimises the sum of squared errors plus ``penalty`` times the sum of squared lag weights. Each task
    computes a partial Gram matrix of (1, lags, label); only the small aggregated matrix is collected.
    """
    dim = window_len + 2

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((dim, dim))
        for batch in batches:
            lags = as_matrix(batch["history"], window_len)[:, ::-1]
            augmented = np.column_stack(
                [np.ones(len(lags)), lags, batch["label"].to_numpy()]
            )
            gram += augmented.T @ augmented
        yield pa.record_batch({"cell": np.arange(dim * dim), "product": gram.ravel()})

    partial_sums = examples.select("history", "label").mapInArrow(
        compute_partial_gram, "cell BIGINT, product DOUBLE"
    )
    totals = (
        partial_sums.groupBy("cell")
        .agg(F.sum("product").alias("product"))
        .toArrow()
        .sort_by("cell")
    )
    if not totals.num_rows or not totals["product"][0].as_py():
        return None
    gram = totals["product"].to_numpy().reshape(dim, dim)
    ridge = np.diag([0.0] + [penalty] * window_len)
    return LinearForecaster(
        np.linalg.solve(gram[:-1, :-1] + ridge, gram[:-1, -1])
    ), int(gram[0, 0])
