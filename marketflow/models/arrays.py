"""Conversions between Spark array columns and NumPy matrices."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from marketflow.functions.columns import ColumnOrName

Shape = tuple[int, ...]

_SCRATCH_BYTES = 30 * 2**20
_CACHE_LINE_BYTES = 64
_WINDOW_BATCH_SIZE = 8_192


def as_matrix(list_array: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert Arrow lists of ``width`` doubles to a matrix with one row per list."""
    return pc.list_flatten(list_array).to_numpy(zero_copy_only=False).reshape(-1, width)


def map_rows(
    func: Callable[[np.ndarray], np.ndarray], col: ColumnOrName, width: int
) -> Column:
    """Apply a matrix-to-matrix function to an array column, one Arrow batch at a time.

    The result is null where the array is null or its length is not ``width``.
    """

    def map_batch(batch: pa.Array) -> pa.Array:
        is_valid = pc.fill_null(pc.equal(pc.list_value_length(batch), width), False)
        outputs = func(as_matrix(batch.filter(is_valid), width))
        offsets = (
            np.concatenate([[0], np.cumsum(is_valid.to_numpy(zero_copy_only=False))])
            * outputs.shape[1]
        )
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), outputs.ravel(), mask=pc.invert(is_valid)
        )

    return F.arrow_udf(map_batch, ArrayType(DoubleType()))(col)


def map_windows(
    func: Callable[..., np.ndarray],
    col: ColumnOrName,
    width: int,
    *extra_cols: ColumnOrName,
) -> Column:
    """Apply a matrix-to-vector function to all sliding windows of arrays with at least ``width`` values.

    Each value is serialized to Python once, rather than once per window. The arrays in ``extra_cols`` hold one
    value per window, and are passed to ``func`` as additional vectors.
    """

    def map_batch(batch: pa.Array, *extras: pa.Array) -> pa.Array:
        values, *vectors = (
            pc.list_flatten(arrays).to_numpy(zero_copy_only=False)
            for arrays in (batch, *extras)
        )
        n_windows = pc.list_value_length(batch).to_numpy() - (width - 1)
        starts = np.arange(n_windows.sum()) + np.repeat(
            np.arange(len(batch)) * (width - 1), n_windows
        )
        outputs = np.empty(len(starts))
        for offset in range(0, len(starts), _WINDOW_BATCH_SIZE):
            chunk = slice(offset, offset + _WINDOW_BATCH_SIZE)
            outputs[chunk] = func(
                sliding_window_view(values, width)[starts[chunk]],
                *(vec[chunk] for vec in vectors),
            )
        return pa.ListArray.from_arrays(
            np.concatenate([[0], np.cumsum(n_windows)]).astype(np.int32), outputs
        )

    return F.arrow_udf(map_batch, ArrayType(DoubleType()))(col, *extra_cols)


def keep_scratch_memory() -> None:
    """Allocate and free a large block so that the allocator reuses the memory of temporary arrays.

    Until it has freed a larger block, glibc returns freed memory to the OS and page-faults it back in
    for the next batch. That accounts for about a quarter of training time.
    """
    np.empty(_SCRATCH_BYTES, np.uint8)


def aligned_zeros(shape: Shape, dtype: np.dtype | type) -> np.ndarray:
    """Allocate cache-line-aligned zeros. With NumPy's default alignment, SIMD loads can straddle two cache lines."""
    n_bytes = math.prod(shape) * np.dtype(dtype).itemsize
    buffer = np.zeros(n_bytes + _CACHE_LINE_BYTES, np.uint8)
    start = -buffer.ctypes.data % _CACHE_LINE_BYTES
    return buffer[start : start + n_bytes].view(dtype).reshape(shape)


def unflatten_weights(
    flat: np.ndarray, shapes: Mapping[str, Shape]
) -> dict[str, np.ndarray]:
    """View a flat weight vector, or each row of a weight matrix, as consecutive row-major tensors."""
    tensors, start = {}, 0
    for name, shape in shapes.items():
        tensors[name] = flat[..., start : (start := start + math.prod(shape))].reshape(
            *flat.shape[:-1], *shape
        )
    return tensors


def flatten(
    tensors: Mapping[str, np.ndarray], shapes: Mapping[str, Shape]
) -> np.ndarray:
    """Flatten tensors into one vector, inverting ``unflatten_weights``. Raises unless they match ``shapes`` exactly."""
    actual_shapes = {name: tensor.shape for name, tensor in tensors.items()}
    if actual_shapes != dict(shapes):
        raise ValueError(f"expected the tensors {dict(shapes)}, found {actual_shapes}")
    return np.concatenate([tensors[name].ravel() for name in shapes])
