"""Text batches stored as flat byte arrays for vectorized processing within a task."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketflow.session import arrow_schema

# Target amount of text that a task processes at a time. Texts are never split, so a single long text may exceed it.
BATCH_BYTES = 1 << 20

_ALL_BITS = np.uint64(2**64 - 1)
_LONG_SPAN = 64


@dataclass(frozen=True)
class Spans:
    """Byte ranges ``[start, end)`` in a batch. The spans of text ``i`` are at indices ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def lengths(self) -> np.ndarray:
        return self.ends - self.starts


@dataclass(frozen=True)
class TextBatch:
    """Texts concatenated in one buffer: text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> TextBatch:
        """Build a batch from a string or binary column, treating nulls as empty texts."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def to_arrow(self) -> pa.Array:
        """Convert the texts to an Arrow binary array."""
        buffers = [
            None,
            pa.py_buffer(self.bounds.astype(np.int64)),
            pa.py_buffer(np.ascontiguousarray(self.data)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def runs(self, labels: np.ndarray) -> Spans:
        """Return the maximal runs of the same non-zero label within each text, given one label per byte."""
        is_boundary = np.ones(len(labels) + 1, bool)
        np.not_equal(labels[1:], labels[:-1], out=is_boundary[1:-1])
        is_boundary[self.bounds] = True
        run_bounds = np.flatnonzero(is_boundary)
        nonzero_runs = np.flatnonzero(labels[run_bounds[:-1]])
        starts = run_bounds[nonzero_runs]
        return Spans(
            starts, run_bounds[nonzero_runs + 1], np.searchsorted(starts, self.bounds)
        )

    def words(self) -> Spans:
        """Return word spans, splitting on spaces, tabs, line feeds, vertical tabs, form feeds and carriage returns."""
        return self.runs((self.data != 32) & (self.data - np.uint8(9) > 4))

    def classify(self, lookup_table: np.ndarray) -> np.ndarray:
        """Label each byte with the ``lookup_table`` entry for the code point it belongs to."""
        labels = lookup_table[:256].take(self.data)
        non_ascii_idx = np.flatnonzero(self.data >= 0x80)
        encoded = self.data[non_ascii_idx]
        labels[non_ascii_idx] = lookup_table[code_points(encoded.tobytes().decode())][
            np.cumsum(encoded >= 0xC0) - 1
        ]
        return labels

    def excerpts(self, starts: np.ndarray, ends: np.ndarray) -> TextBatch:
        """Extract the given byte ranges into a new batch with one text per range."""
        return TextBatch(
            self.data[ranges(starts, ends - starts)], counts_to_bounds(ends - starts)
        )

    def spaced(self, spans: Spans) -> tuple[bytes, Spans]:
        """Concatenate the spans with a space after each, and return the bytes and the spans' new positions."""
        offsets = counts_to_bounds(spans.lengths + 1)
        joined = self.data.take(ranges(spans.starts, spans.lengths + 1), mode="clip")
        joined[offsets[1:] - 1] = 32
        return joined.tobytes(), Spans(offsets[:-1], offsets[1:] - 1, spans.bounds)

    def strings(self, width: int) -> np.ndarray:
        """Return a sliding window of ``width`` raw bytes at every position, zero-padded at the end of the batch."""
        padded = np.concatenate([self.data, np.zeros(width, np.uint8)])
        return np.ndarray(len(self.data), f"V{width}", padded, strides=(1,))

    def fingerprints(self, spans: Spans) -> np.ndarray:
        """Compute a 64-bit hash of the bytes of each span."""
        blocks = self.strings(8).view("<u8")
        lengths = spans.lengths
        hashes = mix64(lengths.astype(np.uint64))
        pending_idx = np.arange(len(spans))
        for offset in range(0, _LONG_SPAN, 8):
            n_remaining = lengths[pending_idx] - offset
            mask = _ALL_BITS >> (8 * np.maximum(8 - n_remaining, 0)).astype(np.uint64)
            hashes[pending_idx] = mix64(
                hashes[pending_idx]
                ^ (blocks[spans.starts[pending_idx] + offset] & mask)
            )
            pending_idx = pending_idx[n_remaining > 8]
        for span_idx in pending_idx:
            hashes[span_idx] = xxhash.xxh3_64_intdigest(
                self.data[spans.starts[span_idx] : spans.ends[span_idx]]
            )
        return hashes


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit values."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def sequence_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash every sliding window of ``length`` values by repeatedly combining two possibly overlapping halves."""
    covered = 1
    while covered < length:
        step = min(covered, length - covered)
        hashes = mix64(hashes[:-step] * np.uint64(3) + hashes[step:])
        covered += step
    return hashes


def counts_to_bounds(counts: np.ndarray) -> np.ndarray:
    """Convert consecutive group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def bounds_to_group_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the group index of each element, given the group bounds."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + count)`` for each pair of start and count."""
    bounds = counts_to_bounds(counts)
    return np.repeat(starts - bounds[:-1], counts) + np.arange(bounds[-1])


def window_starts(bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and group index of every window of ``length`` elements that fits within one group."""
    counts = np.maximum(np.diff(bounds) - length + 1, 0)
    return ranges(bounds[:-1], counts), np.repeat(np.arange(len(counts)), counts)


def group_bounds(*keys: np.ndarray) -> np.ndarray:
    """Return the bounds of the runs of consecutive elements that are equal in all ``keys``."""
    is_boundary = np.zeros(len(keys[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for key in keys:
        is_boundary[1:-1] |= key[1:] != key[:-1]
    return np.flatnonzero(is_boundary)


def iter_slices(data: bytes, starts: np.ndarray, ends: np.ndarray) -> Iterator[bytes]:
    """Iterate over ``data[start:end]`` for each pair of start and end."""
    return map(data.__getitem__, map(slice, starts.tolist(), ends.tolist()))


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code points of a string."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def all_characters() -> np.ndarray:
    """Return every code point as a one-character string, for building ``TextBatch.classify`` lookup tables."""
    return np.arange(0x110000, dtype=np.uint32).view("U1")


def to_list_array(bounds: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow list array from ``values``, using ``bounds`` as the list offsets."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing invalid UTF-8 sequences with U+FFFD."""
    return documents.select(
        F.col("doc_id").cast("long"),
        F.make_valid_utf8(F.col("text").cast("string")).alias("text"),
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks with about ``BATCH_BYTES`` in ``column``."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        chunk_bounds = group_bounds(np.cumsum(sizes, dtype=np.int64) // BATCH_BYTES)
        for start, end in zip(chunk_bounds, chunk_bounds[1:]):
            yield batch.slice(start, end - start)


def to_record_batch(columns: Sequence[object], schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from Arrow arrays, NumPy arrays or lists, cast to the exact types of ``schema``."""
    arrays = [
        (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def map_texts(
    df: DataFrame, batch_fn: Callable[[pa.RecordBatch], Sequence[object]], schema: str
) -> DataFrame:
    """Map ``batch_fn`` over small batches of ``df`` without a shuffle. It must return the columns of ``schema``."""
    output_schema = arrow_schema(schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            yield to_record_batch(batch_fn(batch), output_schema)

    return df.mapInArrow(map_partition, schema)
