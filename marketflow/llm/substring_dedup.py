"""Word-level exact substring deduplication with a count-min sketch prefilter.

The first pass counts every word window in a count-min sketch. A single sketch for a large corpus would not fit on
one machine, so it is hash-partitioned into shards. Each text batch sends every shard a sparse update (a four-byte
hash per window), which the shard merges into its counters. The sketch never undercounts, so there are no false
negatives. The second pass groups only the windows counted at least twice, keyed by a 128-bit digest of their words.
"""

from __future__ import annotations

from functools import partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from marketflow.llm.repeats import (
    CrossDocumentDuplicateReducer,
    ShuffleBlock,
    ShuffleBlocks,
    Shards,
    build_corpus,
    get_document_keys,
    is_outside,
    concat_records,
    occurrence_dtype,
    flatten_ranges,
    make_records,
    with_ranges,
)
from marketflow.llm.staging import compact_and_checkpoint
from marketflow.llm.texts import (
    Spans,
    TextBatch,
    counts_to_bounds,
    group_bounds,
    to_list_array,
    map_texts,
    mix64,
    ranges,
    sequence_hashes,
    iter_slices,
    window_starts,
)

_SKETCH_DTYPE = occurrence_dtype("<u4")
_DIGEST_DTYPE = occurrence_dtype("S16")
_BATCH_RECORDS = 1 << 18

_RESULT_SCHEMA = """
    doc_id BIGINT, text STRING, n_words BIGINT, n_removed BIGINT, removed ARRAY<STRUCT<start: INT, end: INT>>"""


class CountMinSketch:
    """A sketch of ``depth`` rows by ``width`` counters. Counters saturate at 2, which is enough to detect duplicates."""

    def __init__(self, width: int, depth: int) -> None:
        self._counters = np.zeros((depth, width), np.uint8)

    def merge(self, keys: np.ndarray) -> None:
        """Merge a sparse sketch, given as an array with one key per occurrence."""
        for counters, buckets in zip(self._counters, self._cells(keys)):
            buckets, counts = np.unique(buckets, return_counts=True)
            counters[buckets] = np.minimum(counters[buckets] + counts, 2)

    def estimate(self, keys: np.ndarray) -> np.ndarray:
        """Estimate the count of each key, capped at 2. May overestimate, but never underestimates."""
        return np.minimum.reduce(
            [
                counters.take(buckets)
                for counters, buckets in zip(self._counters, self._cells(keys))
            ]
        )

    def _cells(self, keys: np.ndarray) -> list[np.ndarray]:
        depth, width = self._counters.shape
        base_hash, stride = (
            mix64(keys.astype(np.uint64) + np.uint64(1))
            .view(np.uint32)
            .reshape(-1, 2)
            .T
        )
        return [
            (base_hash + np.uint32(row) * stride) % np.uint32(width)
            for row in range(depth)
        ]


def remove_repeated_windows(
    documents: DataFrame,
    window_words: int = 50,
    counters_per_byte: float = 1.0,
    depth: int = 4,
    shard_bytes: int = 8 << 20,
) -> DataFrame:
    """Remove every window of ``window_words`` words that also occurs in a document with a smaller id.

    Returns one row per input row: ``doc_id``; ``text``, the retained words joined by single spaces; ``n_words``;
    ``n_removed``; and ``removed``, the maximal ranges of removed words (zero-based, end-exclusive). Words are split
    on ASCII whitespace and compared exactly. Windows are matched against the original input. Null text is treated
    as empty. Duplicates within the same id are ignored, and rows with a null id are excluded from matching and
    retain all their words.

    The sketch has ``depth`` rows, each with ``counters_per_byte`` counters per byte of text. A smaller sketch
    increases runtime but does not affect the result.
    """
    corpus = build_corpus(documents)
    shards = Shards.for_corpus(corpus, shard_bytes)
    width = max(int(shards.text_bytes * counters_per_byte), 1)

    sketches = shards.scatter(corpus, partial(_sketch_windows, window=window_words))
    candidates = shards.reduce(
        sketches, _SKETCH_DTYPE, _BATCH_RECORDS, lambda: _SketchReducer(width, depth)
    )
    candidate_ranges = compact_and_checkpoint(shards.gather_ranges(candidates))

    digests = shards.scatter(
        with_ranges(corpus, candidate_ranges),
        partial(_digest_windows, window=window_words),
    )
    duplicates = shards.reduce(
        digests,
        _DIGEST_DTYPE,
        _BATCH_RECORDS,
        partial(_make_window_reducer, window_words),
    )
    return map_texts(
        with_ranges(corpus, shards.gather_ranges(duplicates)),
        _remove_word_ranges,
        _RESULT_SCHEMA,
    )


def _sketch_windows(batch: pa.RecordBatch, window: int) -> ShuffleBlocks:
    """Yield a batch's sparse sketch. Occurrences of a window beyond the second are emitted directly as candidates."""
    texts = TextBatch.of(batch["text"])
    words = texts.words()
    first_word, text_idx = window_starts(words.bounds, window)
    hashes = sequence_hashes(texts.fingerprints(words), window)[first_word]
    offsets = first_word - words.bounds[text_idx]
    windows = make_records(
        _SKETCH_DTYPE,
        hashes.astype(np.uint32),
        get_document_keys(batch).take(text_idx),
        offsets,
    )

    order = np.argsort(hashes)
    bounds = group_bounds(hashes[order])
    is_counted = np.ones(len(windows), bool)
    is_counted[order[ranges(bounds[:-1] + 2, np.maximum(np.diff(bounds) - 2, 0))]] = (
        False
    )
    local_candidates = windows.compress(~is_counted)
    yield ShuffleBlock.of_ranges(
        local_candidates["document"], local_candidates["start"], 1
    )
    yield ShuffleBlock(windows.compress(is_counted), hashes[is_counted])


class _SketchReducer:
    """Merges the per-batch sketches for one shard and emits candidate duplicate windows.

    Counters never decrease, so a window is emitted as soon as it is a candidate, and buffered windows are distinct.
    """

    def __init__(self, width: int, depth: int) -> None:
        self._sketch = CountMinSketch(width, depth)
        self._held: list[np.ndarray] = []

    def add(self, records: np.ndarray) -> ShuffleBlocks:
        self._sketch.merge(records["key"])
        yield from self._release([records])

    def finish(self) -> ShuffleBlocks:
        buffered, self._held = self._held, []
        yield from self._release(buffered)

    def _release(self, batches: list[np.ndarray]) -> ShuffleBlocks:
        candidate_batches = []
        while batches:
            windows = batches.pop()
            is_candidate = self._sketch.estimate(windows["key"]) > 1
            self._held.append(windows.compress(~is_candidate))
            candidate_batches.append(windows.compress(is_candidate))
        candidates = concat_records(candidate_batches, _SKETCH_DTYPE)
        yield ShuffleBlock.of_ranges(candidates["document"], candidates["start"], 1)


def _make_window_reducer(window: int) -> CrossDocumentDuplicateReducer:
    return CrossDocumentDuplicateReducer(_DIGEST_DTYPE, lambda _: window)


def _digest_windows(batch: pa.RecordBatch, window: int) -> ShuffleBlocks:
    """Yield digests of a batch's candidate windows, resolving cross-document duplicates within the batch map-side."""
    batch = batch.filter(batch["ranges"].is_valid())
    texts = TextBatch.of(batch["text"])
    joined, words = texts.spaced(texts.words())
    row_idx, starts, ends = flatten_ranges(batch)
    text_idx = np.repeat(row_idx, ends - starts)
    offsets = ranges(starts, ends - starts)
    first_word = words.bounds[text_idx] + offsets
    passages = iter_slices(
        joined, words.starts[first_word], words.ends[first_word + window - 1]
    )
    digests = np.frombuffer(
        b"".join([sha256(passage).digest() for passage in passages]), "S16"
    )[::2]

    combiner = _make_window_reducer(window)
    yield from combiner.add(
        make_records(
            _DIGEST_DTYPE, digests, get_document_keys(batch).take(text_idx), offsets
        )
    )
    yield ShuffleBlock(
        combiner.owned, combiner.owned["key"].copy().view(np.uint64)[1::2]
    )


def _remove_word_ranges(batch: pa.RecordBatch) -> list[object]:
    texts = TextBatch.of(batch["text"])
    words = texts.words()
    row_idx, starts, ends = flatten_ranges(batch)
    n_words = np.diff(words.bounds)
    n_removed = np.bincount(row_idx, ends - starts, len(batch)).astype(np.int64)
    keep_mask = is_outside(
        len(words), words.bounds[row_idx] + starts, words.bounds[row_idx] + ends
    )
    joined, retained_words = texts.spaced(
        Spans(
            words.starts[keep_mask],
            words.ends[keep_mask],
            counts_to_bounds(n_words - n_removed),
        )
    )
    text_bounds = np.append(retained_words.starts, len(joined))[retained_words.bounds]
    deduped_texts = list(
        iter_slices(
            joined, text_bounds[:-1], np.maximum(text_bounds[1:] - 1, text_bounds[:-1])
        )
    )
    removed = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    return [
        batch["doc_id"],
        deduped_texts,
        n_words,
        n_removed,
        to_list_array(np.searchsorted(row_idx, range(len(batch) + 1)), removed),
    ]
