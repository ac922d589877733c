"""Byte-level substring deduplication across documents, using log-structured suffix arrays.

1. Build a sampled suffix array for each text batch and partition it into shards by suffix prefix.
2. Each shard probes its index levels with incoming batches to find matches, and merges levels of equal size.
3. A prefix match may be shorter than a window, so the context around each matched suffix is compared
   byte for byte. Only those contexts are shuffled a second time.

Identical suffixes and contexts are deduplicated before each shuffle and again on the reduce side, so the job
scales to passages that occur in any number of documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, pairwise, starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketflow.llm.repeats import (
    NOTES,
    CrossDocumentDuplicateReducer,
    ShuffleBlock,
    ShuffleBlocks,
    Shards,
    build_corpus,
    get_document_keys,
    is_outside,
    occurrence_dtype,
    flatten_ranges,
    make_records,
    with_ranges,
)
from marketflow.llm.staging import compact_and_checkpoint
from marketflow.llm.suffix_index import (
    SuffixLevels,
    select_minimizers,
    build_suffix_array,
)
from marketflow.llm.texts import (
    BATCH_BYTES,
    Spans,
    TextBatch,
    counts_to_bounds,
    group_bounds,
    to_list_array,
    map_texts,
    ranges,
    iter_slices,
)

# Maximum number of hot prefixes sent to every task, at eight bytes each. Any others only skew their own shard.
MAX_CROWDED = 1_000_000

_CROWD_NOTE = np.dtype([("magnitude", "u1"), ("hash", "<u8")])
_CONTEXTS_AT_ONCE = 1 << 16
_WINDOWS_AT_ONCE = 1 << 17

_RESULT = """
    doc_id BIGINT, kept BINARY, n_bytes BIGINT, n_removed BIGINT, removed ARRAY<STRUCT<start: INT, end: INT>>"""


@dataclass(frozen=True)
class _DedupPlan:
    """The window length, the prefix length used to sort suffixes, and the record dtypes derived from them."""

    window: int
    depth: int
    shard_bytes: int

    @property
    def suffix(self) -> np.dtype:
        """Record dtype for a sampled suffix and the windows that selected it. The count is a float to avoid overflow."""
        return occurrence_dtype(f"S{self.depth}", ("n_windows", "u1"), ("seen", "<f4"))

    @property
    def context(self) -> np.dtype:
        """Record dtype for a run of windows, keyed by the window count followed by their bytes.

        Two runs can share a window only if they are in the same group.
        """
        return occurrence_dtype(
            f"S{1 + 2 * self.window - self.depth}", ("group", "<u4")
        )

    @property
    def crowd(self) -> float:
        """Hot prefix threshold: the suffix count at which one prefix makes up a significant share of a shard."""
        suffixes_per_shard = 2 * self.shard_bytes / (self.window - self.depth + 2)
        return max(suffixes_per_shard / 32, 8)


@dataclass(frozen=True)
class _TextSegments:
    """Text segments, each with its source document key and its offset in that document."""

    texts: TextBatch
    documents: np.ndarray
    offsets: np.ndarray

    def locate(
        self, segment_idx: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Map positions in ``texts`` to document keys and offsets."""
        return (
            self.documents.take(segment_idx),
            self.offsets[segment_idx] + positions - self.texts.bounds[segment_idx],
        )


def remove_repeated_bytes(
    documents: DataFrame,
    min_length: int = 50,
    batch_suffixes: int = 1 << 15,
    shard_bytes: int = 4 << 20,
) -> DataFrame:
    """Remove every substring of ``min_length`` bytes that also occurs in a document with a smaller id.

    Returns one row per input row: ``doc_id``; ``kept``, the remaining UTF-8 bytes, which may include partial
    characters; ``n_bytes``; ``n_removed``; and ``removed``, the maximal ranges of removed bytes (zero-based,
    end-exclusive). Substrings are matched against the original input and never span documents. Null text is treated
    as empty. Duplicates within the same id are ignored, and rows with a null id are excluded from matching and
    retain all their bytes.
    """
    corpus = build_corpus(documents)
    shards = Shards.for_corpus(corpus, shard_bytes)
    # A half-window prefix balances sample size against false positives. A suffix's window count must fit in one byte.
    plan = _DedupPlan(
        min_length, max((min_length - 1) // 2, min_length - 254, 1), shards.text_bytes
    )

    suffix_arrays = shards.scatter(corpus, partial(_index_batch, plan=plan))
    candidates = shards.reduce(
        suffix_arrays, plan.suffix, batch_suffixes, partial(_IndexReducer, plan)
    )
    candidate_ranges = compact_and_checkpoint(shards.gather_ranges(candidates))

    extract_contexts = partial(
        _extract_contexts, plan=plan, crowded=_hot_prefix_hashes(candidate_ranges)
    )
    contexts = shards.scatter(with_ranges(corpus, candidate_ranges), extract_contexts)
    duplicates = shards.reduce(
        contexts, plan.context, _CONTEXTS_AT_ONCE, partial(_ComparisonReducer, plan)
    )
    return map_texts(
        with_ranges(corpus, shards.gather_ranges(duplicates)),
        _remove_byte_ranges,
        _RESULT,
    )


def _key_hashes(keys: np.ndarray) -> np.ndarray:
    bounds = np.arange(len(keys) + 1) * keys.itemsize
    return TextBatch(keys.copy().view(np.uint8), bounds).fingerprints(
        Spans(bounds[:-1], bounds[1:], bounds)
    )


def _iter_text_segments(
    batch: pa.RecordBatch,
    rows: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    window: int,
) -> Iterator[_TextSegments]:
    """Yield the text of the windows starting in the given ranges, in bounded chunks regardless of range length."""
    n_segments = -(-(ends - starts) // BATCH_BYTES)
    rows, starts, ends = (
        np.repeat(values, n_segments) for values in (rows, starts, ends)
    )
    starts = starts + BATCH_BYTES * ranges(np.zeros_like(n_segments), n_segments)
    lengths = np.minimum(ends - starts, BATCH_BYTES) + window - 1

    texts = TextBatch.of(batch["text"])
    doc_keys = get_document_keys(batch)
    data = texts.data.tobytes()
    offsets = texts.bounds[rows] + starts
    for chunk in starmap(
        slice, pairwise(group_bounds(counts_to_bounds(lengths)[:-1] // BATCH_BYTES))
    ):
        content = np.frombuffer(
            b"".join(
                iter_slices(data, offsets[chunk], offsets[chunk] + lengths[chunk])
            ),
            np.uint8,
        )
        yield _TextSegments(
            TextBatch(content, counts_to_bounds(lengths[chunk])),
            doc_keys.take(rows[chunk]),
            starts[chunk],
        )


def _index_batch(batch: pa.RecordBatch, plan: _DedupPlan) -> ShuffleBlocks:
    """Yield the windows matched within a batch, and the batch's suffix array partitioned by prefix hash."""
    n_windows = np.maximum(
        np.diff(TextBatch.of(batch["text"]).bounds) - plan.window + 1, 0
    )
    for segments in _iter_text_segments(
        batch, np.arange(len(batch)), np.zeros_like(n_windows), n_windows, plan.window
    ):
        minimizers = select_minimizers(segments.texts, plan.window, plan.depth)
        keys = segments.texts.strings(plan.depth)[minimizers.begins].view(
            f"S{plan.depth}"
        )
        locations = segments.locate(minimizers.text, minimizers.first_window)
        entries, matched = build_suffix_array(
            make_records(
                plan.suffix, keys, *locations, minimizers.n_windows, np.ones(len(keys))
            )
        )
        yield ShuffleBlock.of_ranges(
            matched["document"], matched["start"], matched["n_windows"]
        )
        yield ShuffleBlock(entries, _key_hashes(entries["key"]))


class _IndexReducer:
    """Indexes one shard, emitting the windows of matched suffixes and, on finish, the shard's hot prefixes."""

    def __init__(self, plan: _DedupPlan) -> None:
        self._plan, self._index = plan, SuffixLevels()

    def add(self, records: np.ndarray) -> ShuffleBlocks:
        matched = self._index.add(records)
        yield ShuffleBlock.of_ranges(
            matched["document"], matched["start"], matched["n_windows"]
        )

    def finish(self) -> ShuffleBlocks:
        for level in self._index.levels.values():
            hot_entries = level.compress(level["seen"] >= self._plan.crowd)
            prefix_stats = make_records(
                _CROWD_NOTE,
                np.log2(hot_entries["seen"]),
                _key_hashes(hot_entries["key"]),
            )
            yield ShuffleBlock(prefix_stats, prefix_stats["hash"], NOTES)


def _hot_prefix_hashes(candidate_ranges: DataFrame) -> np.ndarray:
    """Return the sorted hashes of the most frequent hot prefixes, limited to at most ``MAX_CROWDED``."""
    prefix_stats = candidate_ranges.where(F.isnull("doc_id")).select("ranges")
    magnitude = F.substring("ranges", 1, 1)
    histogram = sorted(prefix_stats.groupBy(magnitude).count().collect(), reverse=True)
    top_magnitudes = [
        row[0]
        for row, total in zip(histogram, accumulate(row[1] for row in histogram))
        if total <= MAX_CROWDED
    ]
    top_stats = (
        prefix_stats.where(magnitude.isin(top_magnitudes))
        .toArrow()["ranges"]
        .combine_chunks()
    )
    return np.sort(TextBatch.of(top_stats).data.view(_CROWD_NOTE)["hash"])


def _n_windows(contexts: np.ndarray) -> np.ndarray:
    return contexts["key"].astype("S1").view(np.uint8).astype(np.int64)


def _make_context_reducer(plan: _DedupPlan) -> CrossDocumentDuplicateReducer:
    return CrossDocumentDuplicateReducer(
        plan.context, lambda contexts: _n_windows(contexts) + plan.window - 1
    )


def _extract_contexts(
    batch: pa.RecordBatch, plan: _DedupPlan, crowded: np.ndarray
) -> ShuffleBlocks:
    for segments in _iter_text_segments(batch, *flatten_ranges(batch), plan.window):
        yield from _shard_contexts(segments, plan, crowded)


def _shard_contexts(
    segments: _TextSegments, plan: _DedupPlan, crowded: np.ndarray
) -> ShuffleBlocks:
    """Yield the context of each matched suffix, partitioned so that identical windows reach the same shard.

    To avoid skew, windows with a hot prefix are partitioned individually by the hash of their full text.
    Cross-document duplicate contexts within the batch are resolved map-side.
    """
    texts = segments.texts
    minimizers = select_minimizers(texts, plan.window, plan.depth)
    group_hashes = _key_hashes(texts.strings(plan.depth)[minimizers.begins])

    is_hot_prefix = np.searchsorted(crowded, group_hashes, "right") > np.searchsorted(
        crowded, group_hashes
    )
    n_contexts = np.where(is_hot_prefix, minimizers.n_windows, 1)
    starts = ranges(minimizers.first_window, n_contexts)
    suffix_idx = np.repeat(np.arange(len(group_hashes)), n_contexts)
    is_hot_window = is_hot_prefix[suffix_idx]
    group_hashes = group_hashes[suffix_idx]
    group_hashes[is_hot_window] = _key_hashes(
        texts.strings(plan.window)[starts[is_hot_window]]
    )
    n_windows = np.where(is_hot_window, 1, minimizers.n_windows[suffix_idx])

    width = plan.context["key"].itemsize - 1
    content = texts.strings(width)[starts].view(np.uint8).reshape(-1, width)
    content *= np.tri(width, dtype=np.uint8)[n_windows + plan.window - 2]
    keys = (
        np.column_stack([n_windows.astype(np.uint8), content])
        .ravel()
        .view(plan.context["key"])
    )
    locations = segments.locate(minimizers.text[suffix_idx], starts)

    combiner = _make_context_reducer(plan)
    yield from combiner.add(
        make_records(plan.context, keys, *locations, group_hashes >> np.uint64(32))
    )
    yield ShuffleBlock(
        combiner.owned, combiner.owned["group"].astype(np.uint64) << np.uint64(32)
    )


class _ComparisonReducer:
    """Emits contexts that also occur in an earlier document, then compares the remaining ones window by window."""

    def __init__(self, plan: _DedupPlan) -> None:
        self._plan = plan
        self._contexts = _make_context_reducer(plan)

    def add(self, records: np.ndarray) -> ShuffleBlocks:
        return self._contexts.add(records)

    def finish(self) -> ShuffleBlocks:
        contexts = self._contexts.owned
        contexts = contexts.take(np.argsort(contexts["group"], kind="stable"))
        bounds = group_bounds(contexts["group"])
        doc_ids = contexts["document"]["id"]
        has_multiple_docs = np.minimum.reduceat(
            doc_ids, bounds[:-1]
        ) < np.maximum.reduceat(doc_ids, bounds[:-1])
        contexts = contexts.compress(np.repeat(has_multiple_docs, np.diff(bounds)))

        bounds = group_bounds(contexts["group"])
        chunk_bounds = bounds[
            group_bounds(
                counts_to_bounds(_n_windows(contexts))[bounds[:-1]] // _WINDOWS_AT_ONCE
            )
        ]
        for start, end in pairwise(chunk_bounds):
            yield from self._compare_windows(contexts[start:end])

    def _compare_windows(self, contexts: np.ndarray) -> ShuffleBlocks:
        window = self._plan.window
        n_windows = _n_windows(contexts)
        context_idx = np.repeat(np.arange(len(contexts)), n_windows)
        offsets = ranges(np.zeros_like(n_windows), n_windows)
        key_bounds = np.arange(len(contexts) + 1) * contexts.dtype["key"].itemsize
        content = TextBatch(contexts["key"].copy().view(np.uint8), key_bounds)
        keys = content.strings(window)[key_bounds[context_idx] + 1 + offsets].view(
            f"S{window}"
        )
        dtype = occurrence_dtype(keys.dtype)
        windows = make_records(
            dtype,
            keys,
            contexts["document"].take(context_idx),
            contexts["start"][context_idx] + offsets,
        )
        return CrossDocumentDuplicateReducer(dtype, lambda _: window).add(windows)


def _remove_byte_ranges(batch: pa.RecordBatch) -> list[object]:
    texts = TextBatch.of(batch["text"])
    row_idx, starts, ends = flatten_ranges(batch)
    n_bytes = np.diff(texts.bounds)
    n_removed = np.bincount(row_idx, ends - starts, len(batch)).astype(np.int64)
    keep_mask = is_outside(
        len(texts.data), texts.bounds[row_idx] + starts, texts.bounds[row_idx] + ends
    )
    deduped_bytes = TextBatch(
        texts.data[keep_mask], counts_to_bounds(n_bytes - n_removed)
    ).to_arrow()
    removed = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    return [
        batch["doc_id"],
        deduped_bytes,
        n_bytes,
        n_removed,
        to_list_array(np.searchsorted(row_idx, range(len(batch) + 1)), removed),
    ]
