"""Shared utilities for exact deduplication: sharded map-reduce over small records, and document range handling.

A corpus produces a record every few bytes, far too many to shuffle as individual rows. Tasks therefore pack each
shard's records into a single compressed payload. The shard count scales with corpus size, which keeps memory
per shard constant. The task count comes from the session's shuffle partition setting.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketflow.llm.texts import (
    TextBatch,
    group_bounds,
    select_id_and_text,
    mix64,
    bounds_to_group_ids,
    to_record_batch,
    iter_slices,
    split_batches,
)
from marketflow.session import get_shuffle_partitions

# Payload kinds: reducer input records, finalized ranges, or metadata (notes) that a reducer reports to the job.
RECORDS, RANGES, NOTES = range(3)

# Documents are keyed by id and text checksum to distinguish different texts with the same id.
DOCUMENT_DTYPE = np.dtype([("id", "<i8"), ("variant", "<i4")])
RANGE_DTYPE = np.dtype([("document", DOCUMENT_DTYPE), ("start", "<i4"), ("end", "<i4")])

_PACKED_SCHEMA = "shard INT, kind INT, payload BINARY"
_PACKED_ARROW_SCHEMA = pa.schema(
    [("shard", pa.int32()), ("kind", pa.int32()), ("payload", pa.binary())]
)
_BUFFER_BYTES = 12 << 20


@dataclass(frozen=True)
class ShuffleBlock:
    """A block of records to shuffle. The high 32 bits of each record's hash determine its shard."""

    records: np.ndarray
    hashes: np.ndarray
    kind: int = RECORDS

    @staticmethod
    def of_ranges(
        doc_keys: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
    ) -> ShuffleBlock:
        """Build a block of finalized ranges sharded by document, merging overlapping or adjacent ranges."""
        return _ranges_to_shuffle_block(
            merge_ranges(make_records(RANGE_DTYPE, doc_keys, starts, starts + lengths))
        )


ShuffleBlocks = Iterator[ShuffleBlock]
PackedBatches = Iterator[pa.RecordBatch]


class Reducer(Protocol):
    """Interface for incrementally reducing the records of one shard."""

    def add(self, records: np.ndarray) -> ShuffleBlocks: ...

    def finish(self) -> ShuffleBlocks: ...


def occurrence_dtype(key_dtype: object, *extra_fields: tuple[str, str]) -> np.dtype:
    """Return the structured dtype for an occurrence: key, document, start offset and any ``extra_fields``."""
    return np.dtype(
        [
            ("key", key_dtype),
            ("document", DOCUMENT_DTYPE),
            ("start", "<i4"),
            *extra_fields,
        ]
    )


def make_records(dtype: np.dtype, *fields: np.ndarray) -> np.ndarray:
    """Build a structured array from one array per field."""
    records = np.empty(len(fields[0]), dtype)
    for name, values in zip(dtype.names, fields, strict=True):
        records[name] = values
    return records


def concat_records(arrays: Iterable[np.ndarray], dtype: np.dtype) -> np.ndarray:
    """Concatenate structured arrays, copying raw bytes to avoid NumPy's per-field loop."""
    return np.concatenate(
        [np.empty(0, np.uint8), *(array.view(np.uint8) for array in arrays)]
    ).view(dtype)


@dataclass(frozen=True)
class Shards:
    """A job's sharding scheme: the shard count and the bytes of text per shard."""

    count: int
    text_bytes: int

    @classmethod
    def for_corpus(cls, corpus: DataFrame, shard_bytes: int) -> Shards:
        """Size shards to at most ``shard_bytes`` of text each, with the same number of shards per task."""
        total_bytes = corpus.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        n_tasks = get_shuffle_partitions(corpus.sparkSession)
        n_shards = n_tasks * max(-(-total_bytes // (shard_bytes * n_tasks)), 1)
        return cls(n_shards, -(-total_bytes // n_shards))

    def scatter(
        self, df: DataFrame, mapper: Callable[[pa.RecordBatch], ShuffleBlocks]
    ) -> DataFrame:
        """Apply ``mapper`` to small batches of texts and pack its output, skipping null ids and duplicate rows.

        Sorting ensures that a retried task sees the same batches and produces the same output for every shard.
        """

        def map_partition(batches: Iterator[pa.RecordBatch]) -> PackedBatches:
            return self._pack(
                block
                for batch in _deduplicate_documents(batches)
                for block in mapper(batch)
            )

        return df.sortWithinPartitions("doc_id", "variant").mapInArrow(
            map_partition, _PACKED_SCHEMA
        )

    def reduce(
        self,
        packed: DataFrame,
        dtype: np.dtype,
        batch_size: int,
        reducer_factory: Callable[[], Reducer],
    ) -> DataFrame:
        """Shuffle and run one reducer per shard, ``batch_size`` records at a time. Ranges pass through."""

        def reduce_shard(batches: PackedBatches) -> ShuffleBlocks:
            reducer = reducer_factory()
            pending = np.empty(0, dtype)
            for batch in batches:
                yield _ranges_to_shuffle_block(
                    _unpack(_filter_by_kind(batch, RANGES), RANGE_DTYPE)
                )
                pending = concat_records(
                    [pending, _unpack(_filter_by_kind(batch, RECORDS), dtype)], dtype
                )
                while len(pending) >= batch_size:
                    yield from reducer.add(pending[:batch_size])
                    pending = pending[batch_size:]
            if len(pending):
                yield from reducer.add(pending)
            yield from reducer.finish()

        def reduce_partition(batches: PackedBatches) -> PackedBatches:
            return self._pack(
                block
                for shard in _group_by_shard(batches)
                for block in reduce_shard(shard)
            )

        return _repartition_by_shard(packed).mapInArrow(
            reduce_partition, _PACKED_SCHEMA
        )

    def gather_ranges(self, packed: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``variant`` and the merged, binary-encoded ``ranges`` for each text that has any.

        Reducer notes pass through as rows with a null ``doc_id``.
        """
        schema = pa.schema(
            [("doc_id", pa.int64()), ("variant", pa.int32()), ("ranges", pa.binary())]
        )

        def gather_shard(batches: PackedBatches) -> Iterator[pa.RecordBatch]:
            merged, pending = np.empty(0, RANGE_DTYPE), []
            for batch in batches:
                notes = _filter_by_kind(batch, NOTES)["payload"]
                yield to_record_batch(
                    [pa.nulls(len(notes)), pa.nulls(len(notes)), notes], schema
                )
                pending.append(_unpack(_filter_by_kind(batch, RANGES), RANGE_DTYPE))
                if sum(map(len, pending)) > len(merged):
                    merged = merge_ranges(
                        concat_records([merged, *pending], RANGE_DTYPE)
                    )
                    pending = []
            merged = merge_ranges(concat_records([merged, *pending], RANGE_DTYPE))
            ids = merged["document"]["id"]
            variants = merged["document"]["variant"]
            bounds = group_bounds(ids, variants)
            endpoints = (
                np.column_stack([merged["start"], merged["end"]]).ravel().view(np.uint8)
            )
            yield to_record_batch(
                [
                    ids[bounds[:-1]],
                    variants[bounds[:-1]],
                    TextBatch(endpoints, 8 * bounds).to_arrow(),
                ],
                schema,
            )

        def gather_partition(batches: PackedBatches) -> Iterator[pa.RecordBatch]:
            return (
                batch
                for shard in _group_by_shard(batches)
                for batch in gather_shard(shard)
            )

        return _repartition_by_shard(packed).mapInArrow(
            gather_partition, "doc_id BIGINT, variant INT, ranges BINARY"
        )

    def _pack(self, blocks: ShuffleBlocks) -> PackedBatches:
        """Buffer blocks by kind and flush at ``_BUFFER_BYTES`` to produce fewer, larger rows."""
        buffers: dict[int, list[ShuffleBlock]] = defaultdict(list)
        n_bytes: Counter[int] = Counter()
        for block in blocks:
            buffers[block.kind].append(block)
            n_bytes[block.kind] += block.records.nbytes
            if n_bytes[block.kind] >= _BUFFER_BYTES:
                n_bytes[block.kind] = 0
                yield self._rows(buffers.pop(block.kind))
        yield from map(self._rows, buffers.values())

    def _rows(self, blocks: list[ShuffleBlock]) -> pa.RecordBatch:
        """Serialize blocks into one compressed row per shard, preserving record order.

        Each note gets its own uncompressed row so that the job can query it.
        """
        kind = blocks[0].kind
        dtype = blocks[0].records.dtype
        hashes = np.concatenate([block.hashes for block in blocks])
        shard_ids = ((hashes >> np.uint64(32)) * np.uint64(self.count)) >> np.uint64(32)
        order = np.argsort(
            shard_ids.astype(np.min_scalar_type(self.count)), kind="stable"
        )
        buffer = (
            concat_records((block.records for block in blocks), dtype)
            .take(order)
            .view(np.uint8)
            .data
        )
        bounds = (
            np.arange(len(order) + 1)
            if kind == NOTES
            else group_bounds(shard_ids[order])
        )
        encode = bytes if kind == NOTES else zstandard.ZstdCompressor(level=1).compress
        payloads = list(
            map(
                encode,
                iter_slices(
                    buffer, bounds[:-1] * dtype.itemsize, bounds[1:] * dtype.itemsize
                ),
            )
        )
        return to_record_batch(
            [shard_ids[order[bounds[:-1]]], [kind] * len(payloads), payloads],
            _PACKED_ARROW_SCHEMA,
        )


class CrossDocumentDuplicateReducer:
    """A reducer that emits every occurrence whose key also occurs in a document with a lower id.

    For each key it retains only the occurrences with the lowest document id seen so far, so state does not grow
    with the number of documents that share a key.
    """

    def __init__(
        self, dtype: np.dtype, get_lengths: Callable[[np.ndarray], np.ndarray | int]
    ) -> None:
        self._lengths = get_lengths
        self.owned = np.empty(0, dtype)

    def add(self, records: np.ndarray) -> ShuffleBlocks:
        records = concat_records([self.owned, records], records.dtype)
        records = records.take(np.argsort(records["key"], kind="stable"))
        bounds = group_bounds(records["key"])
        ids = records["document"]["id"]
        is_duplicate = ids > np.repeat(
            np.minimum.reduceat(ids, bounds[:-1]), np.diff(bounds)
        )
        self.owned, duplicates = records.compress(~is_duplicate), records.compress(
            is_duplicate
        )
        yield ShuffleBlock.of_ranges(
            duplicates["document"], duplicates["start"], self._lengths(duplicates)
        )

    def finish(self) -> ShuffleBlocks:
        yield from ()


def build_corpus(documents: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``variant`` (a hash of the text) and ``text``."""
    return select_id_and_text(documents).select(
        "doc_id", F.hash("text").alias("variant"), "text"
    )


def with_ranges(corpus: DataFrame, ranges_df: DataFrame) -> DataFrame:
    """Left join each text to its ``ranges``. Multiple joins of this form reuse a single shuffle of the corpus."""
    return corpus.join(ranges_df.hint("merge"), ["doc_id", "variant"], "left")


def get_document_keys(batch: pa.RecordBatch) -> np.ndarray:
    """Return each row's id and variant as a ``DOCUMENT_DTYPE`` record."""
    return make_records(
        DOCUMENT_DTYPE, batch["doc_id"].to_numpy(), batch["variant"].to_numpy()
    )


def flatten_ranges(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices, starts and ends of all ``ranges`` in a batch, in order."""
    packed = TextBatch.of(batch["ranges"])
    endpoints = packed.data.view("<i4").astype(np.int64)
    return bounds_to_group_ids(packed.bounds // 8), endpoints[::2], endpoints[1::2]


def is_outside(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of length ``size`` that is true outside the ranges, which must be sorted and disjoint."""
    endpoints = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [size]])
    return np.repeat(np.arange(len(endpoints) - 1) % 2 == 0, np.diff(endpoints))


def merge_ranges(ranges: np.ndarray) -> np.ndarray:
    """Sort each document's ranges and merge those that overlap or are adjacent."""
    doc_keys = ranges["document"]
    sort_key = doc_keys["variant"].astype(np.int64) << 32 | ranges["start"]
    ranges = ranges.take(np.lexsort([sort_key, doc_keys["id"]]))
    # Offset each document past the previous one so that a single running maximum works across all documents.
    doc_offsets = (
        bounds_to_group_ids(
            group_bounds(ranges["document"]["id"], ranges["document"]["variant"])
        )
        << 32
    )
    running_max_end = np.maximum.accumulate(doc_offsets + ranges["end"])
    group_starts = np.flatnonzero(
        doc_offsets + ranges["start"] > np.append(-1, running_max_end[:-1])
    )
    merged = ranges.take(group_starts)
    merged["end"] = np.maximum.reduceat(ranges["end"], group_starts)
    return merged


def _ranges_to_shuffle_block(ranges: np.ndarray) -> ShuffleBlock:
    return ShuffleBlock(
        ranges, mix64(ranges["document"]["id"].astype(np.uint64)), RANGES
    )


def _deduplicate_documents(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    prev_key = np.empty(0, DOCUMENT_DTYPE)
    for batch in split_batches(batches):
        batch = (
            batch.filter(batch["doc_id"].is_valid())
            if batch["doc_id"].null_count
            else batch
        )
        doc_keys = concat_records([prev_key, get_document_keys(batch)], DOCUMENT_DTYPE)
        unique_indices = group_bounds(doc_keys)[len(prev_key) : -1] - len(prev_key)
        prev_key = doc_keys[-1:]
        if len(unique_indices):
            yield (
                batch
                if len(unique_indices) == len(batch)
                else batch.take(unique_indices)
            )


def _repartition_by_shard(packed: DataFrame) -> DataFrame:
    """Distribute shards evenly across the shuffle partitions and sort each partition by shard."""
    return packed.repartitionById(
        get_shuffle_partitions(packed.sparkSession), "shard"
    ).sortWithinPartitions("shard")


def _group_by_shard(batches: PackedBatches) -> Iterator[PackedBatches]:
    shard_slices = (
        batch.slice(start, end - start)
        for batch in split_batches(batches, "payload")
        for start, end in pairwise(group_bounds(batch["shard"].to_numpy()))
    )
    return (
        group
        for _, group in groupby(shard_slices, lambda batch: batch["shard"][0].as_py())
    )


def _filter_by_kind(batch: pa.RecordBatch, kind: int) -> pa.RecordBatch:
    return batch.filter(pc.equal(batch["kind"], kind))


def _unpack(batch: pa.RecordBatch, dtype: np.dtype) -> np.ndarray:
    return np.frombuffer(
        b"".join(
            map(zstandard.ZstdDecompressor().decompress, batch["payload"].to_pylist())
        ),
        dtype,
    )
