"""Near-duplicate detection using SimHash fingerprints."""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketflow.llm.components import connected_components
from marketflow.llm.gray_index import find_near_edges
from marketflow.llm.staging import checkpoint_stage, compact_and_checkpoint
from marketflow.llm.texts import (
    TextBatch,
    counts_to_bounds,
    select_id_and_text,
    map_texts,
    ranges,
    iter_slices,
)
from marketflow.operators.joins import join_lookup

SHINGLE_SEED = 42


def fingerprint_documents(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return ``doc_id`` and ``bits``, the text's SimHash as a signed 64-bit integer, for each input row.

    Text is split on ASCII whitespace and A-Z is lowercased. Each shingle of ``shingle_words`` words (or all words
    of a shorter text) is joined with spaces and hashed with XXH64. A bit is 1 if it is set in more than half of the
    hashes, so ties give 0. Text that is null or has no words gets a fingerprint of 0.
    """

    def fingerprint_batch(batch: pa.RecordBatch) -> list[object]:
        texts = TextBatch.of(pc.ascii_lower(batch["text"]))
        normalized, words = texts.spaced(texts.words())
        n_words = np.diff(words.bounds)
        n_shingles = np.maximum(n_words - shingle_words + 1, np.minimum(n_words, 1))
        first_word = ranges(words.bounds[:-1], n_shingles)
        last_word = (
            first_word + np.repeat(np.minimum(n_words, shingle_words), n_shingles) - 1
        )
        shingles = iter_slices(
            normalized, words.starts[first_word], words.ends[last_word]
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(SHINGLE_SEED)),
            np.uint64,
            len(first_word),
        )
        return [batch["doc_id"], _majority_bits(hashes, n_shingles)]

    return map_texts(
        select_id_and_text(documents), fingerprint_batch, "doc_id BIGINT, bits BIGINT"
    )


def near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    page_size: int = 16_384,
) -> DataFrame:
    """Return each input row's ``doc_id``, ``bits`` and ``component_id``, the lowest id in its connected component.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. Identical fingerprints are
    deduplicated first, so any number of copies takes one index entry. Texts with no words are matched like any
    other. Rows with a null id are excluded from matching and get a null component. Rows that share an id are
    treated as one document, which can match through any of its texts.
    """
    fingerprints = compact_and_checkpoint(
        fingerprint_documents(documents, shingle_words)
    )
    distinct = checkpoint_stage(
        fingerprints.dropna().groupBy("bits").agg(F.min("doc_id").alias("id"))
    )
    fingerprint_groups = checkpoint_stage(
        join_lookup(fingerprints, distinct, ["bits"], "left")
    )
    edges = find_near_edges(distinct, max_distance, page_size).union(
        _same_id_edges(fingerprint_groups)
    )
    roots = connected_components(edges).toDF("id", "root")
    component = F.when(F.isnotnull("doc_id"), F.coalesce("root", "id"))
    return fingerprint_groups.join(roots, "id", "left").select(
        "doc_id", "bits", component.alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the row with the lowest id in each component, breaking ties by lowest text. All columns are preserved."""
    components = near_duplicates(documents, shingle_words, max_distance)
    rows = documents.select("doc_id", F.struct("*").alias("row"))
    canonical_rows = rows.join(
        components.where(F.col("doc_id") == F.col("component_id")), "doc_id", "semi"
    )
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("row.text"))
    return (
        canonical_rows.withColumn("place", row_number)
        .where(F.col("place") == 1)
        .select("row.*")
    )


def _same_id_edges(fingerprint_groups: DataFrame) -> DataFrame:
    """Return edges between fingerprint groups that share a ``doc_id``. The result is empty if ids are unique."""
    id_bounds = (
        fingerprint_groups.dropna()
        .groupBy("doc_id")
        .agg(F.min("id").alias("parent"), F.max("id").alias("highest"))
    )
    joined = join_lookup(
        fingerprint_groups,
        id_bounds.where(F.col("parent") < F.col("highest")),
        ["doc_id"],
    )
    return joined.where(F.col("parent") < F.col("id")).select(
        F.col("id").alias("node"), "parent"
    )


def _majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the bits set in more than half of each consecutive group of hashes, with group sizes in ``counts``.

    Each addition counts eight bit positions, one per byte lane. Groups are summed in chunks of at most 255 hashes
    so that a lane cannot overflow.
    """
    bounds = counts_to_bounds(counts)
    chunk_starts = np.union1d(
        bounds[bounds < len(hashes)], np.arange(0, len(hashes), 255)
    )
    bit_counts = np.zeros((len(chunk_starts) + 1, 8, 8), np.int64)
    for bit in range(8):
        lanes = (hashes >> np.uint64(bit)) & np.uint64(0x0101010101010101)
        bit_counts[1:, :, bit] = (
            np.add.reduceat(lanes, chunk_starts).view(np.uint8).reshape(-1, 8)
        )
    totals = np.diff(
        bit_counts.reshape(-1, 64).cumsum(axis=0)[
            np.searchsorted(chunk_starts, bounds)
        ],
        axis=0,
    )
    return (
        np.packbits(2 * totals > counts[:, None], axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    )
