"""Detect benchmark contamination in training text using spaced seeds, which tolerate word substitutions.

A seed is the hash of the words at a mask's 1 positions; its 0 positions are wildcards. Matching seeds produce
candidate alignments between a document and a benchmark item, which are then verified word by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketflow.functions.columns import evaluate_once
from marketflow.llm.staging import checkpoint_stage, compact_and_checkpoint
from marketflow.llm.texts import (
    TextBatch,
    all_characters,
    counts_to_bounds,
    select_id_and_text,
    to_list_array,
    map_texts,
    mix64,
    ranges,
)
from marketflow.operators.joins import join_lookup

# The Bloom filter that drops most documents before the join has 2 ** 16 to 2 ** 22 64-bit blocks, so at most 32 MB.
_FILTER_BITS = (16, 22)
_MAX_BROADCAST_IDS = 1_000_000

_SEEDED_SCHEMA = (
    "id BIGINT, words ARRAY<BIGINT>, seeds ARRAY<STRUCT<seed: BIGINT, place: INT>>"
)


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class OverlapRule:
    """Overlap criteria: ``window`` consecutive words must match with at most ``substitutions`` mismatches.

    Items shorter than the window must match exactly and in full. Items shorter than ``min_words`` are ignored.
    The masks must be lossless: for any substitution positions, some mask must fit in the window with no 1 on them.
    """

    window: int = 13
    substitutions: int = 2
    min_words: int = 8
    masks: tuple[str, ...] = ("1111111", "1110100111", "11001110101")

    def __post_init__(self) -> None:
        shifted_masks = [
            {shift + offset for offset in _mask_offsets(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for mismatches in combinations(range(self.window), self.substitutions):
            if not any(offsets.isdisjoint(mismatches) for offsets in shifted_masks):
                raise ValueError(
                    f"the masks would miss a window with substitutions at {mismatches}"
                )
        if self.min_words < min(map(len, self.masks)):
            raise ValueError("no mask fits into an item of min_words")


def find_overlaps(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return one row per alignment where a document overlaps an item of ``benchmark`` (``item_id``, ``text``).

    Output columns are ``doc_id``, ``item_id``, ``first_word`` and ``end_word`` (zero-based document offsets, end
    exclusive), ``item_first_word`` and ``n_matched`` (the number of matching words in that range). Words are
    alphanumeric runs, compared in lower case. Rows with a null id or text are ignored, and duplicate rows count once.
    Items with identical words are deduplicated, keeping the smallest id.

    A size-capped Bloom filter of the benchmark's seeds drops documents without a hit before any shuffle.
    An oversized benchmark only raises the false positive rate, so more documents reach the join.
    """
    items = _extract_seeds(
        benchmark.select(F.col("item_id").alias("doc_id"), "text"), rule
    )
    items = (
        items.where(F.size("words") >= rule.min_words)
        .groupBy("words")
        .agg(F.min("id"), F.first("seeds"))
    )
    items = checkpoint_stage(_with_text_key(items.toDF("words", "id", "seeds")))
    item_seeds = items.select(
        F.col("key").alias("item"), F.inline("seeds")
    ).withColumnRenamed("place", "item_place")

    candidates = compact_and_checkpoint(
        _with_text_key(_extract_seeds(documents, rule, _build_bloom_filter(item_seeds)))
    )
    hits = candidates.select("key", F.inline("seeds")).join(item_seeds, "seed")
    alignments = hits.select(
        "key", "item", (F.col("place") - F.col("item_place")).alias("shift")
    ).distinct()
    aligned = alignments.join(
        items.select("key", "id", "words").toDF("item", "item_id", "item_words"), "item"
    )
    return _verify_alignments(
        aligned.join(
            candidates.select("key", F.col("id").alias("doc_id"), "words"), "key"
        ),
        rule,
    ).distinct()


def flag_contamination(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_overlaps``, ``n_matched`` and ``item_id`` for each input row.

    The last two describe the overlap with the most matching words, with ties broken by smallest item id.
    Uncontaminated documents have zero counts and a null ``item_id``.
    """
    best_item = F.min_by("item_id", F.struct(-F.col("n_matched"), "item_id")).alias(
        "item_id"
    )
    overlaps = find_overlaps(documents, benchmark, rule).groupBy("doc_id")
    overlaps = overlaps.agg(
        F.count("*").alias("n_overlaps"),
        F.max("n_matched").alias("n_matched"),
        best_item,
    )
    flagged = join_lookup(
        documents.select(F.col("doc_id").cast("long")), overlaps, ["doc_id"], "left"
    )
    columns = [
        "doc_id",
        F.isnotnull("n_overlaps").alias("contaminated"),
        "n_overlaps",
        "n_matched",
        "item_id",
    ]
    return flagged.select(*columns).fillna(0, ["n_overlaps", "n_matched"])


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop rows whose id has an overlap, keeping all columns.

    The anti join shuffles the documents only if there are too many contaminated ids to broadcast.
    """
    ids = checkpoint_stage(
        find_overlaps(documents, benchmark, rule).select("doc_id").distinct()
    )
    can_broadcast = ids.count() <= _MAX_BROADCAST_IDS
    return documents.join(
        F.broadcast(ids) if can_broadcast else ids, "doc_id", "anti"
    ).select(documents["*"])


def _with_text_key(df: DataFrame) -> DataFrame:
    """Add a ``key`` column that distinguishes different texts with the same id."""
    return df.withColumn("key", F.xxhash64("id", "words"))


def _extract_seeds(
    df: DataFrame, rule: OverlapRule, bloom_filter: np.ndarray | None = None
) -> DataFrame:
    """Return each text's word hashes and the seeds that pass the optional filter. Texts with no seeds are dropped."""
    broadcast_lookups = df.sparkSession.sparkContext.broadcast(
        (np.strings.isalnum(all_characters()), bloom_filter)
    )

    def extract_batch_seeds(batch: pa.RecordBatch) -> list[object]:
        is_word_character, filter_blocks = broadcast_lookups.value
        texts = TextBatch.of(pc.utf8_lower(batch["text"]))
        words = texts.runs(texts.classify(is_word_character))
        hashes = texts.fingerprints(words)
        seeds, positions = map(
            np.concatenate,
            zip(*_spaced_seeds(hashes, words.bounds, rule.masks, filter_blocks)),
        )
        order = np.argsort(positions, kind="stable")
        seeds, positions = seeds[order], positions[order]

        n_seeds = np.diff(np.searchsorted(positions, words.bounds))
        seeded_rows = np.flatnonzero(n_seeds)
        starts = words.bounds[seeded_rows]
        n_words = np.diff(words.bounds)[seeded_rows]
        fields = [
            seeds.view(np.int64),
            positions - np.repeat(starts, n_seeds[seeded_rows]),
        ]
        return [
            batch["doc_id"].take(seeded_rows),
            to_list_array(
                counts_to_bounds(n_words),
                hashes[ranges(starts, n_words)].view(np.int64),
            ),
            to_list_array(
                counts_to_bounds(n_seeds[seeded_rows]),
                pa.StructArray.from_arrays(fields, ["seed", "place"]),
            ),
        ]

    return map_texts(
        select_id_and_text(df).dropna(subset="doc_id"),
        extract_batch_seeds,
        _SEEDED_SCHEMA,
    )


def _spaced_seeds(
    hashes: np.ndarray,
    bounds: np.ndarray,
    masks: tuple[str, ...],
    bloom_filter: np.ndarray | None,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each mask's seeds and start word indices, skipping seeds that cross a text boundary or fail the filter."""
    for mask_idx, mask in enumerate(masks):
        seeds = np.full(max(len(hashes) - len(mask) + 1, 0), mask_idx, np.uint64)
        for offset in _mask_offsets(mask):
            seeds *= np.uint64(0x9E3779B97F4A7C15)
            seeds += hashes[offset : offset + len(seeds)]
        seeds = mix64(seeds)
        positions = (
            np.arange(len(seeds))
            if bloom_filter is None
            else np.flatnonzero(_might_contain(bloom_filter, seeds))
        )
        positions = positions[
            positions + len(mask)
            <= bounds[np.searchsorted(bounds, positions, side="right")]
        ]
        yield seeds[positions], positions


def _build_bloom_filter(item_seeds: DataFrame) -> np.ndarray:
    """Build a blocked Bloom filter. A seed's low bits select a block, and its high bits select three bits in it."""
    n_blocks = 1 << int(np.clip((16 * item_seeds.count()).bit_length(), *_FILTER_BITS))
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftrightunsigned(seed, {shift}) & 63))"
        for shift in (46, 52, 58)
    )
    block_idx = F.col("seed").bitwiseAND(n_blocks - 1).alias("cell")
    nonzero_blocks = (
        item_seeds.groupBy(block_idx)
        .agg(F.bit_or(F.expr(bitmask_sql)).alias("bits"))
        .toArrow()
    )
    blocks = np.zeros(n_blocks, np.uint64)
    blocks[nonzero_blocks["cell"].to_numpy()] = (
        nonzero_blocks["bits"].to_numpy().view(np.uint64)
    )
    return blocks


def _might_contain(bloom_filter: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    blocks = bloom_filter.take(seeds.view(np.int64) & (len(bloom_filter) - 1))
    maybe_present = blocks != 0
    candidates = np.flatnonzero(maybe_present)
    for shift in (46, 52, 58):
        bit_idx = (seeds[candidates] >> np.uint64(shift)) & np.uint64(63)
        maybe_present[candidates] &= (
            (blocks[candidates] >> bit_idx) & np.uint64(1)
        ).astype(bool)
    return maybe_present


def _verify_alignments(alignments: DataFrame, rule: OverlapRule) -> DataFrame:
    """Keep alignments with a window that satisfies ``rule``, returning the span from first to last such window."""
    item_start = F.col("item_start")
    start = F.col("start")
    window = F.col("window")
    length = F.least(F.size("item_words") - item_start, F.size("words") - start)
    # Slice both arrays to the aligned range so later steps don't scale with document length.
    trimmed = (
        alignments.withColumn("item_start", F.greatest(-F.col("shift"), F.lit(0)))
        .withColumn("start", item_start + F.col("shift"))
        .withColumn("window", F.least(F.size("item_words"), F.lit(rule.window)))
        .where(length >= window)
        .withColumns(
            {
                "words": F.slice("words", start + 1, length),
                "item_words": F.slice("item_words", item_start + 1, length),
            }
        )
    )

    def count_matches(offset: Column, n_words: Column) -> Column:
        return F.size(F.array_remove(F.slice("equal", offset + 1, n_words), False))

    def is_matching_window(offset: Column) -> Column:
        return count_matches(offset, window) >= window - F.when(
            window < rule.window, 0
        ).otherwise(rule.substitutions)

    span_start = F.array_min("windows")
    span_end = F.array_max("windows") + window
    return (
        trimmed.withColumn(
            "equal",
            evaluate_once(F.zip_with("words", "item_words", lambda x, y: x == y)),
        )
        .withColumn(
            "windows",
            evaluate_once(
                F.filter(
                    F.sequence(F.lit(0), F.size("equal") - window), is_matching_window
                )
            ),
        )
        .where(F.size("windows") > 0)
        .select(
            "doc_id",
            "item_id",
            (start + span_start).alias("first_word"),
            (start + span_end).alias("end_word"),
            (item_start + span_start).alias("item_first_word"),
            count_matches(span_start, span_end - span_start).alias("n_matched"),
        )
    )
