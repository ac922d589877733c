"""Sampled suffix arrays, and a log-structured index that merges them incrementally.

Indexing every suffix takes several times the size of the text. Instead, each window of the minimum match length
selects one suffix, its minimizer: the one with the lowest prefix hash. Identical windows select the same suffix
regardless of position, so no match of at least that length is missed.
See Grabowski and Raniszewski, "Sampling the Suffix Array with Minimizers" (2015).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from marketflow.llm.repeats import concat_records
from marketflow.llm.texts import TextBatch, group_bounds, bounds_to_group_ids, ranges

_POSITION_MASK = np.uint64(2**32 - 1)


@dataclass(frozen=True)
class Minimizers:
    """Sampled suffixes, each with its start offset, its text index and the run of windows that selected it."""

    begins: np.ndarray
    text: np.ndarray
    first_window: np.ndarray
    n_windows: np.ndarray


def select_minimizers(texts: TextBatch, window: int, depth: int) -> Minimizers:
    """For each window of ``window`` bytes, select the suffix with the lowest-hashing ``depth``-byte prefix inside it."""
    hashes = _prefix_hashes(texts, depth)
    # Pack the position into the low 32 bits, so the minimum identifies the minimizer and ties go to the leftmost.
    sliding_min = (hashes & ~_POSITION_MASK) | np.arange(len(hashes), dtype=np.uint64)
    covered, n_candidates = 1, window - depth + 1
    while covered < n_candidates:
        step = min(covered, n_candidates - covered)
        sliding_min = np.minimum(sliding_min[:-step], sliding_min[step:])
        covered += step
    positions = np.zeros(len(hashes), np.uint32)
    positions[: len(sliding_min)] = sliding_min.astype(np.uint32) + np.uint32(1)
    n_partial_windows = np.minimum(np.diff(texts.bounds), window - 1)
    positions[ranges(texts.bounds[1:] - n_partial_windows, n_partial_windows)] = 0

    runs = texts.runs(positions)
    return Minimizers(
        positions[runs.starts].astype(np.int64) - 1,
        bounds_to_group_ids(runs.bounds),
        runs.starts,
        runs.lengths,
    )


def _prefix_hashes(texts: TextBatch, depth: int) -> np.ndarray:
    """Hash the ``depth`` bytes starting at every position. The high 32 bits of each hash are well mixed."""
    blocks = texts.strings(8).view("<u8") & np.uint64(2 ** (8 * min(depth, 8)) - 1)
    hashes = np.full(len(blocks), depth, np.uint64)
    for offset in [*range(0, depth - 8, 8), max(depth - 8, 0)]:
        hashes ^= hashes >> np.uint64(29)
        hashes[: max(len(blocks) - offset, 0)] += blocks[offset:]
        hashes *= np.uint64(0x9E3779B97F4A7C15)
    return hashes


def build_suffix_array(suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by ``key`` (their prefix) and deduplicate to one entry per key, summing the ``seen`` counts.

    Also returns the suffixes matched for the first time. Inputs with ``seen`` above 1 have already been reported.
    """
    suffixes = suffixes.take(_lexicographic_argsort(suffixes["key"]))
    bounds = group_bounds(suffixes["key"])
    entries = suffixes.take(bounds[:-1])
    entries["seen"] = np.add.reduceat(suffixes["seen"], bounds[:-1])
    group_sizes = np.diff(bounds)
    return entries, suffixes.compress(
        np.repeat(group_sizes > 1, group_sizes) & (suffixes["seen"] == 1)
    )


class SuffixLevels:
    """A log-structured index of suffix arrays covering 1, 2, 4, ... batches, with at most one level of each size.

    Keys are unique across levels. Over n batches, an entry is merged at most log2(n) times.
    """

    def __init__(self) -> None:
        self.levels: dict[int, np.ndarray] = {}

    def add(self, suffixes: np.ndarray) -> np.ndarray:
        """Index a batch and return the suffixes, new or already indexed, that are matched for the first time."""
        entries, batch_matches = build_suffix_array(suffixes)
        matches = [batch_matches]
        for level in self.levels.values():
            entry_idx, level_idx = _find_matching_keys(entries["key"], level["key"])
            for matched_entries in (entries.take(entry_idx), level.take(level_idx)):
                matches.append(matched_entries.compress(matched_entries["seen"] == 1))
            level["seen"][level_idx] += entries["seen"][entry_idx]
            entries = entries.take(np.delete(np.arange(len(entries)), entry_idx))

        n_batches = 1
        while n_batches in self.levels:
            entries = _merge_sorted(self.levels.pop(n_batches), entries)
            n_batches *= 2
        self.levels[n_batches] = entries
        return concat_records(matches, suffixes.dtype)


def _lexicographic_argsort(keys: np.ndarray) -> np.ndarray:
    """Argsort strings lexicographically, presorting on their first eight bytes as integers for speed."""
    prefix_order = np.argsort(keys.astype("S8").view(">u8").astype(np.uint64))
    return prefix_order[np.argsort(keys[prefix_order], kind="stable")]


def _find_matching_keys(
    new_keys: np.ndarray, existing_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Find the keys shared by two sorted arrays of distinct keys by binary search, and return their indices in each."""
    insertion_points = np.searchsorted(existing_keys, new_keys)
    in_bounds_idx = np.flatnonzero(insertion_points < len(existing_keys))
    match_idx = in_bounds_idx[
        existing_keys[insertion_points[in_bounds_idx]] == new_keys[in_bounds_idx]
    ]
    return match_idx, insertion_points[match_idx]


def _merge_sorted(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge two sorted arrays. NumPy's stable sort detects the two runs and merges them in linear time."""
    combined = concat_records([left, right], left.dtype)
    return combined.take(np.argsort(combined["key"], kind="stable"))
