"""Test byte-level and word-level exact deduplication against a brute-force reference."""

from __future__ import annotations

import random
from collections import Counter
from hashlib import sha256
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest

from marketflow.llm import queries, suffix_dedup
from marketflow.llm.repeats import DOCUMENT_DTYPE, occurrence_dtype, make_records
from marketflow.llm.substring_dedup import CountMinSketch, remove_repeated_windows
from marketflow.llm.suffix_dedup import remove_repeated_bytes
from marketflow.llm.suffix_index import SuffixLevels, select_minimizers
from marketflow.llm.texts import TextBatch
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    generate_prose,
    read_rows,
    table,
    sort_rows,
    split_words,
)


def brute_force_dedup(sequences, window):
    """Yield the id, original length, retained elements and removed spans for each (id, sequence) pair."""
    min_id_by_window = {}
    for doc_id, sequence in sorted(pair for pair in sequences if pair[0] is not None):
        for start in range(len(sequence) - window + 1):
            min_id_by_window.setdefault(sequence[start : start + window], doc_id)
    for doc_id, sequence in sequences:
        removed_mask = [False] * len(sequence)
        for start in range(len(sequence) - window + 1) if doc_id is not None else ():
            if min_id_by_window[sequence[start : start + window]] < doc_id:
                removed_mask[start : start + window] = [True] * window
        runs = [
            list(indices)
            for is_removed, indices in groupby(
                range(len(removed_mask)), removed_mask.__getitem__
            )
            if is_removed
        ]
        retained = [
            element
            for element, is_removed in zip(sequence, removed_mask)
            if not is_removed
        ]
        yield doc_id, len(sequence), retained, [(run[0], run[-1] + 1) for run in runs]


def by_bytes(rows, window):
    results = brute_force_dedup(
        [(doc_id, (text or "").encode()) for doc_id, text in rows], window
    )
    return [
        (doc_id, bytes(retained), size, size - len(retained), spans)
        for doc_id, size, retained, spans in results
    ]


def by_words(rows, window):
    results = brute_force_dedup(
        [(doc_id, tuple(split_words(text))) for doc_id, text in rows], window
    )
    return [
        (doc_id, " ".join(retained), size, size - len(retained), spans)
        for doc_id, size, retained, spans in results
    ]


def collect_results(result_df):
    return sort_rows(
        (*row[:-1], list(map(tuple, row.removed))) for row in result_df.collect()
    )


def make_overlapping_rows():
    """Build a corpus with exact copies, overlapping excerpts, a common phrase, periodic text and duplicate rows and ids."""
    rng = random.Random(5)
    source = generate_prose(0, 1500)
    rows = [
        (500, source),
        (3, source[2000:3500]),
        (None, source),
        (700, "z" * 49),
        (701, "z" * 50),
        (9, "ab " * 900),
    ]
    for doc_id in range(10, 130):
        start = rng.randrange(len(source))
        excerpt = source[start : start + rng.choice([30, 49, 50, 51, 200, 700])]
        rows.append(
            (
                doc_id,
                f"{generate_prose(doc_id, 8)} one phrase that nearly every text has {excerpt} {generate_prose(-doc_id, 3)}",
            )
        )
    rows += [(doc_id, generate_prose(1, 90)) for doc_id in range(200, 260)]
    rows += [(300, generate_prose(2, 80))] * 3 + [
        (301, generate_prose(1, 90)),
        (301, generate_prose(3, 99)),
        (301, "x " + generate_prose(2, 80)),
    ]
    rows += [
        (302, "ab " * 400),
        (303, generate_prose(1, 90).replace(" ", " \t")),
        (304, "\x00" * 60),
        (305, "\x00" * 55),
    ]
    return rows + EDGE_CASE_ROWS


@pytest.mark.parametrize(
    "length, settings",
    [(50, {}), (50, {"batch_suffixes": 7, "shard_bytes": 9000}), (9, {})],
)
def test_byte_dedup_matches_brute_force(spark, length, settings):
    rows = make_overlapping_rows()
    assert collect_results(
        remove_repeated_bytes(table(spark, rows), length, **settings)
    ) == sort_rows(by_bytes(rows, length))


def test_disabling_hot_suffix_handling_does_not_change_results(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "MAX_CROWDED", 0)
    rows = make_overlapping_rows()
    assert collect_results(remove_repeated_bytes(table(spark, rows))) == sort_rows(
        by_bytes(rows, 50)
    )


@pytest.mark.parametrize(
    "length, settings",
    [(50, {}), (50, {"counters_per_byte": 0, "shard_bytes": 9000}), (3, {})],
)
def test_window_dedup_matches_brute_force_even_with_saturated_sketch(
    spark, length, settings
):
    rows = make_overlapping_rows()
    result_df = remove_repeated_windows(table(spark, rows), length, **settings)
    assert collect_results(result_df) == sort_rows(by_words(rows, length))


@pytest.mark.parametrize(
    "operator, expected",
    [(remove_repeated_bytes, by_bytes), (remove_repeated_windows, by_words)],
)
def test_dedup_handles_very_long_texts_and_duplicate_spans(spark, operator, expected):
    rows = [
        (1, generate_prose(1, 70)),
        (2, f"{generate_prose(2, 180_000)} {generate_prose(1, 70)}"),
        (3, generate_prose(2, 180_000)[600:]),
    ]
    assert collect_results(operator(table(spark, rows))) == sort_rows(
        expected(rows, 50)
    )


@pytest.mark.parametrize(
    "operator, expected",
    [(remove_repeated_bytes, by_bytes), (remove_repeated_windows, by_words)],
)
@pytest.mark.parametrize("rows", [[], [(1, None), (None, None), (2, "")]])
def test_dedup_removes_nothing_from_empty_or_null_input(
    spark, operator, expected, rows
):
    assert collect_results(operator(table(spark, rows))) == sort_rows(
        expected(rows, 50)
    )


def test_query_counts_and_hashes_match_brute_force(spark, small_data):
    rows = read_rows(small_data, "documents", "doc_id", "text")
    assert sort_rows(queries.repeated_bytes(spark, small_data).collect()) == sort_rows(
        (doc_id, size, n_removed, len(spans), sha256(retained).hexdigest())
        for doc_id, retained, size, n_removed, spans in by_bytes(rows, 50)
    )
    assert sort_rows(
        queries.repeated_windows(spark, small_data).collect()
    ) == sort_rows(
        (doc_id, size, n_removed, sha256(retained.encode()).hexdigest())
        for doc_id, retained, size, n_removed, _ in by_words(rows, 50)
    )


def test_merged_sketch_never_undercounts_and_rarely_overcounts():
    keys = np.random.default_rng(1).integers(0, 200_000, 20_000).astype(np.uint32)
    sketch = CountMinSketch(width=6 * len(keys), depth=4)
    for batch in np.array_split(keys, 7):
        sketch.merge(batch)
    distinct_keys, counts = np.unique(keys, return_counts=True)
    overcounts = sketch.estimate(distinct_keys).astype(int) - np.minimum(counts, 2)
    assert overcounts.min() == 0 and overcounts.mean() < 0.005


def test_minimizers_cover_each_window_once_and_are_sparse():
    texts = TextBatch.of(
        pa.array([generate_prose(1, 2000), "short", generate_prose(2, 10)])
    )
    minimizers = select_minimizers(texts, window=50, depth=24)
    assert minimizers.n_windows.sum() == np.maximum(np.diff(texts.bounds) - 49, 0).sum()
    assert (
        minimizers.first_window + minimizers.n_windows - 1 <= minimizers.begins
    ).all()
    assert (minimizers.begins + 24 <= minimizers.first_window + 50).all()
    assert len(minimizers.begins) < len(texts.data) / 12


def test_levels_merge_in_powers_of_two_and_report_each_duplicate_once():
    rng = random.Random(2)
    dtype = occurrence_dtype("S12", ("seen", "<f4"))
    keys = [b"suffix %05d" % rng.randrange(3000) for _ in range(1100)]
    suffixes = make_records(
        dtype,
        np.array(keys),
        np.zeros(1100, DOCUMENT_DTYPE),
        np.arange(1100),
        np.ones(1100),
    )
    index = SuffixLevels()
    duplicate_starts = np.concatenate(
        [index.add(batch)["start"] for batch in np.split(suffixes, 11)]
    )

    counts = Counter(keys)
    assert sorted(index.levels) == [1, 2, 8]
    assert all(
        level["key"].tolist() == sorted(level["key"]) for level in index.levels.values()
    )
    assert {
        key: count
        for level in index.levels.values()
        for key, count in level[["key", "seen"]].tolist()
    } == counts
    assert sorted(duplicate_starts) == [
        i for i, key in enumerate(keys) if counts[key] > 1
    ]
