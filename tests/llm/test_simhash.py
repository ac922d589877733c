"""Test SimHash fingerprints, the Gray-code index and connected components against brute-force pairwise comparison."""

from __future__ import annotations

import random
import re
from itertools import product

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from marketflow.llm import queries
from marketflow.llm.components import EDGE_SCHEMA, connected_components
from marketflow.llm.gray_index import gray_rank, find_near_edges, find_near_pairs
from marketflow.llm.simhash import drop_near_duplicates, near_duplicates
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    generate_prose,
    read_rows,
    table,
    sort_rows,
    split_words,
)


def simhash(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def find_min_reachable_ids(ids, edges):
    min_ids = {node: node for node in ids}
    while unmerged_edges := [(a, b) for a, b in edges if min_ids[a] != min_ids[b]]:
        for a, b in unmerged_edges:
            min_ids[a] = min_ids[b] = min(min_ids[a], min_ids[b])
    return min_ids


def find_connected_components(fingerprints, max_distance=2):
    fingerprints = [pair for pair in fingerprints if pair[0] is not None]
    edges = [
        (a, b)
        for a, x in fingerprints
        for b, y in fingerprints
        if a < b and (x ^ y).bit_count() <= max_distance
    ]
    return find_min_reachable_ids([doc_id for doc_id, _ in fingerprints], edges)


def generate_fingerprint_chains(n):
    """Generate distinct fingerprints in chains, flipping one to four bits at each step."""
    rng = random.Random(3)
    fingerprints = {0: None, 2**64 - 1: None, 2**63: None}
    while len(fingerprints) < n:
        bits = rng.getrandbits(64)
        for _ in range(rng.choice([1, 2, 30])):
            bits ^= sum(
                1 << bit
                for bit in rng.sample(range(64), rng.choice([1, 2, 2, 2, 3, 4]))
            )
            fingerprints[bits] = None
    return list(fingerprints)


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def test_components_match_brute_force(spark):
    long_text = generate_prose(1, 3000)
    rows = [(100 + n, long_text[: len(long_text) - 25 * n]) for n in range(40)]
    rows += [
        (200 + n, generate_prose(2, 30).upper() if n % 2 else generate_prose(2, 30))
        for n in range(30)
    ]
    rows += [
        (300, "two words"),
        (301, "TWO\n\nwords"),
        (302, "a b c d"),
        (303, generate_prose(3, 150_000)),
        *EDGE_CASE_ROWS,
    ]
    rows += [(400, generate_prose(4, 50))] * 2 + [
        (401, generate_prose(4, 50)),
        (401, "two words"),
        (None, "a b c d"),
    ]
    fingerprints = [(doc_id, simhash(text)) for doc_id, text in rows]
    component_ids = find_connected_components(fingerprints)

    assert component_ids[400] == 300
    assert len({component_ids[100 + n] for n in range(40)}) + 1 < len(
        {bits for _, bits in fingerprints[:40]}
    )
    assert sort_rows(
        near_duplicates(table(spark, rows), page_size=4).collect()
    ) == sort_rows(
        (doc_id, to_signed_int64(bits), component_ids.get(doc_id))
        for doc_id, bits in fingerprints
    )


def test_dedup_keeps_one_row_per_component_and_preserves_columns(spark):
    documents = table(
        spark,
        [
            (2, "a b c"),
            (1, "A b c"),
            (1, "A b c"),
            (3, "other"),
            (4, None),
            (5, ""),
            (None, "x"),
        ],
    )
    deduplicated = drop_near_duplicates(documents)
    assert deduplicated.columns == documents.columns
    assert sort_rows(deduplicated.select("doc_id", "text").collect()) == [
        (1, "A b c"),
        (3, "other"),
        (4, None),
    ]


def test_empty_input_has_no_components(spark):
    assert near_duplicates(table(spark, [])).collect() == []


@pytest.mark.parametrize("max_distance, page_size", [(2, 5), (3, 200)])
def test_index_preserves_connectivity_at_any_depth(spark, max_distance, page_size):
    fingerprints = list(enumerate(generate_fingerprint_chains(900)))
    df = spark.createDataFrame(
        [(n, to_signed_int64(bits)) for n, bits in fingerprints],
        "id BIGINT, bits BIGINT",
    )
    actual = dict(
        connected_components(find_near_edges(df, max_distance, page_size)).collect()
    )
    assert actual == {
        node: root
        for node, root in find_connected_components(fingerprints, max_distance).items()
        if node != root
    }


@pytest.mark.parametrize("max_distance", [0, 1, 2, 3, 4])
def test_finds_edges_for_any_split_of_differing_bits_across_halves(spark, max_distance):
    rng, rows, expected = random.Random(6), [], set()
    for n_high_bits, n_low_bits, _ in product(range(6), range(6), range(10)):
        if flipped_bits := rng.sample(range(32, 64), n_high_bits) + rng.sample(
            range(32), n_low_bits
        ):
            bits, n = rng.getrandbits(64), len(rows)
            rows += [
                (n, to_signed_int64(bits)),
                (n + 1, to_signed_int64(bits ^ sum(1 << bit for bit in flipped_bits))),
            ]
            expected |= {(n + 1, n)} if len(flipped_bits) <= max_distance else set()
    edges = find_near_edges(
        table(spark, rows, "id BIGINT, bits BIGINT"), max_distance, page_size=16
    )
    assert set(map(tuple, edges.collect())) == expected


def test_near_pairs_match_brute_force_for_unequal_page_sizes():
    fingerprints = np.sort(np.array(generate_fingerprint_chains(700), np.uint64))
    left, right = fingerprints[::3], fingerprints
    actual = [
        pair for indices in find_near_pairs(left, right, 2) for pair in zip(*indices)
    ]
    assert sorted(actual) == sorted(
        zip(*np.nonzero(np.bitwise_count(left[:, None] ^ right) <= 2))
    )


def test_neighbours_in_gray_order_differ_in_one_bit(spark):
    patterns = spark.range(256).select(F.shiftleft("id", 56).alias("bits"))
    ordered = [
        row.bits % 2**64 for row in patterns.orderBy(gray_rank(F.col("bits"))).collect()
    ]
    assert ordered[0] == 0 and {
        (a ^ b).bit_count() for a, b in zip(ordered, ordered[1:])
    } == {1}


def test_path_and_star_graph_nodes_map_to_min_id(spark):
    path_nodes = random.Random(4).sample(range(200), 200)
    edges = [(max(pair), min(pair)) for pair in zip(path_nodes, path_nodes[1:])] + [
        (999, leaf) for leaf in range(500, 600)
    ]
    expected = dict.fromkeys(range(1, 200), 0) | dict.fromkeys(
        [*range(501, 600), 999], 500
    )
    assert sort_rows(
        connected_components(spark.createDataFrame(edges, EDGE_SCHEMA)).collect()
    ) == sort_rows(expected.items())


def test_simhash_query_matches_brute_force(spark, medium_data):
    fingerprints = [
        (doc_id, simhash(text))
        for doc_id, text in read_rows(medium_data, "documents", "doc_id", "text")
    ]
    component_ids = find_connected_components(fingerprints)
    assert sort_rows(
        queries.simhash_components(spark, medium_data).collect()
    ) == sort_rows(
        (doc_id, f"{bits:016x}", component_ids[doc_id]) for doc_id, bits in fingerprints
    )
