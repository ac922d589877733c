"""Test MaxScore top-k retrieval against brute-force scoring."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketflow.llm import queries
from marketflow.llm.maxscore import InvertedIndex, quantized_terms, top_k
from tests.llm.corpora import read_rows, table, sort_rows

VECTOR_SCHEMA = "id BIGINT, terms MAP<BIGINT,BIGINT>"


def brute_force_top_k(rows, query_rows, k, exclude_self):
    scores_by_query = {}
    for query_id, query in (pair for pair in query_rows if None not in pair):
        for row_id, terms in (
            pair
            for pair in rows
            if None not in pair and not (exclude_self and pair[0] == query_id)
        ):
            score = sum(
                (weight or 0) * (terms.get(term) or 0) for term, weight in query.items()
            )
            scores = scores_by_query.setdefault(query_id, {})
            scores[row_id] = max(min(score, 2**63 - 1), scores.get(row_id, -(2**63)))
    return [
        (query_id, rank, *hit)
        for query_id, scores in scores_by_query.items()
        for rank, hit in enumerate(
            sorted(scores.items(), key=lambda hit: (-hit[1], hit[0]))[:k], 1
        )
    ]


def generate_sparse_vectors(n, min_weight):
    rng = random.Random(n)
    return [
        (
            i,
            {
                int(rng.paretovariate(0.5)) % 999: rng.randint(min_weight, 3)
                for _ in range(8)
            },
        )
        for i in range(n)
    ]


@pytest.mark.parametrize(
    "lowest, k, exclude_self", [(0, 3, True), (-3, 5, True), (-3, 2000, False)]
)
def test_top_k_matches_brute_force(spark, lowest, k, exclude_self):
    edge_cases = [
        (-1, {}),
        (-2, None),
        (None, {1: 9}),
        (-3, {1: None, 2: -1}),
        (-4, {5000: 2**62}),
        (-5, {5000: -(2**62)}),
    ]
    edge_cases += [(-6, {1: 3, 2: 3})] * 12 + [
        (-6, {3: 2}),
        (-7, dict.fromkeys(range(3000), -1)),
    ]
    rows = generate_sparse_vectors(1200, lowest) + edge_cases
    query_rows = rows[:1200:100] + edge_cases
    result_df = top_k(
        table(spark, rows, VECTOR_SCHEMA),
        table(spark, query_rows, VECTOR_SCHEMA),
        k,
        exclude_self,
        400,
        block_queries=9,
    )
    assert sort_rows(result_df.collect()) == sort_rows(
        brute_force_top_k(rows, query_rows, k, exclude_self)
    )


def test_skips_full_posting_list_scan_for_frequent_low_weight_term():
    terms = np.column_stack([np.zeros(5000, int), 1 + np.arange(5000) % 100]).ravel()
    index = InvertedIndex(
        np.arange(5000), np.arange(0, 10_001, 2), terms, np.tile([1, 50], 5000)
    )
    ids, scores = index.top(np.array([0, 8]), np.array([1, 1]), 3, without=7)
    assert (ids.tolist(), scores.tolist()) == ([107, 207, 307], [51] * 3)
    assert index.postings_read < 200


@pytest.mark.parametrize(
    "rows, asked",
    [([], [(1, {1: 1})]), ([(1, {1: 1})], []), ([(1, {1: 1})], [(1, {1: 1})])],
)
def test_top_k_is_empty_without_candidates_or_queries(spark, rows, asked):
    assert (
        top_k(
            table(spark, rows, VECTOR_SCHEMA),
            table(spark, asked, VECTOR_SCHEMA),
            exclude_self=True,
        ).collect()
        == []
    )


def test_only_finite_vectors_are_quantized(spark):
    vectors = [[0.5, -0.0001, 0.0], [], None, [1.0, None], [math.nan], [-math.inf]]
    vectors_df = table(
        spark, enumerate(vectors), "id BIGINT, vector ARRAY<FLOAT>"
    ).orderBy("id")
    actual = [
        row[0]
        for row in vectors_df.select(quantized_terms(F.col("vector"), 1024)).collect()
    ]
    assert actual == [{0: 512, 1: -1, 2: 0}, {}, None, None, None, None]


def test_nearest_embeddings_matches_brute_force(spark, medium_data):
    embeddings = read_rows(medium_data, "embeddings", "vec_id", "embedding")
    rows = [
        (vec_id, {i: math.floor(1024 * x) for i, x in enumerate(vector)})
        for vec_id, vector in embeddings
    ]
    result_df = queries.nearest_embeddings(spark, medium_data)
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    query_rows = [row for row in rows if row[0] % 100 == 0]
    assert sort_rows(result_df.collect()) == sort_rows(
        brute_force_top_k(rows, query_rows, 10, True)
    )
