"""Exact top-k inner product search using the MaxScore algorithm of Turtle and Flood (1995).

Corpus rows are hash-partitioned into shards and queries into blocks, both of bounded size. Each task indexes one
shard and runs one block of queries against it. A window function then merges the per-shard results.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from marketflow.llm.texts import counts_to_bounds, group_bounds, bounds_to_group_ids
from marketflow.session import arrow_schema, get_shuffle_partitions

_HITS_SCHEMA = "query_id BIGINT, id BIGINT, score BIGINT"
_LONG = np.iinfo(np.int64)


class InvertedIndex:
    """Per-term posting lists of sorted row indices and weights, with each list's minimum and maximum weight."""

    def __init__(
        self,
        ids: np.ndarray,
        bounds: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
    ) -> None:
        order = np.argsort(terms, kind="stable")
        self.ids = ids
        self.rows = bounds_to_group_ids(bounds)[order]
        self.weights = weights[order]
        self.bounds = group_bounds(terms[order])
        self.terms = terms[order[self.bounds[:-1]]]
        self.highest = np.maximum.reduceat(self.weights, self.bounds[:-1])
        self.lowest = np.minimum.reduceat(self.weights, self.bounds[:-1])
        self.postings_read = 0
        self._largest = np.abs(self.weights.astype(float)).max(initial=0)

    def top(
        self, terms: np.ndarray, weights: np.ndarray, k: int, without: int | None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` ids for a query and their scores, excluding the id ``without``."""
        term_idx = np.searchsorted(self.terms, terms)
        is_indexed = term_idx < np.searchsorted(self.terms, terms, "right")
        term_idx = term_idx[is_indexed]
        weights = weights[is_indexed]
        if np.abs(weights.astype(float)).sum() * self._largest >= 2.0**61:
            weights = weights.astype(object)

        # Weights may be negative, and a missing term contributes 0, so take the maximum of both extremes and 0.
        upper_bounds = np.maximum(
            np.maximum(
                weights * self.highest[term_idx], weights * self.lowest[term_idx]
            ),
            0,
        )
        order = np.argsort(-upper_bounds, kind="stable")
        query = list(zip(term_idx[order].tolist(), weights[order, None]))
        max_remaining = np.append(np.cumsum(upper_bounds[order][::-1])[::-1], 0)

        # Set the pruning threshold by fully scoring the rows that rank best on the highest-impact terms.
        partial_scores = np.zeros(len(self.ids), weights.dtype)
        n_leading = -(-len(query) // 4)
        self._traverse(query[:n_leading], partial_scores)
        rows = np.flatnonzero(self.ids != without)
        candidates = (
            rows[np.argpartition(-partial_scores[rows], 8 * k)[: 8 * k]]
            if len(rows) > 8 * k
            else rows
        )
        scores = sum(
            (self._probe(term, candidates) for term in query[n_leading:]),
            partial_scores[candidates],
        )
        top_scores = self._best(candidates, scores, k)[1]
        threshold = (
            top_scores[-1]
            if len(top_scores) == k and top_scores[-1] > _LONG.min
            else -np.inf
        )

        # Trailing terms are non-essential if their upper bounds sum to less than the threshold.
        n_essential = max(n_leading, np.count_nonzero(max_remaining[:-1] >= threshold))
        self._traverse(query[n_leading:n_essential], partial_scores)
        scores = partial_scores[rows]
        for i in range(n_essential, len(query) + 1):
            competitive = np.flatnonzero(scores + max_remaining[i] >= threshold)
            rows = rows[competitive]
            scores = scores[competitive]
            if i < len(query):
                scores += self._probe(query[i], rows)
        return self._best(rows, scores, k)

    def _postings(self, term_idx: int) -> tuple[np.ndarray, np.ndarray]:
        start = self.bounds[term_idx]
        end = self.bounds[term_idx + 1]
        return self.rows[start:end], self.weights[start:end]

    def _traverse(
        self, query: list[tuple[int, np.ndarray]], scores: np.ndarray
    ) -> None:
        for term_idx, query_weight in query:
            rows, weights = self._postings(term_idx)
            scores[rows if len(rows) < len(scores) else ...] += query_weight * weights
            self.postings_read += len(rows)

    def _probe(
        self, term: tuple[int, np.ndarray], candidates: np.ndarray
    ) -> np.ndarray:
        """Return a term's score contribution to each candidate row. Skips the binary search if all rows have it."""
        rows, weights = self._postings(term[0])
        self.postings_read += len(candidates)
        if len(rows) == len(self.ids):
            return term[1] * weights[candidates]
        positions = np.minimum(np.searchsorted(rows, candidates), len(rows) - 1)
        return term[1] * (weights[positions] * (rows[positions] == candidates))

    def _best(
        self, rows: np.ndarray, scores: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        scores = np.clip(scores, _LONG.min, _LONG.max).astype(np.int64)
        order = np.lexsort([self.ids[rows], ~scores])
        order = order[
            np.sort(np.unique(self.ids[rows[order]], return_index=True)[1])[:k]
        ]
        return self.ids[rows[order]], scores[order]


def quantized_terms(vector: Column, scale: float) -> Column:
    """Quantize a dense vector to a map of index to ``floor(scale * x)``. Null if any element is null or non-finite."""
    values = vector.cast("ARRAY<DOUBLE>")
    all_finite = F.forall(
        values, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))
    )
    entries = F.transform(
        values, lambda x, position: F.struct(position.cast("long"), F.floor(scale * x))
    )
    return F.when(all_finite, F.map_from_entries(entries))


def top_k(
    corpus: DataFrame,
    queries: DataFrame,
    k: int = 10,
    exclude_self: bool = False,
    shard_rows: int = 16_384,
    block_queries: int = 8_192,
) -> DataFrame:
    """Return up to ``k`` corpus rows per query by highest inner product: ``query_id``, ``rank``, ``id`` and ``score``.

    Both inputs have ``id`` and ``terms``, a map from integer term to signed integer weight. Missing terms and null
    weights count as 0, so an empty map always scores 0. Rows with a null id or map are ignored. Ties go to the
    smaller id. Duplicate (``query_id``, ``id``) pairs keep only their highest score, and scores are clamped to the
    int64 range. With ``exclude_self``, rows with the query's own id are excluded from its results.
    """
    n_blocks = max(-(-queries.count() // block_queries), 1)
    n_shards = max(
        -(-corpus.count() // shard_rows),
        -(-corpus.sparkSession.sparkContext.defaultParallelism // n_blocks),
    )
    shard = F.pmod(F.hash("id"), F.lit(n_shards))
    block = F.pmod(F.hash("id"), F.lit(n_blocks))
    corpus_cells = F.sequence(shard * n_blocks, (shard + 1) * n_blocks - 1)
    query_cells = F.sequence(block, F.lit(n_shards * n_blocks - 1), F.lit(n_blocks))
    output_schema = arrow_schema(_HITS_SCHEMA)

    def group_by_cell(vectors: DataFrame, cells: Column) -> GroupedData:
        terms = F.col("terms").cast("MAP<BIGINT, BIGINT>")
        columns = [
            F.col("id").cast("long"),
            F.map_keys(terms).alias("terms"),
            F.map_values(terms).alias("weights"),
        ]
        replicated = (
            vectors.select(*columns).dropna().withColumn("cell", F.explode(cells))
        )
        return replicated.repartitionById(
            min(n_shards * n_blocks, get_shuffle_partitions(corpus.sparkSession)),
            "cell",
        ).groupBy("cell")

    def search_shard(shard_table: pa.Table, block_table: pa.Table) -> pa.Table:
        index = InvertedIndex(*_unpack_vectors(shard_table))
        ids, bounds, terms, weights = _unpack_vectors(block_table)
        hits = [np.empty((3, 0), np.int64)]
        for query_id, start, end in zip(ids, bounds, bounds[1:]):
            hit_ids, scores = index.top(
                terms[start:end],
                weights[start:end],
                k,
                query_id if exclude_self else None,
            )
            hits.append([np.full(len(hit_ids), query_id), hit_ids, scores])
        pairs = pa.Table.from_arrays(
            list(np.concatenate(hits, axis=1)), schema=output_schema
        ).group_by(["query_id", "id"])
        return pairs.aggregate([("score", "max")]).rename_columns(
            {"score_max": "score"}
        )

    hits = (
        group_by_cell(corpus, corpus_cells)
        .cogroup(group_by_cell(queries, query_cells))
        .applyInArrow(search_shard, _HITS_SCHEMA)
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = hits.withColumn("rank", F.row_number().over(rank_window)).where(
        F.col("rank") <= k
    )
    return ranked.select("query_id", "rank", "id", "score")


def _unpack_vectors(
    vectors: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Unpack sparse vectors into ids and CSR-style arrays: row bounds, terms and weights."""
    terms = vectors["terms"].combine_chunks()
    weights = vectors["weights"].combine_chunks()
    bounds = counts_to_bounds(terms.value_lengths().to_numpy())
    return (
        vectors["id"].to_numpy(),
        bounds,
        terms.flatten().to_numpy(),
        weights.flatten().fill_null(0).to_numpy(),
    )
