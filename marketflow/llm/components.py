"""Distributed connected components using alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketflow.llm.staging import checkpoint_stage
from marketflow.operators.joins import join_lookup

EDGE_SCHEMA = "node BIGINT, parent BIGINT"


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to its component's minimum id. ``edges`` must point from a ``node`` to a smaller ``parent``.

    The result has one row per non-root node. The number of iterations is logarithmic in component size. Neighbors
    are only aggregated and joined, never collected into lists, so high-degree nodes are split across tasks.
    """
    edges = checkpoint_stage(edges)
    while not _has_converged(edges):
        edges = checkpoint_stage(_small_star(checkpoint_stage(_large_star(edges))))
    return edges


def local_connected_components(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute components in memory, returning an edge from each non-root id to its component's minimum id."""
    ids, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(ids))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while ((grandparent := root[root]) != root).any():
            root = grandparent
        endpoints = root[endpoints]
    children = np.flatnonzero(root != np.arange(len(ids)))
    return ids[children], ids[root[children]]


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors."""
    joined = join_lookup(
        edges, _min_parents(edges).toDF("parent", "least"), ["parent"], "left"
    )
    return joined.select("node", F.coalesce("least", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the smallest of them."""
    child = F.when(F.col("parent") == F.col("least"), F.col("node")).otherwise(
        F.col("parent")
    )
    return (
        join_lookup(edges, _min_parents(edges), ["node"])
        .select(child, "least")
        .toDF("node", "parent")
        .distinct()
    )


def _has_converged(edges: DataFrame) -> bool:
    """Check whether every child node appears in exactly one edge, so that each component is a star."""
    endpoints = edges.select(
        F.posexplode(F.array("parent", "node")).alias("is_child", "id")
    )
    degrees = endpoints.groupBy("id").agg(
        F.max("is_child").alias("is_child"), F.count("*").alias("n_links")
    )
    return degrees.where((F.col("is_child") == 1) & (F.col("n_links") > 1)).count() == 0
