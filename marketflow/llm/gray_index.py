"""Hamming-distance similarity join on 64-bit fingerprints, using a hierarchical index in Gray code order.

When sorted by Gray code rank, adjacent fingerprints share most of their high bits. Each node of a tree built over
that order stores bitmasks of the ``ones`` and ``zeros`` common to all fingerprints in its subtree. The number of
conflicting bits between two nodes is a lower bound on the distance between their descendants, so a node pair is
pruned as soon as it exceeds the maximum distance. Based on the HA-index from
Tang et al., "Efficient Processing of Hamming-Distance-Based Similarity-Search Queries Over MapReduce" (2015).

Nodes near the root constrain only the high bits. Allowing the full distance there would pair each page of a large
corpus with hundreds of others. To avoid this, a second tree indexes the fingerprints with their halves swapped, and
the distance budget is split between the high halves of the two trees. A pair within the maximum distance cannot
exceed both limits, so at least one tree finds it.

Spark sorts the fingerprints into pages of bounded size and traverses the levels above the pages with joins.
Tasks then traverse the subtrees within each candidate page pair.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketflow.llm.components import EDGE_SCHEMA, local_connected_components
from marketflow.llm.staging import checkpoint_stage
from marketflow.llm.texts import to_record_batch
from marketflow.session import arrow_schema, get_shuffle_partitions

_PAGE_SCHEMA = (
    "tree INT, part INT, place INT, ones BIGINT, zeros BIGINT, entries BINARY"
)
_ENTRY_DTYPE = np.dtype([("bits", "<u8"), ("id", "<i8")])
_HALF_BITS = 32
_FAN_OUT_BITS = 5
_PAIR_BATCH_SIZE = 1 << 16

Level = tuple[np.ndarray, np.ndarray]


def gray_rank(bits: Column) -> Column:
    """Return a bit pattern's rank in the reflected Gray code, minus 2 ** 63 so it sorts as a signed integer."""
    for shift in (1, 2, 4, 8, 16, 32):
        bits = bits.bitwiseXOR(F.shiftrightunsigned(bits, shift))
    return bits.bitwiseXOR(F.lit(-(2**63)))


def find_near_edges(
    fingerprints: DataFrame, max_distance: int, page_size: int = 16_384
) -> DataFrame:
    """Return edges (``node``, ``parent``) that connect ids whose ``bits`` are within Hamming ``max_distance``.

    ``bits`` must be unique. Each task reduces its matching pairs to one edge per id.
    """
    pages = checkpoint_stage(_build_pages(fingerprints, page_size))
    max_indices = pages.agg(
        F.max("part").alias("part"), F.max("place").alias("place")
    ).first()
    n_partitions = (max_indices.part or 0) + 1
    pages_per_partition = (max_indices.place or 0) + 1
    n_levels = max(
        -(-(n_partitions * pages_per_partition - 1).bit_length() // _FAN_OUT_BITS), 1
    )
    tree_offset = F.shiftleft(F.col("tree").cast("long"), n_levels * _FAN_OUT_BITS)
    pages = pages.withColumn(
        "node",
        tree_offset + F.col("part").cast("long") * pages_per_partition + F.col("place"),
    )

    high_limits = [max_distance // 2, (max_distance - 1) // 2]
    pairs = _find_candidate_page_pairs(
        pages.select("node", "ones", "zeros"), n_levels, max_distance, high_limits
    )
    # Page id pairs are tiny but expensive to process, so data size must not determine the partition count.
    pairs = pairs.repartition(
        get_shuffle_partitions(pages.sparkSession), "left", "right"
    )
    for side in ("left", "right"):
        pairs = pairs.join(
            pages.select(
                F.col("node").alias(side), F.col("entries").alias(f"{side}_entries")
            ),
            side,
        )
    output_schema = arrow_schema(EDGE_SCHEMA)

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for high_limit, *page_pair in zip(*batch.columns):
                left, right = (
                    np.frombuffer(page.as_buffer(), _ENTRY_DTYPE) for page in page_pair
                )
                nodes = parents = np.empty(0, np.int64)
                for i, j in find_near_pairs(
                    left["bits"], right["bits"], max_distance, high_limit.as_py()
                ):
                    nodes, parents = local_connected_components(
                        np.append(nodes, left["id"][i]),
                        np.append(parents, right["id"][j]),
                    )
                if len(nodes):
                    yield to_record_batch([nodes, parents], output_schema)

    return pairs.select("high_limit", "left_entries", "right_entries").mapInArrow(
        build_edges, EDGE_SCHEMA
    )


def find_near_pairs(
    left: np.ndarray, right: np.ndarray, max_distance: int, high_limit: int = _HALF_BITS
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of all pairs within ``max_distance`` from two Gray-ordered pages, in bounded batches.

    A pair may differ in at most ``high_limit`` bits of the high half.
    """
    height = (max(len(left), len(right)) - 1).bit_length()
    left_tree = _build_tree(left, height)
    right_tree = _build_tree(right, height)
    stack = [(height, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while stack:
        level, i, j = stack.pop()
        (left_ones, left_zeros), (right_ones, right_zeros) = (
            left_tree[level],
            right_tree[level],
        )
        conflicts = (left_ones[i] & right_zeros[j]) | (left_zeros[i] & right_ones[j])
        is_near = (
            (np.bitwise_count(conflicts) <= max_distance)
            & (i << level < len(left))
            & (j << level < len(right))
        )
        is_near &= np.bitwise_count(conflicts >> np.uint64(_HALF_BITS)) <= high_limit
        i, j = i[is_near], j[is_near]
        if level == 0:
            yield i, j
            continue
        for start in range(0, len(i), _PAIR_BATCH_SIZE):
            a = 2 * i[start : start + _PAIR_BATCH_SIZE]
            b = 2 * j[start : start + _PAIR_BATCH_SIZE]
            stack.append(
                (
                    level - 1,
                    np.concatenate([a, a, a + 1, a + 1]),
                    np.concatenate([b, b + 1, b, b + 1]),
                )
            )


def _build_tree(bits: np.ndarray, height: int) -> list[Level]:
    """Build a binary tree of common (ones, zeros) bitmasks bottom-up, padding the leaves with the last fingerprint."""
    leaves = bits.take(np.arange(1 << height), mode="clip")
    levels = [(leaves, ~leaves)]
    for _ in range(height):
        ones, zeros = levels[-1]
        levels.append((ones[::2] & ones[1::2], zeros[::2] & zeros[1::2]))
    return levels


def _build_pages(fingerprints: DataFrame, page_size: int) -> DataFrame:
    """Sort each tree's fingerprints by Gray rank and split them into pages keyed by partition id and page index."""
    swapped_bits = F.shiftleft("bits", _HALF_BITS).bitwiseOR(
        F.shiftrightunsigned("bits", _HALF_BITS)
    )
    tree_entries = fingerprints.select(
        "id", F.posexplode(F.array("bits", swapped_bits)).alias("tree", "bits")
    )
    ranked = tree_entries.withColumn("rank", gray_rank(F.col("bits")))
    ordered = ranked.repartitionByRange("tree", "rank").sortWithinPartitions(
        "tree", "rank"
    )
    output_schema = arrow_schema(_PAGE_SCHEMA)

    def paginate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for page_idx, table in enumerate(_rebatch(batches, page_size)):
            trees, partition_id = table["tree"].to_numpy(), table["part"][0].as_py()
            for tree in np.unique(trees):
                bits, ids = (
                    table[name].to_numpy()[trees == tree] for name in ("bits", "id")
                )
                entries = np.rec.fromarrays([bits.view(np.uint64), ids], _ENTRY_DTYPE)
                page = [
                    tree,
                    partition_id,
                    page_idx,
                    np.bitwise_and.reduce(bits),
                    np.bitwise_and.reduce(~bits),
                    entries.tobytes(),
                ]
                yield to_record_batch([[value] for value in page], output_schema)

    return ordered.select(
        "tree", "bits", "id", F.spark_partition_id().alias("part")
    ).mapInArrow(paginate, _PAGE_SCHEMA)


def _rebatch(batches: Iterator[pa.RecordBatch], batch_size: int) -> Iterator[pa.Table]:
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*buffered, batch])
        while len(table) >= batch_size:
            yield table.slice(0, batch_size)
            table = table.slice(batch_size)
        buffered = table.to_batches() if len(table) else []
    if buffered:
        yield pa.Table.from_batches(buffered)


def _find_candidate_page_pairs(
    pages: DataFrame, n_levels: int, max_distance: int, high_limits: Sequence[int]
) -> DataFrame:
    """Return the page id pairs (``left`` <= ``right``) left after top-down pruning, with their tree's ``high_limit``.

    Root ids start at 0, and a child's id is its parent's id with ``_FAN_OUT_BITS`` bits appended.
    """
    spark = pages.sparkSession
    pages = checkpoint_stage(pages.coalesce(get_shuffle_partitions(spark)))
    pairs = spark.range(len(high_limits), numPartitions=1).select(
        "id", "id", F.lit(high_limits)[F.col("id")]
    )
    conflicts = F.expr("left_ones & right_zeros | left_zeros & right_ones")
    is_near = F.bit_count(conflicts) <= max_distance
    is_near &= F.bit_count(F.shiftrightunsigned(conflicts, _HALF_BITS)) <= F.col(
        "high_limit"
    )
    for shift in reversed(range(0, n_levels * _FAN_OUT_BITS, _FAN_OUT_BITS)):
        nodes = pages.groupBy(F.shiftright("node", shift).alias("node")).agg(
            F.bit_and("ones"), F.bit_and("zeros")
        )
        children = nodes.withColumn("parent", F.shiftright("node", _FAN_OUT_BITS))
        pairs = pairs.toDF("left_parent", "right_parent", "high_limit")
        for side in ("left", "right"):
            pairs = pairs.join(
                children.toDF(side, f"{side}_ones", f"{side}_zeros", f"{side}_parent"),
                f"{side}_parent",
            )
        pairs = pairs.where((F.col("left") <= F.col("right")) & is_near).select(
            "left", "right", "high_limit"
        )
    return pairs
