"""Many-to-one lookup joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketflow.functions.columns import evaluate_once


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which has one row per join key.

    The lookup grows with the data, so it has no broadcast hint. Adaptive query execution (AQE) broadcasts
    it if it is small and otherwise splits skewed partitions. Skew handling requires both sides to come
    directly from a shuffle, which an aggregate on the join keys does not. Recomputing one key hides that
    partitioning from the planner and forces a separate shuffle on the lookup side.
    """
    return df.join(
        lookup_df.withColumn(join_keys[0], evaluate_once(F.col(join_keys[0]))),
        list(join_keys),
        how,
    )
