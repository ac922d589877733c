"""Bounded-size sampling of training data for classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketflow.llm.staging import checkpoint_stage


def sample_by_hash(df: DataFrame, row_hash: Column, size: int) -> DataFrame:
    """Return the ``size`` rows with the lowest ``row_hash``, a unique 64-bit hash, regardless of partitioning.

    A plain top-k would send ``size`` rows from every partition to a single task, so a hash threshold first
    filters the input down to about twice the requested sample size.
    """
    fraction = (2 * size + 100) / max(df.count(), 1)
    return df.where(row_hash / 2.0**64 + 0.5 <= fraction).orderBy(row_hash).limit(size)


def sample_per_label(examples: DataFrame, max_per_label: int) -> DataFrame:
    """Return a stratified sample of at most ``max_per_label`` distinct rows for each ``label`` (0 and 1)."""
    distinct = checkpoint_stage(examples.where(F.isnotnull("label")).distinct())
    row_hash = F.xxhash64(*examples.columns)
    negative, positive = (
        sample_by_hash(distinct.where(F.col("label") == n), row_hash, max_per_label)
        for n in (0, 1)
    )
    return negative.union(positive)
