"""Deduplicate records that were delivered more than once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_latest(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the latest row for each key according to ``order``, with nulls sorting first.

    Uses an aggregation rather than a ranking window, so a key with many revisions is reduced to one row
    per task before the shuffle.
    """
    non_key_cols = [name for name in df.columns if name not in keys]
    latest = F.max_by(F.struct(*non_key_cols), F.struct(*order))
    return (
        df.groupBy(*keys)
        .agg(latest.alias("_latest"))
        .select(*keys, "_latest.*")
        .select(*df.columns)
    )
