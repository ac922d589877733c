"""Range-partition long series into blocks, so that no single task processes an entire hot key.

Boundaries are sampled values of the full sort key, including tie-breakers, so blocks stay balanced
even when most rows share a symbol or timestamp. Once the boundaries are fixed, a row's block is a
pure function of the row and is consistent across task retries and branches of a query plan.
Sampling affects only load balancing, never results.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketflow.functions.columns import evaluate_once
from marketflow.functions.draws import SEED
from marketflow.session import materialize, get_shuffle_partitions

BLOCK = "_block"
# Block number assigned to every row of a series that is not split.
UNCUT = -1

# Overrides the automatic block size: any series with more rows than this setting is split.
BLOCK_ROWS_SETTING = "spark.marketflow.blockRows"

_MIN_BLOCK_ROWS = 5_000
_MAX_BLOCKS = 200_000
_BLOCKS_PER_TASK = 6
_SAMPLES_PER_BLOCK = 32
_SAMPLES_PER_SORT = 50_000


def measure_series(df: DataFrame, keys: Sequence[str]) -> tuple[int, int]:
    """Return the total row count and the row count of the longest series."""
    total_rows, max_series_rows = (
        df.groupBy(*keys).count().agg(F.sum("count"), F.max("count")).first()
    )
    return total_rows or 0, max_series_rows or 0


def choose_block_rows(
    spark: SparkSession, total_rows: int, max_series_rows: int
) -> int | None:
    """Return the target rows per block, or None if no series exceeds the per-task skew threshold."""
    if configured_rows := spark.conf.get(BLOCK_ROWS_SETTING, None):
        skew_threshold = block_rows = int(configured_rows)
    else:
        skew_threshold = max(
            _MIN_BLOCK_ROWS, total_rows // get_shuffle_partitions(spark)
        )
        block_rows = max(_MIN_BLOCK_ROWS, skew_threshold // _BLOCKS_PER_TASK)
    return (
        max(block_rows, total_rows // _MAX_BLOCKS)
        if max_series_rows > skew_threshold
        else None
    )


@dataclass(frozen=True)
class BlockBoundaries:
    """Block lower bounds for each long series, stored as a local table of keys and the sorted array ``_cuts``.

    ``choose_block_rows`` caps the number of blocks regardless of data size, so the table is safe to
    collect and broadcast. ``has_hot_ties`` indicates whether any group of rows with an identical sort
    key, which no boundary can split, is larger than one block.
    """

    table: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    most_per_series: int
    has_hot_ties: bool

    @classmethod
    def sample(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        block_rows: int,
        max_series_rows: int = 0,
    ) -> BlockBoundaries:
        """Sample a boundary approximately every ``block_rows`` rows of each series.

        If ``max_series_rows`` implies a large sample, the sample is itself split into blocks to parallelize its sort.
        """
        stride = min(_SAMPLES_PER_BLOCK, block_rows)
        sample_df = df.select(*keys, F.struct(*order).alias("_point")).sample(
            stride / block_rows, SEED
        )
        part_by = keys
        if max_series_rows * stride / block_rows > _SAMPLES_PER_SORT:
            sample_df = materialize(sample_df)
            part_by = [*keys, BLOCK]
            sample_df = cls.sample(
                sample_df, keys, ["_point"], _SAMPLES_PER_SORT
            ).number_blocks(sample_df)
        bounds_df = (
            sample_df.withColumn(
                "_number",
                F.row_number().over(Window.partitionBy(*part_by).orderBy("_point")),
            )
            .where(F.col("_number") % stride == 0)
            .groupBy(*keys)
            .agg(
                F.sort_array(F.collect_set("_point")).alias("_cuts"),
                F.count("*").alias("_n_chosen"),
            )
        )
        arrow_table = bounds_df.toArrow()
        n_distinct = pc.list_value_length(arrow_table["_cuts"]).to_numpy()
        local_df = df.sparkSession.createDataFrame(arrow_table, bounds_df.schema).drop(
            "_n_chosen"
        )
        has_hot_ties = bool((n_distinct < arrow_table["_n_chosen"].to_numpy()).any())
        return cls(local_df, keys, order, int(n_distinct.max(initial=0)), has_hot_ties)

    def number_blocks(self, df: DataFrame) -> DataFrame:
        """Add each row's block number within its series."""
        if self.keys:
            df = df.join(F.broadcast(self.table), list(self.keys), "left")
        else:
            df = df.withColumn("_cuts", self.table.scalar())

        # Binary search for the number of boundaries at or before the row, using one projection per bit.
        block, sort_key = F.col(BLOCK), F.col("_place")
        first_block = F.when(F.size("_cuts") > 0, 0).otherwise(UNCUT)
        df = df.withColumns({BLOCK: first_block, "_place": F.struct(*self.order)})
        for bit in reversed(range(self.most_per_series.bit_length())):
            candidate = block + 2**bit
            df = df.withColumn(
                BLOCK,
                F.when(F.get("_cuts", candidate - 1) <= sort_key, candidate).otherwise(
                    block
                ),
            )
        return df.withColumn(BLOCK, evaluate_once(block)).drop("_cuts", "_place")
