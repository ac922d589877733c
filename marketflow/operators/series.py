"""Ordered series and skew-tolerant window functions over them."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from marketflow.functions.columns import ColumnOrName
from marketflow.operators.blocks import (
    BLOCK,
    UNCUT,
    BlockBoundaries,
    choose_block_rows,
    measure_series,
)
from marketflow.operators.scans import ScanFrame, Scan, running_count
from marketflow.session import materialize, get_shuffle_partitions

# Chunk size for windows that feed a model: small enough to balance a few series over many tasks.
_REPARTITION_ROWS = 512


@dataclass(frozen=True)
class Series:
    """A DataFrame holding one ordered series per value of ``keys``, or a single series if there are no keys.

    ``order`` names the time column and its tie-breakers, and ``value`` the price column.
    ``block_rows`` is None when all series are short; every operation is then a plain window over
    one shared shuffle. Otherwise long series are split into blocks of about that many rows, which
    are processed in parallel and combined using one summary row per block.
    """

    rows: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    value: str
    block_rows: int | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        value_col: str = "price",
        distinct: bool = False,
    ) -> Series:
        """Create a ``Series`` from ``df``, running a count job to find the series that must be split into blocks.

        With ``distinct``, rows are deduplicated on ``keys`` and ``order``, reusing the window sort.
        Duplicates are only aggregated beforehand if a group of them is too large for one block,
        which costs an extra shuffle.
        """
        total, longest = measure_series(df, keys)
        block_rows = choose_block_rows(df.sparkSession, total, longest)
        if block_rows:
            boundaries = BlockBoundaries.sample(df, keys, order, block_rows, longest)
            df = boundaries.number_blocks(
                df.distinct() if distinct and boundaries.has_hot_ties else df
            )
        series = cls(df, tuple(keys), tuple(order), value_col, block_rows)
        return series._without_copies() if distinct else series

    def _without_copies(self) -> Series:
        window = Window.partitionBy(*self.block_keys).orderBy(*self.order)
        flagged_df = self.rows.withColumn(
            "_is_first", F.row_number().over(window) == F.rank().over(window)
        )
        return self.with_rows(flagged_df.where("_is_first").drop("_is_first"))

    @property
    def block_keys(self) -> tuple[str, ...]:
        """The partition columns that identify a block of consecutive rows small enough for one task."""
        return (*self.keys, BLOCK) if self.block_rows else self.keys

    def with_rows(self, df: DataFrame) -> Series:
        """Return a copy backed by a derived DataFrame, which must retain the ``block_keys`` and ``order`` columns."""
        return replace(self, rows=df)

    def with_columns(self, **columns: Column) -> Series:
        """Add or replace columns."""
        return self.with_rows(self.rows.withColumns(columns))

    def select(self, *columns: str) -> Series:
        """Select the given columns, plus the ``block_keys`` and ``order`` columns."""
        return self.with_rows(
            self.rows.select(*dict.fromkeys((*self.block_keys, *self.order, *columns)))
        )

    def where(self, condition: ColumnOrName) -> Series:
        """Filter rows by a condition."""
        return self.with_rows(self.rows.where(condition))

    def subdivided(self, *keys: str) -> Series:
        """Add partition keys, such as the split or episode, so that each group is a separate series."""
        return replace(self, keys=(*self.keys, *keys))

    def settled(self) -> Series:
        """Materialize the rows if split into blocks, so multi-pass scans don't recompute costly joins or forecasts."""
        return self.with_rows(materialize(self.rows)) if self.block_rows else self

    def aggregate(self, *aggregates: Column) -> DataFrame:
        """Aggregate to one row per series."""
        return self.rows.groupBy(*self.keys).agg(*aggregates)

    def attach(self, lookup_df: DataFrame) -> Series:
        """Inner join a lookup table with one row per series, dropping unmatched series.

        Lookup rows are replicated per block, so a long series does not become a skewed join key.
        """
        if self.block_rows:
            lookup_df = (
                self.rows.select(*self.block_keys)
                .distinct()
                .join(lookup_df, list(self.keys))
            )
        return self.with_rows(self.rows.join(lookup_df, list(self.block_keys)))

    def scan(self, **scans: Scan) -> Series:
        """Add one column per scan. Scans in the same call share a pass over the rows."""
        within_block_cols = {
            name: scan.within_block(self.block_keys, self.order)
            for name, scan in scans.items()
        }
        scanned_df = self.rows.withColumns(within_block_cols)
        if not self.block_rows:
            return self.with_rows(scanned_df)

        combined_cols = {
            name: scan.combine(F.col(name), F.col("_carry")[name])
            for name, scan in scans.items()
        }
        joined_df = scanned_df.join(self._carries(scans), list(self.block_keys), "left")
        return self.with_rows(joined_df.withColumns(combined_cols).drop("_carry"))

    def _carries(self, scans: Mapping[str, Scan]) -> DataFrame:
        summaries_df = (
            self.rows.where(F.col(BLOCK) != UNCUT)
            .groupBy(*self.block_keys)
            .agg(
                *(
                    scan.block_summary(self.order).alias(name)
                    for name, scan in scans.items()
                )
            )
        )
        carry_cols = [
            scan.across_blocks(F.col(name), self.keys, BLOCK).alias(name)
            for name, scan in scans.items()
        ]
        return summaries_df.select(
            *self.block_keys, F.struct(*carry_cols).alias("_carry")
        )

    def indexed(self, **scans: Scan) -> Series:
        """Add the contiguous zero-based index ``idx``, the series length ``n_rows`` and any additional scans."""
        counted = self.scan(
            idx=running_count(ScanFrame.UP_TO_HERE), n_rows=running_count(), **scans
        )
        return counted.with_columns(idx=F.col("idx") - 1)

    def trailing(
        self,
        lookback_rows: int,
        build_columns: Callable[[WindowSpec], Mapping[str, Column]],
        spread: bool = False,
    ) -> Series:
        """Add the columns that ``build_columns`` computes over a window, looking back at most ``lookback_rows`` rows.

        Long series are processed in overlapping chunks, each prefixed with a copy of the preceding rows.
        ``spread`` chunks every series and repartitions across all tasks, for downstream model scoring.
        An existing ``idx`` column is assumed to be contiguous.
        """
        if not (self.block_rows or spread):
            return self.with_columns(
                **build_columns(Window.partitionBy(*self.keys).orderBy(*self.order))
            )

        indexed_df = self.rows if "idx" in self.rows.columns else self.indexed().rows
        chunk_rows = max(
            lookback_rows, _REPARTITION_ROWS if spread else self.block_rows
        )
        primary_chunk = F.expr(f"idx DIV {chunk_rows}")
        last_dependent_chunk = F.expr(f"(idx + {lookback_rows}) DIV {chunk_rows}")
        chunks_df = indexed_df.withColumn(
            "_chunk", F.explode(F.sequence(primary_chunk, last_dependent_chunk))
        )
        if spread:
            chunks_df = chunks_df.repartition(
                get_shuffle_partitions(indexed_df.sparkSession), *self.keys, "_chunk"
            )
        columns = build_columns(Window.partitionBy(*self.keys, "_chunk").orderBy("idx"))
        return self.with_rows(
            chunks_df.withColumns(dict(columns))
            .where(F.col("_chunk") == primary_chunk)
            .drop("_chunk")
        )
