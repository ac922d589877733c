"""Window aggregates over a series that can be computed block by block. Evaluated by ``Series.scan``."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from enum import Enum, auto

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from marketflow.functions.columns import ColumnOrName, column


class ScanFrame(Enum):
    """The window frame of a scan, relative to the current row of the series."""

    BEFORE = auto()
    UP_TO_HERE = auto()
    FROM_HERE = auto()
    WHOLE = auto()


@dataclass(frozen=True)
class Scan:
    """An associative aggregate over the non-null values in each row's window frame, given by ``reach``.

    ``merge`` combines the aggregate over the current block with that over the other blocks in the frame.
    Either of its arguments may be null.
    """

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    reach: ScanFrame

    def within_block(self, block_keys: Sequence[str], order: Sequence[str]) -> Column:
        """Aggregate the part of the frame that lies in the current row's block."""
        frame = self._frame(
            block_keys, order, skip_current=self.reach is ScanFrame.BEFORE
        )
        return self.aggregate(self.value).over(frame)

    def block_summary(self, order: Sequence[str]) -> Column:
        """Return a grouped aggregate over a whole block that does not require sorted input."""
        if self.aggregate is not _last_non_null:
            return self.aggregate(self.value)
        agg_func = F.min_by if self.reach is ScanFrame.FROM_HERE else F.max_by
        return agg_func(self.value, F.when(self.value.isNotNull(), F.struct(*order)))

    def across_blocks(
        self, summary: Column, keys: Sequence[str], block_col: str
    ) -> Column:
        """Compute a block's carry-in value from the summaries of the blocks in the frame."""
        return self.aggregate(summary).over(
            self._frame(keys, [block_col], skip_current=True)
        )

    def combine(self, within_block: Column, across_blocks: Column) -> Column:
        """Return a row's final value. For ``ScanFrame.WHOLE``, the summaries already include the current block."""
        if self.reach is ScanFrame.WHOLE:
            return F.coalesce(across_blocks, within_block)
        return self.merge(within_block, across_blocks)

    def _frame(
        self, keys: Sequence[str], order: Sequence[str], skip_current: bool
    ) -> WindowSpec:
        window = Window.partitionBy(*keys)
        if self.reach is ScanFrame.WHOLE:
            return window
        # Spark recomputes an unbounded following frame for every row, so look ahead by sorting descending.
        direction = F.desc if self.reach is ScanFrame.FROM_HERE else F.asc
        end = -1 if skip_current else Window.currentRow
        return window.orderBy(*map(direction, order)).rowsBetween(
            Window.unboundedPreceding, end
        )


def _last_non_null(value: Column) -> Column:
    return F.last(value, ignorenulls=True)


def _null_safe_add(own: Column, others: Column) -> Column:
    return F.coalesce(own + others, own, others)


def running_sum(value: ColumnOrName, frame: ScanFrame = ScanFrame.WHOLE) -> Scan:
    """Return a scan that sums the values in the frame."""
    return Scan(column(value), F.sum, _null_safe_add, frame)


def running_count(frame: ScanFrame = ScanFrame.WHOLE) -> Scan:
    """Return a scan that counts the rows in the frame. An empty frame gives null."""
    return running_sum(F.lit(1), frame)


def lowest(value: ColumnOrName, frame: ScanFrame = ScanFrame.WHOLE) -> Scan:
    """Return a scan for the minimum value in the frame."""
    return Scan(column(value), F.min, F.least, frame)


def highest(value: ColumnOrName, frame: ScanFrame = ScanFrame.WHOLE) -> Scan:
    """Return a scan for the maximum value in the frame."""
    return Scan(column(value), F.max, F.greatest, frame)


def nearest_non_null(value: ColumnOrName, frame: ScanFrame) -> Scan:
    """Return a scan for the non-null value in the frame nearest to the current row, with no distance limit."""
    if frame is ScanFrame.WHOLE:
        raise ValueError(
            "the nearest value lies either behind or ahead; choose a reach with a direction"
        )
    return Scan(column(value), _last_non_null, F.coalesce, frame)
