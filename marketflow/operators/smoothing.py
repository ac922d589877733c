"""Smooth a series and backfill its missing values."""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from marketflow.functions.numbers import finite_or_null
from marketflow.operators.scans import ScanFrame, nearest_non_null
from marketflow.operators.series import Series

SMOOTHING_ROWS = 5


def with_rolling_mean(
    series: Series, output_col: str, window_len: int = SMOOTHING_ROWS
) -> Series:
    """Add the mean of the last ``window_len`` prices, including the current one. It is null unless all are finite."""
    price = finite_or_null(series.value)

    def build_mean(window: WindowSpec) -> dict[str, Column]:
        frame = window.rowsBetween(1 - window_len, 0)
        return {
            output_col: F.when(
                F.count(price).over(frame) == window_len, F.avg(price).over(frame)
            )
        }

    return series.trailing(window_len - 1, build_mean)


def with_backfill(series: Series, output_col: str, source_col: str) -> Series:
    """Add a copy of ``source_col`` with null or non-finite values replaced by the next finite value, if any."""
    return series.scan(
        **{
            output_col: nearest_non_null(
                finite_or_null(source_col), ScanFrame.FROM_HERE
            )
        }
    )


def smooth_each_split(series: Series, window_len: int = SMOOTHING_ROWS) -> Series:
    """Add ``smoothed``, the rolling mean within each split. Leading rows are backfilled from the first full window."""
    averaged = with_rolling_mean(series.subdivided("split"), "smoothed", window_len)
    return series.with_rows(with_backfill(averaged, "smoothed", "smoothed").rows)
