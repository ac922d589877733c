"""Sliding windows over a series, as input for forecasters and policies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from marketflow.operators.series import Series

# Lookback length: the number of preceding prices used for each forecast.
WINDOW_LEN = 60


def with_history(
    series: Series,
    window_len: int = WINDOW_LEN,
    source_col: str | None = None,
    spread: bool = False,
) -> Series:
    """Add ``history``, an array of the values from up to ``window_len`` preceding rows, oldest first.

    The arrays are built after the last shuffle, since they multiply the data size by the window length.
    """

    def build_history(window: WindowSpec) -> dict[str, Column]:
        return {
            "history": F.collect_list(source_col or series.value).over(
                window.rowsBetween(-window_len, -1)
            )
        }

    return series.trailing(window_len, build_history, spread)


def with_window_mean(series: Series, window_len: int = WINDOW_LEN) -> Series:
    """Add ``window_mean``, the mean of up to ``window_len`` preceding prices."""
    return series.trailing(
        window_len,
        lambda window: {
            "window_mean": F.avg(series.value).over(window.rowsBetween(-window_len, -1))
        },
    )


def has_window_in_split(window_len: int = WINDOW_LEN) -> Column:
    """Return whether a row's lookback window lies entirely within the row's split."""
    return F.col("split_idx") >= window_len


def build_supervised_examples(
    prepared: Series, window_len: int = WINDOW_LEN
) -> DataFrame:
    """Pair each scaled price (``label``) with the preceding scaled ``history`` from the same split.

    ``sample_no`` is the zero-based index of the example within its split.
    """
    windows = with_history(prepared, window_len, "scaled").where(
        has_window_in_split(window_len)
    )
    return windows.with_columns(
        label=F.col("scaled"), sample_no=F.col("split_idx") - window_len
    ).rows


def as_tensor(history_col: str) -> Column:
    """Reshape a window to (time steps, 1 feature), the input shape that recurrent networks expect."""
    return F.transform(history_col, lambda value: F.array(value))


def get_last_rows(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], n_rows: int
) -> DataFrame:
    """Return the last ``n_rows`` rows of each series. Spark applies the limit before the shuffle, reducing its size."""
    recency_rank = F.row_number().over(
        Window.partitionBy(*keys).orderBy(*map(F.desc, order))
    )
    return (
        df.withColumn("_age", recency_rank).where(F.col("_age") <= n_rows).drop("_age")
    )


def get_latest_windows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value_col: str,
    window_len: int = WINDOW_LEN,
) -> DataFrame:
    """Return each series' ``last_time`` and ``history``, its last ``window_len`` values (fewer if it is shorter)."""
    sorted_rows = F.sort_array(
        F.collect_list(F.struct(*order, F.col(value_col).alias("_value")))
    )
    grouped = get_last_rows(df, keys, order, window_len).groupBy(*keys)
    return grouped.agg(
        F.max(order[0]).alias("last_time"), sorted_rows["_value"].alias("history")
    )


def pack_segments(
    df: DataFrame,
    keys: Sequence[str],
    index_col: str,
    columns: Sequence[str],
    overlap: int,
    stride: int,
) -> DataFrame:
    """Pack series into overlapping segments, a compact format for storing and shuffling windows.

    Segment ``segment_no`` stores each of ``columns`` as an array over the ``stride + overlap`` rows starting
    at index ``segment_no * stride``. Every run of ``overlap + 1`` consecutive rows lies in exactly one
    segment. ``index_col`` must be zero-based and contiguous.
    """
    first_segment = F.expr(f"greatest(`{index_col}` - {overlap}, 0) DIV {stride}")
    last_segment = F.expr(f"`{index_col}` DIV {stride}")
    sorted_rows = F.sort_array(F.collect_list(F.struct(index_col, *columns)))
    return (
        df.withColumn("segment_no", F.explode(F.sequence(first_segment, last_segment)))
        .groupBy(*keys, "segment_no")
        .agg(sorted_rows.alias("_members"))
        .where(F.size("_members") > overlap)
        .select(
            *keys,
            "segment_no",
            *(F.col("_members")[name].alias(name) for name in columns),
        )
    )
