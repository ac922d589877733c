"""Chronological train, validation and test splits for each series."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketflow.functions.columns import ColumnOrName, column
from marketflow.operators.series import Series

TRAIN = "train"
VALIDATION = "validation"
TEST = "test"
SPLITS = (TRAIN, VALIDATION, TEST)


@dataclass(frozen=True)
class SplitFractions:
    """The fractions of a series used for training and validation. The remainder is the test split."""

    train: float = 0.7
    validation: float = 0.15

    def __post_init__(self) -> None:
        if min(self.train, self.validation) < 0 or self.train + self.validation > 1:
            raise ValueError(
                f"shares must not be negative or add up to more than 1: {self}"
            )

    def boundaries(self, n_rows: ColumnOrName) -> tuple[Column, Column]:
        """Return the start indices of the validation and test splits.

        Split sizes are computed as doubles and truncated, so 90 rows give 62 training rows, not 63.
        """
        n_train = F.floor(column(n_rows) * self.train)
        return n_train, n_train + F.floor(column(n_rows) * self.validation)


def in_split(*splits: str) -> Column:
    """Return whether a row belongs to one of the given splits."""
    return F.col("split").isin(*splits)


def with_splits(indexed: Series, shares: SplitFractions = SplitFractions()) -> Series:
    """Add ``split`` and ``split_idx``, the row index within that split, to an indexed series."""
    idx = F.col("idx")
    validation_start, test_start = shares.boundaries("n_rows")
    is_train = idx < validation_start
    is_validation = idx < test_start
    return indexed.with_columns(
        split=F.when(is_train, TRAIN).when(is_validation, VALIDATION).otherwise(TEST),
        split_idx=idx
        - F.when(is_train, 0)
        .when(is_validation, validation_start)
        .otherwise(test_start),
    )


def describe_splits(series: Series, window_len: int) -> DataFrame:
    """Return each series' row and window counts per split, and its validation and test start times."""
    time = F.col(series.order[0])
    has_window = F.col("split_idx") >= window_len
    return series.aggregate(
        F.count("*").alias("n_rows"),
        *(F.count_if(in_split(split)).alias(f"n_{split}") for split in SPLITS),
        *(
            F.min(F.when(in_split(split), time)).alias(f"{split}_from")
            for split in (VALIDATION, TEST)
        ),
        *(
            F.count_if(in_split(split) & has_window).alias(f"{split}_windows")
            for split in SPLITS
        ),
    )


def estimate_split_boundaries(
    df: DataFrame,
    keys: list[str],
    time_col: str,
    shares: SplitFractions = SplitFractions(),
) -> DataFrame:
    """Estimate each series' validation and test start times, using approximate percentiles to avoid a sort.

    Each estimate is a time present in the series, with a rank error of at most 0.01% of its rows.
    """
    start_times = F.percentile_approx(
        time_col, [shares.train, shares.train + shares.validation]
    )
    return df.groupBy(*keys).agg(
        F.count("*").alias("n_rows"),
        start_times[0].alias("validation_from"),
        start_times[1].alias("test_from"),
    )
