"""Index, split and scale a cleaned price series for use as model input."""

from __future__ import annotations

from enum import StrEnum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketflow.functions.scaling import scale
from marketflow.operators.scans import ScanFrame, highest, lowest, nearest_non_null
from marketflow.operators.series import Series
from marketflow.operators.splits import TRAIN, SplitFractions, in_split, with_splits


class FitOn(StrEnum):
    """The rows used to fit a series' min-max scaler."""

    ALL = "all"
    TRAIN = "train"


def prepare(
    series: Series, fit_on: FitOn = FitOn.ALL, shares: SplitFractions = SplitFractions()
) -> Series:
    """Add ``idx``, ``n_rows``, ``split``, ``split_idx``, ``lo``, ``hi``, ``scaled`` and ``last_close``.

    ``last_close`` is the previous row's price. Fitting the scaler on all rows leaks future data;
    fitting on the training split avoids this, but later prices may scale to outside [0, 1].
    Spark prunes the computation of any columns the caller does not use.
    """
    price = F.col(series.value)
    last_close = nearest_non_null(price, ScanFrame.BEFORE)
    if fit_on == FitOn.ALL:
        fitted = with_splits(
            series.indexed(last_close=last_close, lo=lowest(price), hi=highest(price)),
            shares,
        )
    else:
        train_price = F.when(in_split(TRAIN), price)
        split_series = with_splits(series.indexed(last_close=last_close), shares)
        fitted = split_series.scan(lo=lowest(train_price), hi=highest(train_price))
    return fitted.with_columns(scaled=scale(price))


def scale_each_split(series: Series, value_col: str, min_range: float = 0.0) -> Series:
    """Set ``scaled`` by min-max scaling ``value_col`` separately within each split.

    A split whose range is zero or less than ``min_range`` scales to 0.
    """
    fitted = series.subdivided("split").scan(
        lo=lowest(value_col), hi=highest(value_col)
    )
    is_near_constant = F.col("hi") - F.col("lo") < min_range
    scaled = F.when(is_near_constant, 0.0).otherwise(scale(value_col, if_constant=0.0))
    return series.with_rows(fitted.rows.withColumn("scaled", scaled))


def compare_ranges(
    series: Series, shares: SplitFractions = SplitFractions()
) -> DataFrame:
    """Return each series' full range, training range and count of later prices outside the training range."""
    price = F.col(series.value)
    fitted = prepare(series, FitOn.TRAIN, shares).with_columns(
        train_lo=F.col("lo"), train_hi=F.col("hi")
    )
    return fitted.aggregate(
        F.min(price).alias("lo"),
        F.max(price).alias("hi"),
        F.min("train_lo").alias("train_lo"),
        F.max("train_hi").alias("train_hi"),
        F.count_if(~price.between(F.col("train_lo"), F.col("train_hi"))).alias(
            "n_outside"
        ),
    )
