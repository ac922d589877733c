"""Trend labels and aggregate metrics for evaluating forecasts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketflow.functions.columns import ColumnOrName, column

# Trend labels as displayed in reports.
RISE = "Hausse"
FALL = "Baisse"

# Tolerance for ties: floating-point error can make a mean or an unscaled forecast differ from an unchanged price.
TIE_MARGIN = 1e-8


def is_up(price: ColumnOrName, last_price: ColumnOrName, margin: float = 0.0) -> Column:
    """Check whether ``price`` exceeds ``last_price`` by more than ``margin``. False for ties and NaN."""
    return F.nanvl(column(price) - column(last_price), F.lit(0.0)) > margin


def trend(price: ColumnOrName, last_price: ColumnOrName, margin: float = 0.0) -> Column:
    """Return the trend label for the move from ``last_price`` to ``price``."""
    return F.when(is_up(price, last_price, margin), RISE).otherwise(FALL)


def mse(predicted: ColumnOrName, actual: ColumnOrName) -> Column:
    """Aggregate: mean squared error."""
    error = column(predicted) - column(actual)
    return F.avg(error * error)


def rmse(predicted: ColumnOrName, actual: ColumnOrName) -> Column:
    """Aggregate: root mean squared error."""
    return F.sqrt(mse(predicted, actual))


def mae(predicted: ColumnOrName, actual: ColumnOrName) -> Column:
    """Aggregate: mean absolute error."""
    return F.avg(F.abs(column(predicted) - column(actual)))


def fraction_where(condition: Column) -> Column:
    """Aggregate: fraction of rows matching ``condition``, or null if there are no rows."""
    return F.try_divide(F.count_if(condition), F.count("*"))
