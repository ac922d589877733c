"""Checks and rounding for doubles that may be null, NaN or infinite."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketflow.functions.columns import ColumnOrName, column

MONEY_DECIMALS = 6


def is_finite(value: ColumnOrName) -> Column:
    """Return true for finite numbers, false for NaN and infinities, and null for null.

    Spark orders NaN above infinity, so two comparisons suffice, and both are pushed down to the Parquet scan.
    """
    value = column(value)
    return (value > -math.inf) & (value < math.inf)


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinities with null."""
    return F.when(is_finite(value), column(value))


def is_finite_vector(values: ColumnOrName, length: int) -> Column:
    """Check whether an array has exactly ``length`` elements, all finite. Never returns null."""
    # array_contains returns null if there is no match and the array has a null element.
    has_nan = F.array_contains(values, math.nan)
    in_range = (F.array_min(values) > -math.inf) & (F.array_max(values) < math.inf)
    return F.coalesce((F.size(values) == length) & ~has_nan & in_range, F.lit(False))


def round_money(amount: ColumnOrName) -> Column:
    """Round a monetary amount for reporting, removing accumulated floating-point error."""
    return F.round(amount, MONEY_DECIMALS)
