"""Min-max scaling and its inverse. Neither clips, so values may fall outside the fitted range."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketflow.functions.columns import ColumnOrName, column


def scale(
    value: ColumnOrName,
    lo: ColumnOrName = "lo",
    hi: ColumnOrName = "hi",
    if_constant: float = 0.5,
) -> Column:
    """Map ``lo`` to 0 and ``hi`` to 1. Return ``if_constant`` when ``lo`` equals ``hi``."""
    lo, hi = column(lo), column(hi)
    return F.when(hi == lo, if_constant).otherwise((column(value) - lo) / (hi - lo))


def unscale(
    scaled: ColumnOrName, lo: ColumnOrName = "lo", hi: ColumnOrName = "hi"
) -> Column:
    """Map 0 back to ``lo`` and 1 back to ``hi``."""
    lo, hi = column(lo), column(hi)
    return column(scaled) * (hi - lo) + lo
