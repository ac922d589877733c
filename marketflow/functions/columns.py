"""Small helpers for building column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Convert a column or column name to a ``Column``, as Spark's built-in functions do."""
    return F.col(value) if isinstance(value, str) else value


def evaluate_once(value: Column) -> Column:
    """Force ``value`` to be evaluated once per row at this point in the plan. Use only as a top-level column.

    Spark otherwise inlines the expression into each downstream filter or UDF call, recomputing it and
    retaining its input columns. Exploding a single-element array acts as an optimizer barrier.
    """
    return F.explode(F.array(value))
