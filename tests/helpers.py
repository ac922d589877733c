"""Helpers for comparing results and querying the test tables with DuckDB."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import groupby

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

from marketflow.operators.blocks import BLOCK_ROWS_SETTING
from marketflow.operators.series import Series
from marketflow.session import arrow_schema, create_local_df
from marketflow.sources.tables import SCHEMAS


def runs(*query_names: str, on: Iterable[str] = ("medium", "awkward")):
    """Parametrize ``data`` and ``result`` for each dataset and query. The ``awkward`` dataset is split into blocks."""
    cases = [
        pytest.param(dataset, (dataset, name), id=f"{dataset}-{name}")
        for dataset in on
        for name in query_names
    ]
    return pytest.mark.parametrize(("data", "result"), cases, indirect=True)


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Override session settings for the duration of a ``with`` block."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def override_block_rows(spark: SparkSession, block_rows: int | None):
    """Return a context manager in which series longer than ``block_rows`` rows are split into blocks."""
    return settings(spark, {BLOCK_ROWS_SETTING: str(block_rows)} if block_rows else {})


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from tuples, spread across several partitions."""
    column_names = arrow_schema(schema).names
    return create_local_df(
        spark, [dict(zip(column_names, row, strict=True)) for row in rows], schema
    ).repartition(4)


def make_series(spark: SparkSession, **prices: Iterable[float | None]) -> Series:
    """Create one series per keyword argument, with columns ``symbol``, ``time`` and ``price``."""
    rows = [
        (symbol, time, price)
        for symbol, values in prices.items()
        for time, price in enumerate(values)
    ]
    return Series.of(
        make_df(spark, rows, "symbol STRING, time INT, price DOUBLE"),
        ["symbol"],
        ["time"],
    )


def collect_by_symbol(series: Series, column: str) -> dict[str, list]:
    """Collect one column of a ``make_series`` result into a time-ordered list per symbol."""
    rows = collect_sorted_rows(series.rows, "symbol", "time", column)
    return {
        symbol: [row[2] for row in group]
        for symbol, group in groupby(rows, lambda row: row[0])
    }


def run_sql(data_dir: str, statement: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB statement against the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.sql(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.sql(statement)
        return list(result.columns), result.fetchall()


def fetch_sql_rows(data_dir: str, statement: str) -> list[tuple]:
    """Run a DuckDB statement against the tables in ``data_dir`` and return its rows."""
    return run_sql(data_dir, statement)[1]


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, optionally selecting only ``columns``."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def assert_same_rows(
    actual: DataFrame | Iterable[tuple],
    expected: Iterable[tuple],
    tolerance: float = 2e-9,
) -> None:
    """Assert that the rows match, ignoring order and comparing doubles within ``tolerance``."""
    actual = (
        collect_sorted_rows(actual)
        if isinstance(actual, DataFrame)
        else sorted(actual, key=_sort_key)
    )
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row, tolerance
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual) == len(expected)


def _sort_key(row: tuple) -> tuple:
    # Sort by exact-valued columns first so floating-point error cannot misalign the compared rows.
    exact_values = [
        (i, value)
        for i, value in enumerate(row)
        if not isinstance(value, float | list | dict | None)
    ]
    doubles = [(i, value) for i, value in enumerate(row) if isinstance(value, float)]
    return exact_values, [
        (i, math.isnan(value), 0 if math.isnan(value) else round(value, 6))
        for i, value in doubles
    ]


def _values_match(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, tuple | list) and isinstance(expected, tuple | list):
        return len(actual) == len(expected) and all(
            _values_match(*pair, tolerance) for pair in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float | int):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected
