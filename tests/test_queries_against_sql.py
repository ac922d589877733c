"""Check that every query with a reference SQL statement returns the same result as that SQL."""

from __future__ import annotations

from importlib import import_module
from importlib.util import find_spec

import pytest

from marketflow.cli import QUERIES
from tests.helpers import assert_same_rows, run_sql, runs


def statement_of(name: str) -> str | None:
    module = f"{QUERIES[name].__module__}_sql"
    return (
        getattr(import_module(module), name.upper(), None)
        if find_spec(module)
        else None
    )


@pytest.fixture
def name(request) -> str:
    return request.node.callspec.params["result"][1]


@runs(*filter(statement_of, QUERIES))
def test_query_matches_reference_sql(data, name, result):
    columns, expected = run_sql(data, statement_of(name))
    assert expected
    assert result.columns == columns
    assert_same_rows(result, expected)
