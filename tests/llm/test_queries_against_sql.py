"""Test that corpus queries expressible in SQL exactly match their DuckDB reference results."""

from __future__ import annotations

import duckdb
import pytest

from marketflow.llm import queries, queries_sql
from tests.llm.corpora import SCHEMAS, sort_rows

SQL_BY_QUERY = {
    queries.repeated_bytes: queries_sql.REPEATED_BYTES,
    queries.repeated_windows: queries_sql.REPEATED_WINDOWS,
    queries.nearest_embeddings: queries_sql.NEAREST_EMBEDDINGS,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, medium_data, query):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.sql(
                f"CREATE VIEW {name} AS SELECT * FROM '{medium_data}/{name}.parquet'"
            )
        expected = connection.sql(SQL_BY_QUERY[query])
        result = query(spark, medium_data)
        assert result.columns == expected.columns
        assert sort_rows(result.collect()) == sort_rows(expected.fetchall())
