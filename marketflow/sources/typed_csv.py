"""Read CSV files with arbitrary headers into a single table with typed columns."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketflow.functions.columns import column, evaluate_once
from marketflow.functions.text import parse_date, parse_decimal, parse_integer, unquote
from marketflow.sources.price_files import field_under, read_lines

# Supported column types and their parsers, ordered from narrowest to widest.
PARSERS = {
    "bigint": parse_integer,
    "double": parse_decimal,
    "date": parse_date,
    "string": column,
}

# Column names are collected to the driver to build the schema. Exceeding this limit suggests missing header rows.
MAX_COLUMNS = 5_000


@dataclass(frozen=True)
class TypedTable:
    """Parsed CSV data. ``rows`` has ``file_name``, ``line_no`` and ``misfits``, followed by the columns in ``types``.

    Empty, missing and unparseable fields are null. ``misfits`` lists the columns that failed to parse in each row.
    """

    rows: DataFrame
    types: dict[str, str]

    def fields(self) -> DataFrame:
        """Unpivot to one row per non-empty field, with its ``column_name``, ``column_type`` and ``<type>_value``."""
        # Positional aliases avoid collisions when names differ only in case or match one of the three metadata columns.
        aliases = {col_name: f"value_{i}" for i, col_name in enumerate(self.types)}
        aliased_df = self.rows.toDF(
            "file_name", "line_no", "misfits", *aliases.values()
        )

        def build_field_struct(col_name: str) -> Column:
            value_cols = [
                (
                    F.col(aliases[col_name])
                    if dtype == self.types[col_name]
                    else F.lit(None)
                )
                for dtype in PARSERS
            ]
            is_filled = F.isnotnull(aliases[col_name]) | F.array_contains(
                "misfits", col_name
            )
            return F.struct(
                is_filled, F.lit(col_name), F.lit(self.types[col_name]), *value_cols
            ).cast(field_schema)

        value_fields_ddl = ", ".join(f"{dtype}_value: {dtype}" for dtype in PARSERS)
        field_schema = f"STRUCT<is_filled: BOOLEAN, column_name: STRING, column_type: STRING, {value_fields_ddl}>"
        exploded_fields = F.inline(
            F.array(*map(build_field_struct, self.types)).cast(f"ARRAY<{field_schema}>")
        )
        return (
            aliased_df.select("file_name", "line_no", exploded_fields)
            .where("is_filled")
            .drop("is_filled")
        )


def read_typed_csv(
    spark: SparkSession, folder: str, declared_types: Mapping[str, str] | None = None
) -> TypedTable:
    """Read each ``*.csv`` file in a folder using its own header, keeping the first of any duplicate column names.

    ``declared_types`` maps column names to types in ``PARSERS``; a declared column absent from all files is all null.
    Other columns are inferred as the first type that parses all their values in all files, which costs an extra scan.
    """
    declared_types = dict(declared_types or {})
    if unknown_types := set(declared_types.values()) - set(PARSERS):
        raise ValueError(
            f"unknown types {sorted(unknown_types)}; choose among {list(PARSERS)}"
        )
    lines_df = read_lines(spark, folder, with_header_lines=True)
    column_types = _infer_column_types(lines_df, list(declared_types)) | declared_types

    text_cols = {
        f"text_{i}": F.nullif(unquote(f"text_{i}"), F.lit(""))
        for i in range(len(column_types))
    }
    text_df = (
        lines_df.where(F.col("line_no") > 1)
        .withColumns(dict(zip(text_cols, map(field_under, column_types))))
        .withColumns(text_cols)
    )
    parsed_values = F.struct(
        *(
            PARSERS[dtype](text_col).alias(text_col)
            for text_col, dtype in zip(text_cols, column_types.values())
        )
    )
    parse_failures = [
        F.when(F.isnotnull(text_col) & F.isnull(f"values.{text_col}"), col_name)
        for text_col, col_name in zip(text_cols, column_types)
    ]
    parsed_df = text_df.withColumn("values", evaluate_once(parsed_values)).select(
        "file_name",
        "line_no",
        F.array_compact(F.array(*parse_failures).cast("ARRAY<STRING>")),
        "values.*",
    )
    return TypedTable(
        parsed_df.toDF("file_name", "line_no", "misfits", *column_types), column_types
    )


def _infer_column_types(
    lines_df: DataFrame, declared_cols: list[str]
) -> dict[str, str]:
    """Infer the narrowest type for each column, ordering columns by their average header position."""
    position = F.col("place")
    needs_inference = (F.col("line_no") > 1) & ~F.col("heading").isin(declared_cols)
    fields_df = (
        lines_df.select(
            "header",
            "fields",
            "line_no",
            F.posexplode("header").alias("place", "heading"),
        )
        .where(
            (F.col("heading") != "")
            & (F.array_position("header", F.col("heading")) == position + 1)
        )
        .select(
            "heading",
            position,
            F.when(needs_inference, F.get("fields", position)).alias("text"),
        )
        .withColumn("text", evaluate_once(F.nullif(unquote("text"), F.lit(""))))
    )
    candidate_types = [
        F.when(F.count(parse("text")) == F.count("text"), dtype)
        for dtype, parse in PARSERS.items()
    ]
    columns_df = fields_df.groupBy("heading").agg(
        F.coalesce(*candidate_types).alias("kind"), F.avg(position).alias("place")
    )
    inferred_columns = columns_df.orderBy("place", "heading").take(MAX_COLUMNS + 1)
    if len(inferred_columns) > MAX_COLUMNS:
        raise ValueError(
            f"the files have more than {MAX_COLUMNS} different headings; do they all begin with a header?"
        )
    return {row.heading: row.kind for row in inferred_columns}
