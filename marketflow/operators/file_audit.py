"""Data quality checks for incoming price files: profiling, rejected lines, duplicate files and schema drift."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketflow.functions.text import parse_date, parse_integer, spells_double, unquote
from marketflow.operators.joins import join_lookup
from marketflow.sources.price_files import (
    CLOSE_COLUMNS,
    headers_of_texts,
    is_price_file,
    lines_of_texts,
    parse_lines,
)
from marketflow.sources.tables import is_priced_bar

KEPT = "kept"


def with_verdicts(lines_df: DataFrame) -> DataFrame:
    """Parse lines and add a ``verdict`` column: 'bad_date', 'bad_close' or 'kept', in order of precedence."""
    verdict = (
        F.when(F.isnull("trade_date"), "bad_date")
        .when(F.isnull("close_price"), "bad_close")
        .otherwise(KEPT)
    )
    return parse_lines(lines_df, CLOSE_COLUMNS).withColumn("verdict", verdict)


def audit_files(files_df: DataFrame) -> DataFrame:
    """Return each archived file's status, line counts, date range and, for duplicates, the original file name."""
    valid_date = F.when(is_priced_bar(), F.col("trade_date"))
    has_required_columns = F.array_contains("header", "Date") & F.array_contains(
        "header", "Close"
    )
    stats_df = (
        parse_lines(lines_of_texts(files_df), ["trade_date", "close_price"])
        .groupBy("file_name")
        .agg(
            F.count("*").alias("n_lines"),
            F.count(valid_date).alias("n_valid"),
            F.min(valid_date).alias("first_date"),
            F.max(valid_date).alias("last_date"),
            F.bool_or(has_required_columns).alias("has_columns"),
        )
    )

    # Detect duplicates by hash to avoid shuffling file contents.
    digests_df = files_df.select(
        "file_name", "arrived_at", F.sha2("csv_text", 256).alias("digest")
    )
    originals_df = digests_df.groupBy("digest").agg(
        F.min_by("file_name", F.struct("arrived_at", "file_name")).alias("original")
    )

    status = (
        F.when(~is_price_file(), "ignored")
        .when(F.col("n_lines") == 0, "empty")
        .when(F.col("has_columns"), "ok")
        .otherwise("missing_column")
    )
    return (
        join_lookup(digests_df, originals_df, ["digest"])
        .join(stats_df, "file_name", "left")
        .fillna(0, ["n_lines", "n_valid"])
        .withColumns({"status": status, "copy_of": F.nullif("original", "file_name")})
        .select(
            "file_name",
            "status",
            "n_lines",
            "n_valid",
            "first_date",
            "last_date",
            "copy_of",
        )
    )


def infer_column_types(files_df: DataFrame) -> DataFrame:
    """Count non-empty values and infer the narrowest type for each header column of each archived price file."""
    header_df = headers_of_texts(files_df).select(
        "file_name", F.posexplode("header").alias("column_no", "column_name")
    )
    values_df = (
        lines_of_texts(files_df)
        .select("file_name", F.posexplode("fields").alias("column_no", "text"))
        .withColumn("text", unquote("text"))
        .where(F.col("text") != "")
    )
    inferred_type = (
        F.when(F.bool_and(F.isnotnull(parse_integer("text"))), "bigint")
        .when(F.bool_and(spells_double("text")), "double")
        .when(F.bool_and(F.isnotnull(parse_date(F.trim("text")))), "date")
        .otherwise("string")
    )
    types_df = values_df.groupBy("file_name", "column_no").agg(
        F.count("*").alias("n_values"), inferred_type.alias("inferred_type")
    )
    return header_df.join(types_df, ["file_name", "column_no"], "left").fillna(
        0, ["n_values"]
    )


def with_drift(types_df: DataFrame) -> DataFrame:
    """Add a ``drifted`` flag for columns whose type differs from the most common type for that column name."""
    mode_df = types_df.groupBy("column_name").agg(
        F.mode("inferred_type", deterministic=True).alias("usual_type")
    )
    has_drifted = F.coalesce(
        F.col("inferred_type") != F.col("usual_type"), F.lit(False)
    )
    return join_lookup(types_df, mode_df, ["column_name"]).select(
        *types_df.columns, has_drifted.alias("drifted")
    )
