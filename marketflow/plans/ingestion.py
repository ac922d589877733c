"""Queries that read, validate and load market data, or generate synthetic prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketflow.jobs.ingest import CloseHistory, write_lines_by_verdict
from marketflow.operators.file_audit import audit_files, infer_column_types, with_drift
from marketflow.operators.profiles import compute_feed_health, profile_price_histories
from marketflow.plans.inputs import load_known_symbols, create_landing_folder
from marketflow.session import materialize, new_work_folder
from marketflow.sources.archive import with_archived_names
from marketflow.sources.price_files import lines_of_texts, parse_lines, read_lines
from marketflow.sources.synthetic import sine_prices, uniform_prices
from marketflow.sources.tables import read_table
from marketflow.sources.typed_csv import read_typed_csv


def read_market_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a folder of price files with differing headers as one typed table, one row per data line."""
    bars = with_archived_names(
        parse_lines(read_lines(spark, create_landing_folder(spark, data_dir)))
    )
    return bars.select(
        "file_name",
        "symbol",
        "trade_date",
        "open_price",
        "high_price",
        "low_price",
        "close_price",
        "volume",
    )


def read_csv_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read CSV files with arbitrary headers as one row per field, using explicit date and close types."""
    column_types = {"Date": "date", "Close": "double", "Adj Close": "double"}
    return with_archived_names(
        read_typed_csv(
            spark, create_landing_folder(spark, data_dir), column_types
        ).fields()
    )


def infer_csv_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each price file's column types and flag schema drift across files."""
    return with_drift(
        materialize(infer_column_types(read_table(spark, data_dir, "market_files")))
    )


def clean_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse dates and closes, write valid lines, and quarantine the rest with their location and rejection reason."""
    lines = lines_of_texts(read_table(spark, data_dir, "market_files"))
    validated_lines = write_lines_by_verdict(lines, new_work_folder(spark, "lines"))
    return validated_lines.select(
        "file_name", "line_no", "trade_date", "close_price", "verdict"
    )


def audit_market_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit files before loading: report status, total and valid line counts, date range and duplicate files."""
    return audit_files(read_table(spark, data_dir, "market_files"))


def upsert_daily_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new and corrected prices into the stored closes and return each row's merge outcome."""
    history = CloseHistory(spark, new_work_folder(spark, "closes"))
    history.start_from(read_table(spark, data_dir, "daily_bars"))
    return history.merge(lines_of_texts(read_table(spark, data_dir, "market_files")))


def price_history_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile stored price histories before modelling: invalid rows, duplicate dates, gaps and non-positive prices."""
    return profile_price_histories(read_table(spark, data_dir, "daily_bars"))


def approx_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the feed's daily coverage, duplicates and latency, to tune late-data thresholds for streaming jobs."""
    return compute_feed_health(read_table(spark, data_dir, "ticks"))


def uniform_price_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate uniform random prices for every known symbol, to test the forecasting job without market data."""
    return uniform_prices(load_known_symbols(spark, data_dir))


def sine_price_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate sine-wave prices for every known symbol, to test the trading job on a learnable pattern."""
    return sine_prices(load_known_symbols(spark, data_dir))
