"""Load and prepare query inputs from the standard tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketflow.models.qnetwork import QNetwork
from marketflow.models.store import Models
from marketflow.operators.forecasts import Forecaster
from marketflow.operators.preparation import prepare
from marketflow.operators.sequences import WINDOW_LEN, get_latest_windows
from marketflow.operators.series import Series
from marketflow.session import new_work_folder
from marketflow.sources.archive import unpack_archive
from marketflow.sources.tables import (
    BAR_ORDER,
    fit_close_scalers,
    close_series,
    read_table,
    tick_series,
    filter_valid_bars,
    filter_valid_ticks,
)


def load_prepared_closes(spark: SparkSession, data_dir: str) -> Series:
    """Load each symbol's daily closes, indexed, split and min-max scaled over the full series."""
    return prepare(close_series(read_table(spark, data_dir, "daily_bars")))


def load_prepared_ticks(spark: SparkSession, data_dir: str) -> Series:
    """Load each symbol's valid, deduplicated ticks, indexed, split and min-max scaled over the full series."""
    return prepare(
        tick_series(filter_valid_ticks(read_table(spark, data_dir, "ticks")))
    )


def load_known_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the distinct non-null ``symbol`` values from the daily bars."""
    return (
        read_table(spark, data_dir, "daily_bars").select("symbol").dropna().distinct()
    )


def load_latest_closes(
    spark: SparkSession, data_dir: str, window_len: int
) -> DataFrame:
    """Load each symbol's latest closes as ``history``, with its ``last_date`` and scaler bounds ``lo`` and ``hi``."""
    bars = read_table(spark, data_dir, "daily_bars")
    windows = get_latest_windows(
        filter_valid_bars(bars), ["symbol"], BAR_ORDER, "close_price", window_len
    )
    return windows.withColumnRenamed("last_time", "last_date").join(
        fit_close_scalers(bars), "symbol"
    )


def create_landing_folder(spark: SparkSession, data_dir: str) -> str:
    """Unpack the archived market files into a new landing folder and return its path."""
    folder = new_work_folder(spark, "landing")
    unpack_archive(read_table(spark, data_dir, "market_files"), folder)
    return folder


def load_saved_forecasters(spark: SparkSession, data_dir: str) -> Models:
    """Load the forecaster models bundled with the dataset."""
    return Models.from_forecaster_columns(
        read_table(spark, data_dir, "forecaster_models")
    )


def load_saved_policies(spark: SparkSession, data_dir: str) -> Models:
    """Load the policy models bundled with the dataset."""
    return Models.from_policy_columns(
        read_table(spark, data_dir, "policy_models"), WINDOW_LEN
    )


def load_main_models(spark: SparkSession, data_dir: str) -> tuple[Forecaster, QNetwork]:
    """Load the 'main' forecaster and the 'online' policy."""
    return load_saved_forecasters(spark, data_dir).forecaster(
        "main"
    ), load_saved_policies(spark, data_dir).policy("online")
