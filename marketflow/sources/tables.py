"""Schemas, readers and row validation rules for the input tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketflow.functions.numbers import is_finite
from marketflow.operators.scaling import fit_scalers
from marketflow.operators.series import Series

SCHEMAS = {
    "market_files": "file_name STRING, arrived_at TIMESTAMP_NTZ, csv_text STRING",
    "daily_bars": """
        bar_id BIGINT, symbol STRING, trade_date DATE, open_price DOUBLE, high_price DOUBLE,
        low_price DOUBLE, close_price DOUBLE, volume BIGINT, loaded_at TIMESTAMP_NTZ""",
    "ticks": """
        tick_id BIGINT, symbol STRING, ts TIMESTAMP_NTZ, price DOUBLE, quantity INT,
        received_at TIMESTAMP_NTZ""",
    "trade_signals": """
        signal_id BIGINT, strategy STRING, symbol STRING, ts TIMESTAMP_NTZ, action_code INT,
        quoted_price DOUBLE, remark STRING, received_at TIMESTAMP_NTZ""",
    "agent_actions": "action_id BIGINT, episode INT, bar_id BIGINT, action_code INT",
    "forecast_log": "forecast_id BIGINT, forecaster STRING, bar_id BIGINT, scaled_prediction DOUBLE",
    "replay_memory": """
        transition_id BIGINT, agent_id BIGINT, episode INT, idx INT, state_vec ARRAY<DOUBLE>,
        action_code INT, reward DOUBLE, next_state_vec ARRAY<DOUBLE>, is_done BOOLEAN""",
    "profit_entries": """
        entry_id BIGINT, symbol STRING, report_date STRING, profit_dqn DOUBLE, profit_baseline DOUBLE,
        entered_at TIMESTAMP_NTZ""",
    "forecaster_models": """
        model_name STRING, window_len INT, units INT,
        kernel1 ARRAY<DOUBLE>, recurrent1 ARRAY<DOUBLE>, bias1 ARRAY<DOUBLE>,
        kernel2 ARRAY<DOUBLE>, recurrent2 ARRAY<DOUBLE>, bias2 ARRAY<DOUBLE>,
        dense_weights ARRAY<DOUBLE>, dense_bias DOUBLE""",
    "policy_models": """
        model_name STRING, weights1 ARRAY<DOUBLE>, bias1 ARRAY<DOUBLE>, weights2 ARRAY<DOUBLE>,
        bias2 ARRAY<DOUBLE>, weights3 ARRAY<DOUBLE>, bias3 ARRAY<DOUBLE>""",
    "events": "event_id BIGINT, ts TIMESTAMP_NTZ, value DOUBLE",
}

# Sort keys for each series type: the time column, then a tie-breaker.
BAR_ORDER = ("trade_date", "bar_id")
TICK_ORDER = ("ts", "tick_id")
SIGNAL_ORDER = ("ts", "signal_id")

# Each strategy keeps a separate account per symbol.
BOOK_KEYS = ("strategy", "symbol")


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet``, a file or a folder, with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def is_priced_bar() -> Column:
    """Return a predicate matching daily bars with a trade date and a finite close price."""
    return F.isnotnull("trade_date") & is_finite("close_price")


def is_priced_tick() -> Column:
    """Return a predicate matching ticks with a timestamp and a finite price."""
    return F.isnotnull("ts") & is_finite("price")


def filter_valid_bars(bars_df: DataFrame) -> DataFrame:
    """Keep bars with a symbol, a trade date and a finite close price."""
    return bars_df.where(F.isnotnull("symbol") & is_priced_bar())


def filter_valid_ticks(ticks_df: DataFrame) -> DataFrame:
    """Keep ticks with a symbol, a timestamp and a finite price. Duplicates are not removed."""
    return ticks_df.where(F.isnotnull("symbol") & is_priced_tick())


def close_series(bars_df: DataFrame) -> Series:
    """Build a date-ordered series of valid close prices per symbol. Duplicate dates are kept."""
    closes_df = filter_valid_bars(bars_df).select("symbol", *BAR_ORDER, "close_price")
    return Series.of(closes_df, ["symbol"], BAR_ORDER, "close_price")


def fit_close_scalers(bars_df: DataFrame) -> DataFrame:
    """Fit a min-max scaler on each symbol's valid close prices."""
    return fit_scalers(filter_valid_bars(bars_df), ["symbol"], "close_price")


def tick_series(ticks_df: DataFrame, keys: tuple[str, ...] = ("symbol",)) -> Series:
    """Build a deduplicated, time-ordered series of ticks."""
    return Series.of(
        ticks_df.select("symbol", *TICK_ORDER, "price"), keys, TICK_ORDER, distinct=True
    )


def signal_books(signals_df: DataFrame) -> Series:
    """Build a deduplicated, time-ordered book of signals per strategy and symbol, using quoted prices."""
    orders_df = signals_df.select(
        *BOOK_KEYS, *SIGNAL_ORDER, "action_code", "quoted_price"
    )
    return Series.of(orders_df, BOOK_KEYS, SIGNAL_ORDER, "quoted_price", distinct=True)
