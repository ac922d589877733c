"""Generate price forecasts for a series and build the input states for a trading policy."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketflow.functions.columns import evaluate_once
from marketflow.functions.scaling import scale, unscale
from marketflow.models.qnetwork import QNetwork
from marketflow.operators.joins import join_lookup
from marketflow.operators.sequences import WINDOW_LEN, pack_segments, with_history
from marketflow.operators.series import Series
from marketflow.session import get_shuffle_partitions

# Placeholder forecast in the state vector when there is no forecaster.
NO_FORECAST = 0.0

_SEGMENT_FORECASTS = 512


class Forecaster(Protocol):
    """Interface for models that predict the next scaled price from a window of scaled prices."""

    window_len: int

    def predict(self, scaled_history: Column) -> Column:
        """Return the forecast for an array of ``window_len`` scaled prices, ordered oldest first."""


def _scaled_forecast(forecaster: Forecaster) -> Column:
    window = F.slice("history", -forecaster.window_len, forecaster.window_len)
    return forecaster.predict(F.transform(window, lambda price: scale(price)))


def forecast_windows(windows_df: DataFrame, forecaster: Forecaster) -> DataFrame:
    """Add ``scaled_prediction`` and the ``predicted`` price to rows with a price ``history``, ``lo`` and ``hi``."""
    scored_df = windows_df.withColumn("scaled_prediction", _scaled_forecast(forecaster))
    return scored_df.withColumn("predicted", unscale("scaled_prediction"))


def forecast_with_models(
    windows_df: DataFrame, forecasters: Mapping[str, Forecaster]
) -> DataFrame:
    """Return a row with ``model_name`` and ``predicted`` per window and model, skipping windows too short for it."""
    forecasts = [
        F.struct(
            F.lit(name),
            F.lit(forecaster.window_len),
            unscale(_scaled_forecast(forecaster)),
        )
        for name, forecaster in forecasters.items()
    ]
    forecast_array = F.array(*forecasts).cast(
        "ARRAY<STRUCT<model_name: STRING, window_len: INT, predicted: DOUBLE>>"
    )
    return windows_df.select("*", F.inline(forecast_array)).where(
        F.size("history") >= F.col("window_len")
    )


def with_forecasts(
    series: Series, forecaster: Forecaster, extra_cols: Sequence[str] | None = None
) -> Series:
    """Forecast each row of a prepared series from its preceding window, or null if the window is incomplete.

    Downstream filters are pushed below inference. Passing ``extra_cols`` uses packed segments instead, keeping only
    those additional columns and rows with a full window. Each price is then scaled and sent to the model once, and
    every window is scored.
    """
    if extra_cols is not None:
        return _forecast_in_segments(series, forecaster, extra_cols)
    windows = with_history(series, forecaster.window_len, spread=True)
    return windows.with_rows(forecast_windows(windows.rows, forecaster))


def forecast_marked(
    series: Series,
    flag_col: str,
    scalers_df: DataFrame,
    forecaster: Forecaster,
    include_current: bool = False,
    policy: QNetwork | None = None,
) -> DataFrame:
    """Forecast the rows of an indexed series that are flagged by ``flag_col`` and have a scaler and a full window.

    Returns the series' key, order and value columns, ``history``, ``predicted`` and, given a ``policy``,
    ``action_code``. The window ends at the previous row, or at the current row with ``include_current``.
    Building each window in Spark costs more than running a small network, so forecasters that implement
    ``predict_along`` receive whole price segments. Other forecasters receive windows sliced from those segments.
    """
    keys = series.keys
    overlap = forecaster.window_len - include_current
    array_cols = [*series.order, series.value, flag_col]
    packed_df = pack_segments(
        series.rows, keys, "idx", array_cols, overlap, _SEGMENT_FORECASTS
    )
    df = join_lookup(
        packed_df.where(F.array_contains(flag_col, True)),
        scalers_df.select(*keys, "lo", "hi"),
        keys,
    )
    scored_df = _forecast_segments(
        df, array_cols, series.value, overlap, forecaster, policy
    ).where(F.col(flag_col))
    action_cols = ["action_code"] if policy else []
    return scored_df.select(
        *keys, *series.order, series.value, "history", "predicted", *action_cols
    )


def _forecast_segments(
    segments_df: DataFrame,
    array_cols: Sequence[str],
    value_col: str,
    overlap: int,
    forecaster: Forecaster,
    policy: QNetwork | None = None,
) -> DataFrame:
    """Explode ``array_cols``, skipping the first ``overlap`` elements, and add ``history`` and ``predicted``.

    A ``policy`` adds ``action_code``. It scores whole segments if the forecaster does and their window lengths match.
    """
    window_len = forecaster.window_len
    shared_cols = [name for name in segments_df.columns if name not in array_cols]
    segments_df = segments_df.repartition(
        get_shuffle_partitions(segments_df.sparkSession)
    )
    n_windows = F.size(value_col) - overlap
    output_arrays = {name: F.slice(name, overlap + 1, n_windows) for name in array_cols}
    output_arrays["_start"] = F.sequence(F.lit(1), n_windows)
    if supports_segments := hasattr(forecaster, "predict_along"):
        prices = F.slice(value_col, 1, n_windows + (window_len - 1))
        scaled_prices = F.transform(prices, lambda price: scale(price))
        segments_df = segments_df.withColumn(
            "_forecasts", forecaster.predict_along(scaled_prices)
        )
        output_arrays["scaled_prediction"] = F.col("_forecasts")
        if policy and policy.window_len == window_len:
            predictions = F.transform("_forecasts", lambda forecast: unscale(forecast))
            segments_df = segments_df.withColumn(
                "_actions", policy.best_action_along(prices, predictions)
            )
            output_arrays["action_code"] = F.col("_actions")

    # Use inline_outer: with inline, Spark would infer a filter that runs the model a second time.
    exploded = F.inline_outer(F.arrays_zip(*output_arrays.values())).alias(
        *output_arrays
    )
    df = segments_df.select(*shared_cols, F.col(value_col).alias("_prices"), exploded)
    history = evaluate_once(F.slice("_prices", "_start", window_len))
    df = df.withColumn("history", history).drop("segment_no", "_prices", "_start")
    if supports_segments:
        df = df.withColumn("predicted", unscale("scaled_prediction"))
    else:
        df = forecast_windows(df, forecaster)
    if policy and "_actions" not in segments_df.columns:
        return df.withColumn("action_code", policy.best_action(state_vector()))
    return df


def state_vector() -> Column:
    """Build the policy's input state: the price ``history`` followed by the ``predicted`` next price."""
    return F.concat("history", F.array("predicted"))


def is_tradable(window_len: int = WINDOW_LEN) -> Column:
    """Return whether an indexed row is a trading step, with a full window before it and a row after it."""
    return F.col("idx").between(window_len, F.col("n_rows") - 2)


def is_last_step() -> Column:
    """Return whether an indexed row is the last tradable row in its series."""
    return F.col("idx") == F.col("n_rows") - 2


def build_trading_steps(
    series: Series,
    forecaster: Forecaster | None,
    window_len: int = WINDOW_LEN,
    extra_cols: Sequence[str] | None = None,
    policy: QNetwork | None = None,
) -> Series:
    """Return a prepared series' tradable rows with ``state_vec``, ``is_done`` and, given a policy, ``action_code``.

    States exclude the current price and position, so they are independent of actions and reusable across
    policies and episodes. A forecaster's window length overrides ``window_len``. Passing ``extra_cols`` with a
    forecaster keeps only those additional columns and scores packed segments, which is faster.
    """
    if forecaster is not None:
        window_len = forecaster.window_len
    if use_segments := forecaster is not None and extra_cols is not None:
        windows = _forecast_in_segments(series, forecaster, extra_cols, policy)
    elif forecaster is None:
        windows = with_history(series, window_len).with_columns(
            predicted=F.lit(NO_FORECAST)
        )
    else:
        windows = with_forecasts(series, forecaster)
    steps = windows.where(is_tradable(window_len)).with_columns(
        state_vec=state_vector(), is_done=is_last_step()
    )
    return (
        steps.with_columns(action_code=policy.best_action("state_vec"))
        if policy and not use_segments
        else steps
    )


def _forecast_in_segments(
    series: Series,
    forecaster: Forecaster,
    extra_cols: Sequence[str],
    policy: QNetwork | None = None,
) -> Series:
    """Forecast rows with a full window from packed segments, keeping ``extra_cols`` and the series' own columns."""
    shared_cols = [*series.keys, "n_rows", "lo", "hi"]
    window_len = forecaster.window_len
    array_cols = [
        col
        for col in series.select("idx", series.value, *extra_cols).rows.columns
        if col not in shared_cols
    ]
    df = series.rows.withColumn("_position", F.col("idx"))
    segments_df = pack_segments(
        df, shared_cols, "_position", array_cols, window_len, _SEGMENT_FORECASTS
    )
    return series.with_rows(
        _forecast_segments(
            segments_df, array_cols, series.value, window_len, forecaster, policy
        )
    )
