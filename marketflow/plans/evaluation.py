"""Queries that score logged and naive forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketflow.functions.metrics import TIE_MARGIN, mse
from marketflow.functions.numbers import is_finite
from marketflow.operators.evaluation import (
    count_trend_calls,
    first_forecasts,
    match_logged_forecasts,
    naive_forecasts,
    price_curves,
    round_errors,
    score_forecasts,
    walk_forward,
    with_trends,
)
from marketflow.operators.preparation import prepare
from marketflow.operators.scaling import invert_scalers
from marketflow.operators.series import Series
from marketflow.operators.splits import VALIDATION, in_split
from marketflow.plans.inputs import load_prepared_closes, load_prepared_ticks
from marketflow.session import materialize
from marketflow.sources.tables import fit_close_scalers, read_table

_PER_SYMBOL = ["forecaster", "symbol"]
_FORECAST_ORDER = ["idx", "forecast_id"]


def minmax_inverse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inverse-scale logged forecasts to prices, leaving them unchanged if their symbol has no scaler."""
    bars = read_table(spark, data_dir, "daily_bars")
    forecasts = read_table(spark, data_dir, "forecast_log").join(
        bars.select("bar_id", "symbol"), "bar_id", "left"
    )
    prices = invert_scalers(
        forecasts, fit_close_scalers(bars), ["symbol"], "scaled_prediction"
    )
    return prices.select(
        "forecast_id", "symbol", "has_scaler", F.col("unscaled").alias("predicted")
    )


def mse_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MSE per forecaster and split, in scaled units across all symbols."""
    by_split = _load_logged_forecasts(spark, data_dir).groupBy("forecaster", "split")
    return by_split.agg(
        F.count("*").alias("n_forecasts"),
        mse("scaled_prediction", "scaled").alias("mse"),
    )


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each forecaster's absolute error quantiles in scaled units, to show tails that averages hide."""
    probabilities = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = F.percentile_approx(
        F.abs(F.col("scaled_prediction") - F.col("scaled")),
        list(probabilities.values()),
    )
    cols = [quantiles[i].alias(name) for i, name in enumerate(probabilities)]
    return (
        _load_logged_forecasts(spark, data_dir)
        .groupBy("forecaster")
        .agg(F.count("*").alias("n_forecasts"), *cols)
    )


def forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute validation RMSE and MAE in price units, per forecaster and symbol."""
    scores = score_forecasts(_load_validation_forecasts(spark, data_dir), _PER_SYMBOL)
    return scores.select(
        *_PER_SYMBOL, F.col("n_windows").alias("n_forecasts"), "rmse", "mae"
    )


def trend_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each logged forecast and its actual price as up or down relative to the previous close."""
    labelled = with_trends(
        _load_logged_forecasts(spark, data_dir).where(F.isnotnull("last_close")),
        TIE_MARGIN,
    )
    return labelled.select(
        "forecast_id",
        *_PER_SYMBOL,
        "last_close",
        "actual",
        "predicted",
        "predicted_trend",
        "actual_trend",
    )


def trend_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute directional accuracy on the validation split, per forecaster and symbol."""
    return count_trend_calls(
        _load_validation_forecasts(spark, data_dir), _PER_SYMBOL, TIE_MARGIN
    )


def trend_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten predicted and actual trends of the validation split, per forecaster and symbol."""
    preview = first_forecasts(
        _load_validation_forecasts(spark, data_dir), _PER_SYMBOL, _FORECAST_ORDER
    )
    labelled = with_trends(preview, TIE_MARGIN)
    return labelled.select(
        *_PER_SYMBOL, "day_no", "trade_date", "predicted_trend", "actual_trend"
    )


def forecast_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chart data for actual versus predicted prices on the validation split."""
    columns = [*_PER_SYMBOL, *_FORECAST_ORDER, "trade_date", "actual", "predicted"]
    forecasts = materialize(
        _load_validation_forecasts(spark, data_dir).select(*columns)
    )
    curves = price_curves(
        Series.of(forecasts, _PER_SYMBOL, _FORECAST_ORDER, "actual"), "trade_date"
    )
    return curves.select(*_PER_SYMBOL, "step_no", "curve", "trade_date", "price")


def window_mean_forecast_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score window-mean forecasts on the validation split, treating raw events as a single unkeyed series."""
    events = read_table(spark, data_dir, "events").where(
        F.isnotnull("ts") & is_finite("value")
    )
    # Duplicate events are interchangeable; the file position hash only breaks ties so long runs can be partitioned.
    with_tiebreaker = events.select(
        "*", F.xxhash64("_metadata.file_path", "_metadata.row_index").alias("place")
    )
    series = prepare(
        Series.of(with_tiebreaker, [], ["ts", "event_id", "value", "place"], "value")
    )
    forecasts = naive_forecasts(series.where(in_split(VALIDATION))).where(
        F.col("baseline") == "window_mean"
    )
    return score_forecasts(forecasts, [], TIE_MARGIN)


def baseline_forecast_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score two naive forecasters on every tick series as baselines for trained models."""
    forecasts = naive_forecasts(load_prepared_ticks(spark, data_dir))
    return round_errors(
        score_forecasts(forecasts, ["symbol", "split", "baseline"], TIE_MARGIN),
        "rmse",
        "mae",
    )


def walk_forward_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run walk-forward validation: fit a linear model on an expanding window and score the next of five folds."""
    return walk_forward(load_prepared_closes(spark, data_dir))


def _load_logged_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    forecast_log = read_table(spark, data_dir, "forecast_log")
    return match_logged_forecasts(
        forecast_log, load_prepared_closes(spark, data_dir), "bar_id"
    )


def _load_validation_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load_logged_forecasts(spark, data_dir).where(in_split(VALIDATION))
