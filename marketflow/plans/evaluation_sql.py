"""DuckDB reference SQL for the evaluation queries."""

from marketflow.plans.inputs_sql import CLOSE_SERIES, SCALERS, TICK_SERIES, series_cte

LOGGED_FORECASTS = f"""
    {CLOSE_SERIES},
    forecasts AS (
        SELECT *, scaled_prediction * (hi - lo) + lo AS predicted, close_price AS actual,
               CASE WHEN predicted - last_close > 1e-8 THEN 'Hausse' ELSE 'Baisse' END AS predicted_trend,
               CASE WHEN actual - last_close > 1e-8 THEN 'Hausse' ELSE 'Baisse' END AS actual_trend
        FROM forecast_log JOIN series USING (bar_id) WHERE isfinite(scaled_prediction)),
    validation AS (
        SELECT *, row_number() OVER (PARTITION BY forecaster, symbol ORDER BY idx, forecast_id) AS place
        FROM forecasts WHERE split = 'validation')"""

_RMSE = "sqrt(avg((predicted - actual) ** 2))"
_MAE = "avg(abs(predicted - actual))"
_ACCURACY = "avg(((predicted - last_close > 1e-8) = (actual - last_close > 1e-8))::INT)"
_EVENTS = "SELECT * FROM events WHERE ts IS NOT NULL AND isfinite(value)"

MINMAX_INVERSE = f"""
    WITH {SCALERS}
    SELECT forecast_id, symbol, lo IS NOT NULL AS has_scaler,
           CASE WHEN NOT isfinite(scaled_prediction) THEN NULL WHEN lo IS NULL THEN scaled_prediction
                ELSE scaled_prediction * (hi - lo) + lo END AS predicted
    FROM forecast_log LEFT JOIN daily_bars USING (bar_id) LEFT JOIN scalers USING (symbol)"""

MSE_LOSS = f"""
    WITH {LOGGED_FORECASTS}
    SELECT forecaster, split, count(*) AS n_forecasts, avg((scaled_prediction - scaled) ** 2) AS mse
    FROM forecasts GROUP BY ALL"""

FORECAST_ERRORS = f"""
    WITH {LOGGED_FORECASTS}
    SELECT forecaster, symbol, count(*) AS n_forecasts, {_RMSE} AS rmse, {_MAE} AS mae FROM validation GROUP BY ALL"""

TREND_LABELS = f"""
    WITH {LOGGED_FORECASTS}
    SELECT forecast_id, forecaster, symbol, last_close, actual, predicted, predicted_trend, actual_trend
    FROM forecasts WHERE idx > 0"""

TREND_ACCURACY = f"""
    WITH {LOGGED_FORECASTS}
    SELECT forecaster, symbol, count(*) AS n_forecasts,
           count(*) FILTER (predicted_trend = 'Hausse') AS n_predicted_up,
           count(*) FILTER (actual_trend = 'Hausse') AS n_actual_up,
           count(*) FILTER (predicted_trend = actual_trend) AS n_correct, n_correct / n_forecasts AS accuracy
    FROM validation GROUP BY forecaster, symbol"""

TREND_PREVIEW = f"""
    WITH {LOGGED_FORECASTS}
    SELECT forecaster, symbol, place::INT AS day_no, trade_date, predicted_trend, actual_trend
    FROM validation WHERE place <= 10"""

FORECAST_CURVE = f"""
    WITH {LOGGED_FORECASTS}
    SELECT forecaster, symbol, place - 1 AS step_no, unnest(['actual', 'predicted']) AS curve, trade_date,
           unnest([actual, predicted]) AS price
    FROM validation"""

WINDOW_MEAN_FORECAST_SCORES = f"""
    WITH {series_cte(_EVENTS, "NULL", "ts, event_id, value", "value")}
    SELECT count(*) AS n_windows, {_RMSE} AS rmse, {_MAE} AS mae, {_ACCURACY} AS trend_accuracy
    FROM (SELECT *, list_avg(before) AS predicted, value AS actual FROM series)
    WHERE split = 'validation' AND split_idx >= 60"""

BASELINE_FORECAST_SCORES = f"""
    WITH {TICK_SERIES},
    forecasts AS (
        SELECT *, unnest(['last_price', 'window_mean']) AS baseline,
               unnest([last_close, list_avg(before)]) AS predicted, price AS actual
        FROM series WHERE split_idx >= 60)
    SELECT symbol, split, baseline, count(*) AS n_windows, round({_RMSE}, 9) AS rmse, round({_MAE}, 9) AS mae,
           {_ACCURACY} AS trend_accuracy
    FROM forecasts GROUP BY ALL"""

WALK_FORWARD_SCORES = f"""
    WITH {CLOSE_SERIES},
    examples AS (
        SELECT symbol, (5 * idx // n)::INT AS fold, last_close AS x, close_price AS y FROM series WHERE idx > 0),
    folds AS (SELECT DISTINCT symbol, fold FROM examples),
    lines AS (
        SELECT folds.symbol, folds.fold, count(*) AS n_train, avg(x) AS mean_x, avg(y) AS mean_y,
               CASE WHEN min(x) = max(x) THEN 0 ELSE regr_slope(y, x) END AS slope
        FROM folds JOIN examples ON examples.symbol = folds.symbol AND examples.fold < folds.fold
        GROUP BY ALL HAVING count(*) >= 60)
    SELECT symbol, fold, n_train, count(*) AS n_test, slope,
           round(sqrt(avg((mean_y + slope * (x - mean_x) - y) ** 2)), 9) AS rmse,
           round(sqrt(avg((x - y) ** 2)), 9) AS naive_rmse
    FROM lines JOIN examples USING (symbol, fold) GROUP BY symbol, fold, n_train, slope"""
