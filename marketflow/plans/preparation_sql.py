"""DuckDB SQL equivalents of the preparation queries."""

from marketflow.plans.inputs_sql import (
    CLOSE_SERIES,
    FILE_LINES,
    TICK_SERIES,
    VALID_BARS,
    scaled,
    series_cte,
)

_NO_KEY = "NULL"
_TRAIN_RANGE = """
    fitted AS (
        SELECT *, min(close_price) FILTER (split = 'train') OVER (PARTITION BY symbol) AS train_lo,
                  max(close_price) FILTER (split = 'train') OVER (PARTITION BY symbol) AS train_hi
        FROM series)"""
_TICKS_WITH_MISSING_PRICES = """
    holed AS (
        SELECT DISTINCT tick_id, symbol, ts, CASE WHEN isfinite(price) THEN price END AS sound
        FROM ticks WHERE symbol IS NOT NULL AND ts IS NOT NULL)"""
_LINES_WITH_SYMBOL = "SELECT * FROM valid_lines WHERE symbol IS NOT NULL"
_PRICED_BARS = (
    "SELECT * FROM daily_bars WHERE trade_date IS NOT NULL AND isfinite(close_price)"
)

PREPARE_MARKET_DATA = f"""
    WITH {FILE_LINES}, {series_cte("FROM valid_lines", _NO_KEY, "trade_date, close_price", "close_price")}
    SELECT idx, trade_date, close_price, scaled, split FROM series"""

PREPARE_SYMBOL_DATASETS = f"""
    WITH {FILE_LINES}, {series_cte(_LINES_WITH_SYMBOL, "symbol", "trade_date, close_price", "close_price")}, {_TRAIN_RANGE}
    SELECT symbol, idx, trade_date, close_price, split, {scaled("close_price", "train_lo", "train_hi")} AS scaled
    FROM fitted"""

WRITE_AND_READ_SPLITS = f"""
    WITH {TICK_SERIES}
    SELECT symbol, split, count(*) AS n_rows, min(idx) AS first_idx, max(idx) AS last_idx,
           arg_min(scaled, idx) AS first_scaled, arg_max(scaled, idx) AS last_scaled, avg(scaled) AS mean_scaled
    FROM series GROUP BY ALL"""

REFRESH_PREPARED_SPLITS = f"""
    WITH first_run AS (
        WITH {series_cte(f"{VALID_BARS} AND loaded_at < '2023-07-01'", "symbol", "trade_date, bar_id", "close_price")}
        SELECT bar_id, idx AS old_idx, split AS old_split, scaled AS old_scaled FROM series),
    {CLOSE_SERIES}
    SELECT bar_id, symbol, idx, split, scaled, old_idx, old_split, old_scaled
    FROM series LEFT JOIN first_run USING (bar_id)"""

ORDER_BY_TIME = """
    SELECT *, row_number() OVER (ORDER BY ts, tick_id) - 1 AS idx
    FROM (SELECT DISTINCT tick_id, symbol, ts, price FROM ticks WHERE ts IS NOT NULL AND isfinite(price))"""

SPLIT_SIZES = f"""
    WITH {CLOSE_SERIES}
    SELECT symbol, count(*) AS n_rows, count(*) FILTER (split = 'train') AS n_train,
           count(*) FILTER (split = 'validation') AS n_validation, count(*) FILTER (split = 'test') AS n_test,
           min(trade_date) FILTER (split = 'validation') AS validation_from,
           min(trade_date) FILTER (split = 'test') AS test_from,
           greatest(n_train - 60, 0) AS train_windows, greatest(n_validation - 60, 0) AS validation_windows,
           greatest(n_test - 60, 0) AS test_windows
    FROM series GROUP BY symbol"""

CHRONOLOGICAL_SPLIT = (
    f"WITH {TICK_SERIES} SELECT tick_id, symbol, ts, idx, split, split_idx FROM series"
)

MINMAX_FIT_TRAIN = f"""
    WITH {CLOSE_SERIES}, {_TRAIN_RANGE}
    SELECT symbol, lo, hi, train_lo, train_hi,
           count(*) FILTER (split <> 'train' AND (close_price < train_lo OR close_price > train_hi)) AS n_outside
    FROM fitted GROUP BY ALL"""

MINMAX_SCALE = (
    f"WITH {TICK_SERIES} SELECT tick_id, symbol, price, lo, hi, scaled FROM series"
)

MINMAX_SCALE_BY_GROUP = f"""
    WITH {CLOSE_SERIES}
    SELECT bar_id, symbol, split, close_price,
           coalesce((close_price - min(close_price) OVER own)
                    / nullif(max(close_price) OVER own - min(close_price) OVER own, 0), 0) AS scaled
    FROM series WINDOW own AS (PARTITION BY symbol, split)"""

ASSEMBLE_FEATURES = f"""
    WITH packed AS (
        SELECT bar_id, symbol, [close_price, open_price, high_price, low_price, volume::DOUBLE] AS features
        FROM ({VALID_BARS})
        WHERE isfinite(open_price) AND isfinite(high_price) AND isfinite(low_price) AND volume IS NOT NULL),
    elements AS (SELECT *, unnest(features) AS x, generate_subscripts(features, 1) AS place FROM packed),
    ranged AS (
        SELECT *, min(x) OVER own AS lo, max(x) OVER own AS hi
        FROM elements WINDOW own AS (PARTITION BY symbol, place))
    SELECT bar_id, symbol, features, list({scaled("x")} ORDER BY place) AS scaled_features,
           scaled_features[1] AS scaled_close
    FROM ranged GROUP BY bar_id, symbol, features"""

ROLLING_MEAN = f"""
    WITH {_TICKS_WITH_MISSING_PRICES}
    SELECT tick_id, symbol, ts, CASE WHEN count(sound) OVER five = 5 THEN avg(sound) OVER five END AS mean_price
    FROM holed WINDOW five AS (PARTITION BY symbol ORDER BY ts, tick_id ROWS 4 PRECEDING)"""

BACKFILL = f"""
    WITH {_TICKS_WITH_MISSING_PRICES}
    SELECT tick_id, symbol, ts, sound IS NULL AS was_missing, first_value(sound IGNORE NULLS) OVER rest AS filled_price
    FROM holed
    WINDOW rest AS (PARTITION BY symbol ORDER BY ts, tick_id ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)"""

SMOOTH_AND_SCALE_SPLITS = f"""
    WITH {CLOSE_SERIES},
    averaged AS (
        SELECT *, avg(close_price) OVER (PARTITION BY symbol, split ORDER BY idx ROWS 4 PRECEDING) AS mean FROM series),
    filled AS (
        SELECT *, CASE WHEN split_idx >= 4 THEN mean
                       ELSE max(mean) FILTER (split_idx = 4) OVER (PARTITION BY symbol, split) END AS smoothed
        FROM averaged),
    ranged AS (
        SELECT *, min(smoothed) OVER own AS least, max(smoothed) OVER own - min(smoothed) OVER own AS width
        FROM filled WINDOW own AS (PARTITION BY symbol, split))
    SELECT bar_id, symbol, split, smoothed,
           CASE WHEN width < 1e-9 THEN 0 ELSE round((smoothed - least) / width, 9) END AS scaled
    FROM ranged"""

SLIDING_SEQUENCES = f"""
    WITH {TICK_SERIES}
    SELECT tick_id, symbol, split, [{scaled("x")} FOR x IN before] AS history, scaled AS label,
           {scaled("last_close")} AS last_close
    FROM series WHERE split_idx >= 60"""

SEQUENCE_TENSOR = f"""
    WITH {series_cte(_PRICED_BARS, _NO_KEY, "trade_date, bar_id", "close_price")}
    SELECT split, split_idx - 60 AS sample_no, bar_id, [[{scaled("x")}] FOR x IN before] AS inputs, scaled AS label
    FROM series WHERE split_idx >= 60"""
