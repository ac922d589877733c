"""Queries that order, split, scale, smooth and window price series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketflow.functions.numbers import finite_or_null, is_finite
from marketflow.jobs.prepare import prepare_price_files, refresh_sets
from marketflow.operators.preparation import (
    FitOn,
    compare_ranges,
    prepare,
    scale_each_split,
)
from marketflow.operators.scaling import apply_scalers, fit_scalers, scale_features
from marketflow.operators.sequences import (
    WINDOW_LEN,
    as_tensor,
    build_supervised_examples,
)
from marketflow.operators.series import Series
from marketflow.operators.smoothing import (
    smooth_each_split,
    with_backfill,
    with_rolling_mean,
)
from marketflow.operators.splits import describe_splits, estimate_split_boundaries
from marketflow.plans.inputs import (
    create_landing_folder,
    load_prepared_closes,
    load_prepared_ticks,
)
from marketflow.session import materialize, new_work_folder
from marketflow.sources.prepared_sets import PreparedSets
from marketflow.sources.tables import (
    BAR_ORDER,
    close_series,
    is_priced_bar,
    is_priced_tick,
    read_table,
    tick_series,
    filter_valid_bars,
    filter_valid_ticks,
)

# Rolling means of a constant price differ only by floating-point error, which must not be scaled up to [0, 1].
_SMOOTHING_NOISE = 1e-9
_SMOOTHED_DECIMALS = 9


def prepare_market_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare all price files as one series, fitting the scaler on all rows, and return the saved splits."""
    splits = prepare_price_files(
        spark,
        create_landing_folder(spark, data_dir),
        new_work_folder(spark, "prepared"),
    )
    return splits.load().select("idx", "trade_date", "close_price", "scaled", "split")


def prepare_symbol_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare the price files per symbol, fitting each scaler on the training split only."""
    splits = prepare_price_files(
        spark,
        create_landing_folder(spark, data_dir),
        new_work_folder(spark, "prepared"),
        per_symbol=True,
        fit_on=FitOn.TRAIN,
    )
    return splits.load().select(
        "symbol", "idx", "trade_date", "close_price", "split", "scaled"
    )


def write_and_read_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload the three splits of the tick series, then summarise them by symbol and split."""
    loaded_df = (
        PreparedSets(spark, new_work_folder(spark, "prepared"))
        .save(load_prepared_ticks(spark, data_dir))
        .load()
    )
    return loaded_df.groupBy("symbol", "split").agg(
        F.count("*").alias("n_rows"),
        F.min("idx").alias("first_idx"),
        F.max("idx").alias("last_idx"),
        F.min_by("scaled", "idx").alias("first_scaled"),
        F.max_by("scaled", "idx").alias("last_scaled"),
        F.avg("scaled").alias("mean_scaled"),
    )


def refresh_prepared_splits(
    spark: SparkSession, data_dir: str, first_run_at: str = "2023-07-01"
) -> DataFrame:
    """Save the bars loaded before ``first_run_at``, refresh with the rest, and return old and new values per bar."""
    bars_df = read_table(spark, data_dir, "daily_bars")
    in_initial_load = F.col("loaded_at") < F.lit(first_run_at).cast("timestamp_ntz")
    splits = PreparedSets(spark, new_work_folder(spark, "prepared")).save(
        prepare(close_series(bars_df.where(in_initial_load)))
    )

    compared_cols = ["idx", "split", "scaled"]
    before_df = materialize(
        splits.load().select(
            "bar_id", *(F.col(name).alias(f"old_{name}") for name in compared_cols)
        )
    )
    after_df = refresh_sets(
        splits, filter_valid_bars(bars_df.where(~in_initial_load))
    ).load()
    return after_df.select("bar_id", "symbol", *compared_cols).join(
        before_df, "bar_id", "left"
    )


def order_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign ticks a contiguous row index in chronological order across all symbols."""
    series = tick_series(
        read_table(spark, data_dir, "ticks").where(is_priced_tick()), keys=()
    )
    return series.indexed().rows.select("tick_id", "symbol", "ts", "price", "idx")


def split_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each symbol's split sizes, split boundaries and window counts."""
    return describe_splits(load_prepared_closes(spark, data_dir), WINDOW_LEN)


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index every tick within its symbol and assign it to the train, validation or test split."""
    return load_prepared_ticks(spark, data_dir).rows.select(
        "tick_id", "symbol", "ts", "idx", "split", "split_idx"
    )


def approx_split_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate when each symbol's validation and test splits begin, without indexing its ticks."""
    ticks_df = (
        filter_valid_ticks(read_table(spark, data_dir, "ticks"))
        .select("tick_id", "symbol", "ts")
        .distinct()
    )
    return estimate_split_boundaries(ticks_df, ["symbol"], "ts").withColumnRenamed(
        "n_rows", "n_ticks"
    )


def minmax_fit_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each symbol's scaler on all rows and on training rows, and count prices outside the training range."""
    return compare_ranges(close_series(read_table(spark, data_dir, "daily_bars")))


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale tick prices to [0, 1] per symbol."""
    ticks_df = filter_valid_ticks(read_table(spark, data_dir, "ticks")).select(
        "tick_id", "symbol", "price"
    )
    scaled_df = apply_scalers(
        ticks_df.distinct(),
        fit_scalers(ticks_df, ["symbol"], "price"),
        ["symbol"],
        "price",
    )
    return scaled_df.select("tick_id", "symbol", "price", "lo", "hi", "scaled")


def minmax_scale_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale each symbol's train, validation and test splits independently."""
    scaled_series = scale_each_split(
        load_prepared_closes(spark, data_dir), "close_price"
    )
    return scaled_series.rows.select(
        "bar_id", "symbol", "split", "close_price", "scaled"
    )


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each complete bar into a feature vector, scale it per symbol, and extract the scaled close."""
    bars_df = filter_valid_bars(read_table(spark, data_dir, "daily_bars")).where(
        is_finite("open_price")
        & is_finite("high_price")
        & is_finite("low_price")
        & F.isnotnull("volume")
    )
    scaled_df = scale_features(
        bars_df,
        ["symbol"],
        ["close_price", "open_price", "high_price", "low_price", "volume"],
    )
    scaled_close = F.get("scaled_features", 0).alias("scaled_close")
    return scaled_df.select(
        "bar_id", "symbol", "features", "scaled_features", scaled_close
    )


def rolling_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth each symbol's ticks with a trailing five-row mean."""
    smoothed_series = with_rolling_mean(
        _load_ticks_with_missing_prices(spark, data_dir), "mean_price"
    )
    return smoothed_series.rows.select("tick_id", "symbol", "ts", "mean_price")


def backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill each symbol's missing tick prices with the next valid price."""
    filled_series = with_backfill(
        _load_ticks_with_missing_prices(spark, data_dir), "filled_price", "price"
    )
    was_missing = finite_or_null("price").isNull().alias("was_missing")
    return filled_series.rows.select(
        "tick_id", "symbol", "ts", was_missing, "filled_price"
    )


def smooth_and_scale_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a five-row rolling mean, backfill leading nulls, and min-max scale within each symbol and split."""
    scaled_series = scale_each_split(
        smooth_each_split(load_prepared_closes(spark, data_dir)),
        "smoothed",
        _SMOOTHING_NOISE,
    )
    rounded = F.round("scaled", _SMOOTHED_DECIMALS).alias("scaled")
    return scaled_series.rows.select("bar_id", "symbol", "split", "smoothed", rounded)


def sliding_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build supervised examples per symbol, pairing each scaled tick price with the previous 60."""
    examples_df = build_supervised_examples(load_prepared_ticks(spark, data_dir))
    last_close = F.element_at("history", -1).alias("last_close")
    return examples_df.select(
        "tick_id", "symbol", "split", "history", "label", last_close
    )


def sequence_tensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reshape all close prices, as one unkeyed series, into samples of 60 time steps by one feature."""
    closes_df = (
        read_table(spark, data_dir, "daily_bars")
        .where(is_priced_bar())
        .select(*BAR_ORDER, "close_price")
    )
    examples_df = build_supervised_examples(
        prepare(Series.of(closes_df, [], BAR_ORDER, "close_price"))
    )
    return examples_df.select(
        "split", "sample_no", "bar_id", as_tensor("history").alias("inputs"), "label"
    )


def _load_ticks_with_missing_prices(spark: SparkSession, data_dir: str) -> Series:
    return tick_series(
        read_table(spark, data_dir, "ticks").where(
            F.isnotnull("symbol") & F.isnotnull("ts")
        )
    )
