"""Data quality profiles for checking stored price histories and the live feed before modelling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketflow.functions.times import seconds_between
from marketflow.sources.tables import is_priced_bar

# 2^14 HyperLogLog registers estimate distinct counts with a standard error of 0.8%.
_SKETCH_BITS = 14


def profile_price_histories(bars_df: DataFrame) -> DataFrame:
    """Report row counts, duplicate dates, non-positive closes and the longest gap per symbol, including null."""
    day = F.when(is_priced_bar(), F.col("trade_date")).alias("day")
    # Aggregate to one row per symbol and day to bound the window partition size. Invalid rows share a null day.
    daily_df = bars_df.groupBy("symbol", day).agg(
        F.count("*").alias("n_rows"),
        F.count_if(is_priced_bar()).alias("n_usable"),
        F.count_if(is_priced_bar() & (F.col("close_price") <= 0)).alias(
            "n_not_positive"
        ),
    )
    gaps_df = daily_df.withColumn(
        "gap",
        F.datediff(
            "day", F.lag("day").over(Window.partitionBy("symbol").orderBy("day"))
        ),
    )
    return gaps_df.groupBy("symbol").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_usable").alias("n_usable"),
        (F.sum("n_usable") - F.count("day")).alias("n_repeated"),
        F.sum("n_not_positive").alias("n_not_positive"),
        F.min("day").alias("first_date"),
        F.max("day").alias("last_date"),
        F.max("gap").alias("longest_gap_days"),
    )


def _estimate_distinct(col_name: str) -> Column:
    # Hash first so that empty strings are counted; the sketch would otherwise skip them.
    return F.hll_sketch_estimate(
        F.hll_sketch_agg(
            F.when(F.isnotnull(col_name), F.xxhash64(col_name)), _SKETCH_BITS
        )
    )


def compute_feed_health(ticks_df: DataFrame) -> DataFrame:
    """Count deliveries and estimate distinct ticks, distinct symbols and latency in seconds per received date.

    Every metric uses fixed-size state merged across tasks, so one pass suffices regardless of daily volume.
    """
    delay_percentiles = F.percentile_approx(
        seconds_between("ts", "received_at"), [0.5, 0.99]
    )
    return ticks_df.groupBy(F.to_date("received_at").alias("received_date")).agg(
        F.count("*").alias("n_deliveries"),
        _estimate_distinct("tick_id").alias("n_ticks"),
        _estimate_distinct("symbol").alias("n_symbols"),
        delay_percentiles[0].alias("delay_p50"),
        delay_percentiles[1].alias("delay_p99"),
    )
