"""Validate and aggregate profit entries submitted for the dashboard, which may be revised or invalid."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketflow.functions.numbers import finite_or_null, round_money
from marketflow.functions.text import parse_date
from marketflow.operators.revisions import keep_latest

PROFIT_COLUMNS = ("profit_dqn", "profit_baseline")
ENTRY_ORDER = ("entered_at", "entry_id")


def filter_valid_entries(entries_df: DataFrame) -> DataFrame:
    """Parse ``report_date`` and drop entries without a symbol or valid date. Non-finite profits become null."""
    parsed_df = entries_df.withColumns(
        {
            "report_date": parse_date("report_date"),
            **{name: finite_or_null(name) for name in PROFIT_COLUMNS},
        }
    )
    return parsed_df.dropna(subset=["symbol", "report_date"])


def summarize_by_month(valid_df: DataFrame) -> DataFrame:
    """Sum each symbol's latest complete entry per month and count symbols where the strategy beats the baseline."""
    complete_df = valid_df.dropna(subset=list(PROFIT_COLUMNS)).withColumn(
        "month_start", F.trunc("report_date", "month")
    )
    latest_df = keep_latest(
        complete_df, ["symbol", "month_start"], ["report_date", *ENTRY_ORDER]
    )
    return latest_df.groupBy("month_start").agg(
        F.count("*").alias("n_symbols"),
        F.count_if(F.col("profit_dqn") > F.col("profit_baseline")).alias("n_ahead"),
        *(round_money(F.sum(name)).alias(name) for name in PROFIT_COLUMNS),
    )
