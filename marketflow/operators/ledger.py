"""Trade accounting for a long-only strategy that holds at most one unit and pays no fees.

Buying while long and selling while flat are no-ops, so the position after any row is the side of
the latest buy or sell. The account state can therefore be computed with scans, without row-by-row iteration.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketflow.functions.columns import ColumnOrName, column
from marketflow.functions.metrics import fraction_where
from marketflow.functions.numbers import is_finite, round_money
from marketflow.functions.policy import BUY, SELL
from marketflow.operators.blocks import BLOCK, UNCUT
from marketflow.operators.scans import (
    ScanFrame,
    Scan,
    highest,
    lowest,
    nearest_non_null,
    running_sum,
)
from marketflow.operators.series import Series


def opens_position() -> Column:
    """Return whether a ledger row opens a position (a buy while flat)."""
    return F.col("position_change") == 1


def closes_position() -> Column:
    """Return whether a ledger row closes a position (a sell while long)."""
    return F.col("position_change") == -1


def with_positions(series: Series, action: ColumnOrName = "action_code") -> Series:
    """Add ``position_after`` (0 flat, 1 long) and ``position_change``. Unknown and null actions count as holds."""
    side = _side(column(action))
    scanned = series.scan(_side_before=nearest_non_null(side, ScanFrame.BEFORE))
    return scanned.with_columns(**_position_columns(side, F.col("_side_before")))


def with_rewards(series: Series, action: ColumnOrName = "action_code") -> Series:
    """Add the position columns, the latest ``entry_price``, ``reward`` and ``total_profit``.

    Orders fill at the series' value; rows without a finite value count as holds. The reward is the exit price
    minus the entry price on a closing sell, and the total is its cumulative sum. Unrealised profit is excluded.

    A series split into blocks takes two passes. The first assumes that every block starts flat. One summary
    row per block then gives its actual opening state, from which the second pass recomputes the block.
    """
    side = _side(F.when(is_finite(series.value), column(action)))
    flat_start_ledger = _apply_ledger_rules(series, side, *[F.lit(None)] * 3)
    if not series.block_rows:
        return flat_start_ledger
    joined_df = series.rows.join(
        _compute_opening_accounts(flat_start_ledger, side),
        list(series.block_keys),
        "left",
    )
    ledger = _apply_ledger_rules(
        series.with_rows(joined_df),
        side,
        *(F.col("_opening")[name] for name in ("side", "entry", "profit")),
    )
    return ledger.with_rows(ledger.rows.drop("_opening"))


def _side(action: Column) -> Column:
    """Return the position after an action: 1 for a buy, 0 for a sell and null for anything else."""
    return F.when(action == BUY, 1).when(action == SELL, 0)


def _position_columns(side: Column, previous_side: Column) -> dict[str, Column]:
    position_before = F.coalesce(previous_side, F.lit(0))
    position_after = F.coalesce(side, position_before)
    return {
        "position_after": position_after,
        "position_change": position_after - position_before,
    }


def _apply_ledger_rules(
    series: Series,
    side: Column,
    opening_side: Column,
    opening_entry: Column,
    opening_profit: Column,
) -> Series:
    """Apply the trading rules within each block. The opening values are null if there is no prior state."""

    def scan_block(scan: Scan, opening_value: Column) -> Column:
        return scan.merge(
            scan.within_block(series.block_keys, series.order), opening_value
        )

    price = F.col(series.value)
    return (
        series.with_columns(
            **_position_columns(
                side, scan_block(nearest_non_null(side, ScanFrame.BEFORE), opening_side)
            )
        )
        .with_columns(
            entry_price=scan_block(
                nearest_non_null(F.when(opens_position(), price), ScanFrame.UP_TO_HERE),
                opening_entry,
            )
        )
        .with_columns(
            reward=F.when(closes_position(), price - F.col("entry_price")).otherwise(
                0.0
            )
        )
        .with_columns(
            total_profit=scan_block(
                running_sum("reward", ScanFrame.UP_TO_HERE), opening_profit
            )
        )
    )


def _compute_opening_accounts(flat_start_ledger: Series, side: Column) -> DataFrame:
    """Compute each block's ``_opening`` account state. Starting long only affects trades up to the first sell."""
    keys = flat_start_ledger.keys
    order = flat_start_ledger.order
    price = F.col(flat_start_ledger.value)

    def last_in_block(value: Column) -> Column:
        return nearest_non_null(value, ScanFrame.BEFORE).block_summary(order)

    def scan_preceding_blocks(scan: Scan) -> Column:
        return scan.across_blocks(scan.value, keys, BLOCK)

    has_sold = (
        lowest(side, ScanFrame.BEFORE).within_block(flat_start_ledger.block_keys, order)
        == 0
    )
    blocks_df = flat_start_ledger.rows.where(F.col(BLOCK) != UNCUT).withColumn(
        "_has_sold", has_sold
    )
    summaries_df = blocks_df.groupBy(*flat_start_ledger.block_keys).agg(
        last_in_block(side).alias("_last_side"),
        nearest_non_null(F.when(side == 0, price), ScanFrame.FROM_HERE)
        .block_summary(order)
        .alias("_first_exit"),
        last_in_block(F.when(opens_position(), price)).alias("_entry_if_flat"),
        last_in_block(F.when(opens_position() & F.col("_has_sold"), price)).alias(
            "_entry_if_long"
        ),
        F.sum("reward").alias("_profit_if_flat"),
        F.sum(F.when(F.col("_has_sold"), F.col("reward")).otherwise(0.0)).alias(
            "_later_profit"
        ),
    )

    starts_long = F.col("_side") == 1
    last_entry = F.when(starts_long, F.col("_entry_if_long")).otherwise(
        F.col("_entry_if_flat")
    )
    profit_if_long = F.col("_first_exit") - F.col("_entry") + F.col("_later_profit")
    opening_profit = scan_preceding_blocks(
        running_sum(
            F.when(starts_long, profit_if_long).otherwise(F.col("_profit_if_flat")),
            ScanFrame.BEFORE,
        )
    )
    opening_state = F.struct(
        F.col("_side").alias("side"),
        F.col("_entry").alias("entry"),
        opening_profit.alias("profit"),
    )
    return (
        summaries_df.withColumn(
            "_side",
            scan_preceding_blocks(nearest_non_null("_last_side", ScanFrame.BEFORE)),
        )
        .withColumn(
            "_entry",
            scan_preceding_blocks(nearest_non_null(last_entry, ScanFrame.BEFORE)),
        )
        .select(*flat_start_ledger.block_keys, opening_state.alias("_opening"))
    )


def pair_trades(
    series: Series, detail_cols: Sequence[str], action: ColumnOrName = "action_code"
) -> DataFrame:
    """Return one row per opening buy, with its ``reward`` and ``entry`` and ``exit`` structs.

    Both structs contain ``detail_cols`` and ``price``. A position that is never closed has a null exit and reward 0.
    """
    fills = with_positions(series.where(is_finite(series.value)), action).where(
        F.col("position_change") != 0
    )
    fill = F.struct(*detail_cols, F.col(series.value).alias("price"))
    paired = fills.scan(
        exit=nearest_non_null(F.when(closes_position(), fill), ScanFrame.FROM_HERE)
    ).where(opens_position())
    reward = F.coalesce(F.col("exit.price") - F.col(series.value), F.lit(0.0))
    return paired.rows.select(
        *series.keys, fill.alias("entry"), "exit", reward.alias("reward")
    )


def account_totals() -> list[Column]:
    """Return aggregate expressions for a ledger's ``n_trades``, realised ``profit`` and ``end_position``."""
    return [
        F.count_if(closes_position()).alias("n_trades"),
        round_money(F.sum("reward")).alias("profit"),
        F.sum("position_change").cast("int").alias("end_position"),
    ]


def buy_and_hold_profit(price_col: str) -> Column:
    """Return an aggregate expression for the profit of holding one unit from the first ``idx`` to the last."""
    return round_money(F.max_by(price_col, "idx") - F.min_by(price_col, "idx")).alias(
        "baseline_profit"
    )


def backtest(steps: Series, action: ColumnOrName = "action_code") -> DataFrame:
    """Return the step count, account totals and buy-and-hold profit of each indexed series."""
    return with_rewards(steps, action).aggregate(
        F.count("*").alias("n_steps"),
        *account_totals(),
        buy_and_hold_profit(steps.value),
    )


def with_holding_gain(steps: Series) -> Series:
    """Add ``holding_gain``, the price change since the previous step, or 0 on the first step."""
    price = F.col(steps.value)
    scanned = steps.scan(_price_before=nearest_non_null(price, ScanFrame.BEFORE))
    return scanned.with_columns(
        holding_gain=F.coalesce(price - F.col("_price_before"), F.lit(0.0))
    )


def compute_hindsight_profits(steps: Series) -> DataFrame:
    """Return the maximum achievable profit, best single trade and buy-and-hold profit of each indexed series."""
    price = F.col(steps.value)
    scanned = steps.scan(
        _before=nearest_non_null(price, ScanFrame.BEFORE),
        _cheapest=lowest(price, ScanFrame.UP_TO_HERE),
    )
    return scanned.aggregate(
        F.count("*").alias("n_steps"),
        round_money(F.sum(F.greatest(price - F.col("_before"), F.lit(0.0)))).alias(
            "best_profit"
        ),
        round_money(F.max(price - F.col("_cheapest"))).alias("best_single_trade"),
        buy_and_hold_profit(steps.value),
    )


def score_trades(trades: Series) -> DataFrame:
    """Return the trade count, win rate, profit and maximum drawdown of each series of closed trades."""
    cumulative = trades.scan(total_profit=running_sum("reward", ScanFrame.UP_TO_HERE))
    peaks = cumulative.scan(_peak=highest("total_profit", ScanFrame.UP_TO_HERE))
    drawdown = F.greatest("_peak", F.lit(0.0)) - F.col("total_profit")
    return peaks.aggregate(
        F.count("*").alias("n_trades"),
        fraction_where(F.col("reward") > 0).alias("win_rate"),
        round_money(F.sum("reward")).alias("profit"),
        round_money(F.max(drawdown)).alias("max_drawdown"),
    )
