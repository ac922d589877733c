"""Reconstruct training episodes from an agent's action log and compute their rewards."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketflow.functions.numbers import round_money
from marketflow.functions.policy import ACTIONS, BUY, HOLD, SELL, Exploration
from marketflow.operators.forecasts import NO_FORECAST, is_last_step, is_tradable
from marketflow.operators.joins import join_lookup
from marketflow.operators.ledger import account_totals, with_holding_gain, with_rewards
from marketflow.operators.scans import ScanFrame, running_sum
from marketflow.operators.sequences import WINDOW_LEN, pack_segments
from marketflow.operators.series import Series

# Steps per packed price segment. Longer segments duplicate fewer prices, but are copied to every joined row.
_SEGMENT_STEPS = 64


def logged_episodes(actions_df: DataFrame, prices: Series, id_col: str) -> Series:
    """Join indexed prices to the action log, returning one series per price series and episode.

    Actions are deduplicated to the ``action_code`` with the highest ``action_id``; ``n_logged`` counts the entries.
    """
    latest_actions_df = actions_df.groupBy("episode", id_col).agg(
        F.max_by("action_code", "action_id").alias("action_code"),
        F.count("*").alias("n_logged"),
    )
    joined_df = prices.select(id_col, prices.value, "idx", "n_rows").rows.join(
        latest_actions_df, id_col
    )
    return prices.with_rows(joined_df).subdivided("episode").settled()


def logged_steps(
    actions_df: DataFrame, prices: Series, id_col: str, window_len: int = WINDOW_LEN
) -> Series:
    """Return ``logged_episodes`` for tradable rows only."""
    return logged_episodes(actions_df, prices.where(is_tradable(window_len)), id_col)


def audit_episodes(episodes: Series, window_len: int = WINDOW_LEN) -> DataFrame:
    """Count the expected, missing, duplicate and out-of-range steps in each logged episode."""
    is_step = is_tradable(window_len)
    numbered = episodes.scan(
        _steps_so_far=running_sum(is_step.cast("int"), ScanFrame.UP_TO_HERE)
    )
    # Up to the first gap, the k-th logged step is the k-th tradable row.
    n_contiguous = F.count_if(
        is_step & (F.col("idx") == F.col("_steps_so_far") + (window_len - 1))
    )
    n_expected = F.greatest(F.max("n_rows") - (window_len + 1), F.lit(0))
    return numbered.aggregate(
        n_expected.alias("n_expected"),
        (n_expected - F.count_if(is_step)).alias("n_missing"),
        F.sum(F.when(is_step, F.col("n_logged") - 1).otherwise(0)).alias("n_repeated"),
        F.sum(F.when(is_step, 0).otherwise(F.col("n_logged"))).alias("n_stray"),
        F.when(n_contiguous < n_expected, n_contiguous + window_len).alias(
            "first_missing_idx"
        ),
        F.bool_or(is_step & is_last_step()).alias("reached_end"),
    )


def score_episodes(
    steps: Series, exploration: Exploration = Exploration()
) -> DataFrame:
    """Compute the learning curve: each episode's steps, trades, profit, final position and post-episode epsilon."""
    scores_df = with_rewards(steps).aggregate(
        F.count("*").alias("n_steps"), *account_totals()
    )
    return scores_df.withColumn("epsilon", exploration.after("episode"))


def action_mix(
    actions_df: DataFrame, exploration: Exploration = Exploration()
) -> DataFrame:
    """Return each episode's action counts and the exploration rate during and after the episode."""
    action_code = F.col("action_code")
    return actions_df.groupBy("episode").agg(
        exploration.during("episode").alias("epsilon_acting"),
        exploration.after("episode").alias("epsilon_reported"),
        *(
            F.count_if(action_code == code).alias(f"n_{name}")
            for name, code in ACTIONS.items()
        ),
        (F.count("*") - F.count_if(action_code.isin(*ACTIONS.values()))).alias(
            "n_other"
        ),
    )


def experience(
    steps: Series, prices: Series, window_len: int = WINDOW_LEN
) -> DataFrame:
    """Build one transition (state, action, reward, next state, done flag) per step, without a forecaster.

    The ledger is computed on narrow rows. States are sliced from packed price segments after the last shuffle.
    """
    segments_df = pack_segments(
        prices.rows, prices.keys, "idx", [prices.value], window_len, _SEGMENT_STEPS
    )
    ledger_df = with_rewards(steps).rows.withColumn(
        "segment_no", F.expr(f"(idx - {window_len}) DIV {_SEGMENT_STEPS}")
    )
    start = ((F.col("idx") - window_len) % _SEGMENT_STEPS + 1).cast("int")
    state, next_state = (
        F.concat(F.slice(prices.value, pos, window_len), F.array(F.lit(NO_FORECAST)))
        for pos in (start, start + 1)
    )
    action_code = F.col("action_code")
    return join_lookup(
        ledger_df.drop(prices.value), segments_df, [*prices.keys, "segment_no"]
    ).select(
        *steps.keys,
        "idx",
        state.alias("state_vec"),
        F.when(action_code.isin(BUY, SELL), action_code)
        .otherwise(HOLD)
        .alias("action_code"),
        round_money("reward").alias("reward"),
        next_state.alias("next_state_vec"),
        is_last_step().alias("is_done"),
    )


def last_episodes(steps: Series) -> Series:
    """Keep only the steps of the highest-numbered episode for each price series."""
    series_keys = [key for key in steps.keys if key != "episode"]
    return steps.attach(
        steps.rows.groupBy(*series_keys).agg(F.max("episode").alias("episode"))
    ).settled()


def daily_profits(steps: Series, date_col: str) -> DataFrame:
    """Return cumulative realized profit and the buy-and-hold baseline across all series, for each date with steps.

    Each series contributes only deltas, so its totals carry forward over gaps without needing a row for
    every day. The running sums then operate on one row per date.
    """
    ledger_df = with_holding_gain(with_rewards(steps)).rows
    deltas_df = ledger_df.groupBy(date_col).agg(
        F.sum("reward").alias("realised"), F.sum("holding_gain").alias("held")
    )
    cumulative_window = Window.orderBy(date_col)
    return deltas_df.select(
        date_col,
        round_money(F.sum("realised").over(cumulative_window)).alias("profit_dqn"),
        round_money(F.sum("held").over(cumulative_window)).alias("profit_baseline"),
    )
