"""Queries that apply the trading rules to signals, logged episodes, forecasts and saved policies."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketflow.functions.metrics import TIE_MARGIN, is_up
from marketflow.functions.numbers import is_finite, round_money
from marketflow.functions.policy import BUY, SELL
from marketflow.jobs.nightly import NightlyTrading
from marketflow.jobs.trade import follow_policy
from marketflow.operators import episodes, ledger
from marketflow.operators.asof import with_nearest_tick
from marketflow.operators.evaluation import match_logged_forecasts
from marketflow.operators.forecasts import is_tradable, build_trading_steps
from marketflow.operators.series import Series
from marketflow.plans.inputs import (
    load_main_models,
    load_prepared_closes,
    load_prepared_ticks,
    load_saved_forecasters,
    load_saved_policies,
)
from marketflow.session import materialize, new_work_folder
from marketflow.sources.catalog import get_warehouse_folder, publish_table, save_table
from marketflow.sources.tables import (
    BOOK_KEYS,
    SIGNAL_ORDER,
    read_table,
    signal_books,
    filter_valid_ticks,
)


def positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each strategy's position in each symbol after every signal."""
    position_series = ledger.with_positions(_load_signal_books(spark, data_dir))
    return position_series.rows.select(
        "signal_id", *BOOK_KEYS, "position_after", "position_change"
    )


def trade_rewards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each opening buy with its closing sell and compute the trade's reward at the quoted prices."""
    trades_df = ledger.pair_trades(
        _load_signal_books(spark, data_dir), ["signal_id", "ts"]
    )
    entry_id, *fill_cols = (
        F.col(leg)[name].alias(f"{leg}_{name}")
        for leg in ("entry", "exit")
        for name in ("signal_id", "ts", "price")
    )
    return trades_df.select(
        entry_id, *BOOK_KEYS, *fill_cols, round_money("reward").alias("reward")
    )


def cumulative_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative realised profit per strategy and symbol after every signal."""
    rewards = ledger.with_rewards(_load_signal_books(spark, data_dir))
    amount_cols = [round_money(name).alias(name) for name in ("reward", "total_profit")]
    return rewards.rows.select("signal_id", *BOOK_KEYS, "ts", *amount_cols)


def strategy_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare strategies across all their symbols by profit, win rate and maximum drawdown."""
    signals_df = read_table(spark, data_dir, "trade_signals")
    closed_df = ledger.with_rewards(signal_books(signals_df)).rows.where(
        ledger.closes_position()
    )
    trades_df = materialize(closed_df.select("strategy", *SIGNAL_ORDER, "reward"))
    scores_df = ledger.score_trades(
        Series.of(trades_df, ["strategy"], SIGNAL_ORDER, "reward")
    )
    strategies_df = signals_df.select("strategy").distinct()
    return strategies_df.join(scores_df, "strategy", "left").fillna(
        0, ["n_trades", "profit", "max_drawdown"]
    )


def backtest_signals_on_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest every strategy's signals at the latest tick price rather than the signal's quoted price."""
    orders_df = read_table(spark, data_dir, "trade_signals").select(
        *BOOK_KEYS, *SIGNAL_ORDER, "action_code"
    )
    matched_df = with_nearest_tick(
        orders_df, filter_valid_ticks(read_table(spark, data_dir, "ticks"))
    )
    series = Series.of(
        materialize(matched_df.select(*orders_df.columns, "tick.price")),
        BOOK_KEYS,
        SIGNAL_ORDER,
    )
    return ledger.with_rewards(series).aggregate(
        F.count("*").alias("n_signals"),
        F.count("price").alias("n_priced"),
        *ledger.account_totals(),
    )


def backtest_forecast_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each forecaster's latest predictions, buying on a predicted rise and selling otherwise."""
    latest_df = (
        read_table(spark, data_dir, "forecast_log")
        .where(is_finite("scaled_prediction"))
        .groupBy("forecaster", "bar_id")
        .agg(F.max_by("scaled_prediction", "forecast_id").alias("scaled_prediction"))
    )
    tradable = load_prepared_closes(spark, data_dir).where(is_tradable())
    forecasts = tradable.with_rows(
        match_logged_forecasts(latest_df, tradable, "bar_id")
    ).subdivided("forecaster")
    steps = forecasts.with_columns(
        action_code=F.when(is_up("predicted", "last_close", TIE_MARGIN), BUY).otherwise(
            SELL
        )
    )
    results_df = ledger.backtest(
        steps.select("idx", "close_price", "action_code").settled()
    )
    return results_df.select(
        "forecaster", "symbol", "n_steps", "n_trades", "profit", "baseline_profit"
    )


def backtest_saved_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the 'compact' forecaster and 'online' policy against buy-and-hold on every price history."""
    forecaster = load_saved_forecasters(spark, data_dir).forecaster("compact")
    policy = load_saved_policies(spark, data_dir).policy("online")
    return ledger.backtest(
        follow_policy(load_prepared_closes(spark, data_dir), forecaster, policy)
    )


def policy_profit_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the 'online' policy on each split of every price history, starting flat, to detect overfitting."""
    steps = follow_policy(
        load_prepared_closes(spark, data_dir),
        *load_main_models(spark, data_dir),
        "split",
    )
    return ledger.backtest(steps.subdivided("split"))


def nightly_trading_update(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    first_day: date = date(2024, 1, 1),
    n_runs: int = 3,
) -> DataFrame:
    """Initialise from the stored closes, ingest the price files over several nightly runs and return the ledger."""
    job = NightlyTrading(
        spark,
        folder or new_work_folder(spark, "nightly"),
        *load_main_models(spark, data_dir),
    )
    job.start(read_table(spark, data_dir, "daily_bars"), first_day)
    files_df = read_table(spark, data_dir, "market_files")
    (cutoffs,) = files_df.agg(
        F.percentile_approx(
            "arrived_at", [run / n_runs for run in range(1, n_runs + 1)]
        )
    ).first()
    for cutoff in (cutoffs or [])[:-1]:
        job.take_archive(
            files_df.where(
                F.col("arrived_at") <= F.lit(cutoff.isoformat()).cast("timestamp_ntz")
            )
        )
    job.take_archive(files_df)
    return job.ledger()


def hindsight_best_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum achievable profit on each tick series, as a benchmark for actual policies."""
    return ledger.compute_hindsight_profits(
        load_prepared_ticks(spark, data_dir).where(is_tradable())
    )


def market_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the agent's state at every step: the last 60 closes and the 'compact' forecast of the next close."""
    steps = build_trading_steps(
        load_prepared_closes(spark, data_dir),
        load_saved_forecasters(spark, data_dir).forecaster("compact"),
    )
    return steps.rows.select(
        "bar_id", "symbol", "idx", "close_price", "state_vec", "is_done"
    )


def audit_trading_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each logged episode against its expected steps, to check that its profit is reliable."""
    actions_df = read_table(spark, data_dir, "agent_actions")
    return episodes.audit_episodes(
        episodes.logged_episodes(
            actions_df, load_prepared_closes(spark, data_dir), "bar_id"
        )
    )


def transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save a table of transitions for policy training from logged actions and prices."""
    closes = load_prepared_closes(spark, data_dir)
    steps = episodes.logged_steps(
        read_table(spark, data_dir, "agent_actions"), closes, "bar_id"
    )
    return save_table(
        episodes.experience(steps, closes), new_work_folder(spark, "experience")
    )


def episode_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the learning curve of logged training runs: profit and exploration rate per symbol and episode."""
    return episodes.score_episodes(_load_logged_steps(spark, data_dir))


def profit_comparison(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    table: str = "daily_profits",
) -> DataFrame:
    """Publish the profit of each symbol's last episode alongside the buy-and-hold baseline, summed by date."""
    report_df = episodes.daily_profits(
        episodes.last_episodes(_load_logged_steps(spark, data_dir)), "trade_date"
    )
    return publish_table(
        report_df, table, folder or get_warehouse_folder(spark, "backtested")
    )


def _load_signal_books(spark: SparkSession, data_dir: str) -> Series:
    return signal_books(read_table(spark, data_dir, "trade_signals"))


def _load_logged_steps(spark: SparkSession, data_dir: str) -> Series:
    actions_df = read_table(spark, data_dir, "agent_actions")
    return episodes.logged_steps(
        actions_df, load_prepared_closes(spark, data_dir), "bar_id"
    )
