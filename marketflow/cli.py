"""Command-line entry points for the batch jobs, the live jobs and the ready-made queries."""

from __future__ import annotations

import argparse
import inspect
import logging
import re
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketflow.jobs.end_to_end import EndToEnd
from marketflow.jobs.forecast import FORECASTER_NAME, train_forecaster
from marketflow.jobs.nightly import NightlyTrading
from marketflow.jobs.prepare import (
    prepare_price_files,
    prepare_random_prices,
    prepare_sine_waves,
)
from marketflow.jobs.report import PROFIT_TABLE, publish_profits
from marketflow.jobs.trade import POLICY_NAME, publish_policy_profits, train_policy
from marketflow.models.lstm import UNITS
from marketflow.models.qnetwork import QNetwork
from marketflow.models.store import ModelStore
from marketflow.operators.forecasts import Forecaster
from marketflow.operators.preparation import FitOn, prepare
from marketflow.operators.sequences import WINDOW_LEN
from marketflow.plans import (
    backtesting,
    evaluation,
    forecasting,
    ingestion,
    learning,
    live,
    preparation,
    reporting,
)
from marketflow.session import build_session, create_local_df
from marketflow.sources.folders import Folder
from marketflow.sources.maintained import superseded
from marketflow.sources.prepared_sets import PreparedSets
from marketflow.sources.price_files import PRICE_HEADING
from marketflow.sources.tables import SCHEMAS, close_series
from marketflow.sources.typed_csv import read_typed_csv
from marketflow.streaming.feeds import read_feed, watch_landing_folder
from marketflow.streaming.forecasting import HourlyScores, LiveForecasts
from marketflow.streaming.intake import (
    DailyBars,
    PriceFileLoader,
    ScalerDrift,
    TickCleaner,
)
from marketflow.streaming.job import OrderedJob
from marketflow.streaming.learning import PolicyLearning, ReplayBuffer
from marketflow.streaming.trading import PaperTrading, SignalFills, SignalLedger
from marketflow.training.episodes import Schedule
from marketflow.training.windows import Training

QUERIES = {
    name: query
    for module in (
        ingestion,
        preparation,
        forecasting,
        evaluation,
        backtesting,
        learning,
        reporting,
        live,
    )
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}

# Job name -> (job class, feed names in argument order, additional inputs).
LIVE_JOBS = {
    "load-files": (PriceFileLoader, ["market_files"], []),
    "clean-ticks": (TickCleaner, ["ticks"], []),
    "daily-bars": (DailyBars, ["ticks"], []),
    "scaler-drift": (ScalerDrift, ["ticks"], ["scalers"]),
    "forecasts": (LiveForecasts, ["ticks"], ["forecaster", "scalers"]),
    "hourly-scores": (HourlyScores, ["ticks"], []),
    "signal-ledger": (SignalLedger, ["trade_signals"], []),
    "signal-fills": (SignalFills, ["trade_signals", "ticks"], []),
    "replay-buffer": (ReplayBuffer, ["agent_actions"], ["bars"]),
    "paper-trading": (PaperTrading, ["ticks"], ["forecaster", "policy", "scalers"]),
    "policy-learning": (
        PolicyLearning,
        ["ticks"],
        ["forecaster", "policy", "scalers", "schedule"],
    ),
}

_MAX_DISPLAY_ROWS = 20


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and show the first rows of its result."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("marketflow").setLevel(logging.INFO)
    options.run(build_session(), options).show(_MAX_DISPLAY_ROWS)


def _prepare(spark: SparkSession, options: Namespace) -> DataFrame:
    """Clean, split and scale a folder of CSV price files."""
    return prepare_price_files(
        spark,
        options.input,
        options.output,
        options.per_symbol,
        options.fit_on,
        price_heading=options.price_heading,
    ).load()


def _read_csv(spark: SparkSession, options: Namespace) -> DataFrame:
    """Read a folder of CSV files, whatever their headings, as one typed table."""
    column_types = dict(declaration.rsplit("=", 1) for declaration in options.column)
    return _kept(
        read_typed_csv(spark, options.input, column_types).rows, options.output
    )


def _prepare_bars(spark: SparkSession, options: Namespace) -> DataFrame:
    """Split and scale each symbol of a Parquet table of daily bars."""
    closes = close_series(spark.read.parquet(options.input))
    return (
        PreparedSets(spark, options.output).save(prepare(closes, options.fit_on)).load()
    )


def _synthesize(spark: SparkSession, options: Namespace) -> DataFrame:
    """Prepare stand-in prices, to try the other jobs without market data."""
    symbols = spark.range(options.symbols).select(
        F.format_string("DEMO%d", "id").alias("symbol")
    )
    return (prepare_sine_waves if options.shape == "sine" else prepare_random_prices)(
        symbols, options.output
    ).load()


def _forecast(spark: SparkSession, options: Namespace) -> DataFrame:
    """Train, evaluate and store a forecaster on prepared sets."""
    return train_forecaster(
        spark,
        options.prepared,
        options.models,
        options.reports,
        name=options.forecaster,
        window_len=options.window,
        units=options.units,
        training=Training(epochs=options.epochs),
        progress_folder=options.progress,
    )


def _trade(spark: SparkSession, options: Namespace) -> DataFrame:
    """Learn and store a trading policy on prepared prices, with a stored forecaster."""
    prices = PreparedSets(spark, options.prepared).load_series()
    store = ModelStore(spark, options.models)
    forecaster = store.load().forecaster(options.forecaster)
    schedule = Schedule(episodes=options.episodes, replays_per_step=options.replays)
    return train_policy(
        prices,
        forecaster,
        store,
        options.reports,
        schedule,
        name=options.policy,
        progress_folder=options.progress,
    )


def _publish(spark: SparkSession, options: Namespace) -> DataFrame:
    """Replace the dashboard's profit table with a Parquet table of entries."""
    return publish_profits(
        spark.read.parquet(options.entries), options.table, options.folder
    )


def _publish_profits(spark: SparkSession, options: Namespace) -> DataFrame:
    """Trade a table of daily bars with stored models, and publish the profit by date against buying and holding."""
    closes = prepare(close_series(spark.read.parquet(options.bars)))
    return publish_policy_profits(
        closes, *_load_models(spark, options), options.table, options.folder
    )


def _nightly(spark: SparkSession, options: Namespace) -> DataFrame:
    """Merge a landing folder's new price files into the history, and bring the stored models' ledger up to date."""
    job = NightlyTrading(spark, options.folder, *_load_models(spark, options))
    job.start(spark.read.parquet(options.bars), options.first_day)
    job.take_folder(options.input)
    return job.ledger()


def _load_models(
    spark: SparkSession, options: Namespace
) -> tuple[Forecaster, QNetwork]:
    models = ModelStore(spark, options.models).load()
    return models.forecaster(options.forecaster), models.policy(options.policy)


def _superseded(spark: SparkSession, options: Namespace) -> DataFrame:
    """List the old copies among a job's tables that nothing reads any more, for a retention rule to expire."""
    job_dir = Folder(spark, options.folder)
    paths = [
        {"path": path}
        for table in job_dir.names()
        for path in superseded(job_dir / table)
    ]
    return _kept(create_local_df(spark, paths, "path STRING"), options.output)


def _run_all(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run all four jobs from price files to the profit table, going on from the last saved stage."""
    training = Training(epochs=options.epochs)
    schedule = Schedule(episodes=options.episodes, replays_per_step=options.replays)
    params = {
        "window_len": options.window,
        "units": options.units,
        "training": training,
        "schedule": schedule,
    }
    job = EndToEnd(
        spark,
        options.input,
        options.folder,
        options.table,
        price_heading=options.price_heading,
        **params,
    )
    return job.run()


def _live(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a live job over folders in which its feeds arrive."""
    job_class, feed_names, input_names = LIVE_JOBS[options.job]
    loaders = {
        "bars": lambda: spark.read.parquet(options.bars),
        "scalers": lambda: spark.read.parquet(options.scalers),
        "forecaster": lambda: ModelStore(spark, options.models)
        .load()
        .forecaster(options.forecaster),
        "policy": lambda: ModelStore(spark, options.models)
        .load()
        .policy(options.policy),
        "schedule": lambda: Schedule(replays_per_step=options.replays),
    }
    ordering_kwargs = (
        {"disorder": options.disorder} if issubclass(job_class, OrderedJob) else {}
    )
    job = job_class(
        spark,
        options.folder,
        **{name: loaders[name]() for name in input_names},
        **ordering_kwargs,
    )
    feeds = [
        _read_named_feed(spark, name, getattr(options, name), options.max_files)
        for name in feed_names
    ]
    if options.every:
        job.keep_up(*feeds, every=options.every)
    else:
        job.catch_up(*feeds)
    if options.finish:
        job.finish()
    return job.result()


def _read_named_feed(
    spark: SparkSession, name: str, folder: str, max_files: int | None
) -> DataFrame:
    if name == "market_files":
        return watch_landing_folder(spark, folder, max_files)
    return read_feed(spark, folder, SCHEMAS[name], max_files)


def _query(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a ready-made query on a folder of the standard tables."""
    query = QUERIES[options.name]
    if options.folder and "folder" not in inspect.signature(query).parameters:
        raise SystemExit(
            f"{options.name} keeps no tables or models of its own; use --output for its result"
        )
    return _kept(
        query(
            spark, options.data, **{"folder": options.folder} if options.folder else {}
        ),
        options.output,
    )


def _kept(df: DataFrame, output_path: str | None) -> DataFrame:
    if not output_path:
        return df
    df.write.parquet(output_path)
    return df.sparkSession.read.parquet(output_path)


def _duration(text: str) -> timedelta:
    if not (match := re.fullmatch(r"(\d+) *(second|minute|hour|day)s?", text)):
        raise argparse.ArgumentTypeError(
            "give a number of seconds, minutes, hours or days, such as '5 minutes'"
        )
    return timedelta(**{f"{match[2]}s": int(match[1])})


_ARGUMENTS: dict[str, dict[str, object]] = {
    "input": {"help": "folder to read prices from"},
    "output": {"help": "folder for the prepared sets"},
    "prepared": {"help": "folder of prepared sets"},
    "models": {"help": "folder of the model table"},
    "reports": {"help": "folder for the job's reports"},
    "entries": {"help": "Parquet table of profit entries"},
    "folder": {"help": "folder in which the job keeps its tables"},
    "bars": {"help": "Parquet table of daily bars"},
    "scalers": {"help": "Parquet table of symbol, lo and hi, such as PREPARED/scalers"},
    "data": {"help": "folder of the standard tables"},
    "name": {
        "choices": sorted(QUERIES),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
    "first_day": {
        "type": date.fromisoformat,
        "help": "the first day to trade, such as 2024-01-01",
    },
    "shape": {"choices": ["sine", "random"]},
    **{feed: {"help": "folder in which this feed's files arrive"} for feed in SCHEMAS},
    "--per-symbol": {
        "action": "store_true",
        "help": "one series per symbol instead of one in all",
    },
    "--fit-on": {
        "type": FitOn,
        "choices": list(FitOn),
        "default": FitOn.ALL,
        "help": "rows that set the range",
    },
    "--symbols": {"type": int, "default": 1, "help": "number of series"},
    "--window": {"type": int, "default": WINDOW_LEN, "help": "prices per forecast"},
    "--units": {"type": int, "default": UNITS, "help": "size of each recurrent layer"},
    "--epochs": {
        "type": int,
        "default": Training.epochs,
        "help": "passes over the training windows",
    },
    "--episodes": {
        "type": int,
        "default": Schedule.episodes,
        "help": "training episodes of the policy",
    },
    "--replays": {
        "type": float,
        "default": Schedule.replays_per_step,
        "help": "steps replayed per step taken",
    },
    "--forecaster": {"default": FORECASTER_NAME, "help": "name in the model table"},
    "--policy": {"default": POLICY_NAME, "help": "name in the model table"},
    "--progress": {"help": "folder from which a stopped training run goes on"},
    "--table": {"default": PROFIT_TABLE, "help": "name of the catalog table"},
    "--price-heading": {
        "default": PRICE_HEADING,
        "help": "the files' column that holds the price",
    },
    "--column": {
        "action": "append",
        "default": [],
        "metavar": "HEADING=TYPE",
        "help": "bigint, double, date, string",
    },
    "--folder": {
        "help": "folder for the tables and models that the query saves or publishes"
    },
    "--every": {
        "type": _duration,
        "help": "keep running at this interval, such as '1 minute'",
    },
    "--disorder": {
        "type": _duration,
        "default": "0 seconds",
        "help": "how far a feed may step back between runs",
    },
    "--max-files": {"type": int, "help": "files of each feed per micro-batch"},
    "--finish": {
        "action": "store_true",
        "help": "the feeds have ended for good: process what is still waiting",
    },
    "--output": {"help": "new Parquet folder for the whole result"},
}


def _build_parser() -> argparse.ArgumentParser:
    def add_command(
        subparsers,
        name: str,
        handler: Callable,
        *arguments: str,
        description: str | None = None,
    ) -> argparse.ArgumentParser:
        summary = (description or handler.__doc__).splitlines()[0]
        command = subparsers.add_parser(
            name,
            help=summary,
            description=summary,
            formatter_class=argparse.ArgumentDefaultsHelpFormatter,
        )
        command.set_defaults(run=handler)
        for argument in arguments:
            command.add_argument(argument, **_ARGUMENTS[argument])
        return command

    parser = argparse.ArgumentParser(prog="marketflow", description=__doc__)
    commands = parser.add_subparsers(required=True)
    lstm_args = ("--window", "--units", "--epochs")
    schedule_args = ("--episodes", "--replays")
    model_args = ("--forecaster", "--policy")
    add_command(
        commands,
        "prepare",
        _prepare,
        "input",
        "output",
        "--per-symbol",
        "--fit-on",
        "--price-heading",
    )
    add_command(commands, "read-csv", _read_csv, "input", "--column", "--output")
    add_command(commands, "prepare-bars", _prepare_bars, "input", "output", "--fit-on")
    add_command(commands, "synthesize", _synthesize, "shape", "output", "--symbols")
    add_command(
        commands,
        "forecast",
        _forecast,
        "prepared",
        "models",
        "reports",
        *lstm_args,
        "--forecaster",
        "--progress",
    )
    add_command(
        commands,
        "trade",
        _trade,
        "prepared",
        "models",
        "reports",
        *schedule_args,
        *model_args,
        "--progress",
    )
    add_command(commands, "publish", _publish, "entries", "folder", "--table")
    add_command(
        commands,
        "publish-profits",
        _publish_profits,
        "bars",
        "models",
        "folder",
        "--table",
        *model_args,
    )
    add_command(
        commands,
        "nightly",
        _nightly,
        "input",
        "models",
        "folder",
        "bars",
        "first_day",
        *model_args,
    )
    add_command(
        commands,
        "run-all",
        _run_all,
        "input",
        "folder",
        "--table",
        "--price-heading",
        *lstm_args,
        *schedule_args,
    )
    add_command(commands, "query", _query, "name", "data", "--folder", "--output")
    add_command(commands, "superseded", _superseded, "folder", "--output")

    live_commands = add_command(commands, "live", _live).add_subparsers(
        dest="job", required=True
    )
    args_by_input = {
        "forecaster": ["models", "--forecaster"],
        "policy": ["--policy"],
        "schedule": ["--replays"],
    }
    streaming_args = ("--every", "--max-files", "--finish")
    for name, (job_class, feeds, inputs) in LIVE_JOBS.items():
        extra_args = [
            argument
            for input_name in inputs
            for argument in args_by_input.get(input_name, [input_name])
        ]
        extra_args += ["--disorder"] if issubclass(job_class, OrderedJob) else []
        add_command(
            live_commands,
            name,
            _live,
            *feeds,
            "folder",
            *extra_args,
            *streaming_args,
            description=job_class.__doc__,
        )
    return parser
