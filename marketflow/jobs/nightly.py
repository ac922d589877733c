"""Incremental job that runs after training: merge new price files, trade the new dates and update the ledger."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketflow.functions.numbers import round_money
from marketflow.jobs.ingest import CloseHistory, extract_valid_closes
from marketflow.models.qnetwork import QNetwork
from marketflow.operators.forecasts import Forecaster, state_vector, with_forecasts
from marketflow.operators.joins import join_lookup
from marketflow.operators.ledger import with_rewards
from marketflow.operators.scaling import fit_scalers
from marketflow.operators.sequences import get_last_rows
from marketflow.operators.series import Series
from marketflow.session import create_local_df, materialize
from marketflow.sources.catalog import save_table
from marketflow.sources.folders import Folder
from marketflow.sources.maintained import BatchLog, VersionedTable
from marketflow.sources.price_files import (
    PRICE_FILE_SUFFIX,
    is_price_file,
    lines_of_texts,
    read_files,
)

_DECISION_COLUMNS = ["symbol", "trade_date", "close_price", "action_code"]


class NightlyTrading:
    """Maintain the close ``history``, its ``scalers``, a processed-file log (``taken``) and the ``ledger`` in a folder.

    Merging closes and restating the ledger are idempotent, and a file is marked as processed only after both
    succeed. Interrupted or repeated runs therefore neither lose nor duplicate data.
    """

    def __init__(
        self, spark: SparkSession, folder: str, forecaster: Forecaster, policy: QNetwork
    ) -> None:
        self._spark = spark
        self._forecaster = forecaster
        self._policy = policy
        self._folder = Folder(spark, folder)
        self._scalers = self._folder / "scalers"
        self.history = CloseHistory(spark, f"{folder}/history")
        self._taken = BatchLog(self._folder / "taken", "file_name STRING")
        schema = "symbol STRING, trade_date DATE, close_price DOUBLE, action_code INT, total_profit DOUBLE"
        self._ledger = VersionedTable.bucketed(
            self._folder / "ledger", schema, ["symbol"]
        )

    def start(self, bars: DataFrame, start_date: date) -> None:
        """Initialize the history, fit the scalers and trade from ``start_date`` onward. Later calls are no-ops.

        The scalers are never refitted, and symbols without a scaler are never traded.
        """
        if self._scalers.is_complete():
            return
        self.history.start_from(bars)
        scalers = save_table(
            fit_scalers(self.history.read(), ["symbol"], "close_price"),
            self._scalers.path,
        )
        closes_to_trade = self.history.read().where(F.col("trade_date") >= start_date)
        self._restate(closes_to_trade, scalers, start_date)
        self._scalers.mark_complete(start_date.isoformat())

    def take_folder(self, landing_folder: str) -> None:
        """Ingest a folder's unprocessed price files, tracked by name. Modification time is used as arrival time."""
        landing_dir = Folder(self._spark, landing_folder)
        listing = [
            {"file_name": name}
            for name in landing_dir.names()
            if name.endswith(PRICE_FILE_SUFFIX)
        ]
        new_files = materialize(
            self._not_taken(create_local_df(self._spark, listing, "file_name STRING"))
        )
        landing_uri = landing_dir.uri()
        self._take(
            new_files,
            read_files(
                self._spark,
                [f"{landing_uri}/{name}" for (name,) in new_files.collect()],
            ),
        )

    def take_archive(self, files: DataFrame) -> None:
        """Ingest unprocessed price files from a DataFrame of ``file_name``, ``arrived_at`` and ``csv_text``."""
        new_files = materialize(self._not_taken(files.where(is_price_file())))
        self._take(new_files, lines_of_texts(new_files))

    def ledger(self) -> DataFrame:
        """Return the close, policy action and cumulative realized profit for each symbol and trade date."""
        return self._ledger.read()

    def _not_taken(self, files: DataFrame) -> DataFrame:
        return files.join(self._taken.read(), "file_name", "left_anti")

    def _take(self, files: DataFrame, lines: DataFrame) -> None:
        start_date = date.fromisoformat(self._scalers.completion_note())
        if files.isEmpty():
            return
        scalers = self._spark.read.parquet(self._scalers.path)
        closes = materialize(
            extract_valid_closes(lines).join(scalers, "symbol", "left_semi")
        )
        self.history.merge_closes(closes)
        self._restate(closes, scalers, start_date)
        self._taken.append(files, self._taken.next_batch())

    def _restate(
        self, changed_closes: DataFrame, scalers: DataFrame, start_date: date
    ) -> None:
        """Recompute actions from each symbol's earliest changed close, reusing earlier ones to recalculate profit."""
        restate_from = F.greatest(F.min("trade_date"), F.lit(start_date)).alias("since")
        symbols = materialize(
            changed_closes.groupBy("symbol").agg(restate_from).join(scalers, "symbol")
        )
        if not (buckets := self._ledger.parts_of(symbols)):
            return
        existing = join_lookup(
            self._ledger.read(parts=buckets), symbols, ["symbol"], "left"
        )
        prior_decisions = existing.where(F.col("trade_date") < F.col("since")).select(
            *_DECISION_COLUMNS
        )
        decisions = materialize(prior_decisions.union(self._decide(symbols)))
        ledger_rows = with_rewards(
            Series.of(decisions, ["symbol"], ["trade_date"], "close_price")
        ).rows
        restated = ledger_rows.select(
            *_DECISION_COLUMNS, round_money("total_profit").alias("total_profit")
        )
        self._ledger.write(
            restated.union(existing.where(F.isnull("since")).select(*restated.columns))
        )

    def _decide(self, symbols: DataFrame) -> DataFrame:
        window_len = self._forecaster.window_len
        is_pending = F.col("trade_date") >= F.col("since")
        closes = join_lookup(self.history.read(), symbols, ["symbol"])
        inputs = get_last_rows(
            closes.where(~is_pending), ["symbol"], ["trade_date"], window_len
        ).union(closes.where(is_pending))
        series = Series.of(
            materialize(inputs), ["symbol"], ["trade_date"], "close_price"
        ).indexed()
        steps = with_forecasts(series, self._forecaster).where(
            is_pending & (F.col("idx") >= window_len)
        )
        return steps.rows.withColumn(
            "action_code", self._policy.best_action(state_vector())
        ).select(*_DECISION_COLUMNS)
