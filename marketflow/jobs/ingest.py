"""Price file ingestion: validate lines and upsert them into the close price history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketflow.operators.file_audit import KEPT, with_verdicts
from marketflow.operators.revisions import keep_latest
from marketflow.sources.catalog import save_table
from marketflow.sources.folders import Folder
from marketflow.sources.maintained import VersionedTable
from marketflow.sources.price_files import valid_prices
from marketflow.sources.tables import filter_valid_bars

_DAILY_KEY = ["symbol", "trade_date"]


def write_lines_by_verdict(lines: DataFrame, folder: str) -> DataFrame:
    """Write all lines to ``folder/lines``, partitioned by verdict, and return them. Rejects keep their raw text."""
    raw_text = F.when(F.col("verdict") != KEPT, F.col("line")).alias("raw_text")
    audited = with_verdicts(lines).select(
        "file_name", "line_no", *_DAILY_KEY, "close_price", raw_text, "verdict"
    )
    return save_table(audited, f"{folder}/lines", "verdict")


def extract_valid_closes(lines: DataFrame) -> DataFrame:
    """Extract close prices and their file's ``arrived_at`` from valid lines with a non-null symbol."""
    return (
        valid_prices(lines)
        .where(F.isnotnull("symbol"))
        .select(*_DAILY_KEY, "close_price", "arrived_at")
    )


class CloseHistory:
    """Close prices keyed by symbol and date. A merge rewrites only the affected year partitions."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        schema = "symbol STRING, trade_date DATE, close_price DOUBLE, arrived_at TIMESTAMP_NTZ"
        self._table = VersionedTable(
            Folder(spark, folder), schema, part=F.year("trade_date")
        )

    def start_from(self, bars: DataFrame) -> None:
        """Initialize the history from the most recently loaded valid bar for each symbol and date."""
        closes = (
            filter_valid_bars(bars)
            .groupBy(*_DAILY_KEY)
            .agg(F.max_by("close_price", "bar_id").alias("close_price"))
        )
        self._table.write(
            closes.withColumn("arrived_at", F.lit(None).cast("timestamp_ntz"))
        )

    def merge_closes(self, closes: DataFrame) -> None:
        """Upsert the output of ``extract_valid_closes``, keeping the latest arrival and breaking ties by highest close.

        Each close is stored with its arrival time, so merges are idempotent and order-independent.
        """
        self._table.merge(
            closes,
            lambda df: keep_latest(df, _DAILY_KEY, ["arrived_at", "close_price"]),
        )

    def merge(self, lines: DataFrame) -> DataFrame:
        """Upsert the valid closes in ``lines``, and return every stored close with its merge ``outcome``."""
        previous = self.read().withColumnRenamed("close_price", "old_close")
        self.merge_closes(extract_valid_closes(lines))
        outcome = (
            F.when(F.isnull("old_close"), "inserted")
            .when(F.col("old_close") != F.col("close_price"), "updated")
            .otherwise("unchanged")
        )
        return (
            self.read()
            .join(previous, _DAILY_KEY, "left")
            .select(*_DAILY_KEY, "close_price", outcome.alias("outcome"))
        )

    def read(self) -> DataFrame:
        """Return the current close prices."""
        return self._table.read().drop("arrived_at")
