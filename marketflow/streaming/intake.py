"""Streaming price ingestion jobs. Their results are independent of arrival order."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketflow.functions.numbers import finite_or_null
from marketflow.operators.scaling import attach_scalers
from marketflow.session import configured, create_local_df
from marketflow.sources.maintained import BatchLog, VersionedTable
from marketflow.sources.price_files import read_files, valid_prices
from marketflow.sources.tables import TICK_ORDER, filter_valid_ticks
from marketflow.streaming.feeds import read_feed, unwatched_files
from marketflow.streaming.job import LiveJob, is_on_time
from marketflow.streaming.memory import TICK_FIELDS, Receipts

ACCEPTED = "accepted"

_FILE_OPEN_COST_BYTES = 32 * 2**10
_PATH_SCHEMA = "path STRING"
_ORDERED_PRICE_TYPE = "STRUCT<ts: TIMESTAMP_NTZ, tick_id: BIGINT, price: DOUBLE>"


class PriceFileLoader(LiveJob):
    """Appends the valid rows of each price file from ``watch_landing_folder`` to the ``prices`` table.

    Files the stream cannot discover are recorded once in the ``announced`` table, which is read as a second stream.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = "file_name STRING, symbol STRING, trade_date DATE, close_price DOUBLE"
        self._prices = BatchLog(self.folder / "prices", schema)
        self._announced = self.folder / "announced"

    def stream(self, files: DataFrame) -> DataFrame:
        self._announced.create()
        if paths := unwatched_files(files):
            paths_df = create_local_df(
                self.spark, [{"path": path} for path in paths], _PATH_SCHEMA
            )
            if not (
                new_paths_df := paths_df.subtract(
                    self.spark.read.schema(_PATH_SCHEMA).parquet(self._announced.path)
                )
            ).isEmpty():
                new_paths_df.write.parquet(self._announced.path, mode="append")
        return files.union(read_feed(self.spark, self._announced.path, _PATH_SCHEMA))

    def catch_up(self, *feeds: DataFrame) -> None:
        # By default Spark uses one listing task per file and reads only a few files per task. Each task reports
        # kilobytes of metrics, which would exceed the size of the files themselves.
        small_file_conf = {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": self.spark.sparkContext.defaultParallelism,
            "spark.sql.files.openCostInBytes": _FILE_OPEN_COST_BYTES,
        }
        with configured(self.spark, small_file_conf):
            super().catch_up(*feeds)

    def keep_up(self, *feeds: DataFrame, every: timedelta) -> None:
        self._catch_up_repeatedly(feeds, every)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        # Deduplicate paths: Spark lists a batch's files twice if any file name contains a wildcard.
        paths = {path for (path,) in batch.collect()}
        self._prices.append(valid_prices(read_files(self.spark, paths)), batch_id)

    def result(self) -> DataFrame:
        return self._prices.read()


class TickCleaner(LiveJob):
    """Deduplicates ticks, writing valid, on-time ones to ``accepted`` and invalid or late ones to ``set_aside``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._receipts = Receipts(self.folder / "receipts")
        self.accepted = BatchLog(
            self.folder / "accepted", f"{TICK_FIELDS}, verdict STRING"
        )
        self.set_aside = BatchLog(
            self.folder / "set_aside", f"{TICK_FIELDS}, verdict STRING"
        )

    def stream(self, ticks: DataFrame) -> DataFrame:
        is_invalid = F.isnull("symbol") | F.isnull("ts") | F.isnull("price")
        verdict = (
            F.when(is_invalid, "invalid").when(is_on_time(), ACCEPTED).otherwise("late")
        )
        return (
            ticks.drop("quantity")
            .withColumn("price", finite_or_null("price"))
            .withColumn("verdict", verdict)
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with self._receipts.first_deliveries(batch, batch_id) as ticks:
            self.accepted.append(ticks.where(F.col("verdict") == ACCEPTED), batch_id)
            self.set_aside.append(ticks.where(F.col("verdict") != ACCEPTED), batch_id)

    def result(self) -> DataFrame:
        return self.accepted.read().unionByName(self.set_aside.read())


class DailyBars(LiveJob):
    """Upserts one OHLCV bar per symbol and day into the ``bars`` table, with no cutoff for late ticks."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = f"""
            symbol STRING, trade_date DATE, opening {_ORDERED_PRICE_TYPE}, high_price DOUBLE, low_price DOUBLE,
            closing {_ORDERED_PRICE_TYPE}, volume BIGINT, n_ticks BIGINT"""
        self._receipts = Receipts(self.folder / "receipts")
        self._bars = VersionedTable(
            self.folder / "bars", schema, part=F.col("trade_date")
        )

    def stream(self, ticks: DataFrame) -> DataFrame:
        return filter_valid_ticks(ticks)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        ordered_price = F.struct(*TICK_ORDER, "price")
        with self._receipts.first_deliveries(batch, batch_id) as ticks:
            per_tick_bars = ticks.select(
                "symbol",
                F.to_date("ts").alias("trade_date"),
                ordered_price.alias("opening"),
                F.col("price").alias("high_price"),
                F.col("price").alias("low_price"),
                ordered_price.alias("closing"),
                F.coalesce("quantity", F.lit(0)).alias("volume"),
                F.lit(1).alias("n_ticks"),
            )
            self._bars.merge(self._combine(per_tick_bars), self._combine, batch_id)

    @staticmethod
    def _combine(bars: DataFrame) -> DataFrame:
        return bars.groupBy("symbol", "trade_date").agg(
            *(F.min(name).alias(name) for name in ("opening", "low_price")),
            *(F.max(name).alias(name) for name in ("closing", "high_price")),
            *(F.sum(name).alias(name) for name in ("volume", "n_ticks")),
        )

    def result(self) -> DataFrame:
        bars = self._bars.read().withColumns(
            {
                "open_price": F.col("opening.price"),
                "close_price": F.col("closing.price"),
            }
        )
        return bars.select(
            "symbol",
            "trade_date",
            "open_price",
            "high_price",
            "low_price",
            "close_price",
            "volume",
            "n_ticks",
        )


class ScalerDrift(LiveJob):
    """Counts ticks outside their symbol's fitted scaler range and stores the expanded range in ``ranges``."""

    def __init__(self, spark: SparkSession, folder: str, scalers: DataFrame) -> None:
        super().__init__(spark, folder)
        schema = """
            symbol STRING, n_ticks BIGINT, n_outside BIGINT, first_outside_ts TIMESTAMP_NTZ,
            new_lo DOUBLE, new_hi DOUBLE"""
        self._scalers = scalers
        self._receipts = Receipts(self.folder / "receipts")
        self._ranges = VersionedTable(self.folder / "ranges", schema)

    def stream(self, ticks: DataFrame) -> DataFrame:
        return filter_valid_ticks(ticks).drop("quantity")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        is_out_of_range = ~F.col("price").between(F.col("lo"), F.col("hi"))
        with self._receipts.first_deliveries(batch, batch_id) as ticks:
            per_tick_ranges = attach_scalers(ticks, self._scalers, ["symbol"]).select(
                "symbol",
                F.lit(1).alias("n_ticks"),
                F.when(is_out_of_range, 1).otherwise(0).alias("n_outside"),
                F.when(is_out_of_range, F.col("ts")).alias("first_outside_ts"),
                F.least("price", "lo").alias("new_lo"),
                F.greatest("price", "hi").alias("new_hi"),
            )
            self._ranges.merge(per_tick_ranges, self._combine, batch_id)

    @staticmethod
    def _combine(ranges: DataFrame) -> DataFrame:
        return ranges.groupBy("symbol").agg(
            *(F.sum(name).alias(name) for name in ("n_ticks", "n_outside")),
            *(F.min(name).alias(name) for name in ("first_outside_ts", "new_lo")),
            F.max("new_hi").alias("new_hi"),
        )

    def result(self) -> DataFrame:
        return self._ranges.read()
