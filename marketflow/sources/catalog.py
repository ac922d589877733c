"""Publish results as catalog tables for dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketflow.sources.folders import Folder


def get_warehouse_folder(spark: SparkSession, subfolder: str) -> str:
    """Return a warehouse path that is stable across runs, for tables without an explicit location."""
    return f"{spark.conf.get('spark.sql.warehouse.dir')}/published/{spark.catalog.currentDatabase()}/{subfolder}"


def publish_table(
    df: DataFrame, table_name: str, folder: str | None = None
) -> DataFrame:
    """Overwrite the data and schema of the catalog table ``table_name``, then read it back.

    Files are written to ``folder/table_name``, or to the catalog's warehouse if no folder is given.
    """
    writer = df.write.format("parquet").mode("overwrite")
    if folder:
        # Use an absolute URI because the catalog resolves relative paths against its warehouse.
        writer = writer.option(
            "path", (Folder(df.sparkSession, folder) / table_name).uri()
        )
    writer.saveAsTable(table_name)
    return df.sparkSession.table(table_name)


def save_table(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Overwrite the Parquet dataset at ``path`` and read it back, preserving column order."""
    df.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
