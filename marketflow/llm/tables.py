"""Readers for the corpus tables.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality), ``benchmark``
(item_id, text), ``pages`` (page_id, url) and ``embeddings`` (vec_id, embedding).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table.

    A single file often has just one row group, which only one task can read, so it is repartitioned across all cores.
    """
    documents = read_table(spark, data_dir, "documents")
    if len(documents.inputFiles()) == 1:
        return documents.repartition(spark.sparkContext.defaultParallelism, "doc_id")
    return documents
