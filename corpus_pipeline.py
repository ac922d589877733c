"""From raw documents to training tokens: filter by quality, deduplicate, decontaminate, redact and encode.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` holds the ``labels`` and ``benchmark`` tables. All but the
last return the columns of ``documents``. Any other column is dropped, and empty input produces empty output.
"""

from __future__ import annotations

import argparse
import json
import uuid
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketflow.llm.decontamination import drop_contaminated
from marketflow.llm.quality import drop_low_quality_documents
from marketflow.llm.queries import (
    MIN_QUALITY,
    train_quality_model,
    read_vocabulary,
    fit_and_scan_secrets,
)
from marketflow.llm.simhash import drop_near_duplicates
from marketflow.llm.tables import read_documents, read_table
from marketflow.llm.tokenization import encode_texts
from marketflow.session import build_session, new_work_folder
from marketflow.sources.folders import Folder

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality model, including those with null, empty or blank text."""
    return drop_low_quality_documents(
        docs.select(COLUMNS), train_quality_model(docs, sf_dir), MIN_QUALITY
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the smallest id. Rows with a null id are dropped."""
    return drop_near_duplicates(docs.select(COLUMNS), shingle_words=3, max_distance=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop all rows of documents that overlap a benchmark item. Rows with no id or text are kept."""
    return drop_contaminated(
        docs.select(COLUMNS), read_table(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars`` for the modified texts. No rows are dropped."""
    n_chars = F.when(F.size("secrets") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return (
        fit_and_scan_secrets(docs.select(COLUMNS))
        .withColumn("n_chars", n_chars)
        .select(COLUMNS)
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, token ``ids``, ``n_tokens`` and the decoded text's SHA-256. Null text is treated as empty."""
    encoded = encode_texts(docs, read_vocabulary(), decode_again=True)
    n_tokens = F.size("ids").cast("long").alias("n_tokens")
    return encoded.select(
        "doc_id", "ids", n_tokens, F.sha2("decoded", 256).alias("decoded_sha256")
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("secret_scans", redact_secrets),
    ("byte_level_bpe", tokenize),
]


class StageResult(NamedTuple):
    """The result of a ``stage``: the ``path`` of its Parquet files, and the ``rows`` read from there."""

    stage: str
    path: str
    rows: DataFrame


def run_stages(spark: SparkSession, sf_dir: str, folder: str) -> Iterator[StageResult]:
    """Run all stages on the ``documents`` table, writing each result under ``folder`` and reading it back.

    Completed stages are skipped, so an interrupted run can resume. Each attempt writes to its own directory and
    is committed only after the write succeeds. Raises ``ValueError`` if ``folder`` holds results from another source.
    """
    docs = read_documents(spark, sf_dir)
    source_uri = Folder(spark, sf_dir).uri()
    for name, stage in STAGES:
        stage_dir = Folder(spark, folder) / name
        if not stage_dir.is_complete():
            result = stage(spark, docs, sf_dir)
            attempt = uuid.uuid4().hex
            result.write.parquet((stage_dir / attempt).path)
            stage_dir.mark_complete(
                json.dumps(
                    {
                        "source": source_uri,
                        "attempt": attempt,
                        "schema": result.schema.json(),
                    }
                )
            )
        metadata = json.loads(stage_dir.completion_note())
        if metadata["source"] != source_uri:
            raise ValueError(
                f"{folder} holds the results of {metadata['source']}; take another folder for {source_uri}"
            )
        path = (stage_dir / metadata["attempt"]).path
        docs = spark.read.schema(
            StructType.fromJson(json.loads(metadata["schema"]))
        ).parquet(path)
        yield StageResult(name, path, docs)


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Run the pipeline and return the tokenized documents. Output goes under the shared work folder by default."""
    *_, final_result = run_stages(
        spark, sf_dir, folder or new_work_folder(spark, "corpus")
    )
    return final_result.rows


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line, and print each stage's row count and output path."""
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, decontaminate, redact and encode a corpus."
    )
    parser.add_argument(
        "data",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "folder",
        help="where every stage keeps its result; name it again to resume a stopped run",
    )
    options = parser.parse_args(argv)
    for result in run_stages(build_session(), options.data, options.folder):
        print(result.stage, result.rows.count(), result.path, sep="\t", flush=True)


if __name__ == "__main__":
    main()
