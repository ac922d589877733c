"""Predefined queries that take ``(spark, data_dir)`` and run each operator on its full input table."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketflow.llm.crf import LinearChainCrf
from marketflow.llm.decontamination import flag_contamination
from marketflow.llm.language import fit_language_model, identify_languages
from marketflow.llm.maxscore import quantized_terms, top_k
from marketflow.llm.quality import fit_quality, score_quality
from marketflow.llm.secrets import (
    find_candidates,
    fit_secret_model,
    label_clear_cases,
    scan_secrets,
)
from marketflow.llm.simhash import near_duplicates
from marketflow.llm.substring_dedup import remove_repeated_windows
from marketflow.llm.suffix_dedup import remove_repeated_bytes
from marketflow.llm.tables import read_documents, read_table
from marketflow.llm.tokenization import Vocabulary, encode_texts
from marketflow.llm.urls import (
    ALLOW,
    BLOCK,
    filter_urls,
    fit_url_model,
    label_by_host_words,
)

MIN_QUALITY = 0.3
URL_RULES = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and spans. The 25% marked ``held_out`` are excluded from training."""
    documents = read_documents(spark, data_dir)
    held_out = _in_fold(2, of=4)
    predictions = identify_languages(
        documents, fit_language_model(documents.where(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans"
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's candidate and secret counts, secret locations, and a digest of its redacted text."""
    return fit_and_scan_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_candidates",
        F.size("secrets").alias("n_secrets"),
        "secrets",
        F.sha2("text", 256).alias("redacted_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that share a word 13-gram with a benchmark item, allowing up to two substitutions."""
    return flag_contamination(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by ``URL_RULES``, falling back to a tree model trained on host keyword labels."""
    pages = read_table(spark, data_dir, "pages")
    return filter_urls(pages, fit_url_model(label_by_host_words(pages)), URL_RULES)


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash (three-word shingles) and connected component (Hamming distance <= 2)."""
    fingerprint = F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint")
    return near_duplicates(read_documents(spark, data_dir)).select(
        "doc_id", fingerprint, "component_id"
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 50-byte substrings that also occur in a document with a lower id."""
    return remove_repeated_bytes(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality. Labels for the 20% marked ``held_out`` are excluded from training."""
    documents = read_documents(spark, data_dir)
    scored = score_quality(documents, train_quality_model(documents, data_dir))
    predicted = (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted")
    return scored.select(
        "doc_id", _in_fold(0, of=5).alias("held_out"), "score", predicted
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 other vectors by inner product for every 100th vector, quantizing in steps of 1/1024."""
    terms = quantized_terms(F.col("embedding"), 1024).alias("terms")
    vectors = read_table(spark, data_dir, "embeddings").select(
        F.col("vec_id").alias("id"), terms
    )
    hits = top_k(
        vectors, vectors.where(F.col("id") % 100 == 0), k=10, exclude_self=True
    )
    return hits.withColumnRenamed("id", "vec_id")


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return encode_texts(
        read_documents(spark, data_dir),
        read_vocabulary(tokenizer_dir),
        decode_again=True,
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("ARRAY<STRING>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 50-word windows that also occur in a document with a lower id."""
    deduplicated = remove_repeated_windows(read_documents(spark, data_dir))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def train_quality_model(documents: DataFrame, data_dir: str) -> LinearChainCrf:
    """Train the quality model on an 80% split of the ``labels`` table."""
    return fit_quality(
        documents,
        read_table(documents.sparkSession, data_dir, "labels").where(
            ~_in_fold(0, of=5)
        ),
    )


def fit_and_scan_secrets(documents: DataFrame) -> DataFrame:
    """Fit a random forest on the documents' rule-labelled candidates, then scan them using ``source`` as the path."""
    findings = label_clear_cases(find_candidates(documents, "source"))
    return scan_secrets(documents, fit_secret_model(findings), "source")


def read_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the multilingual vocabulary from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    vocabulary_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not vocabulary_dir:
        raise RuntimeError(
            f"set TOKENIZER_DIR to the folder that holds {VOCABULARY_FILE}"
        )
    return Vocabulary.read(Path(vocabulary_dir) / VOCABULARY_FILE)


def _in_fold(fold: int, of: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % of == fold
