"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from marketflow.session import create_local_df

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "embeddings": "vec_id BIGINT, embedding ARRAY<FLOAT>",
    "pages": "page_id BIGINT, url STRING",
    "benchmark": "item_id BIGINT, text STRING",
    "labels": "doc_id BIGINT, quality INT",
}

# Column names that the operators use internally.
CONFLICTING_NAMES = """
    after before bits cell end ends features gaps host id ids key kind label node path payload place quality ranges
    rank row rule score scores secrets seeds shard spans start value values variant verdict words
""".split()

EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\r\x0b\x0c"),
    (9004, "x"),
    (9005, "12 345 ... !!"),
    (9006, "\x00\x00 nul\x00 \x00"),
    (9007, "ÀÉ İstanbul ǅ 😀 日本語 no\u00a0break\u2028line"),
    (9008, "z" * 30_000),
    (-(2**63), "the least id"),
    (2**63 - 1, "the greatest id"),
    (None, "a row without an id"),
]


def table(spark, rows, schema="doc_id BIGINT, text STRING"):
    """Create a three-partition DataFrame with extra columns that collide with the operators' internal names."""
    column_names = re.findall(r"(?:^|, )([a-z_]+) ", schema)
    df = create_local_df(
        spark, [dict(zip(column_names, row)) for row in rows], schema
    ).repartition(3)
    return df.withColumns(
        {name: F.lit("extra") for name in CONFLICTING_NAMES if name not in column_names}
    )


def generate_prose(
    seed,
    n_words,
    syllables=("ka", "lo", "mi", "ne", "ru", "sta", "ve", "dor", "pli", "ün"),
):
    """Generate text from random pseudowords, with a few sentences per line."""
    rng, words = random.Random(seed), []
    while len(words) < n_words:
        sentence = [
            "".join(rng.choices(syllables, k=rng.randint(1, 4)))
            for _ in range(rng.randint(4, 14))
        ]
        sentence[0] = sentence[0].capitalize()
        sentence[-1] += rng.choice([".", ".", ".\n"])
        words += sentence
    return " ".join(words[:n_words]).replace("\n ", "\n")


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def read_rows(data_dir, table_name, *columns):
    """Read the given columns of a Parquet table as a list of tuples."""
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def sort_rows(rows):
    return sorted(map(tuple, rows), key=repr)
