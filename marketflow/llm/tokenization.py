"""Byte-level BPE encoding and decoding. Neither requires a shuffle."""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketflow.llm.texts import (
    TextBatch,
    counts_to_bounds,
    select_id_and_text,
    to_list_array,
    map_texts,
    ranges,
    to_record_batch,
)
from marketflow.llm.transducer import Transducer, Utf8StreamDecoder
from marketflow.session import arrow_schema

# Pre-tokenization pattern of the common 50,000-token vocabularies. It splits text into contractions, words,
# numbers, symbols and whitespace; merges never cross these pieces.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_TOKEN_CHUNK_SIZE = 4096


@dataclass(frozen=True)
class Vocabulary:
    """Maps each token's bytes to its rank, which is both its token id and its merge priority.

    The pattern's letter and number classes depend on the Unicode version of the ``regex`` package.
    """

    ranks: Mapping[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )

    @classmethod
    def read(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Read a rank file with a Base64-encoded token and its rank on each line. Only the driver needs the file."""
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )


class Codec:
    """A per-process encoder and decoder for a vocabulary. Its transducer is built lazily as texts are encoded."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._ranks = vocabulary.ranks
        self._pieces_of = regex.compile(vocabulary.pattern).findall

    @cached_property
    def _transducer(self) -> Transducer:
        return Transducer(self._ranks)

    @cached_property
    def _spellings(self) -> TextBatch:
        """Lookup table from token id to bytes. Unassigned ids, and a final entry for out-of-range ids, map to U+FFFD."""
        id_to_token = {rank: token for token, rank in self._ranks.items()}
        return TextBatch.of(
            pa.array(
                [
                    id_to_token.get(rank, "\ufffd".encode())
                    for rank in range(max(id_to_token) + 2)
                ]
            )
        )

    def encode(self, texts: Iterable[str | None]) -> pa.Array:
        """Encode each text as a list of token ids. Each distinct piece goes through the transducer once per call."""
        pieces, piece_bounds = [], [0]
        for text in texts:
            pieces += self._pieces_of(text or "", concurrent=False)
            piece_bounds.append(len(pieces))
        dict_encoded = pa.array(pieces, pa.large_binary()).dictionary_encode()
        tokens, starts, ends = self._transducer.encode_all(dict_encoded.dictionary)
        piece_idx = dict_encoded.indices.to_numpy()
        n_tokens = (ends - starts)[piece_idx]
        return to_list_array(
            counts_to_bounds(n_tokens)[piece_bounds],
            tokens[ranges(starts[piece_idx], n_tokens)],
        )

    def decode_stream(self, chunks: Iterable[Sequence[int]]) -> Iterator[str]:
        """Yield the text completed by each chunk of ids, then flush the decoder. Tokens may end mid-character."""
        decoder = Utf8StreamDecoder()
        token_bytes = self._spellings
        for chunk in chunks:
            ids = np.minimum(
                np.asarray(chunk, np.int64).view(np.uint64), len(token_bytes) - 1
            ).view(np.int64)
            yield decoder.feed(
                token_bytes.excerpts(
                    token_bytes.bounds[ids], token_bytes.bounds[ids + 1]
                ).data.tobytes()
            )
        yield decoder.close()

    def decode(self, id_lists: pa.Array) -> list[str]:
        """Decode each list of token ids to text."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        bounds = counts_to_bounds(
            id_lists.value_lengths().fill_null(0).to_numpy()
        ).tolist()
        return [
            "".join(self.decode_stream(_iter_chunks(ids[start:end])))
            for start, end in zip(bounds, bounds[1:])
        ]


def encode_texts(
    documents: DataFrame, vocabulary: Vocabulary, decode_again: bool = False
) -> DataFrame:
    """Tokenize each input row, returning ``doc_id`` and ``ids``, the token ids of all pattern matches in order.

    There are no special tokens. Null text produces an empty list. Null and duplicate ``doc_id`` values are preserved.
    If ``decode_again`` is set, a ``decoded`` column holds the round-tripped text, computed in the same pass.
    """
    vocab_bc = _broadcast_vocabulary(documents, vocabulary)

    def encode_batch(batch: pa.RecordBatch) -> list[object]:
        ids = _get_codec(vocab_bc).encode(batch["text"].to_pylist())
        return (
            [batch["doc_id"], ids, _get_codec(vocab_bc).decode(ids)]
            if decode_again
            else [batch["doc_id"], ids]
        )

    schema = "doc_id BIGINT, ids ARRAY<INT>" + (
        ", decoded STRING" if decode_again else ""
    )
    return map_texts(select_id_and_text(documents), encode_batch, schema)


def decode_ids(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode the ``ids`` of each input row, returning ``doc_id`` and ``text``. A null list produces an empty text.

    Null ids, unknown ids and invalid UTF-8 sequences are replaced with U+FFFD.
    """
    vocab_bc = _broadcast_vocabulary(encoded_df, vocabulary)
    schema = "doc_id BIGINT, text STRING"
    output_schema = arrow_schema(schema)

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield to_record_batch(
                [batch["doc_id"], _get_codec(vocab_bc).decode(batch["ids"])],
                output_schema,
            )

    return encoded_df.select(
        F.col("doc_id").cast("long"), F.col("ids").try_cast("ARRAY<INT>")
    ).mapInArrow(decode_partition, schema)


def _iter_chunks(ids: np.ndarray) -> Iterator[np.ndarray]:
    return (
        ids[start : start + _TOKEN_CHUNK_SIZE]
        for start in range(0, len(ids), _TOKEN_CHUNK_SIZE)
    )


def _broadcast_vocabulary(df: DataFrame, vocabulary: Vocabulary) -> Broadcast:
    return df.sparkSession.sparkContext.broadcast(
        {"ranks": dict(vocabulary.ranks), "pattern": vocabulary.pattern}
    )


def _get_codec(vocab_bc: Broadcast) -> Codec:
    """Return this worker's codec, cached in the broadcast value so that later tasks reuse its compiled state."""
    cache = vocab_bc.value
    if "codec" not in cache:
        cache["codec"] = Codec(Vocabulary(cache["ranks"], cache["pattern"]))
    return cache["codec"]
