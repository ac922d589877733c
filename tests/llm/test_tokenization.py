"""Test the BPE transducer against tiktoken, and the streaming decoder against Python's built-in UTF-8 decoder."""

from __future__ import annotations

import random
import unicodedata
from hashlib import sha256

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from marketflow.llm import queries
from marketflow.llm.tokenization import Codec, Vocabulary, decode_ids, encode_texts
from marketflow.llm.transducer import Transducer, Utf8StreamDecoder
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    generate_prose,
    read_rows,
    table,
    sort_rows,
)

SINGLE_BYTE_VOCAB = {bytes([byte]): byte for byte in range(256)}


def make_tiktoken_encoder(vocabulary):
    pattern = vocabulary.pattern
    ranks = vocabulary.ranks
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def vocabulary():
    return queries.read_vocabulary()


@pytest.fixture(scope="module")
def expected(vocabulary):
    return make_tiktoken_encoder(vocabulary)


@pytest.fixture(scope="module")
def codec(vocabulary):
    return Codec(vocabulary)


@settings(deadline=None, max_examples=300, database=None)
@given(st.text() | st.text(" \n\t\x1c\x85\u00a0\u2028'sltaeé1٣-=日😀", max_size=60))
def test_encoding_matches_tiktoken_and_round_trips(codec, expected, text):
    ids = codec.encode([text])
    assert ids.to_pylist() == [expected(text)] and codec.decode(ids) == [text]


def test_assigned_code_points_match_tiktoken(codec, expected):
    characters = [
        chr(code_point)
        for code_point in range(0x34000)
        if unicodedata.category(chr(code_point)) not in ("Cs", "Cn")
    ]
    texts = [
        "'s ".join(characters[start : start + 256]) + "'s"
        for start in range(0, len(characters), 256)
    ]
    assert [
        text[0]
        for text, ids in zip(texts, codec.encode(texts).to_pylist())
        if ids != expected(text)
    ] == []


@pytest.mark.parametrize("seed", range(20))
def test_unreachable_and_out_of_order_merges_match_tiktoken_with_small_cache(seed):
    rng = random.Random(seed)
    tokens = dict.fromkeys(
        bytes(rng.choices(b"abc", k=rng.randint(2, 5))) for _ in range(60)
    )
    vocabulary = Vocabulary(
        SINGLE_BYTE_VOCAB | {token: 256 + rank for rank, token in enumerate(tokens)}
    )
    transducer = Transducer(vocabulary.ranks, max_transitions=50)
    tiktoken_encode = make_tiktoken_encoder(vocabulary)
    texts = ["".join(rng.choices("abc", k=rng.randint(0, 60))) for _ in range(100)]
    for text in texts:
        assert (
            transducer.encode(text.encode()) == tiktoken_encode(text)
            and len(transducer) <= 50
        )
    ids, starts, ends = transducer.encode_all(pa.array(texts, pa.large_binary()))
    assert [ids[start:end].tolist() for start, end in zip(starts, ends)] == list(
        map(tiktoken_encode, texts)
    )


def test_states_are_built_lazily_with_bounded_lookahead(vocabulary):
    transducer = Transducer(vocabulary.ranks)
    assert len(transducer) == 0
    for piece in (b"a" * 20_000, b"-" * 20_000, b"thethen" * 3_000):
        transducer.encode(piece)
    assert 0 < len(transducer) < 300 and transducer.lookahead <= 3 * max(
        map(len, vocabulary.ranks)
    )


@settings(deadline=None, max_examples=500, database=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(
                b"a\x80\x8f\x90\x9f\xa0\xbf\xc0\xc2\xe0\xe1\xed\xf0\xf1\xf4\xff"
            )
        ).map(bytes)
    )
)
def test_stream_decoder_matches_builtin_decode_for_any_chunking(chunks):
    decoder = Utf8StreamDecoder()
    assert "".join(map(decoder.feed, chunks)) + decoder.close() == b"".join(
        chunks
    ).decode(errors="replace")


def test_decode_stream_emits_character_on_its_last_token(codec, vocabulary):
    single_token_chunks = [
        [vocabulary.ranks[bytes([byte])]] for byte in "a😀é".encode()[:-1]
    ]
    assert list(codec.decode_stream(single_token_chunks)) == [
        "a",
        "",
        "",
        "",
        "😀",
        "",
        "\ufffd",
    ]


def test_edge_case_rows_round_trip(spark, vocabulary, expected):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "<|endoftext|>"),
        (1, "<|endoftext|>"),
        (2, generate_prose(1, 200_000)),
    ]
    encoded = encode_texts(table(spark, rows), vocabulary)
    assert sort_rows(encoded.collect()) == sort_rows(
        (doc_id, expected(text or "")) for doc_id, text in rows
    )
    assert sort_rows(decode_ids(encoded, vocabulary).collect()) == sort_rows(
        (doc_id, text or "") for doc_id, text in rows
    )
    assert encode_texts(table(spark, []), vocabulary, decode_again=True).collect() == []


def test_null_and_unknown_ids_decode_to_replacement_character(
    spark, vocabulary, expected
):
    df = table(
        spark,
        [(1, [-1, *expected("ok"), None, 10**6, 2**40]), (2, None)],
        "doc_id BIGINT, ids ARRAY<BIGINT>",
    )
    assert sort_rows(decode_ids(df, vocabulary).collect()) == [
        (1, "\ufffdok" + "\ufffd" * 3),
        (2, ""),
    ]


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        Vocabulary({b"a": 0})


def test_round_trip_query_digests_match_tiktoken(spark, small_data, expected):
    def digest(text):
        return sha256(text.encode()).hexdigest()

    assert sort_rows(
        queries.token_round_trip(spark, small_data).collect()
    ) == sort_rows(
        (
            doc_id,
            len(expected(text)),
            digest(",".join(map(str, expected(text)))),
            digest(text),
        )
        for doc_id, text in read_rows(small_data, "documents", "doc_id", "text")
    )
