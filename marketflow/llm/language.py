"""Language identification for mixed-language text.

Each word's script determines its candidate languages, which are then scored using character n-grams.
Viterbi decoding finds the best label sequence over all words, with a penalty for each language switch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketflow.llm.texts import (
    Spans,
    TextBatch,
    all_characters,
    counts_to_bounds,
    code_points,
    select_id_and_text,
    to_list_array,
    map_texts,
    bounds_to_group_ids,
    ranges,
    to_record_batch,
    split_batches,
)
from marketflow.session import arrow_schema

UNDETERMINED = "und"

# Inclusive Unicode code point ranges per script. All other letters are grouped into one extra script.
SCRIPTS = {
    "Latin": [
        (0x41, 0x2FF),
        (0x1E00, 0x1EFF),
        (0x2C60, 0x2C7F),
        (0xA720, 0xA7FF),
        (0xFB00, 0xFB06),
        (0xFF21, 0xFF5A),
    ],
    "Greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x400, 0x52F), (0xA640, 0xA69F)],
    "Armenian": [(0x530, 0x58F)],
    "Hebrew": [(0x590, 0x5FF)],
    "Arabic": [(0x600, 0x6FF), (0x750, 0x77F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x900, 0x97F)],
    "Bengali": [(0x980, 0x9FF)],
    "Gurmukhi": [(0xA00, 0xA7F)],
    "Gujarati": [(0xA80, 0xAFF)],
    "Tamil": [(0xB80, 0xBFF)],
    "Telugu": [(0xC00, 0xC7F)],
    "Kannada": [(0xC80, 0xCFF)],
    "Malayalam": [(0xD00, 0xD7F)],
    "Sinhala": [(0xD80, 0xDFF)],
    "Thai": [(0xE00, 0xE7F)],
    "Lao": [(0xE80, 0xEFF)],
    "Tibetan": [(0xF00, 0xFFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x137F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}

# The model is collected and broadcast, so these two limits cap its size at 128 MB.
MAX_LANGUAGES = 256
_GRAM_BITS = 17

_GRAM_BUCKETS = 1 << _GRAM_BITS
_GRAM_LENGTH = 4
_SCRIPT_SLOTS = len(SCRIPTS) + 2  # Slot 0 is reserved for non-letters
_MIN_SCRIPT_SHARE = 0.01
_UNSEEN_SHARE = 0.01
_MAX_WORD_NATS = 8  # Prevents a single name or loanword from forming its own span

# Scores are fixed-point log-probabilities, so path comparisons are exact regardless of summation order.
_UNITS_PER_NAT = 64
_EXCLUDED_SCORE = -(1 << 24)
_CHUNK_WORDS = 64

_RESULT_SCHEMA = """
    doc_id BIGINT, lang_pred STRING, score DOUBLE,
    spans ARRAY<STRUCT<start: INT, end: INT, lang: STRING, score: DOUBLE>>"""


@dataclass(frozen=True)
class LanguageModel:
    """Script usage masks and hashed n-gram log-probabilities per language, most frequent language first."""

    languages: tuple[str, ...]
    writes: np.ndarray
    gram_scores: np.ndarray


def fit_language_model(training_data: DataFrame) -> LanguageModel:
    """Fit a model from the script and n-gram counts of ``text`` per ``lang``. Rows with a null in either are ignored.

    Counts are pre-aggregated in each task, so shuffle size depends on the model size rather than the corpus size.
    """
    df = training_data.select(
        F.col("lang").cast("string"), F.make_valid_utf8("text").alias("text")
    )
    languages = sorted(
        row.lang
        for row in df.select("lang").dropna().distinct().head(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"a model holds at most {MAX_LANGUAGES} languages")
    shape = (len(languages), _GRAM_BUCKETS + _SCRIPT_SLOTS)
    schema = "cell BIGINT, seen DOUBLE"
    output_schema = arrow_schema(schema)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        script_table = _build_script_table()
        counts = np.zeros(shape).ravel()
        for batch in split_batches(batches):
            lang_idx = pc.index_in(
                batch["lang"], pa.array(languages, pa.string())
            ).to_numpy()
            _count_features(
                TextBatch.of(batch["text"]),
                lang_idx.astype(np.int64) * shape[1],
                script_table,
                counts,
            )
        nonzero_idx = np.flatnonzero(counts)
        yield to_record_batch([nonzero_idx, counts[nonzero_idx]], output_schema)

    totals = (
        df.dropna()
        .mapInArrow(count_partition, schema)
        .groupBy("cell")
        .agg(F.sum("seen").alias("seen"))
        .toArrow()
    )
    counts = np.zeros(shape)
    counts.flat[totals["cell"].to_numpy()] = totals["seen"].to_numpy()

    lang_totals = counts[:, _GRAM_BUCKETS:].sum(axis=1)
    order = np.argsort(-lang_totals, kind="stable")[: np.count_nonzero(lang_totals)]
    gram_counts = counts[order, :_GRAM_BUCKETS]
    script_counts = counts[order, _GRAM_BUCKETS:]
    probs = (1 - _UNSEEN_SHARE) * gram_counts / gram_counts.sum(
        axis=1, keepdims=True
    ) + _UNSEEN_SHARE / _GRAM_BUCKETS
    uses_script = script_counts >= _MIN_SCRIPT_SHARE * lang_totals[order, None]
    return LanguageModel(
        tuple(languages[i] for i in order),
        uses_script,
        np.log(probs).astype(np.float32),
    )


def identify_languages(
    documents: DataFrame, model: LanguageModel, switch_penalty: float = 12.0
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and ``spans`` for each input row, without a shuffle.

    ``spans`` are single-language segments from first to last letter, as zero-based character offsets (end exclusive).
    Each language switch costs ``switch_penalty`` nats. ``lang_pred`` is the language with the most letters, with ties
    going to the one more frequent in training. ``score`` is its confidence-weighted fraction of the letters.

    Null texts and texts without letters get ``und``, score 0 and no spans, as do all texts if the model has no
    languages. Words in a script that no language uses are merged into a neighbouring span. Null and duplicate ids
    are passed through.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(
        (model.writes, model.gram_scores, _build_script_table())
    )
    languages = np.array([*model.languages, UNDETERMINED], object)
    penalty = round(switch_penalty * _UNITS_PER_NAT)

    def predict_batch(batch: pa.RecordBatch) -> list[object]:
        if len(languages) == 1:
            return [
                batch["doc_id"],
                [UNDETERMINED] * len(batch),
                np.zeros(len(batch)),
                [[]] * len(batch),
            ]
        uses_script, gram_scores, script_table = broadcast_model.value
        texts = TextBatch.of(batch["text"])
        scripts = texts.classify(script_table)
        words = texts.runs(scripts)
        scores = _word_scores(texts, words, scripts, uses_script, gram_scores)
        span_starts, labels = viterbi_decode(scores, words.bounds, penalty)
        return [
            batch["doc_id"],
            *_summarise(texts, words, scores, span_starts, labels, languages),
        ]

    return map_texts(select_id_and_text(documents), predict_batch, _RESULT_SCHEMA)


def viterbi_decode(
    scores: np.ndarray, bounds: np.ndarray, penalty: int
) -> tuple[np.ndarray, np.ndarray]:
    """Decode each text's best path through ``scores[language, word]``, returning each span's start word and label."""
    gaps = _path_score_gaps(scores, bounds, penalty)
    # Backtracking stays in a language for as long as its gap to the best path does not exceed the penalty.
    positions = np.arange(1, scores.shape[1] + 1, dtype=np.int32)
    run_starts = np.maximum.accumulate(np.where(gaps < -penalty, positions, 0), axis=1)
    labels = np.full(scores.shape[1], -1)
    starts, ends = bounds[:-1], bounds[1:]
    while (is_active := ends > starts).any():
        starts = starts[is_active]
        last = ends[is_active] - 1
        lang_idx = gaps[:, last].argmax(axis=0)
        ends = np.maximum(run_starts[lang_idx, last], starts)
        labels[ends] = lang_idx
    span_starts = np.flatnonzero(labels >= 0)
    return span_starts, labels[span_starts]


def _path_score_gaps(
    scores: np.ndarray, bounds: np.ndarray, penalty: int
) -> np.ndarray:
    """Return, at each word, the score of the best path ending in each language relative to the best path overall.

    All chunks of all texts are processed in lockstep, each initialised as if it started a text. A chunk is recomputed
    whenever the previous chunk's final state differs from its initial state. The result equals a single left-to-right
    pass. The initial state's influence fades quickly, so this usually converges in two passes for any text length.
    """
    n_chunks = -(-np.diff(bounds) // _CHUNK_WORDS)
    chunk_idx = ranges(np.zeros_like(n_chunks), n_chunks)
    chunk_starts = np.repeat(bounds[:-1], n_chunks) + chunk_idx * _CHUNK_WORDS
    chunk_lengths = np.minimum(
        np.repeat(bounds[1:], n_chunks) - chunk_starts, _CHUNK_WORDS
    )
    dependent_chunks = np.flatnonzero(chunk_idx)

    gaps = np.empty_like(scores)
    initial_states = np.zeros((len(scores), len(chunk_starts)), scores.dtype)
    stale = np.arange(len(chunk_starts))
    while len(stale):
        stale = stale[np.argsort(-chunk_lengths[stale], kind="stable")]
        gap = initial_states[:, stale]
        starts = chunk_starts[stale]
        lengths = chunk_lengths[stale]
        for step in range(lengths[0]):
            positions = starts[: np.count_nonzero(lengths > step)] + step
            gap = np.maximum(gap[:, : len(positions)], -penalty) + scores.take(
                positions, axis=1
            )
            gap -= gap.max(axis=0)
            gaps[:, positions] = gap
        updated_states = np.maximum(
            gaps[:, chunk_starts[dependent_chunks] - 1], -penalty
        )
        stale = dependent_chunks[
            (updated_states != initial_states[:, dependent_chunks]).any(axis=0)
        ]
        initial_states[:, dependent_chunks] = updated_states
    return gaps


def _build_script_table() -> np.ndarray:
    table = np.full(0x110000, _SCRIPT_SLOTS - 1, np.uint8)
    for script_id, blocks in enumerate(SCRIPTS.values(), 1):
        for first, last in blocks:
            table[first : last + 1] = script_id
    return table * np.strings.isalpha(all_characters())


def _deduplicate_words(
    words: Spans, keys: np.ndarray
) -> tuple[Spans, np.ndarray, np.ndarray]:
    """Deduplicate words by key, returning the unique words, their original indices and the inverse indices."""
    encoded = pa.array(keys).dictionary_encode()
    inverse = encoded.indices.to_numpy()
    unique_idx = np.empty(len(encoded.dictionary), np.int64)
    unique_idx[inverse] = np.arange(len(words))
    return (
        Spans(
            words.starts[unique_idx],
            words.ends[unique_idx],
            np.array([0, len(unique_idx)]),
        ),
        unique_idx,
        inverse,
    )


def _hash_ngrams(
    texts: TextBatch, words: Spans
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n, yield the hash buckets and word indices of the n-grams of the lowercased, space-padded words."""
    characters = code_points(" " + texts.spaced(words)[0].decode().lower())
    word_idx = np.cumsum(characters == 32) - 1
    hashes = np.zeros(len(characters) + 1, np.uint32)
    for n in range(1, _GRAM_LENGTH + 1):
        hashes = (
            hashes[:-1] ^ (hashes[:-1] >> np.uint32(15)) ^ characters[n - 1 :]
        ) * np.uint32(0x9E3779B1)
        in_word = (
            characters != 32
            if n == 1
            else word_idx[: len(hashes)] == word_idx[n - 2 : -1]
        )
        yield (hashes[in_word] >> np.uint32(32 - _GRAM_BITS)).astype(
            np.int64
        ), word_idx[: len(hashes)][in_word]


def _count_features(
    texts: TextBatch,
    row_offsets: np.ndarray,
    script_table: np.ndarray,
    counts: np.ndarray,
) -> None:
    """Add each text's n-gram and script counts in place to the flattened ``counts`` matrix, at its row offset."""
    scripts = texts.classify(script_table)
    words = texts.runs(scripts)
    offsets = row_offsets[bounds_to_group_ids(words.bounds)]
    unique_words, unique_idx, inverse = _deduplicate_words(
        words, texts.fingerprints(words) + offsets.astype(np.uint64)
    )
    offsets = offsets[unique_idx]
    word_counts = np.bincount(inverse).astype(float)
    np.add.at(
        counts,
        offsets + _GRAM_BUCKETS + scripts[unique_words.starts],
        word_counts * unique_words.lengths,
    )
    for buckets, word_idx in _hash_ngrams(texts, unique_words):
        np.add.at(counts, offsets[word_idx] + buckets, word_counts[word_idx])


def _word_scores(
    texts: TextBatch,
    words: Spans,
    scripts: np.ndarray,
    uses_script: np.ndarray,
    gram_scores: np.ndarray,
) -> np.ndarray:
    """Return ``scores[language, word]``, relative to the best-scoring language that uses the word's script."""
    unique_words, _, inverse = _deduplicate_words(words, texts.fingerprints(words))
    is_candidate = uses_script[:, scripts[unique_words.starts]]
    log_probs = np.zeros(is_candidate.shape)
    for buckets, word_idx in _hash_ngrams(texts, unique_words):
        for lang_idx in np.flatnonzero(is_candidate.any(axis=1)):
            log_probs[lang_idx] += np.bincount(
                word_idx, gram_scores[lang_idx].take(buckets), len(unique_words)
            )
    # Normalise, since each letter was counted once per n-gram length.
    gaps = (
        log_probs.max(axis=0, where=is_candidate, initial=-np.inf) - log_probs
    ) / _GRAM_LENGTH
    fallback_scores = np.where(is_candidate.any(axis=0), _EXCLUDED_SCORE, 0)
    scores = np.where(
        is_candidate,
        -_UNITS_PER_NAT * np.minimum(gaps, _MAX_WORD_NATS),
        fallback_scores,
    )
    return scores.round().astype(np.int32).take(inverse, axis=1)


def _summarise(
    texts: TextBatch,
    words: Spans,
    scores: np.ndarray,
    span_starts: np.ndarray,
    labels: np.ndarray,
    languages: np.ndarray,
) -> list[object]:
    """Build the ``lang_pred``, ``score`` and ``spans`` output columns."""
    continuation_bytes = np.flatnonzero((texts.data & 0xC0) == 0x80)

    def to_char_offsets(byte_offsets: np.ndarray) -> np.ndarray:
        return byte_offsets - np.searchsorted(continuation_bytes, byte_offsets)

    span_bounds = np.searchsorted(span_starts, words.bounds)
    text_idx = bounds_to_group_ids(span_bounds)
    word_bounds = np.append(span_starts, len(words))
    starts = to_char_offsets(words.starts)
    ends = to_char_offsets(words.ends)
    n_letters = np.diff(counts_to_bounds(ends - starts)[word_bounds])

    logits = (
        np.add.reduceat(scores, span_starts, axis=1, dtype=np.int64) / _UNITS_PER_NAT
    )
    odds = np.exp(logits - logits.max(axis=0))
    confidence = odds[labels, np.arange(len(labels))] / odds.sum(axis=0)

    letter_counts, weighted_counts = np.zeros((2, len(texts), len(scores)))
    np.add.at(letter_counts, (text_idx, labels), n_letters)
    np.add.at(weighted_counts, (text_idx, labels), n_letters * confidence)
    predictions = letter_counts.argmax(axis=1)
    total_letters = letter_counts.sum(axis=1)
    score = weighted_counts[np.arange(len(texts)), predictions] / np.maximum(
        total_letters, 1
    )

    text_starts = to_char_offsets(texts.bounds)[text_idx]
    fields = [
        starts[span_starts] - text_starts,
        ends[word_bounds[1:] - 1] - text_starts,
        languages[labels],
        confidence,
    ]
    spans = pa.StructArray.from_arrays(fields, ["start", "end", "lang", "score"])
    return [
        languages[np.where(total_letters > 0, predictions, -1)],
        score,
        to_list_array(span_bounds, spans),
    ]
