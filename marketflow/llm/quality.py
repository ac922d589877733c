"""Document quality scoring with a conditional random field (CRF) that labels each line as good or bad."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketflow.llm.crf import LinearChainCrf, fit_crf
from marketflow.llm.sampling import sample_by_hash
from marketflow.llm.texts import (
    Spans,
    TextBatch,
    all_characters,
    counts_to_bounds,
    group_bounds,
    select_id_and_text,
    to_list_array,
    map_texts,
    bounds_to_group_ids,
    sequence_hashes,
    split_batches,
    window_starts,
)

LINE_MEASURES = (
    "length",
    "word_length",
    "capital_share",
    "digit_share",
    "punctuation_share",
    "symbol_share",
    "short_word_share",
    "wordless_share",
    "stutter_share",
    "repeated_phrase_share",
    "is_repeated_line",
    "opens_with_capital",
    "ends_sentence",
)

_SYMBOL, _SPACE, _SMALL, _CAPITAL, _DIGIT, _PAUSE, _STOP = range(7)
_PAUSES = ",;:'\"()-–—‘’“”«»¿¡、，"
_STOPS = ".!?…。！？"
_CHAINED_DOCUMENTS = 4

_RESULT_SCHEMA = "doc_id BIGINT, score DOUBLE, line_scores ARRAY<FLOAT>"


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 10_000,
    max_lines: int = 150_000,
    reg_param: float = 1e-4,
) -> LinearChainCrf:
    """Fit the CRF on documents labelled 1 (good) or 0 (bad) in ``labels`` (``doc_id``, ``quality``).

    Training uses at most ``max_documents`` whole documents and ``max_lines`` lines in total, sampled by a hash
    of the id. Null and other label values are ignored, and an id with conflicting labels is treated as bad. Each
    line inherits its document's label. Several documents are concatenated into each sequence so that the model
    sees label transitions and learns their cost. With no training data, the model scores every line 0.5.
    """
    sort_keys = [F.xxhash64("doc_id"), "doc_id"]
    valid_labels = (
        labels.where(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
    )
    sampled_docs = select_id_and_text(documents).join(
        F.broadcast(sample_by_hash(valid_labels, sort_keys[0], max_documents)), "doc_id"
    )

    def measure_batch(batch: pa.RecordBatch) -> list[object]:
        lines, measures = measure_lines(TextBatch.of(batch["text"]))
        flat_measures = to_list_array(
            lines.bounds * len(LINE_MEASURES), measures.ravel()
        )
        return [batch["doc_id"], batch["quality"], np.diff(lines.bounds), flat_measures]

    cumulative_window = Window.orderBy(*sort_keys, "measures").rowsBetween(
        Window.unboundedPreceding, 0
    )
    sample = (
        map_texts(
            sampled_docs,
            measure_batch,
            "doc_id BIGINT, quality INT, n_lines BIGINT, measures ARRAY<FLOAT>",
        )
        .where(F.col("n_lines").between(1, max_lines))
        .orderBy(*sort_keys, "measures")
        .limit(max_documents)
        .withColumn("lines_so_far", F.sum("n_lines").over(cumulative_window))
        .where(F.col("lines_so_far") <= max_lines)
        .toArrow()
        .sort_by("lines_so_far")
    )
    n_lines = sample["n_lines"].to_numpy()
    measures = (
        sample["measures"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(LINE_MEASURES))
    )
    sequence_bounds = np.append(
        counts_to_bounds(n_lines)[:-1:_CHAINED_DOCUMENTS], len(measures)
    )
    line_labels = np.repeat(sample["quality"].to_numpy(), n_lines).astype(float)
    return fit_crf(
        line_features(measures, sequence_bounds),
        line_labels,
        sequence_bounds,
        reg_param,
    )


def score_quality(documents: DataFrame, model: LinearChainCrf) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``line_scores`` for each input row, without a shuffle.

    ``line_scores`` holds the forward-backward probability that each non-blank line is good. ``score`` is their
    mean, weighted by line length in bytes. Null, empty or blank text scores 0.
    Rows with null or duplicate ids are preserved.
    """

    def score_batch(batch: pa.RecordBatch) -> list[object]:
        return [batch["doc_id"], *_score_texts(batch["text"], model)]

    return map_texts(select_id_and_text(documents), score_batch, _RESULT_SCHEMA)


def drop_low_quality_documents(
    documents: DataFrame, model: LinearChainCrf, min_score: float
) -> DataFrame:
    """Keep rows whose ``score_quality`` score is at least ``min_score``, with all columns and without a shuffle."""

    @F.arrow_udf("double")
    def score(text: pa.Array) -> pa.Array:
        batches = split_batches([pa.record_batch([text], ["text"])])
        return pa.array(
            np.concatenate(
                [[], *(_score_texts(batch["text"], model)[0] for batch in batches)]
            )
        )

    return documents.where(score(F.make_valid_utf8("text")) >= min_score)


def measure_lines(texts: TextBatch) -> tuple[Spans, np.ndarray]:
    """Return the trimmed span of each non-blank line and its ``LINE_MEASURES``, scaled to roughly 0-1."""
    words = texts.words()
    text_indices = bounds_to_group_ids(words.bounds)
    word_bounds = group_bounds(
        text_indices, np.searchsorted(np.flatnonzero(texts.data == 10), words.starts)
    )
    first_word = word_bounds[:-1]
    n_words = np.diff(word_bounds)
    lines = Spans(
        words.starts[first_word],
        words.ends[word_bounds[1:] - 1],
        np.searchsorted(first_word, words.bounds),
    )

    char_classes = texts.classify(_CHARACTER_KINDS)
    n_bytes = np.add.reduceat(words.lengths, first_word)

    def byte_ratio(mask: np.ndarray) -> np.ndarray:
        return (
            np.diff(
                np.searchsorted(
                    np.flatnonzero(mask), np.append(lines.starts, len(char_classes))
                )
            )
            / n_bytes
        )

    def word_ratio(mask: np.ndarray) -> np.ndarray:
        return np.add.reduceat(mask, first_word, dtype=np.int64) / n_words

    # Salt hashes with the text index so that duplicate words, phrases and lines only match within a text.
    hashes = texts.fingerprints(words) + text_indices.astype(np.uint64)
    repeats_previous_word, repeats_phrase = np.zeros((2, len(words)), bool)
    repeats_previous_word[1:] = hashes[1:] == hashes[:-1]
    repeats_phrase[2:] = _is_duplicate(sequence_hashes(hashes, 3))
    first_char_class = char_classes[words.starts]

    measures = {
        "length": np.minimum(np.log1p(lines.lengths) / 7, 1),
        "word_length": np.minimum(n_bytes / n_words / 12, 1),
        "capital_share": byte_ratio(char_classes == _CAPITAL),
        "digit_share": byte_ratio(char_classes == _DIGIT),
        "punctuation_share": byte_ratio(char_classes >= _PAUSE),
        "symbol_share": np.sqrt(byte_ratio(char_classes == _SYMBOL)),
        "short_word_share": word_ratio(
            (words.lengths <= 3) & (first_char_class == _SMALL)
        ),
        "wordless_share": word_ratio(
            (first_char_class != _SMALL) & (first_char_class != _CAPITAL)
        ),
        "stutter_share": word_ratio(repeats_previous_word),
        "repeated_phrase_share": word_ratio(repeats_phrase),
        "is_repeated_line": _is_duplicate(
            texts.fingerprints(lines) + text_indices[first_word].astype(np.uint64)
        ),
        "opens_with_capital": first_char_class[first_word] == _CAPITAL,
        "ends_sentence": char_classes[lines.ends - 1] == _STOP,
    }
    return lines, np.column_stack([measures[name] for name in LINE_MEASURES]).astype(
        np.float32
    )


def line_features(measures: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Build the feature matrix: bias, line measures, length interactions, and previous and next line measures.

    At a sequence boundary, a line's own measures replace those of the missing neighbour.
    """
    prev_indices, next_indices = np.tile(np.arange(len(measures)), (2, 1))
    pair_starts = window_starts(bounds, 2)[0]
    prev_indices[pair_starts + 1], next_indices[pair_starts] = (
        pair_starts,
        pair_starts + 1,
    )
    length = measures[:, [LINE_MEASURES.index("length")]]
    return np.hstack(
        [
            np.ones(length.shape),
            measures,
            measures * length,
            measures[prev_indices],
            measures[next_indices],
        ]
    )


def _score_texts(texts: pa.Array, model: LinearChainCrf) -> tuple[np.ndarray, pa.Array]:
    lines, measures = measure_lines(TextBatch.of(texts))
    line_scores = model.marginals(line_features(measures, lines.bounds), lines.bounds)
    text_indices = bounds_to_group_ids(lines.bounds)
    good_bytes, total_bytes = (
        np.bincount(text_indices, weight * lines.lengths, len(texts))
        for weight in (line_scores, 1.0)
    )
    return good_bytes / np.maximum(total_bytes, 1), to_list_array(
        lines.bounds, line_scores.astype(np.float32)
    )


def _is_duplicate(hashes: np.ndarray) -> np.ndarray:
    codes = pa.array(hashes).dictionary_encode().indices.to_numpy()
    return np.bincount(codes)[codes] > 1


def _character_kinds() -> np.ndarray:
    characters = all_characters()
    predicates = [
        np.strings.isupper,
        np.strings.isalpha,
        np.strings.isdigit,
        np.strings.isspace,
    ]
    char_classes = np.select(
        [pred(characters) for pred in predicates],
        [_CAPITAL, _SMALL, _DIGIT, _SPACE],
        _SYMBOL,
    )
    char_classes[list(map(ord, _PAUSES))] = _PAUSE
    char_classes[list(map(ord, _STOPS))] = _STOP
    return char_classes.astype(np.uint8)


_CHARACTER_KINDS = _character_kinds()
