"""Test the CRF against brute-force enumeration of label sequences, and quality scoring on held-out labels."""

from __future__ import annotations

import zlib
from itertools import product

import numpy as np
import pytest

from marketflow.llm import queries
from marketflow.llm.crf import LinearChainCrf, negative_log_likelihood
from marketflow.llm.quality import (
    drop_low_quality_documents,
    fit_quality,
    score_quality,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    generate_prose,
    read_rows,
    table,
    sort_rows,
)

LABEL_SCHEMA = "doc_id BIGINT, quality INT"
BOUNDS = np.array([0, 0, 1, 7, 9, 9])
FEATURES = np.random.default_rng(1).normal(size=(9, 3))
PARAMETERS = np.array([0.7, -1.2, 0.3, 0.9])


def generate_corrupted_text(seed, n_words):
    """Generate synthetic, deliberately corrupted text."""
    return generate_prose(seed, n_words).upper().replace(" ", "$$$ ")


def labellings(start, end):
    """Return all possible label sequences for the span and their probabilities."""
    paths = np.array(list(product([0, 1], repeat=end - start)))
    n_self_transitions = (np.diff(paths) == 0).sum(axis=1)
    weights = np.exp(
        paths @ (FEATURES[start:end] @ PARAMETERS[:-1])
        + PARAMETERS[-1] * n_self_transitions
    )
    return paths, weights / weights.sum()


@pytest.fixture(scope="module")
def training(spark):
    documents = [
        (n, generate_prose(n, 120) if n % 3 else generate_corrupted_text(n, 120))
        for n in range(90)
    ]
    labels = [(n, int(n % 3 > 0)) for n in range(90)] + [
        (0, 1),
        (1, 1),
        (2, None),
        (4, 7),
        (None, 1),
        (9001, 0),
    ]
    return table(spark, documents + EDGE_CASE_ROWS), table(spark, labels, LABEL_SCHEMA)


@pytest.fixture(scope="module")
def model(training):
    return fit_quality(*training)


def test_marginals_match_brute_force():
    expected = [
        probs @ paths for paths, probs in map(labellings, BOUNDS[1:-2], BOUNDS[2:-1])
    ]
    actual = LinearChainCrf(PARAMETERS[:-1], PARAMETERS[-1]).marginals(FEATURES, BOUNDS)
    assert actual == pytest.approx(np.concatenate(expected))


def test_loss_matches_brute_force_and_gradient_matches_finite_differences():
    labels = np.array([1, 0, 0, 1, 1, 1, 0, 1, 0], float)
    loss, gradient = negative_log_likelihood(PARAMETERS, FEATURES, labels, BOUNDS)
    likelihood = 1.0
    for start, end in zip(BOUNDS[1:-2], BOUNDS[2:-1]):
        paths, probs = labellings(start, end)
        likelihood *= probs[(paths == labels[start:end]).all(axis=1)].item()
    perturbed_losses = [
        negative_log_likelihood(PARAMETERS + delta, FEATURES, labels, BOUNDS)[0]
        for delta in 1e-6 * np.eye(4)
    ]
    assert loss == pytest.approx(-np.log(likelihood))
    assert gradient == pytest.approx(
        (np.array(perturbed_losses) - loss) / 1e-6, abs=1e-4
    )


def test_document_score_is_length_weighted_mean_of_line_scores(spark, model):
    lines = [
        line.replace("\n", " ").strip()
        for line in (
            generate_prose(200, 60),
            generate_prose(201, 90),
            generate_corrupted_text(202, 30),
            generate_corrupted_text(203, 20),
        )
    ]
    row = score_quality(table(spark, [(1, "\n\n".join(lines))]), model).first()
    assert 0 < model.coupling < 20
    assert [score > 0.5 for score in row.line_scores] == [True, True, False, False]
    assert row.score == pytest.approx(
        np.average(row.line_scores, weights=[len(line.encode()) for line in lines])
    )


def test_long_documents_are_scored_without_truncation(spark, model):
    assert (
        score_quality(
            table(
                spark,
                [(1, generate_prose(1, 20_000) + generate_corrupted_text(2, 180_000))],
            ),
            model,
        )
        .first()
        .score
        < 0.15
    )


def test_edge_case_rows_are_scored_and_filtered_by_threshold(spark, model):
    rows = [
        *EDGE_CASE_ROWS,
        (1, generate_prose(300, 80)),
        (1, generate_prose(300, 80)),
        (2, generate_corrupted_text(301, 80)),
    ]
    documents = table(spark, rows)
    scored = score_quality(documents, model).collect()
    assert len(scored) == len(rows) and all(0 <= row.score <= 1 for row in scored)
    assert [
        (row.score, row.line_scores)
        for row in scored
        if row.doc_id in (9001, 9002, 9003)
    ] == [(0, [])] * 3

    filtered = drop_low_quality_documents(documents, model, 0.3)
    retained_ids = [row.doc_id for row in filtered.collect()]
    assert (
        filtered.columns == documents.columns
        and retained_ids.count(1) == 2
        and 2 not in retained_ids
    )
    assert sort_rows(zip(retained_ids)) == sort_rows(
        [row.doc_id] for row in scored if row.score >= 0.3
    )


def test_training_sample_is_bounded_and_independent_of_partitioning(training, model):
    documents, labels = training
    sampled_model = fit_quality(documents, labels, max_documents=40, max_lines=100)
    assert (
        sampled_model.weights.tolist()
        == fit_quality(documents.repartition(5), labels, 40, 100).weights.tolist()
    )
    assert sampled_model.weights.tolist() != model.weights.tolist()


def test_fit_and_score_handle_empty_input(spark, model):
    untrained_model = fit_quality(table(spark, []), table(spark, [], LABEL_SCHEMA))
    assert (
        score_quality(table(spark, [(1, "some words")]), untrained_model).first().score
        == 0.5
    )
    assert score_quality(table(spark, [(1, None)]), model).first().score == 0
    assert score_quality(table(spark, []), model).collect() == []


def test_per_class_recall_on_held_out_documents(spark, medium_data):
    true_labels = dict(read_rows(medium_data, "labels", "doc_id", "quality"))
    rows = queries.document_quality(spark, medium_data).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    for label, min_recall in ((0, 0.7), (1, 0.95)):
        is_correct = [
            row.predicted == label
            for row in rows
            if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert np.mean(is_correct) > min_recall
