"""Test column expressions against hand-computed values. The malformed strings are synthetic test data."""

from __future__ import annotations

import csv
from math import inf, nan

import pytest
from pyspark.sql import functions as F

from marketflow.functions import policy
from marketflow.functions.metrics import trend
from marketflow.functions.numbers import is_finite_vector
from tests.helpers import collect_sorted_rows, make_df


def evaluate(spark, column_fn, values, data_type="STRING"):
    df = make_df(spark, enumerate(values), f"place INT, value {data_type}")
    return [
        result
        for _, result in collect_sorted_rows(df.select("place", column_fn("value")))
    ]


def test_is_finite_vector_requires_expected_length_and_finite_values(spark):
    vectors = [
        [0.0, -1.0],
        [1.0],
        [1.0, 2.0, 3.0],
        [1.0, None],
        [nan, 1.0],
        [1.0, inf],
        [-inf, 1.0],
        [],
        None,
    ]
    assert evaluate(
        spark, lambda col_name: is_finite_vector(col_name, 2), vectors, "ARRAY<DOUBLE>"
    ) == [True, *[False] * 8]


def test_trend_labels_ties_and_nan_as_down(spark):
    labels = evaluate(
        spark,
        lambda col_name: trend(col_name, F.lit(1.0)),
        [1.5, 1.0, 0.5, nan],
        "DOUBLE",
    )
    assert labels == ["Hausse", "Baisse", "Baisse", "Baisse"]


def test_exploration_rate_decays_while_above_minimum(spark):
    rates = [1.0]
    exploration = policy.Exploration()
    for _ in range(1_000):
        rates.append(rates[-1] * 0.995 if rates[-1] > 0.01 else rates[-1])
    episodes = range(1, 1_001)
    assert evaluate(spark, exploration.during, episodes, "INT") == pytest.approx(
        rates[:-1]
    )
    assert evaluate(spark, exploration.after, episodes, "INT") == pytest.approx(
        rates[1:]
    )
    assert [exploration.rate(episode) for episode in episodes] == pytest.approx(
        rates[:-1]
    )


def test_greedy_action_breaks_ties_by_lowest_index(spark):
    action_values = [[1, 3, 3], [2, 2, 2], [0, 1, 5], None]
    assert evaluate(spark, policy.greedy_action, action_values, "ARRAY<DOUBLE>") == [
        1,
        0,
        2,
        None,
    ]


def test_bellman_target_and_td_loss(spark):
    def compute_target(is_done):
        return policy.bellman_target(F.lit(2.0), is_done, F.lit(3.0))

    assert evaluate(spark, compute_target, [False, True], "BOOLEAN") == pytest.approx(
        [4.85, 2.0]
    )
    assert evaluate(spark, policy.td_loss, [1.85 - 4.85], "DOUBLE") == pytest.approx(
        [3.0]
    )
