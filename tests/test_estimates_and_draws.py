"""Test that approximate and randomized queries stay within bounds, and that sampling is independent of data layout."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from marketflow.plans import evaluation_sql
from marketflow.plans.inputs_sql import VALID_TICKS
from tests.helpers import collect_sorted_rows, runs, fetch_sql_rows


def assert_is_quantile(estimate, values, probability, tolerance=None):
    values = sorted(values)
    low, high = (
        (estimate, estimate)
        if tolerance is None
        else (estimate - tolerance, estimate + tolerance)
    )
    assert bisect_left(values, low) <= (probability + 0.001) * len(values) + 1
    assert bisect_right(values, high) >= (probability - 0.001) * len(values) - 1


@runs("approx_split_boundaries")
def test_split_boundaries(data, result):
    timestamps = dict(
        fetch_sql_rows(
            data, f"SELECT symbol, list(ts) FROM ({VALID_TICKS}) GROUP BY symbol"
        )
    )
    estimates = collect_sorted_rows(result)
    assert [row[:2] for row in estimates] == sorted(
        (symbol, len(values)) for symbol, values in timestamps.items()
    )
    for symbol, _, *boundaries in estimates:
        for boundary, probability in zip(boundaries, (0.7, 0.85), strict=True):
            assert boundary in timestamps[symbol]
            assert_is_quantile(boundary, timestamps[symbol], probability)


@runs("approx_error_quantiles")
def test_error_quantiles(data, result):
    errors_sql = "SELECT forecaster, list(abs(scaled_prediction - scaled)) FROM forecasts GROUP BY forecaster"
    errors = dict(
        fetch_sql_rows(data, f"WITH {evaluation_sql.LOGGED_FORECASTS} {errors_sql}")
    )
    estimates = collect_sorted_rows(result)
    assert [row[:2] for row in estimates] == sorted(
        (name, len(values)) for name, values in errors.items()
    )
    for name, _, *quantiles in estimates:
        for quantile, probability in zip(quantiles, (0.5, 0.9, 0.99), strict=True):
            assert_is_quantile(quantile, errors[name], probability, 1e-12)


@runs("approx_feed_health")
def test_feed_health(data, result):
    exact_sql = """
        SELECT received_at::DATE, count(*), count(DISTINCT tick_id), count(DISTINCT symbol),
               list((epoch_us(received_at) - epoch_us(ts)) / 1e6) FILTER (ts IS NOT NULL)
        FROM ticks GROUP BY ALL ORDER BY 1"""
    estimates = collect_sorted_rows(result)
    for actual, expected in zip(
        estimates, fetch_sql_rows(data, exact_sql), strict=True
    ):
        assert actual[:2] == expected[:2]
        assert actual[2:4] == pytest.approx(expected[2:4], rel=0.05, abs=2)
        for delay, probability in zip(actual[4:], (0.5, 0.99), strict=True):
            assert_is_quantile(delay, expected[4], probability, 1e-7)


@runs("uniform_price_table", on=["small"])
def test_uniform_prices(data, result):
    [(n_symbols,)] = fetch_sql_rows(
        data, "SELECT count(DISTINCT symbol) FROM daily_bars"
    )
    rows = collect_sorted_rows(result)
    sequences = defaultdict(list)
    for symbol, split, idx, price in rows:
        assert idx == len(sequences[symbol, split])
        sequences[symbol, split].append(price)

    sizes = Counter((split, len(prices)) for (_, split), prices in sequences.items())
    assert sizes == dict.fromkeys(
        [("train", 200), ("validation", 50), ("test", 50)], n_symbols
    )
    assert len({row[3] for row in rows}) == len(rows)
    histogram = Counter(int(row[3] // 10) for row in rows)
    assert sorted(histogram) == list(range(5, 15))
    assert all(
        abs(count - len(rows) / 10) <= 1.5 * math.sqrt(len(rows))
        for count in histogram.values()
    )
