"""Tests for splitting, scaling, smoothing and windowing against hand-computed results."""

from __future__ import annotations

from math import inf, nan

import pytest

from marketflow.functions.scaling import unscale
from marketflow.operators.preparation import FitOn, prepare
from marketflow.operators.sequences import build_supervised_examples
from marketflow.operators.smoothing import with_backfill, with_rolling_mean
from marketflow.operators.splits import SplitFractions, describe_splits
from tests.helpers import collect_by_symbol, collect_sorted_rows, make_series

ALL_TRAIN = SplitFractions(1.0, 0.0)


def test_split_sizes_truncate_floating_point_products(spark, either_way):
    series = make_series(spark, **{f"s{n}": range(n) for n in (1, 6, 10, 90, 100)})
    splits_df = describe_splits(prepare(series), 60)
    sizes = collect_sorted_rows(
        splits_df, "n_rows", "n_train", "n_validation", "n_test", "train_windows"
    )
    assert sizes == [
        (1, 0, 0, 1, 0),
        (6, 4, 0, 2, 0),
        (10, 7, 1, 2, 0),
        (90, 62, 13, 15, 2),
        (100, 70, 15, 15, 10),
    ]


def test_split_fractions_reject_sum_above_one():
    with pytest.raises(ValueError, match="shares"):
        SplitFractions(0.9, 0.2)


def test_min_max_scaling_round_trips(spark, either_way):
    prepared = prepare(
        make_series(spark, rising=[10, 20, 50], flat=[5, 5])
    ).with_columns(back=unscale("scaled"))
    assert collect_by_symbol(prepared, "scaled") == {
        "rising": [0, 0.25, 1],
        "flat": [0.5, 0.5],
    }
    assert collect_by_symbol(prepared, "back") == collect_by_symbol(prepared, "price")


def test_scaler_fitted_on_train_split_does_not_clip(spark, either_way):
    prepared = prepare(make_series(spark, rising=[10, 20, 50], single=[7]), FitOn.TRAIN)
    assert collect_by_symbol(prepared, "scaled") == {
        "rising": [0, 1, 4],
        "single": [None],
    }


def test_rolling_mean_and_backfill(spark, either_way):
    series = make_series(spark, steady=range(10, 80, 10), holed=[None, 2, nan, 4, inf])
    means = with_rolling_mean(series, "mean")
    assert collect_by_symbol(means, "mean") == {
        "steady": [*[None] * 4, 30, 40, 50],
        "holed": [None] * 5,
    }
    assert collect_by_symbol(with_backfill(means, "filled", "mean"), "filled")[
        "steady"
    ] == [*[30] * 5, 40, 50]
    assert collect_by_symbol(with_backfill(series, "filled", "price"), "filled")[
        "holed"
    ] == [2, 2, 4, 4, None]


def test_supervised_examples_pair_label_with_preceding_window(spark, either_way):
    prepared = prepare(
        make_series(spark, long=range(5), short=range(3)), shares=ALL_TRAIN
    )
    examples = collect_sorted_rows(
        build_supervised_examples(prepared, 3),
        "symbol",
        "sample_no",
        "history",
        "label",
    )
    assert examples == [
        ("long", 0, [0, 0.25, 0.5], 0.75),
        ("long", 1, [0.25, 0.5, 0.75], 1),
    ]
