"""Check that scans and trailing windows return the same results with and without block partitioning."""

from __future__ import annotations

from itertools import groupby

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marketflow.operators.blocks import BLOCK, UNCUT, BlockBoundaries
from marketflow.operators.scans import (
    ScanFrame,
    highest,
    lowest,
    nearest_non_null,
    running_sum,
)
from marketflow.operators.sequences import pack_segments, with_history
from marketflow.operators.series import Series
from marketflow.session import create_local_df
from tests.helpers import assert_same_rows, override_block_rows, collect_sorted_rows

ROWS_STRATEGY = st.lists(
    st.tuples(
        st.sampled_from(["hot", "hot", "hot", "cold", None]),
        st.integers(0, 4),
        st.none() | st.integers(-9, 9),
    ),
    min_size=15,
    max_size=60,
)


def expected_scans(rows, by_key):
    def drop_nulls(values):
        return [value for value in values if value is not None]

    def partition_key(row):
        return str(row["key"]) if by_key else ""

    for _, group in groupby(
        sorted(rows, key=lambda row: (partition_key(row), row["time"], row["id"])),
        partition_key,
    ):
        ids, values = zip(*((row["id"], row["price"]) for row in group))
        for idx, row_id in enumerate(ids):
            preceding = drop_nulls(values[:idx])
            prefix = drop_nulls(values[: idx + 1])
            suffix = drop_nulls(values[idx:])
            yield (
                row_id,
                idx,
                len(ids),
                sum(prefix) if prefix else None,
                preceding[-1] if preceding else None,
                suffix[0] if suffix else None,
                min(suffix, default=None),
                max(drop_nulls(values), default=None),
                drop_nulls(values[max(0, idx - 7) : idx]),
            )


@pytest.mark.parametrize("keys", [["key"], []], ids=["keyed", "keyless"])
@settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(ROWS_STRATEGY)
def test_scans_and_windows_match_python_reference(spark, either_way, keys, records):
    rows = [
        {"key": key, "time": time, "id": idx, "price": price}
        for idx, (key, time, price) in enumerate(records)
    ]
    df = create_local_df(
        spark, rows, "key STRING, time INT, id INT, price INT"
    ).repartition(3)
    scanned = Series.of(
        df.union(df.where("id > 9")), keys, ["time", "id"], distinct=True
    ).indexed(
        running=running_sum("price", ScanFrame.UP_TO_HERE),
        previous=nearest_non_null("price", ScanFrame.BEFORE),
        next=nearest_non_null("price", ScanFrame.FROM_HERE),
        floor=lowest("price", ScanFrame.FROM_HERE),
        top=highest("price"),
    )
    columns = [
        "id",
        "idx",
        "n_rows",
        "running",
        "previous",
        "next",
        "floor",
        "top",
        "history",
    ]
    assert_same_rows(
        with_history(scanned, 7).rows.select(*columns), expected_scans(rows, keys)
    )


def test_hot_key_with_single_timestamp_is_split_evenly(spark):
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 500)
    df = spark.range(300_000).select(key.alias("key"), F.lit(0).alias("time"), "id")
    series = Series.of(df, ["key"], ["time", "id"])
    sizes = collect_sorted_rows(series.rows.groupBy("key", BLOCK).count())
    assert max(size for _, _, size in sizes) < 2 * series.block_rows < 20_000
    assert all((block == UNCUT) == (key != -1) for key, block, _ in sizes)


@pytest.mark.parametrize("keys", [["key"], []], ids=["keyed", "keyless"])
def test_recursively_split_sample_yields_balanced_ordered_blocks(
    spark, monkeypatch, keys
):
    monkeypatch.setattr("marketflow.operators.blocks._SAMPLES_PER_SORT", 400)
    with override_block_rows(spark, 1_000):
        series = Series.of(
            spark.range(100_000).withColumn("key", F.lit("hot")), keys, ["id"]
        )
    sizes = [
        size for _, size in collect_sorted_rows(series.rows.groupBy(BLOCK).count())
    ]
    assert 90 < len(sizes) < 110 and max(sizes) < 3_000
    assert series.indexed().rows.where(F.col("idx") == F.col("id")).count() == 100_000


def test_series_without_skew_are_not_split(spark):
    assert (
        Series.of(
            spark.range(300_000).withColumn("key", F.col("id") % 2_000), ["key"], ["id"]
        ).block_rows
        is None
    )


def test_skewed_duplicates_are_detected_and_deduplicated(spark):
    df = spark.range(90_000).select(F.least("id", F.lit(60_000)).alias("id"))
    assert BlockBoundaries.sample(df, [], ["id"], 5_000).has_hot_ties
    assert not BlockBoundaries.sample(
        spark.range(90_000), [], ["id"], 5_000
    ).has_hot_ties
    indexed = Series.of(df, [], ["id"], distinct=True).indexed().rows
    assert collect_sorted_rows(
        indexed.agg(F.count("*"), F.count_if(F.col("idx") == F.col("id")))
    ) == [(60_001, 60_001)]


def test_sample_without_boundaries_leaves_rows_unsplit(spark):
    for keys in ([], ["key"]):
        df = spark.range(10).withColumn("key", F.lit("a"))
        numbered = BlockBoundaries.sample(df, keys, ["id"], 1_000).number_blocks(df)
        assert collect_sorted_rows(numbered, "id", BLOCK) == [
            (row_id, UNCUT) for row_id in range(10)
        ]


@pytest.mark.parametrize(("overlap", "stride"), [(3, 2), (2, 5), (9, 1), (10, 4)])
def test_each_window_belongs_to_exactly_one_segment(spark, overlap, stride):
    segments = collect_sorted_rows(
        pack_segments(
            spark.range(10).withColumn("x", F.col("id")),
            [],
            "id",
            ["x"],
            overlap,
            stride,
        )
    )
    windows = [
        values[start : start + overlap + 1]
        for _, values in segments
        for start in range(len(values) - overlap)
    ]
    assert windows == [
        list(range(start, start + overlap + 1)) for start in range(10 - overlap)
    ]


def test_with_history_handles_empty_input(spark):
    with override_block_rows(spark, 3):
        assert with_history(
            Series.of(spark.range(0), [], ["id"], "id").indexed()
        ).rows.isEmpty()


def test_nearest_non_null_requires_directional_frame(spark):
    with pytest.raises(ValueError, match="direction"):
        nearest_non_null("price", ScanFrame.WHOLE)
