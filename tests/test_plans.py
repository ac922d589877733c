"""Test the physical plan properties that the queries need in order to scale."""

from __future__ import annotations

import re

import pytest

from marketflow.cli import QUERIES
from tests.helpers import override_block_rows


@pytest.fixture
def plan_of(spark, small_data, capsys):
    def explain(query_name):
        QUERIES[query_name](spark, small_data).explain("formatted")
        return capsys.readouterr().out

    return explain


def operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    "name",
    ["sliding_sequences", "cumulative_profit", "hindsight_best_profit", "split_sizes"],
)
def test_short_series_use_single_shuffle(plan_of, name):
    assert operators(plan_of(name)).count("Exchange") == 1


def test_multi_block_ledger_has_bounded_shuffle_and_join_counts(spark, plan_of):
    with override_block_rows(spark, 11):
        plan_operators = operators(plan_of("cumulative_profit"))
    assert plan_operators.count("Exchange") <= 4
    assert sum(name.endswith("Join") for name in plan_operators) <= 3


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("split_sizes")
    assert (
        "ReadSchema: struct<bar_id:bigint,symbol:string,trade_date:date,close_price:double>"
        in plan
    )
    assert re.search(
        r"PushedFilters: .*IsNotNull\(symbol\).*LessThan\(close_price,Infinity\)", plan
    )
