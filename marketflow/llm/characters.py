"""Column expressions for character-level string statistics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def char_count(text: Column, char_class: str) -> Column:
    """Count the characters matching ``char_class``, a regex character class without the enclosing brackets."""
    return F.length(F.regexp_replace(text, f"[^{char_class}]+", ""))


def char_ratio(text: Column, char_class: str) -> Column:
    """Return the fraction of characters matching ``char_class``, or 0 for an empty string."""
    return char_count(text, char_class) / F.greatest(F.length(text), F.lit(1))


def entropy(text: Column) -> Column:
    """Compute Shannon entropy in bits, in one pass over the sorted characters. Return 0 for an empty string."""

    def x_log_x(count: Column) -> Column:
        return count * F.log2(F.greatest(count, F.lit(1)))

    def make_state(
        last_char: Column, run_length: Column, partial_sum: Column
    ) -> Column:
        return F.struct(
            last_char.alias("last"),
            run_length.alias("run"),
            partial_sum.alias("closed"),
        )

    def update_state(acc: Column, character: Column) -> Column:
        extended_run = make_state(character, acc["run"] + 1, acc["closed"])
        new_run = make_state(character, F.lit(1), acc["closed"] + x_log_x(acc["run"]))
        return F.when(character == acc["last"], extended_run).otherwise(new_run)

    length = F.greatest(F.length(text), F.lit(1))
    characters = F.sort_array(F.regexp_extract_all(text, F.lit("(?s)."), 0))
    initial_state = make_state(F.lit(""), F.lit(0), F.lit(0.0))
    total = F.aggregate(
        characters,
        initial_state,
        update_state,
        lambda acc: acc["closed"] + x_log_x(acc["run"]),
    )
    return F.log2(length) - total / length
