"""Deterministic random values derived from a seed and a row's key columns.

Unlike ``rand()``, they are independent of partitioning and row order, so a retried task or a rerun
on another cluster produces the same values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketflow.functions.columns import ColumnOrName

SEED = 42

_MANTISSA_BITS = 53


def random_bits(seed: int, salt: str, *key_cols: ColumnOrName) -> Column:
    """Return 64 pseudorandom bits. Different salts give independent values, even for the same row."""
    return F.xxhash64(F.lit(f"{salt}/{seed}"), *key_cols)


def uniform(seed: int, salt: str, *key_cols: ColumnOrName) -> Column:
    """Sample a double uniformly from [0, 1)."""
    bits = random_bits(seed, salt, *key_cols)
    return F.shiftrightunsigned(bits, 64 - _MANTISSA_BITS) / float(2**_MANTISSA_BITS)


def uniform_below(
    bound: Column | int, seed: int, salt: str, *key_cols: ColumnOrName
) -> Column:
    """Sample an integer uniformly from 0 to ``bound - 1``."""
    return F.pmod(random_bits(seed, salt, *key_cols), F.lit(bound)).cast("int")
