"""As-of join of orders to the nearest tick in time.

Orders and ticks are unioned into one series per symbol, and ticks are forward- or backward-filled. The
cost scales with the row count rather than with the number of pairs a range join would produce.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketflow.operators.scans import ScanFrame, nearest_non_null
from marketflow.operators.series import Series


def with_nearest_tick(
    orders_df: DataFrame, ticks_df: DataFrame, forward: bool = False
) -> DataFrame:
    """Add a ``tick`` struct (``tick_id``, ``ts``, ``price``) to each order, returning one row per ``signal_id``.

    The match is the symbol's last tick at or before the order's ``ts`` or, with ``forward``, its first tick
    at or after it. ``tick`` is null if there is no match. Timestamp ties are broken by ``tick_id``.
    """
    quotes_df = ticks_df.select(
        "symbol", "ts", F.col("tick_id").alias("_rank"), F.col("price").alias("_price")
    )
    ranked_orders_df = orders_df.withColumn("_rank", F.col("signal_id"))
    # On equal timestamps, sort ticks before orders (after them for a forward join) so the match is inclusive.
    union_df = quotes_df.withColumn("_comes_last", F.lit(forward)).unionByName(
        ranked_orders_df.withColumn("_comes_last", F.lit(not forward)),
        allowMissingColumns=True,
    )

    is_tick = F.col("_comes_last") == forward
    tick = F.when(
        is_tick,
        F.struct(F.col("_rank").alias("tick_id"), "ts", F.col("_price").alias("price")),
    )
    timeline = Series.of(
        union_df, ["symbol"], ["ts", "_comes_last", "_rank"], distinct=True
    )
    matched = timeline.scan(
        tick=nearest_non_null(
            tick, ScanFrame.FROM_HERE if forward else ScanFrame.UP_TO_HERE
        )
    )
    return matched.rows.where(~is_tick).select(*orders_df.columns, "tick")
