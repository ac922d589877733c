"""Checkpoint helpers that materialize one stage of a job before the next starts."""

from __future__ import annotations

from threading import Lock

from pyspark.sql import DataFrame

from marketflow.session import materialize

# A DataFrame captures this setting at creation and applies it after each of its actions.
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SETTING_LOCK = Lock()


def checkpoint_stage(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory and let Spark clean up its upstream shuffle files.

    These files are never read again. Without cleanup they remain until the next garbage collection, so a job
    would need disk space for all of its stages combined rather than just the largest.
    """
    conf = df.sparkSession.conf
    with _SETTING_LOCK:
        previous_value = conf.get(_SHUFFLE_CLEANUP_SETTING)
        conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
        try:
            cleanup_enabled_df = df.select("*")
        finally:
            conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)
    return materialize(cleanup_enabled_df)


def compact_and_checkpoint(df: DataFrame) -> DataFrame:
    """Rebalance and checkpoint ``df``, avoiding a small file per task when it is much smaller than its source."""
    return checkpoint_stage(df.hint("rebalance"))
