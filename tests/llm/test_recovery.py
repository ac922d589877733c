"""Test that results are unchanged when shuffle output is lost mid-stage, as happens on executor failure."""

from __future__ import annotations

from contextlib import contextmanager
from threading import Event, Thread

import pytest

from marketflow.llm import queries
from tests.helpers import settings
from tests.llm.corpora import sort_rows


@contextmanager
def losing_shuffles(spark):
    """Unregister all shuffle output once per job, after a task has completed. Yield the IDs of retried stages."""
    status_tracker = spark.sparkContext.statusTracker()
    map_output_tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    stop_event = Event()
    injected_job_ids = set()
    retried_stage_ids = set()

    def inject_shuffle_loss():
        while not stop_event.wait(0.01):
            for job in filter(
                None, map(status_tracker.getJobInfo, status_tracker.getActiveJobsIds())
            ):
                stages = list(
                    filter(None, map(status_tracker.getStageInfo, job.stageIds))
                )
                retried_stage_ids.update(
                    stage.stageId for stage in stages if stage.currentAttemptId
                )
                if job.jobId not in injected_job_ids and any(
                    stage.numCompletedTasks for stage in stages
                ):
                    injected_job_ids.add(job.jobId)
                    map_output_tracker.removeOutputsOnExecutor(
                        spark.sparkContext._jsc.sc().env().executorId()
                    )

    injector_thread = Thread(target=inject_shuffle_loss)
    injector_thread.start()
    try:
        yield retried_stage_ids
    finally:
        stop_event.set()
        injector_thread.join()


@pytest.mark.parametrize(
    "query",
    [queries.repeated_bytes, queries.repeated_windows, queries.simhash_components],
)
def test_results_are_unchanged_after_shuffle_loss(spark, medium_data, query):
    expected = sort_rows(query(spark, medium_data).collect())
    # Use more tasks than cores so the loss occurs after some tasks finish but before others fetch their input.
    multi_wave_conf = {
        "spark.sql.shuffle.partitions": str(4 * spark.sparkContext.defaultParallelism),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, multi_wave_conf), losing_shuffles(spark) as retried_stage_ids:
        assert sort_rows(query(spark, medium_data).collect()) == expected
    if not retried_stage_ids:
        pytest.skip("every stage had fetched its input before the loss")
