"""Test that jobs with shuffles return the same rows after repeated loss of shuffle output."""

import threading
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pytest

from billwright.llm import jobs
from tests.llm.support import LARGE_SCALE_CONF
from tests.support import to_multiset, configured

# Inject at most one failure per Spark job so that none exhausts its retries on a slow machine.
JOBS_BETWEEN_EXECUTOR_FAILURES = 5


@contextmanager
def losing_workers(spark):
    """Repeatedly simulate losing the worker that hosts all shuffle output while jobs run."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    host = context.env().blockManager().blockManagerId().host()
    stop_event = threading.Event()

    def inject_failures():
        failure_count, next_failure_job_id = 0, 0
        while not stop_event.wait(0.005):
            if (
                active_job_id := max(tracker.getActiveJobsIds(), default=-1)
            ) >= next_failure_job_id:
                context.dagScheduler().workerRemoved(
                    "worker", host, "lost for the test"
                )
                failure_count = failure_count + 1
                next_failure_job_id = active_job_id + JOBS_BETWEEN_EXECUTOR_FAILURES
        return failure_count

    with ThreadPoolExecutor() as pool:
        failure_count_future = pool.submit(inject_failures)
        try:
            yield
        finally:
            stop_event.set()
    assert failure_count_future.result() > 0


@pytest.mark.parametrize(
    "job",
    [
        jobs.find_neighbours,
        jobs.mix_sources,
        jobs.export_token_ids,
        jobs.remove_passages,
        jobs.join_by_jaccard,
        jobs.group_near_vectors,
    ],
)
def test_executor_loss_does_not_change_results(spark, small_tables, job):
    expected = to_multiset(job(spark, small_tables))
    with configured(spark, LARGE_SCALE_CONF), losing_workers(spark):
        assert to_multiset(job(spark, small_tables)) == expected
