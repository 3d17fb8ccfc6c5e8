"""Tests that results are unchanged by repeated shuffle output loss, as on executor failure."""

from concurrent.futures import ThreadPoolExecutor
from threading import Event

import pytest

import corpus_pipeline
from hailmark.llm.queries import archived_pages
from tests.llm.support import to_multiset


def lose_shuffle_output(spark, jobs_between: int, finished: Event) -> int:
    """Unregister all map output every `jobs_between` jobs until `finished`; return the count."""
    map_output_tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    status_tracker = spark.sparkContext.statusTracker()
    loss_count = 0
    next_loss_job_id = 0
    while not finished.wait(0.02):
        if (
            job_id := max(status_tracker.getActiveJobsIds(), default=-1)
        ) >= next_loss_job_id:
            map_output_tracker.removeOutputsOnExecutor(
                spark.conf.get("spark.executor.id")
            )
            loss_count = loss_count + 1
            next_loss_job_id = job_id + jobs_between
    return loss_count


@pytest.mark.parametrize(
    ("query", "jobs_between"), [(archived_pages, 1), (corpus_pipeline.run, 6)]
)
def test_shuffle_output_loss_does_not_affect_results(
    spark, sample_dir, query, jobs_between
):
    expected = to_multiset(query(spark, sample_dir), "*")
    finished = Event()
    with ThreadPoolExecutor(1) as pool:
        loss_count_future = pool.submit(
            lose_shuffle_output, spark, jobs_between, finished
        )
        try:
            actual = to_multiset(query(spark, sample_dir), "*")
        finally:
            finished.set()
    assert loss_count_future.result() >= 3 and actual == expected
