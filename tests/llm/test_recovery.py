"""Tests that jobs return the same rows when shuffle output is lost mid-run, as on executor failure."""

from concurrent.futures import ThreadPoolExecutor, wait

import pytest

from tastegrid.llm import jobs

# Spark aborts a stage after four consecutive failures.
SHUFFLE_LOSS_COUNT = 3


def run_and_count_jobs(spark, build_df):
    status_tracker = spark.sparkContext.statusTracker()
    baseline_job_id = max(status_tracker.getJobIdsForGroup(), default=-1)
    rows = sorted(build_df().collect())
    return rows, max(status_tracker.getJobIdsForGroup()) - baseline_job_id


def run_with_shuffle_losses(spark, build_df, job_count, loss_count=SHUFFLE_LOSS_COUNT):
    """Unregister all shuffle output at evenly spaced jobs. Return the rows and the number of losses injected."""
    status_tracker = spark.sparkContext.statusTracker()
    map_output_tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    baseline_job_id = max(status_tracker.getJobIdsForGroup())
    job_id_thresholds = [
        baseline_job_id + job_count * (i + 1) / (loss_count + 1)
        for i in range(loss_count)
    ]
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(lambda: sorted(build_df().collect()))
        while job_id_thresholds and wait([future], timeout=0.01).not_done:
            if (
                max(status_tracker.getActiveJobsIds(), default=baseline_job_id)
                >= job_id_thresholds[0]
            ):
                map_output_tracker.removeOutputsOnExecutor("driver")
                job_id_thresholds.pop(0)
        return future.result(), loss_count - len(job_id_thresholds)


@pytest.mark.parametrize(
    "job",
    [
        jobs.source_mix,
        jobs.repeated_bytes,
        jobs.repeated_passages,
        jobs.near_duplicate_documents,
    ],
)
def test_results_are_unchanged_after_shuffle_output_loss(spark, small_dir, job):
    expected, job_count = run_and_count_jobs(spark, lambda: job(spark, small_dir))
    actual, loss_count = run_with_shuffle_losses(
        spark, lambda: job(spark, small_dir), job_count
    )
    assert loss_count and actual == expected
