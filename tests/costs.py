"""Helpers for capturing Spark stage metrics for a block of code."""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession


class StageMetrics(NamedTuple):
    """Task count, shuffle write and read volume, result size and output size of one stage."""

    tasks: int
    rows_written: int
    bytes_written: int
    rows_read: int
    bytes_returned: int
    bytes_stored: int


@contextmanager
def recorded_stages(spark: SparkSession) -> Iterator[list[StageMetrics]]:
    """Yield a list that is populated with the block's stage metrics on exit."""
    sc, stages = spark.sparkContext._jsc.sc(), []
    first_job_id = sc.dagScheduler().numTotalJobs()
    yield stages
    sc.listenerBus().waitUntilEmpty()
    job_ids = range(first_job_id, sc.dagScheduler().numTotalJobs())
    tracker = spark.sparkContext.statusTracker()
    for stage_id in {
        stage for job_id in job_ids for stage in tracker.getJobInfo(job_id).stageIds
    }:
        # Spark evicts skipped stages from the status store first.
        if tracker.getStageInfo(stage_id):
            attempt = sc.statusStore().lastStageAttempt(stage_id)
            shuffle_write = attempt.shuffleWriteRecords(), attempt.shuffleWriteBytes()
            rows_read = attempt.shuffleReadRecords()
            result_bytes = attempt.resultSize()
            tasks = attempt.numCompleteTasks()
            output_bytes = attempt.outputBytes()
            stages.append(
                StageMetrics(
                    tasks, *shuffle_write, rows_read, result_bytes, output_bytes
                )
            )
