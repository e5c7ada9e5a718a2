"""Collect stage metrics for a block of code from Spark's status store."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class StageMetrics:
    """A stage's task count, shuffle read, shuffle write and output row counts, and peak memory."""

    tasks: int
    received: int
    shuffled: int
    written: int
    memory: int


@contextmanager
def stages_run(spark: SparkSession) -> Iterator[list[StageMetrics]]:
    """Yield a list that is populated on exit with metrics for each stage run in the block."""
    jvm_context = spark.sparkContext._jsc.sc()
    stages = []
    first_job_id = jvm_context.dagScheduler().numTotalJobs()
    yield stages
    jvm_context.listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    job_ids = range(first_job_id, jvm_context.dagScheduler().numTotalJobs())
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    # In a long session, the status store evicts skipped stages first, even recent ones.
    for stage_id in filter(tracker.getStageInfo, sorted(stage_ids)):
        stage = jvm_context.statusStore().lastStageAttempt(stage_id)
        row_counts = (
            stage.shuffleReadRecords(),
            stage.shuffleWriteRecords(),
            stage.outputRecords(),
        )
        if stage.numCompleteTasks():
            stages.append(
                StageMetrics(
                    stage.numCompleteTasks(), *row_counts, stage.peakExecutionMemory()
                )
            )
    completed_tasks = sum(
        jvm_context.statusStore().job(job_id).numCompletedTasks() for job_id in job_ids
    )
    assert (
        sum(stage.tasks for stage in stages) >= completed_tasks
    ), "a stage that ran was forgotten"
