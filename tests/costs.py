"""Measure the cost of a computation using Spark task metrics."""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import SparkSession


def count_shuffled_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run the action and return the total number of shuffle records written by its tasks."""
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setJobGroup(job_group, "counted")
    action()
    sc.setJobGroup("", "")
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stages = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    return sum(
        status_store.lastStageAttempt(stage).shuffleWriteRecords()
        for stage in stages
        if tracker.getStageInfo(stage)
    )
