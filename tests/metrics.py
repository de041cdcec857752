"""Helpers for collecting Spark job input metrics."""

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


def rows_read(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run ``job`` and return the total number of input records across its stages."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    sc.setJobGroup(group_id, "measured")
    try:
        job()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker, jvm_sc = sc.statusTracker(), sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    job_infos = map(tracker.getJobInfo, tracker.getJobIdsForGroup(group_id))
    stage_ids = {stage_id for info in job_infos for stage_id in info.stageIds}
    return sum(
        jvm_sc.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
    )
