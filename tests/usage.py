"""Collect shuffle and result size metrics from Spark's status store."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class ResourceUsage:
    shuffled_bytes: int = 0
    shuffled_rows: int = 0
    largest_result_bytes: int = 0


@contextmanager
def usage_of(spark: SparkSession) -> Iterator[ResourceUsage]:
    """Measure every stage that runs during the block. Tests that use this must run in isolation."""
    sc, usage = spark.sparkContext, ResourceUsage()

    def run_marker_job() -> int:
        sc.setLocalProperty("spark.jobGroup.id", group_id := uuid.uuid4().hex)
        spark.range(1, numPartitions=1).collect()
        sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        return max(sc.statusTracker().getJobIdsForGroup(group_id))

    start_job_id = run_marker_job()
    yield usage
    jobs = map(sc.statusTracker().getJobInfo, range(start_job_id + 1, run_marker_job()))
    for stage_id in {stage_id for job in jobs if job for stage_id in job.stageIds}:
        if sc.statusTracker().getStageInfo(stage_id) is None:
            continue
        stage = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
        usage.shuffled_bytes += stage.shuffleWriteBytes()
        usage.shuffled_rows += stage.shuffleWriteRecords()
        usage.largest_result_bytes = max(usage.largest_result_bytes, stage.resultSize())
