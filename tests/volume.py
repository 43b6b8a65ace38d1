"""Measure a job's shuffle volume with auto-broadcast joins disabled to simulate large tables."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from types import SimpleNamespace
from uuid import uuid4

from pyspark.sql import SparkSession

from waystation.session import defaults


@contextmanager
def shuffled(spark: SparkSession) -> Iterator[SimpleNamespace]:
    """Yield shuffle write metrics for the block's jobs; ``rows`` and ``bytes`` are set on exit."""
    sc = spark.sparkContext
    job_group = uuid4().hex
    metrics = SimpleNamespace()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        with defaults(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if tracker.getStageInfo(stage_id)
    }
    stages = [store.lastStageAttempt(stage_id) for stage_id in stage_ids]
    metrics.rows = sum(stage.shuffleWriteRecords() for stage in stages)
    metrics.bytes = sum(stage.shuffleWriteBytes() for stage in stages)
    assert metrics.rows


def clock(secs: int) -> str:
    return f"{secs // 3600:02}:{secs // 60 % 60:02}:{secs % 60:02}"
