"""Collect stage metrics for the Spark jobs run inside a `with` block."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def stages_run(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is populated on exit with the metrics of each stage run in the block."""
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    stages = []
    sc.addJobTag(tag)
    try:
        yield stages
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    # Long sessions evict skipped stages first, even recent ones. They ran no tasks, so omit them.
    retained_ids = filter(sc.statusTracker().getStageInfo, sorted(stage_ids))
    attempts = map(jvm_sc.statusStore().lastStageAttempt, retained_ids)
    stages.extend(stage for stage in attempts if stage.numCompleteTasks())
