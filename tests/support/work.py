"""Collect input and shuffle row counts from Spark's stage metrics."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class WorkMetrics:
    rows_read: int = 0
    rows_shuffled: int = 0


@contextmanager
def work_done(spark: SparkSession) -> Iterator[WorkMetrics]:
    """Yield metrics for all stages run during the block, on any thread. Populated on exit."""
    sc = spark.sparkContext._jsc.sc()
    metrics = WorkMetrics()
    first_stage_id = sc.dagScheduler().nextStageId()
    yield metrics
    sc.listenerBus().waitUntilEmpty()
    for stage_id in range(first_stage_id, sc.dagScheduler().nextStageId()):
        stage = sc.statusStore().lastStageAttempt(stage_id)
        metrics.rows_read += stage.inputRecords()
        metrics.rows_shuffled += stage.shuffleWriteRecords()
