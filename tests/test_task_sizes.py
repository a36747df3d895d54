"""Tests that larger inputs increase the number of tasks rather than the size of each task."""

import pytest

from tests.support.made_up import make_ramp_history
from tillcast.catalog import get_all_jobs
from tillcast.sources import workspace
from tillcast.sources.tables import Tables

JOBS = [
    "known_trailing_days",
    "forecast_from_typed_facts",
    "backtest_as_known",
    "subscription_type_correlations",
    "train_total_model",
    "train_and_report",
]


@pytest.mark.parametrize("name", JOBS)
def test_shuffle_partitions_scale_with_input_size(
    spark, folder_with, monkeypatch, name
):
    data_dir = folder_with(offer_revenue=make_ramp_history(1, [True] * 31))
    session = spark.newSession()
    tracker = spark.sparkContext.statusTracker()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    monkeypatch.setattr(Tables, "size", lambda *_: 5 * workspace.TASK_BYTES)
    previous_job_ids = set(tracker.getJobIdsForGroup())
    get_all_jobs()[name](session, data_dir).collect()

    jobs = map(tracker.getJobInfo, set(tracker.getJobIdsForGroup()) - previous_job_ids)
    stages = [
        tracker.getStageInfo(stage_id)
        for job in jobs
        if job
        for stage_id in job.stageIds
    ]
    assert 10 in {stage.numTasks for stage in stages if stage}
    assert session.conf.get(workspace.SHUFFLE_PARTITIONS_KEY) == spark.conf.get(
        workspace.SHUFFLE_PARTITIONS_KEY
    )
