"""Tests for partition discovery on a table partitioned by day."""

from __future__ import annotations

from starmart.sources.layouts import PartitionSpec


def test_partition_discovery_uses_far_fewer_tasks_than_partitions(spark, store):
    draft, sc = store.draft(), spark.sparkContext
    draft.replace(
        "t",
        spark.range(100).selectExpr("id", "int(id) AS day"),
        PartitionSpec(("day",)),
    )
    sc.setLocalProperty("spark.jobGroup.id", "listing")
    try:
        stored_df = draft["t"]
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert stored_df.count() == 100
    tracker = sc.statusTracker()
    stage_ids = [
        stage_id
        for job_id in tracker.getJobIdsForGroup("listing")
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    assert (
        0 < sum(tracker.getStageInfo(stage_id).numTasks for stage_id in stage_ids) < 50
    )
