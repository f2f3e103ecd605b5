"""Test that backfills and replays size their state and tasks for a bounded input known in advance."""

import pytest

from gableflow.plans.engagement import activity, first_hour
from gableflow.storage import size_in_bytes
from gableflow.streaming.backfill import backfill, replay


@pytest.fixture
def inputs(spark, tmp_path):
    """Write 200 synthetic video posts and 6,000 likes a minute later (half for video 0), and return the paths."""
    paths = {
        name: str(tmp_path / f"{name}.parquet") for name in ("interactions", "posts")
    }
    like_exprs = [
        "id user_id",
        "id % 2 * (id % 200) video_id",
        "'Like' event",
        "timestamp_seconds(9060) event_time",
    ]
    spark.range(6000).selectExpr(*like_exprs, "0 batch_no").write.parquet(
        paths["interactions"]
    )
    post_exprs = ["id", "'title' name", "timestamp_seconds(9000) post_time"]
    spark.range(200).selectExpr(*post_exprs, "0 batch_no").write.parquet(paths["posts"])
    return paths


class RecordingJob:
    """Job wrapper that records the run configuration and the running job for assertions."""

    def __init__(self, job):
        self._job = job

    def __call__(self, spark, run, **kwargs):
        self.run = run
        self.running = self._job(spark, run=run, **kwargs)
        return self.running

    def held(self, spark, join_side):
        return spark.read.format("statestore").load(
            self.run.query_checkpoint, joinSide=join_side
        )


def test_only_hot_video_posts_are_replicated_across_salt_buckets(spark, inputs):
    job = RecordingJob(first_hour.start_first_hour_pairs)
    assert backfill(spark, job, inputs).count() == 6000
    assert job.held(spark, "left").count() == 2 * (199 + 3)
    assert replay(spark, job, inputs, "batch_no").result.count() == 6000
    assert job.held(spark, "left").count() == 2 * (199 + 3)


def test_timeline_replay_stores_unsalted_posts_once_per_time_bucket(spark, inputs):
    job = RecordingJob(first_hour.start_reaction_timeline)
    assert (
        replay(spark, job, inputs, "batch_no")
        .result.groupBy()
        .sum("event_count")
        .first()[0]
        == 6000
    )
    state_row_counts = {
        operator.operatorName: operator.numRowsTotal
        for operator in job.running.queries[0].lastProgress.stateOperators
    }
    assert state_row_counts == {
        "dedupe": 200,
        "symmetricHashJoin": 6000 + 2 * (199 + 3),
    }


def test_replay_join_keeps_small_state_partitions_in_memory(spark, inputs, monkeypatch):
    monkeypatch.setattr("gableflow.streaming.running._HELD_ROWS_PER_TASK", 400)
    job = RecordingJob(first_hour.start_first_hour_pairs)
    assert replay(spark, job, inputs, "batch_no").result.count() == 6000
    (join_metrics,) = job.running.queries[0].lastProgress.stateOperators
    assert join_metrics.numShufflePartitions >= 16 and not any(
        "rocksdb" in name for name in join_metrics.customMetrics
    )


def test_backfill_join_partitions_scale_with_row_count(spark, inputs, monkeypatch):
    monkeypatch.setattr("gableflow.streaming.running._HELD_ROWS_PER_TASK", 500)
    job = RecordingJob(first_hour.start_first_hour_pairs)
    assert backfill(spark, job, inputs).count() == 6000
    assert (
        job.running.queries[0].lastProgress.stateOperators[0].numShufflePartitions >= 13
    )


def test_join_exceeding_per_core_row_limit_unloads_state_from_memory(
    spark, inputs, monkeypatch
):
    rows_per_core = 6000 // spark.sparkContext.defaultParallelism
    monkeypatch.setattr(
        "gableflow.streaming.running._HELD_ROWS_PER_TASK", rows_per_core // 2
    )
    job = RecordingJob(first_hour.start_first_hour_pairs)
    assert backfill(spark, job, inputs).count() == 6000
    (join_metrics,) = job.running.queries[0].lastProgress.stateOperators
    assert (
        join_metrics.numRowsTotal > 6000
        and join_metrics.memoryUsedBytes < 1000 * join_metrics.numShufflePartitions
    )

    # A post in the next batch must join against likes restored from the checkpoint.
    repost_exprs = [
        "id",
        "'again' name",
        "timestamp_seconds(9030) post_time",
        "1 batch_no",
    ]
    spark.range(1).selectExpr(*repost_exprs).write.parquet(
        inputs["posts"], mode="append"
    )
    assert replay(spark, job, inputs, "batch_no").result.count() == 6000 + 3000
    (join_metrics,) = job.running.queries[0].lastProgress.stateOperators
    assert join_metrics.memoryUsedBytes < 1000 * join_metrics.numShufflePartitions


def test_unmatched_interactions_are_excluded_from_join_state(spark, inputs):
    # Add synthetic likes on both boundaries of the first hour, one second outside them, and for videos with no post.
    event_time_expr = "explode(transform(array(8999, 9000, 12600, 12601), at -> timestamp_seconds(at))) event_time"
    likes_df = spark.range(100, 300).selectExpr(
        "id user_id", "id video_id", "'Like' event", event_time_expr, "0 batch_no"
    )
    likes_df.write.parquet(inputs["interactions"], mode="append")
    job = RecordingJob(first_hour.start_first_hour_pairs)
    assert backfill(spark, job, inputs).count() == 6200
    assert job.held(spark, "right").count() == 6200


def test_pairs_are_aggregated_without_caching(spark, inputs, monkeypatch):
    cached_flags = []
    original_total_pairs = first_hour._total_pairs
    monkeypatch.setattr(
        first_hour,
        "_total_pairs",
        lambda pairs_df: cached_flags.append(pairs_df.is_cached)
        or original_total_pairs(pairs_df),
    )
    totals_df = backfill(spark, first_hour.start_first_hour_totals, inputs)
    assert totals_df.groupBy().sum("total").first()[0] == 6000 and cached_flags == [
        False
    ]


def test_session_backfill_bounds_input_bytes_per_task(spark, inputs, monkeypatch):
    monkeypatch.setattr("gableflow.streaming.backfill._INPUT_BYTES_PER_TASK", 1000)
    job = RecordingJob(activity.start_sessions)
    assert backfill(spark, job, {"interactions": inputs["interactions"]}).isEmpty()
    tracker = spark.sparkContext.statusTracker()
    job_infos = map(
        tracker.getJobInfo, tracker.getJobIdsForGroup(str(job.running.queries[0].runId))
    )
    task_counts = [
        tracker.getStageInfo(stage_id).numTasks
        for job_info in job_infos
        for stage_id in job_info.stageIds
    ]
    assert max(task_counts) >= size_in_bytes(spark, inputs["interactions"]) / 1000
