"""Test the engagement jobs' scan and shuffle costs and edge-case correctness on synthetic data."""

from datetime import timedelta

import pytest

from gableflow.plans.engagement import queries, sql
from gableflow.plans.engagement.activity import TRENDING_TOP_K
from gableflow.plans.engagement.feeds import HOUR, INTERACTIONS, POSTS
from gableflow.session import session_settings, create_local_df
from tests.helpers import (
    NO_BROADCAST,
    assert_matches_sql,
    utc_time,
    get_executed_plan,
    recorded_stages,
)

NUM_LIKES = 40_000
PROFILE_SCHEMA = "id bigint, name string, age string, gender string"


def write_tables(directory, interactions_df, posts_df, profiles_df) -> str:
    for name, df in {
        "interactions": interactions_df,
        "video_posts": posts_df,
        "user_profiles": profiles_df,
    }.items():
        df.selectExpr("*", "0 batch_no").write.parquet(
            str(directory / f"{name}.parquet")
        )
    return str(directory)


@pytest.fixture(scope="module")
def busy_dir(spark, tmp_path_factory) -> str:
    """Write two hours of likes by 5,000 users on 3,001 videos. Most users have one profile and most videos one post."""
    like_exprs = [
        "id % 5000 user_id",
        "id % 3001 video_id",
        "'Like' event",
        "timestamp_seconds(id % 7200) event_time",
    ]
    return write_tables(
        tmp_path_factory.mktemp("busy"),
        spark.range(NUM_LIKES, numPartitions=2).selectExpr(*like_exprs),
        spark.range(2900).selectExpr(
            "id", "'title' name", "timestamp_seconds(id) post_time"
        ),
        spark.range(4900, numPartitions=2).selectExpr(
            "id", "'Ana' name", "'34' age", "'Female' gender"
        ),
    )


@pytest.fixture(scope="module")
def reposted_dir(spark, tmp_path_factory) -> str:
    """Write likes at and around reposted videos' first-hour boundaries, with nulls and duplicates in every table."""
    post_times = [
        utc_time("10:20"),
        utc_time("12:40"),
        utc_time("12:50"),
        utc_time("23:30"),
        utc_time("05:00", day=16),
    ]
    boundaries = [
        start + offset for start in post_times for offset in (timedelta(0), HOUR)
    ]
    event_times = [
        None,
        *(
            boundary + timedelta(microseconds=delta)
            for boundary in boundaries
            for delta in (-1, 0, 1)
        ),
    ]
    likes = [
        (user, video, "Like", time)
        for user in (1, 1, 2, None)
        for video in (*range(6), None)
        for time in event_times
    ]
    post_times_by_video = {
        0: post_times,
        1: post_times[::4],
        2: post_times[:1] * 2,
        3: [None, post_times[3]],
        4: [None],
        None: post_times,
    }
    posts = [
        (video, "title", time)
        for video, times in post_times_by_video.items()
        for time in times
    ]
    profiles = [
        (1, "Ana", "34", "Female"),
        (1, None, "35", None),
        (None, "Bo", "", "Male"),
    ]
    return write_tables(
        tmp_path_factory.mktemp("reposted"),
        create_local_df(spark, likes, INTERACTIONS.schema),
        create_local_df(spark, posts, POSTS.schema),
        create_local_df(spark, profiles, PROFILE_SCHEMA),
    )


def test_join_loss_report_shuffles_interactions_twice_without_sorting(spark, busy_dir):
    with session_settings(spark, NO_BROADCAST), recorded_stages(spark) as stages:
        report_df = queries.join_loss_report(spark, busy_dir)
        assert_matches_sql(report_df, sql.JOIN_LOSSES, busy_dir)
    assert sum(stage.shuffled >= NUM_LIKES for stage in stages) == 2
    assert "Sort" not in get_executed_plan(report_df)


@pytest.mark.parametrize("settings", [{}, NO_BROADCAST], ids=["broadcast", "shuffled"])
def test_join_loss_report_uses_first_hour_window_of_each_repost(
    spark, reposted_dir, settings
):
    with session_settings(
        spark, {**settings, "spark.sql.session.timeZone": "Asia/Kolkata"}
    ):
        assert_matches_sql(
            queries.join_loss_report(spark, reposted_dir), sql.JOIN_LOSSES, reposted_dir
        )


def test_trending_shuffles_all_counts_once_then_only_top_k(spark, busy_dir):
    with recorded_stages(spark) as stages:
        assert_matches_sql(
            queries.trending_videos(spark, busy_dir), sql.TRENDING_VIDEOS, busy_dir
        )
    _, *ranking_shuffle_counts = (stage.shuffled for stage in stages if stage.shuffled)
    num_windows = 11
    num_tasks = spark.sparkContext.defaultParallelism
    assert 0 < sum(ranking_shuffle_counts) <= num_windows * num_tasks * TRENDING_TOP_K


def test_trending_counts_duplicates_skips_nulls_and_breaks_ties_by_video_id(
    spark, reposted_dir
):
    assert_matches_sql(
        queries.trending_videos(spark, reposted_dir), sql.TRENDING_VIDEOS, reposted_dir
    )


def test_enrichment_computes_batch_stats_in_one_pass(spark, busy_dir):
    with session_settings(spark, NO_BROADCAST), recorded_stages(spark) as stages:
        enriched_df = queries.enrich_interactions(spark, busy_dir)
    assert_matches_sql(enriched_df, sql.INTERACTIONS_WITH_PROFILES, busy_dir)
    file_scans = 1
    cached_batch_scans = 2
    profile_scans = 2
    assert (
        sum(stage.scanned > 0 for stage in stages)
        <= file_scans + cached_batch_scans + profile_scans
    )


@pytest.mark.parametrize("settings", [{}, NO_BROADCAST], ids=["broadcast", "shuffled"])
def test_enrichment_joins_duplicates_and_drops_only_null_and_unknown_users(
    spark, reposted_dir, settings
):
    with session_settings(spark, settings):
        enriched_df = queries.enrich_interactions(spark, reposted_dir)
    assert_matches_sql(enriched_df, sql.INTERACTIONS_WITH_PROFILES, reposted_dir)
