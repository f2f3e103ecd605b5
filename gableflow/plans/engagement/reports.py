"""Batch reports over the stored history of interactions, posts and profiles.

Posts and profiles are pre-aggregated to a few rows per join key before being joined to interactions, so
duplicate keys on both sides cannot cause a join explosion. `lookup` handles skew from hot videos and users.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    lit,
    log1p,
    when,
)

from gableflow import storage
from gableflow.functions.times import (
    period_index,
    period_start,
    seconds_between,
    utc_date,
    is_within_interval,
)
from gableflow.operators.chi_square import run_independence_tests
from gableflow.operators.counting import count_by, find_heavy_hitters, quantiles
from gableflow.operators.features import FeatureSpace
from gableflow.operators.joins import lookup
from gableflow.operators.regression.model import LinearModel
from gableflow.operators.regression.training import build_training_set
from gableflow.operators.splitting import TEST, TRAIN, split_by_key
from gableflow.plans.engagement.feeds import HOUR, REACTIONS
from gableflow.plans.engagement.profiles import (
    valid_age_or_null,
    cast_profiles,
    join_profiles,
)
from gableflow.session import create_local_df

HEAVY_HITTER_SHARE = 0.001
DELAY_QUANTILES = (0.5, 0.9, 0.99)
DELAY_RANK_ERROR = 0.001
REACH_HORIZON = timedelta(hours=24)

# Match statuses for the first-hour join. Rows carry the integer code through shuffles instead of the string.
_POST_STATUSES = ["incomplete", "no_post", "before_post", "matched", "after_first_hour"]
_INCOMPLETE, _NO_POST, _BEFORE_POST, _MATCHED, _AFTER_FIRST_HOUR = range(
    len(_POST_STATUSES)
)


def find_heavy_videos(
    interactions: DataFrame, share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Return the videos with more than `share` of all interactions, which would skew an unsalted join."""
    heavy_hitters = find_heavy_hitters(
        interactions.filter(col("video_id").isNotNull()), "video_id", share
    )
    return heavy_hitters.withColumnRenamed("row_count", "estimated_count")


def flag_first_hour(interactions: DataFrame, posts: DataFrame) -> DataFrame:
    """Join interactions to their video's first post time (`posted`) and add the `in_first_hour` flag."""
    in_first_hour = coalesce(
        is_within_interval(col("event_time"), col("posted"), HOUR), lit(False)
    )
    joined = lookup(interactions, _aggregate_first_posts(posts), {"video_id": "id"})
    return joined.drop("id").withColumn("in_first_hour", in_first_hour)


def reaction_delays(interactions: DataFrame, posts: DataFrame) -> DataFrame:
    """Return approximate quantiles of the delay since a video's first post, in whole seconds, per event type."""
    delay = floor(seconds_between(col("posted"), col("event_time")))
    delays = _interactions_since_first_post(interactions.drop("user_id"), posts).select(
        "event", delay.alias("delay")
    )
    estimates = quantiles(delays, ["event"], "delay", DELAY_QUANTILES, DELAY_RANK_ERROR)
    return estimates.select(
        "event", "fraction", "row_count", col("estimate").alias("delay_seconds")
    )


def early_audience(
    interactions: DataFrame, posts: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Return the count and mean age of users who reacted within an hour of the first post, per video and gender."""
    first_hour_events = _interactions_since_first_post(
        interactions.drop("event"), posts
    ).filter(is_within_interval(col("event_time"), col("posted"), HOUR))
    first_hour_users = first_hour_events.select("video_id", "user_id").distinct()
    demographics = (
        cast_profiles(profiles)
        .groupBy("id", "gender")
        .agg(F.max(valid_age_or_null()).alias("age"))
    )
    audience = join_profiles(first_hour_users, demographics, history=interactions)
    return audience.groupBy("video_id", "gender").agg(
        F.count("*").alias("user_count"), avg("age").alias("mean_age")
    )


def join_losses(
    interactions: DataFrame, posts: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Count the interactions matched or dropped by the profile and first-hour joins, per day and reason.

    Only interactions between two posts of their video need the hourly coverage lookup, so it runs last,
    after all other interactions have been aggregated to a few counts per day.
    """
    event_time = col("event_time")
    facts = interactions.select("user_id", "video_id", event_time)
    known_users = cast_profiles(profiles).select("id").distinct()
    profile_status = (
        when(col("user_id").isNull(), "no_user")
        .when(col("id").isNull(), "no_profile")
        .otherwise("matched")
    )
    classified = _classify_by_first_and_last_post(facts, posts)
    with_profiles = lookup(
        classified, known_users, {"user_id": "id"}, "left", history=facts, unique=True
    )
    counts = count_by(
        with_profiles,
        [profile_status.alias("profile_status"), "status", "video_id", event_time],
        "row_count",
    )

    hourly_counts, hourly_facts = (
        df.withColumn("hour", period_index(event_time, HOUR)) for df in (counts, facts)
    )
    join_keys = {"video_id": "open_video", "hour": "open_hour"}
    with_coverage = lookup(
        hourly_counts,
        _first_hour_coverage(posts),
        join_keys,
        "left",
        history=hourly_facts,
        unique=True,
    )
    in_first_hour = (event_time >= col("open_from")) | (event_time <= col("open_until"))
    status = coalesce(
        "status", when(in_first_hour, _MATCHED).otherwise(_AFTER_FIRST_HOUR)
    )
    group_keys = [
        utc_date(event_time).alias("event_day"),
        "profile_status",
        lit(_POST_STATUSES)[status].alias("post_status"),
    ]
    return with_coverage.groupBy(*group_keys).agg(F.sum("row_count").alias("row_count"))


def reaction_dependence(interactions: DataFrame, profiles: DataFrame) -> DataFrame:
    """Run chi-square independence tests of reaction type against user gender and against user age."""
    reaction_counts = count_by(
        interactions.filter(col("event").isin(*REACTIONS)),
        ["user_id", "event"],
        "reactions",
    )
    attributes = cast_profiles(profiles).select(
        col("id").alias("user_id"), "gender", col("age").cast("string")
    )
    unpivoted = attributes.unpivot("user_id", ["gender", "age"], "column_name", "value")
    attribute_counts = count_by(
        unpivoted.filter(col("value").isNotNull()),
        ["user_id", "column_name", "value"],
        "profiles",
    )
    contingency_table = (
        reaction_counts.join(attribute_counts, "user_id")
        .groupBy("column_name", "value", "event")
        .agg(F.sum(col("reactions") * col("profiles")).alias("pairs"))
    )
    results = run_independence_tests(
        contingency_table, "column_name", "value", "event", "pairs"
    )
    schema = "attribute string, row_count bigint, statistic double, degrees_of_freedom bigint, p_value double"
    return create_local_df(
        interactions.sparkSession,
        [(name, *result) for name, result in results.items()],
        schema,
    )


def predict_reach(interactions: DataFrame, posts: DataFrame) -> DataFrame:
    """Regress engagement over the rest of a video's first day on its first-hour counts, and score the test videos.

    Features and label are ln(1 + count). Only videos whose first day has fully elapsed are included.
    """
    space = FeatureSpace(list(REACTIONS.values()))
    video_features = storage.materialize(_build_reach_features(interactions, posts))
    model = LinearModel(
        space,
        build_training_set(
            space.encode(video_features), space, "label", split_by_key("id")
        ).fit([TRAIN]),
    )
    return model.predict_where_possible(
        video_features.filter(split_by_key("id") == TEST)
    ).select("id", "label", "prediction")


def _build_reach_features(interactions: DataFrame, posts: DataFrame) -> DataFrame:
    event_time = col("event_time")
    first_post_time = col("posted")
    in_first_hour = is_within_interval(event_time, first_post_time, HOUR)
    counts = {
        column: count_if(in_first_hour & (col("event") == event_type))
        for event_type, column in REACTIONS.items()
    }
    counts["label"] = count_if(~in_first_hour)
    first_day_events = _interactions_since_first_post(
        interactions.drop("user_id"), posts
    ).filter(is_within_interval(event_time, first_post_time, REACH_HORIZON))
    totals = first_day_events.groupBy("video_id").agg(
        *[count.alias(name) for name, count in counts.items()]
    )

    max_event_time = interactions.agg(F.max("event_time")).scalar()
    eligible_videos = _aggregate_first_posts(posts).filter(
        first_post_time + lit(REACH_HORIZON) <= max_event_time
    )
    return eligible_videos.join(totals, col("id") == col("video_id"), "left").select(
        "id", *[log1p(coalesce(name, lit(0))).alias(name) for name in counts]
    )


def _aggregate_first_posts(posts: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the first post time (`posted`) and any `extra_aggs` for each video `id`."""
    return (
        posts.na.drop(subset=["id", "post_time"])
        .groupBy("id")
        .agg(F.min("post_time").alias("posted"), *extra_aggs)
    )


def _interactions_since_first_post(
    interactions: DataFrame, posts: DataFrame
) -> DataFrame:
    """Return the interactions at or after their video's first post time, which is added as `posted`."""
    joined = lookup(interactions, _aggregate_first_posts(posts), {"video_id": "id"})
    return joined.filter(col("event_time") >= col("posted")).drop("id")


def _classify_by_first_and_last_post(
    interactions: DataFrame, posts: DataFrame
) -> DataFrame:
    """Return each interaction's `user_id` and first-hour join `status` (null if an intermediate post may match).

    Only unresolved rows keep their `video_id` and exact `event_time`; other timestamps are truncated to the day.
    """
    event_time = col("event_time")
    first_post_time = col("posted")
    last_post_time = col("last_posted")
    post_time_bounds = _aggregate_first_posts(
        posts, F.max("post_time").alias("last_posted")
    )
    status = (
        when(col("video_id").isNull() | event_time.isNull(), _INCOMPLETE)
        .when(first_post_time.isNull(), _NO_POST)
        .when(event_time < first_post_time, _BEFORE_POST)
        .when(
            is_within_interval(event_time, first_post_time, HOUR)
            | is_within_interval(event_time, last_post_time, HOUR),
            _MATCHED,
        )
        .when(event_time > last_post_time, _AFTER_FIRST_HOUR)
    )
    classified = lookup(
        interactions, post_time_bounds, {"video_id": "id"}, "left", unique=True
    ).withColumn("status", status)
    is_unresolved = col("status").isNull()
    return classified.select(
        "user_id",
        "status",
        when(is_unresolved, col("video_id")).alias("video_id"),
        when(is_unresolved, event_time)
        .otherwise(period_start(event_time, timedelta(days=1)))
        .alias("event_time"),
    )


def _first_hour_coverage(posts: DataFrame) -> DataFrame:
    """Compute which part of each hourly bucket falls within the first hour of any post of a video.

    A post covers its own bucket from `open_from` onward and the next bucket up to `open_until`, so one row
    per video and hour is enough regardless of how many times the video was posted.
    """
    post_time = col("post_time")
    exploded = posts.na.drop(subset=["id", "post_time"]).withColumn(
        "hours_later", explode(lit([0, 1]))
    )
    hour_index = period_index(post_time, HOUR) + col("hours_later")
    return exploded.groupBy(
        col("id").alias("open_video"), hour_index.alias("open_hour")
    ).agg(
        F.min(when(col("hours_later") == 0, post_time)).alias("open_from"),
        F.max(when(col("hours_later") == 1, post_time + lit(HOUR))).alias("open_until"),
    )
