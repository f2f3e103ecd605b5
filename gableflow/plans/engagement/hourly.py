"""Engagement metrics over tumbling windows, hourly by default.

A window stays open until event time passes its end by `lateness`, 30 minutes by default. A checkpoint can only be
resumed with the window duration that it was created with.
"""

from __future__ import annotations

import functools
import posixpath
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, greatest, lit, unix_micros

from gableflow.functions.times import to_microseconds
from gableflow.operators.counting import estimate_distinct_count
from gableflow.plans.engagement.feeds import COUNT_LATENESS, HOUR, INTERACTIONS
from gableflow.plans.engagement.profiles import (
    get_distinct_demographics,
    find_latest_export,
    make_profile_joiner,
    read_profiles,
)
from gableflow.sources.feeds import FeedSource
from gableflow.storage import cached, materialize
from gableflow.streaming.running import RunningJob, StreamRun
from gableflow.streaming.tables import UpsertTable
from gableflow.streaming.windows import aggregate_windows, with_watermark

USER_EVENT_KEYS = ("user_id", "event")
HOURLY_KEYS = ("window_start", *USER_EVENT_KEYS)
_DEMOGRAPHIC_KEYS = ("window_start", "gender", "age_decade", "event")


def hourly_counts(
    interactions: DataFrame,
    window: timedelta = HOUR,
    lateness: timedelta = COUNT_LATENESS,
) -> DataFrame:
    """Compute `event_count` per window, user and event for streaming or batch input. Duplicates are counted."""
    watermarked = with_watermark(interactions, "event_time", lateness)
    return aggregate_windows(
        watermarked,
        "event_time",
        window,
        USER_EVENT_KEYS,
        [count("*").alias("event_count")],
    )


def start_hourly_updates(
    spark: SparkSession,
    interactions: FeedSource,
    output: str,
    run: StreamRun,
    window: timedelta = HOUR,
    lateness: timedelta = COUNT_LATENESS,
) -> RunningJob:
    """Upsert counts per window, user and event. Each batch writes only the groups that changed."""
    counts = hourly_counts(
        _read_interaction_stream(spark, interactions, run, window), window, lateness
    )
    return run.upsert(counts.drop("window_end"), output, HOURLY_KEYS)


def start_closed_hours(
    spark: SparkSession,
    interactions: FeedSource,
    output: str,
    run: StreamRun,
    window: timedelta = HOUR,
    lateness: timedelta = COUNT_LATENESS,
) -> RunningJob:
    """Append the final counts per window, user and event once the window closes."""
    counts = hourly_counts(
        _read_interaction_stream(spark, interactions, run, window), window, lateness
    )
    return run.append(counts.drop("window_end"), output)


def start_counts_by_profile(
    spark: SparkSession,
    interactions: FeedSource,
    profiles: str,
    output: str,
    run: StreamRun,
    window: timedelta = HOUR,
    lateness: timedelta = COUNT_LATENESS,
) -> RunningJob:
    """Upsert each user's like, comment and forward counts per window, joined to the user's profile.

    Aggregating before the join avoids skew: even the most active user contributes only a few rows per window.
    """
    counts = hourly_counts(
        _read_interaction_stream(spark, interactions, run, window), window, lateness
    )
    return run.upsert(
        counts,
        output,
        HOURLY_KEYS,
        prepare=make_profile_joiner(read_profiles(spark, profiles)),
    )


def start_counts_by_latest_profile(
    spark: SparkSession,
    interactions: FeedSource,
    exports: str,
    output: str,
    run: StreamRun,
    window: timedelta = HOUR,
    lateness: timedelta = COUNT_LATENESS,
) -> RunningJob:
    """Upsert counts per window joined to profiles, picking up each new profile export without a restart.

    Exports are subdirectories of `exports` whose names sort chronologically. Each batch uses the latest complete
    export and records its name in `profile_export`. Streaming state holds only counts, so a user whose profile is
    added later appears with the full count on the group's next update. Rows already written are not backfilled.
    """
    get_joiner = functools.lru_cache(maxsize=1)(
        lambda path: make_profile_joiner(read_profiles(spark, path))
    )

    def join_latest_profiles(updates: DataFrame) -> DataFrame:
        export_path = find_latest_export(spark, exports)
        return get_joiner(export_path)(updates).withColumn(
            "profile_export", lit(posixpath.basename(export_path))
        )

    counts = hourly_counts(
        _read_interaction_stream(spark, interactions, run, window), window, lateness
    )
    return run.upsert(counts, output, HOURLY_KEYS, prepare=join_latest_profiles)


def start_counts_by_demographic(
    spark: SparkSession,
    interactions: FeedSource,
    profiles: str,
    output: str,
    run: StreamRun,
    window: timedelta = HOUR,
    lateness: timedelta = COUNT_LATENESS,
) -> RunningJob:
    """Upsert counts per window, gender, age decade and event.

    Each batch is aggregated by user before the profile join to avoid hot keys, then added to the stored counts.
    The only other state is the maximum event time seen as of each batch.
    """
    run.require_whole_backlog()
    run.claim(spark, output)
    join_demographics = make_profile_joiner(
        materialize(get_distinct_demographics(read_profiles(spark, profiles)))
    )
    table = UpsertTable(spark, output, _DEMOGRAPHIC_KEYS)

    def sum_counts(counts: DataFrame) -> DataFrame:
        return counts.groupBy(*_DEMOGRAPHIC_KEYS).agg(
            F.sum("event_count").alias("event_count")
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        previous_max = lit(
            run.pinned(spark, f"latest/{batch_id - 1}", lambda: None)
        ).cast("long")
        current_max = greatest(previous_max, F.max(unix_micros("event_time")))
        run.pinned(
            spark, f"latest/{batch_id}", lambda: batch_df.agg(current_max).first()[0]
        )
        is_open = previous_max.isNull() | (
            unix_micros("window_end") > previous_max - to_microseconds(lateness)
        )
        with cached(hourly_counts(batch_df, window).filter(is_open)) as user_counts:
            table.merge(
                sum_counts(join_demographics(user_counts)), batch_id, sum_counts
            )

    return RunningJob(
        [
            run.each_batch(
                _read_interaction_stream(spark, interactions, run, window),
                write_batch,
                rereads=False,
            )
        ],
        table.read,
    )


def start_active_users(
    spark: SparkSession,
    interactions: FeedSource,
    output: str,
    run: StreamRun,
    window: timedelta = HOUR,
    lateness: timedelta = COUNT_LATENESS,
) -> RunningJob:
    """Upsert each window's interaction count and approximate distinct user and video counts.

    The state per window is a count and two bounded-size sketches, regardless of the number of users.
    """
    watermarked = with_watermark(
        _read_interaction_stream(spark, interactions, run, window),
        "event_time",
        lateness,
    )
    aggregates = [
        count("*").alias("event_count"),
        estimate_distinct_count("user_id").alias("active_users"),
        estimate_distinct_count("video_id").alias("active_videos"),
    ]
    activity = aggregate_windows(watermarked, "event_time", window, [], aggregates)
    return run.upsert(activity.drop("window_end"), output, ["window_start"])


def _read_interaction_stream(
    spark: SparkSession, interactions: FeedSource, run: StreamRun, window: timedelta
) -> DataFrame:
    run.require_same(spark, window=window)
    return INTERACTIONS.stream(spark, interactions, run.files_per_batch)
