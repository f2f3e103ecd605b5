"""Query entry points that run the engagement jobs against a data directory.

The directory contains the `interactions`, `video_posts` and `user_profiles` tables, plus the `csv_lines` archive
of raw landing files. Streaming jobs run as backfills, or are replayed batch by batch when late data matters.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit

from gableflow import storage
from gableflow.functions.arrays import constant_array
from gableflow.functions.times import period_start
from gableflow.plans.engagement import (
    activity,
    first_hour,
    hourly,
    ingest,
    late_rows,
    reports,
)
from gableflow.plans.engagement.feeds import BATCH_COLUMN, HOUR, INTERACTIONS, POSTS
from gableflow.plans.engagement.profiles import (
    export_changes,
    read_profiles,
    start_enrichment,
)
from gableflow.sources.archives import unpack_csv
from gableflow.sources.parquet import read_table, table_path
from gableflow.streaming.backfill import backfill, replay
from gableflow.streaming.tables import BATCH_ID, UpsertTable

_TABLES = {
    "interactions": "interactions",
    "posts": "video_posts",
    "profiles": "user_profiles",
}

# The header line of each feed's CSV files.
_CSV_HEADERS = {
    "interactions": "userId,videoId,event,eventTime",
    "posts": "id,name,postTime",
    "profiles": "id,name,age,gender",
}

_RAISED_BROADCAST_BYTES = 64 * 2**20


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw profile CSV files with all columns as strings."""
    return read_profiles(
        spark, _unpack_csv_feeds(spark, data_dir, "profiles")["profiles"]
    )


def csv_stream_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw interaction files with an explicit schema and flag malformed records."""
    return backfill(
        spark,
        ingest.start_interaction_ingest,
        _unpack_csv_feeds(spark, data_dir, "interactions"),
    )


def post_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw post files and return the valid records as a typed table."""
    return backfill(
        spark, ingest.start_post_ingest, _unpack_csv_feeds(spark, data_dir, "posts")
    )


def stream_static_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the raw interaction stream to the raw profile files, whose ids are strings."""
    return backfill(
        spark,
        start_enrichment,
        _unpack_csv_feeds(spark, data_dir, "interactions", "profiles"),
    )


def stream_interval_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the first-hour interval join on the raw interaction and post files."""
    return backfill(
        spark,
        first_hour.start_first_hour_pairs,
        _unpack_csv_feeds(spark, data_dir, "interactions", "posts"),
    )


def enrich_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the interaction stream with user profiles."""
    return backfill(
        spark, start_enrichment, _table_paths(data_dir, "interactions", "profiles")
    )


def stream_broadcast_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the same rows as `enrich_interactions`, broadcasting profiles of up to 64 MB to avoid a shuffle."""
    inputs = _table_paths(data_dir, "interactions", "profiles")
    return backfill(
        spark, start_enrichment, inputs, broadcast_bytes=_RAISED_BROADCAST_BYTES
    )


def tumbling_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each interaction with a non-null event time to a one-hour tumbling window."""
    window_start = period_start(col("event_time"), HOUR)
    timestamped = _read_interactions(spark, data_dir).filter(
        col("event_time").isNotNull()
    )
    return timestamped.withColumns(
        {"window_start": window_start, "window_end": window_start + lit(HOUR)}
    )


def windowed_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the counts per hour, user and event from the stored history."""
    return hourly.hourly_counts(_read_interactions(spark, data_dir))


def engagement_by_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count streamed interactions per hour, user and event, and join the counts to user profiles."""
    return backfill(
        spark,
        hourly.start_counts_by_profile,
        _table_paths(data_dir, "interactions", "profiles"),
    )


def engagement_by_demographic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count streamed interactions per hour, gender, age decade and event."""
    return backfill(
        spark,
        hourly.start_counts_by_demographic,
        _table_paths(data_dir, "interactions", "profiles"),
    )


def hourly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly interaction counts with approximate distinct counts of users and videos."""
    return backfill(
        spark, hourly.start_active_users, _table_paths(data_dir, "interactions")
    )


def watermark_late_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly counts after all deliveries, without the rows that came after their hour had closed."""
    return replay(
        spark,
        hourly.start_hourly_updates,
        _table_paths(data_dir, "interactions"),
        BATCH_COLUMN,
    ).result


def sink_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change log of the hourly counts: the groups that each delivery changed, with their new totals."""
    replayed = replay(
        spark,
        hourly.start_hourly_updates,
        _table_paths(data_dir, "interactions"),
        BATCH_COLUMN,
    )
    changelog = UpsertTable.open(spark, replayed.output).changes.read()
    batch_no = get(
        constant_array(replayed.deliveries, "int"), col(BATCH_ID).cast("int")
    )
    return changelog.select(
        batch_no.alias(BATCH_COLUMN), *hourly.HOURLY_KEYS, "event_count"
    )


def sink_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final counts of the hourly windows that closed during the replay."""
    return replay(
        spark,
        hourly.start_closed_hours,
        _table_paths(data_dir, "interactions"),
        BATCH_COLUMN,
        flush=True,
    ).result


def late_rows_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly counts after the late rows have been merged back in."""
    output_dir = storage.create_work_folder(spark, "late-rows")
    late_rows.separate_late_rows(
        read_table(spark, data_dir, _TABLES["interactions"]), output_dir
    )
    return late_rows.merge_late_rows(spark, output_dir)


def lateness_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows that the hourly counts lose when hours stay open for anything from no time to a day."""
    return late_rows.lateness_losses(
        read_table(spark, data_dir, _TABLES["interactions"])
    )


def time_range_predicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join interactions to posted videos and flag those within an hour of the video's first post."""
    return reports.flag_first_hour(
        _read_interactions(spark, data_dir), _read_posts(spark, data_dir)
    )


def first_hour_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each streamed interaction to the posts of its video from the preceding hour."""
    return backfill(
        spark,
        first_hour.start_first_hour_pairs,
        _table_paths(data_dir, "interactions", "posts"),
    )


def join_watermarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay both streams through the first-hour join batch by batch, dropping late rows."""
    inputs = _table_paths(data_dir, "interactions", "posts")
    return replay(spark, first_hour.start_first_hour_pairs, inputs, BATCH_COLUMN).result


def quiet_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the posts whose first-hour window closed with no interactions."""
    return backfill(
        spark,
        first_hour.start_quiet_posts,
        _table_paths(data_dir, "interactions", "posts"),
        flush=True,
    )


def first_hour_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's first-hour reaction counts by type and the seconds to its first reaction."""
    return backfill(
        spark,
        first_hour.start_first_hour_totals,
        _table_paths(data_dir, "interactions", "posts"),
    )


def post_reaction_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each post's reactions per 15-minute window over its first six hours, with a two-hour watermark delay."""
    durations = {
        "window": timedelta(minutes=15),
        "lateness": timedelta(hours=2),
        "span": timedelta(hours=6),
    }
    inputs = _table_paths(data_dir, "interactions", "posts")
    return replay(
        spark, first_hour.start_reaction_timeline, inputs, BATCH_COLUMN, **durations
    ).result


def profile_export_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the `user_profiles_later` snapshot against the previous profile snapshot."""
    return export_changes(
        _read_profiles(spark, data_dir),
        read_profiles(spark, table_path(data_dir, "user_profiles_later")),
    )


def distinct_interactions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the interaction stream."""
    return backfill(
        spark, activity.start_deduplication, _table_paths(data_dir, "interactions")
    )


def video_totals_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert running totals per video and return the final table."""
    return backfill(
        spark, activity.start_video_totals, _table_paths(data_dir, "interactions")
    )


def trending_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten videos by interaction count in one-hour windows that slide every 15 minutes."""
    return backfill(
        spark, activity.start_trending, _table_paths(data_dir, "interactions")
    )


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's closed sessions, using a 30-minute inactivity gap."""
    return backfill(
        spark,
        activity.start_sessions,
        _table_paths(data_dir, "interactions"),
        flush=True,
    )


def heavy_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the videos that account for more than 0.1% of all interactions."""
    return reports.find_heavy_videos(_read_interactions(spark, data_dir))


def reaction_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quantiles of the post-to-reaction delay for each event type."""
    return reports.reaction_delays(
        _read_interactions(spark, data_dir), _read_posts(spark, data_dir)
    )


def first_hour_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and mean age of each video's first-hour users, by gender."""
    return reports.early_audience(
        _read_interactions(spark, data_dir),
        _read_posts(spark, data_dir),
        _read_profiles(spark, data_dir),
    )


def join_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all interactions by day and by match status in the profile and first-hour joins."""
    return reports.join_losses(
        _read_interactions(spark, data_dir),
        _read_posts(spark, data_dir),
        _read_profiles(spark, data_dir),
    )


def event_profile_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Pearson's chi-square test of reaction type against gender and against age."""
    return reports.reaction_dependence(
        _read_interactions(spark, data_dir), _read_profiles(spark, data_dir)
    )


def video_reach_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and predicted first-day engagement for the held-out videos."""
    return reports.predict_reach(
        _read_interactions(spark, data_dir), _read_posts(spark, data_dir)
    )


def _table_paths(data_dir: str, *feeds: str) -> dict[str, str]:
    return {feed: table_path(data_dir, _TABLES[feed]) for feed in feeds}


def _unpack_csv_feeds(
    spark: SparkSession, data_dir: str, *feeds: str
) -> dict[str, str]:
    archive = read_table(spark, data_dir, "csv_lines")
    return {
        feed: unpack_csv(archive.filter(col("feed") == feed), _CSV_HEADERS[feed])
        for feed in feeds
    }


def _read_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return INTERACTIONS.read(spark, table_path(data_dir, _TABLES["interactions"]))


def _read_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return POSTS.read(spark, table_path(data_dir, _TABLES["posts"]))


def _read_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_profiles(spark, table_path(data_dir, _TABLES["profiles"]))
