"""Jobs that read only the interaction stream: deduplication, totals, trending videos and sessionization."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, count, desc

from gableflow.operators.ranking import top_k_per_group
from gableflow.plans.engagement.feeds import (
    COUNT_LATENESS,
    HOUR,
    INTERACTIONS,
    reaction_counts,
)
from gableflow.sources.feeds import FeedSource
from gableflow.streaming.running import RunningJob, StreamRun
from gableflow.streaming.thinning import deduplicate_stream
from gableflow.streaming.windows import (
    aggregate_sessions,
    aggregate_windows,
    with_watermark,
)

TRENDING_INTERVAL = timedelta(minutes=15)
TRENDING_TOP_K = 10
SESSION_GAP = timedelta(minutes=30)


def start_deduplication(
    spark: SparkSession,
    interactions: FeedSource,
    output: str,
    run: StreamRun,
    lateness: timedelta | None = None,
) -> RunningJob:
    """Append deduplicated interactions, so that redeliveries do not inflate downstream counts and joins.

    By default, duplicates are detected however late they arrive. Setting `lateness` bounds the state, but drops
    every row that arrives later than that.
    """
    stream = INTERACTIONS.stream(spark, interactions, run.files_per_batch)
    return run.append(deduplicate_stream(stream, "event_time", lateness), output)


def start_video_totals(
    spark: SparkSession, interactions: FeedSource, output: str, run: StreamRun
) -> RunningJob:
    """Upsert each video's all-time reaction counts by type and its latest event time."""
    stream = INTERACTIONS.stream(spark, interactions, run.files_per_batch).na.drop(
        subset=["video_id"]
    )
    totals = stream.groupBy("video_id").agg(
        *reaction_counts(), F.max("event_time").alias("last_event_time")
    )
    return run.upsert(totals, output, ["video_id"])


def start_trending(
    spark: SparkSession,
    interactions: FeedSource,
    output: str,
    run: StreamRun,
    videos: int = TRENDING_TOP_K,
) -> RunningJob:
    """Upsert the top videos by interaction count for one-hour windows that slide every 15 minutes.

    Counts only increase, so a window's new top k comes from its previous top k and the top k of the videos updated
    in the batch. Counts for other videos stay in streaming state and are never shuffled for ranking.
    """

    def rank_videos(counts: DataFrame) -> DataFrame:
        order_by = [desc("event_count"), asc("video_id")]
        ranked = top_k_per_group(counts, "window_start", order_by, videos, "video_rank")
        return ranked.select("window_start", "video_rank", "video_id", "event_count")

    def rerank(candidates: DataFrame) -> DataFrame:
        return rank_videos(
            candidates.groupBy("window_start", "video_id").agg(
                F.max("event_count").alias("event_count")
            )
        )

    stream = INTERACTIONS.stream(spark, interactions, run.files_per_batch).na.drop(
        subset=["video_id"]
    )
    watermarked = with_watermark(stream, "event_time", COUNT_LATENESS)
    event_count = count("*").alias("event_count")
    counts = aggregate_windows(
        watermarked,
        "event_time",
        HOUR,
        ["video_id"],
        [event_count],
        slide=TRENDING_INTERVAL,
    )
    return run.upsert(
        counts.drop("window_end"),
        output,
        ["window_start"],
        prepare=rank_videos,
        combine=rerank,
    )


def start_sessions(
    spark: SparkSession,
    interactions: FeedSource,
    output: str,
    run: StreamRun,
    idle: timedelta = SESSION_GAP,
) -> RunningJob:
    """Append each user's sessions once they close. A session ends after an inactivity gap of `idle`."""
    stream = INTERACTIONS.stream(spark, interactions, run.files_per_batch).na.drop(
        subset=["user_id"]
    )
    watermarked = with_watermark(stream, "event_time", COUNT_LATENESS)
    sessions = aggregate_sessions(
        watermarked, "event_time", idle, ["user_id"], [count("*").alias("event_count")]
    )
    return run.append(sessions, output)
