"""Early engagement per post, computed with a stream-stream interval join of interactions and posts.

An interaction matches a post if it occurs within `span` after it, one hour by default. Both streams tolerate
delays of up to `lateness`, five minutes by default. Rows stay in state only until the watermark rules out further
matches. Results do not depend on which side arrives first or when the job is restarted.
"""

from __future__ import annotations

import math
from dataclasses import asdict, dataclass, replace
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, lit

from gableflow.functions.times import period_start, seconds_between
from gableflow.operators.salting import SaltingPlan
from gableflow.plans.engagement.feeds import (
    HOUR,
    INTERACTIONS,
    JOIN_LATENESS,
    POSTS,
    REACTIONS,
    reaction_counts,
)
from gableflow.sources.feeds import Feed, FeedSource
from gableflow.streaming.interval_join import IntervalJoin, JoinSide
from gableflow.streaming.running import RunningJob, StreamRun, Transform
from gableflow.streaming.thinning import period_extremes, thin_copies
from gableflow.streaming.watermarks import with_join_lateness

_VIRAL_SHARE = 1 / 3
_INTERACTIONS_PER_POST_COPY = 30
_POST_KEYS = ("id", "post_time")


def slices_per_video(partitions: int) -> int:
    """Return the number of salt buckets to use for every video, since any may become a hot key after startup.

    Each extra bucket reduces a hot video's load per task but replicates all posts once more. The maximum task
    load is lowest when these two costs are equal.
    """
    return min(
        partitions,
        math.ceil(math.sqrt(partitions * _VIRAL_SHARE * _INTERACTIONS_PER_POST_COPY)),
    )


@dataclass(frozen=True)
class _JoinInput:
    """A feed with its join key and event-time columns. Null-key rows are dropped and do not advance the watermark."""

    feed: Feed
    video: str
    time: str

    def side(self, spark: SparkSession, source: FeedSource, run: StreamRun) -> JoinSide:
        stream = self.feed.stream(spark, source, run.files_per_batch).na.drop(
            subset=[self.video]
        )
        is_known = run.known_input and (
            isinstance(source, str) or source.history is not None
        )
        return JoinSide(
            stream,
            self.video,
            self.time,
            known=self.feed.read(spark, source) if is_known else None,
        )

    def sliced_side(
        self,
        spark: SparkSession,
        source: FeedSource,
        run: StreamRun,
        slices: int | None,
    ) -> JoinSide:
        """Build a join side with `slices` salt buckets per video, and more for hot keys in the initial backlog.

        A video's posts are replicated to each bucket, so for known input only hot videos are salted by default.
        """

        def plan_salting() -> dict:
            backlog = self.feed.read(spark, source).na.drop(subset=[self.video])
            num_partitions = run.partitions(spark)
            base_buckets = slices or (
                1 if run.known_input else slices_per_video(num_partitions)
            )
            return asdict(
                SaltingPlan.measure(backlog, [self.video], base_buckets, num_partitions)
            )

        salting_plan = SaltingPlan(
            **run.pinned(spark, f"{self.video}_slicing", plan_salting)
        )
        return self.side(spark, source, run)._replace(slicing=salting_plan)


_INTERACTION_INPUT = _JoinInput(INTERACTIONS, "video_id", "event_time")
_POST_INPUT = _JoinInput(POSTS, "id", "post_time")


def start_first_hour_pairs(
    spark: SparkSession,
    interactions: FeedSource,
    posts: FeedSource,
    output: str,
    run: StreamRun,
    slices: int | None = None,
    span: timedelta = HOUR,
    lateness: timedelta = JOIN_LATENESS,
) -> RunningJob:
    """Append each interaction that occurs within `span` after its video was posted, joined to the post.

    Each video's interactions are salted into `slices` buckets. The default depends on the state partition count.
    """
    run = _tune_run_for_join(spark, run, interactions, posts)
    event_side = _INTERACTION_INPUT.sliced_side(spark, interactions, run, slices)
    post_side = _POST_INPUT.sliced_side(spark, posts, run, slices=1)
    return run.append_batches(
        _join(event_side, post_side, run, span, lateness).pairs(), output
    )


def start_quiet_posts(
    spark: SparkSession,
    interactions: FeedSource,
    posts: FeedSource,
    output: str,
    run: StreamRun,
    span: timedelta = HOUR,
    lateness: timedelta = JOIN_LATENESS,
) -> RunningJob:
    """Append each post that received no interactions within `span` after it was posted.

    Any span that contains an interaction also contains the video's first or last interaction in some tumbling
    window of the same length, so most interactions can be dropped before they are shuffled and stored in state.
    """
    run = _tune_run_for_join(spark, run, interactions, posts)
    event_side = _INTERACTION_INPUT.side(spark, interactions, run)
    post_side = _POST_INPUT.sliced_side(spark, posts, run, slices=1)
    keep_first_and_last = partial(
        period_extremes, key=event_side.key, time=event_side.time, length=span
    )
    join = _join(
        event_side, post_side, run, span, lateness, thin_events=keep_first_and_last
    )
    return replace(run, chained_state=True).append_batches(
        join.unmatched_anchors(), output
    )


def start_first_hour_totals(
    spark: SparkSession,
    interactions: FeedSource,
    posts: FeedSource,
    output: str,
    run: StreamRun,
    slices: int | None = None,
    span: timedelta = HOUR,
    lateness: timedelta = JOIN_LATENESS,
) -> RunningJob:
    """Upsert one row per post with its early reaction counts by type and the seconds until its first reaction.

    Stream-stream joins only support append mode, so each batch of pairs is aggregated and merged into the stored
    totals. This keeps the totals current while the span is still open. Redelivered posts are deduplicated.
    """
    run = _tune_run_for_join(spark, run, interactions, posts)
    event_side = _INTERACTION_INPUT.sliced_side(spark, interactions, run, slices)
    pairs = _join_deduplicated_posts(
        event_side, _POST_INPUT.side(spark, posts, run), run, span, lateness
    )
    return run.upsert(
        pairs,
        output,
        ["post_time", "id"],
        prepare=_total_pairs,
        combine=_merge_totals,
        mode="append",
    )


def start_reaction_timeline(
    spark: SparkSession,
    interactions: FeedSource,
    posts: FeedSource,
    output: str,
    run: StreamRun,
    window: timedelta = HOUR,
    lateness: timedelta = JOIN_LATENESS,
    span: timedelta = HOUR,
) -> RunningJob:
    """Upsert reaction counts per post, time window and event type, to track engagement over time.

    Windows are aligned to the epoch and are updated while still open. Redelivered posts are deduplicated.
    """
    run.require_same(spark, window=window)
    keys = [*_POST_KEYS, "window_start", "window_end", "event"]

    def count_pairs(pairs: DataFrame) -> DataFrame:
        window_start = period_start(col("event_time"), window)
        windowed = pairs.withColumns(
            {"window_start": window_start, "window_end": window_start + lit(window)}
        )
        return windowed.groupBy(*keys).agg(count("*").alias("event_count"))

    def sum_counts(counts: DataFrame) -> DataFrame:
        return counts.groupBy(*keys).agg(F.sum("event_count").alias("event_count"))

    run = _tune_run_for_join(spark, run, interactions, posts)
    event_side = _INTERACTION_INPUT.sliced_side(spark, interactions, run, slices=None)
    pairs = _join_deduplicated_posts(
        event_side, _POST_INPUT.side(spark, posts, run), run, span, lateness
    )
    return run.upsert(
        pairs, output, keys, prepare=count_pairs, combine=sum_counts, mode="append"
    )


def _tune_run_for_join(
    spark: SparkSession, run: StreamRun, interactions: FeedSource, posts: FeedSource
) -> StreamRun:
    """Configure the run for the expected join state size when the input is known.

    The join stores every row in state, and each post under two periods, which is far cheaper in memory.
    """
    if not run.known_input:
        return run
    return run.holding(
        spark,
        INTERACTIONS.read(spark, interactions).count()
        + 2 * POSTS.read(spark, posts).count(),
    )


def _join(
    event_side: JoinSide,
    post_side: JoinSide,
    run: StreamRun,
    span: timedelta,
    lateness: timedelta,
    **prefilters: Transform,
) -> IntervalJoin:
    run.require_same(event_side.rows.sparkSession, span=span)
    return IntervalJoin(
        *with_join_lateness(event_side, post_side, lateness, run, **prefilters), span
    )


def _join_deduplicated_posts(
    event_side: JoinSide,
    post_side: JoinSide,
    run: StreamRun,
    span: timedelta,
    lateness: timedelta,
) -> DataFrame:
    post_keys_side = post_side._replace(rows=post_side.rows.select(*_POST_KEYS))
    join = _join(
        event_side, post_keys_side, run, span, lateness, thin_anchors=thin_copies
    )
    return replace(
        join, anchors=join.anchors._replace(rows=join.anchors.rows.dropDuplicates())
    ).pairs()


def _total_pairs(pairs: DataFrame) -> DataFrame:
    delay_seconds = floor(seconds_between(col("post_time"), col("event_time")))
    return pairs.groupBy(*_POST_KEYS).agg(
        *reaction_counts(), F.min(delay_seconds).alias("first_delay_seconds")
    )


def _merge_totals(totals: DataFrame) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in (*REACTIONS.values(), "total")]
    return totals.groupBy(*_POST_KEYS).agg(
        *sums, F.min("first_delay_seconds").alias("first_delay_seconds")
    )
