"""Interaction and post feed definitions, and the window and lateness settings shared by the engagement jobs."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, count, count_if

from gableflow.sources.feeds import Feed

INTERACTIONS = Feed(
    "user_id bigint, video_id bigint, event string, event_time timestamp"
)
POSTS = Feed("id bigint, name string, post_time timestamp")

# In stored history, the number of the batch that a row arrived in. Batches arrive in ascending order.
BATCH_COLUMN = "batch_no"

# Maps each reaction type, exactly as it appears in the feed, to its count column.
REACTIONS = {"Like": "likes", "Comment": "comments", "Forward": "forwards"}

HOUR = timedelta(hours=1)
COUNT_LATENESS = timedelta(minutes=30)
JOIN_LATENESS = timedelta(minutes=5)


def reaction_counts() -> list[Column]:
    """Return a count aggregate per reaction type, plus a `total` that includes unrecognised event types."""
    counts = [
        count_if(col("event") == event_type).alias(column)
        for event_type, column in REACTIONS.items()
    ]
    return [*counts, count("*").alias("total")]
