"""Event-time window and session aggregations. These also work on batch DataFrames, where watermarks are ignored."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, session_window

from gableflow.functions.times import format_duration


def with_watermark(df: DataFrame, time: str, lateness: timedelta | None) -> DataFrame:
    """Drop rows with a null event time and apply a watermark with a delay of `lateness`.

    If `lateness` is None, no watermark is set, so rows are never late and state is never evicted.
    """
    valid_df = df.filter(col(time).isNotNull())
    return (
        valid_df
        if lateness is None
        else valid_df.withWatermark(time, format_duration(lateness))
    )


def aggregate_windows(
    df: DataFrame,
    time: str,
    length: timedelta,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    slide: timedelta | None = None,
) -> DataFrame:
    """Aggregate per key and epoch-aligned window [`window_start`, `window_end`).

    Windows overlap if `slide` is shorter than `length`. With a watermark, a window accepts rows until the
    watermark reaches its end; its state is then evicted.
    """
    window = F.window(time, format_duration(length), format_duration(slide or length))
    agg_df = df.groupBy(window, *keys).agg(*aggregates)
    bounds = [
        col("window.start").alias("window_start"),
        col("window.end").alias("window_end"),
    ]
    return agg_df.select(*bounds, *agg_df.columns[1:])


def aggregate_sessions(
    df: DataFrame,
    time: str,
    gap_duration: timedelta,
    keys: Sequence[str],
    aggregates: Sequence[Column],
) -> DataFrame:
    """Aggregate per key and session window. A session closes after `gap_duration` of inactivity."""
    agg_df = df.groupBy(session_window(time, format_duration(gap_duration)), *keys).agg(
        *aggregates
    )
    bounds = [
        col("session_window.start").alias("session_start"),
        col("session_window.end").alias("session_end"),
    ]
    return agg_df.select(*keys, *bounds, *agg_df.columns[len(keys) + 1 :])
