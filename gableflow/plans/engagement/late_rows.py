"""Measure late-arriving rows and backfill them into the hourly counts.

A stream drops late rows silently, so they are recovered from the batch history using the same watermark rule:
a row is late if its hourly window ended at least `lateness` before the maximum event time of earlier batches.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
    unix_micros,
)

from gableflow import storage
from gableflow.functions.times import to_microseconds, period_start
from gableflow.operators.joins import lookup
from gableflow.operators.timelines import exclusive_running_max
from gableflow.plans.engagement.feeds import COUNT_LATENESS, BATCH_COLUMN, HOUR
from gableflow.plans.engagement.hourly import HOURLY_KEYS, hourly_counts
from gableflow.streaming.tables import UpsertTable

CANDIDATE_LATENESS_MINUTES = (0, 5, 30, 120, 720, 1440)


def lateness_losses(
    history: DataFrame, minutes: Sequence[int] = CANDIDATE_LATENESS_MINUTES
) -> DataFrame:
    """How many rows the hourly counts would have dropped under each allowed lateness, to help choose one."""
    late_counts = [
        struct(
            lit(threshold).alias("lateness_minutes"),
            count_if(_is_late(timedelta(minutes=threshold))).alias("late_rows"),
        )
        for threshold in minutes
    ]
    totals = _with_lateness_micros(history).agg(
        array(*late_counts).alias("losses"), count("*").alias("total_rows")
    )
    report = totals.select(inline("losses"), "total_rows")
    return report.withColumn("late_share", try_divide("late_rows", "total_rows"))


def separate_late_rows(
    history: DataFrame,
    output: str,
    streamed: str | None = None,
    lateness: timedelta = COUNT_LATENESS,
) -> DataFrame:
    """Write the on-time hourly counts to `output/hourly` and the late rows to `output/late`; return the latter.

    If a stream has already counted this history into the table `streamed`, its counts are taken over. They are
    repaired in a copy, because the stream owns its table.
    """
    spark = history.sparkSession
    events = _with_lateness_micros(history)
    if streamed:
        on_time_counts = UpsertTable.open(spark, streamed).read()
    else:
        on_time_counts = hourly_counts(events.filter(~_is_late(lateness))).drop(
            "window_end"
        )
    table = UpsertTable(spark, f"{output}/hourly", HOURLY_KEYS)
    table.upsert(
        on_time_counts.withColumn("late_rows", lit(0).cast("bigint")), batch_id=0
    )
    return storage.write_table(
        events.filter(_is_late(lateness)).drop("overdue"), f"{output}/late"
    )


def merge_late_rows(spark: SparkSession, output: str) -> DataFrame:
    """Merge `output/late` into `output/hourly`, inserting missing groups, and return the updated table.

    The merge is idempotent: each group records in `late_rows` how many late rows it already includes, and only
    the difference is applied.
    """
    table = UpsertTable.open(spark, f"{output}/hourly")
    late_counts = hourly_counts(spark.read.parquet(f"{output}/late")).select(
        *HOURLY_KEYS, col("event_count").alias("due")
    )
    grouped = (
        table.read()
        .unionByName(late_counts, allowMissingColumns=True)
        .groupBy(*HOURLY_KEYS)
    )
    count_cols = ["event_count", "late_rows", "due"]
    totals = grouped.agg(*[F.sum(name).alias(name) for name in count_cols]).na.fill(
        0, count_cols
    )
    delta = col("due") - col("late_rows")
    updates = totals.filter(delta != 0).select(
        *HOURLY_KEYS,
        (col("event_count") + delta).alias("event_count"),
        col("due").alias("late_rows"),
    )
    table.upsert(updates, table.changes.batch_ids()[-1] + 1)
    return table.read()


def _with_lateness_micros(history: DataFrame) -> DataFrame:
    """Add `overdue`: microseconds from the end of a row's hourly window to the maximum event time of earlier batches.

    Rows with a null event time are dropped.
    """
    events = history.filter(col("event_time").isNotNull())
    batches = exclusive_running_max(
        events, BATCH_COLUMN, unix_micros("event_time")
    ).toDF("delivery", "latest_before")
    joined = lookup(events, batches, {BATCH_COLUMN: "delivery"}, "left")
    hour_end = unix_micros(period_start(col("event_time"), HOUR) + lit(HOUR))
    return joined.select(
        *history.columns, (col("latest_before") - hour_end).alias("overdue")
    )


def _is_late(lateness: timedelta) -> Column:
    return coalesce(col("overdue") >= to_microseconds(lateness), lit(False))
