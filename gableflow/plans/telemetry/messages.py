"""Consumers for the monitor topics' message log, which may contain duplicate, late or malformed messages.

Rows with the same `message_id` are exact duplicates. By default no message is considered late. Setting `lateness`
adds a watermark, which lets the per-minute aggregation evict state and drop late messages.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, coalesce, col, count, explode, lit, struct

from gableflow.functions.numbers import parse_decimal
from gableflow.operators.counting import quantiles
from gableflow.plans.telemetry.samples import CPU_TOPIC, MEMORY_TOPIC
from gableflow.sources.feeds import Feed, FeedSource
from gableflow.streaming.interval_join import IntervalJoin, JoinSide
from gableflow.streaming.running import RunningJob, StreamRun
from gableflow.streaming.tables import BATCH_ID, UpsertTable, segment_index
from gableflow.streaming.thinning import deduplicate_stream
from gableflow.streaming.windows import aggregate_windows

MESSAGES = Feed(
    "message_id bigint, topic string, client_id string, reading string, sent_time timestamp",
    fractional_times=True,
)

PAIRING_INTERVAL = timedelta(seconds=1)
USAGE_QUANTILES = (0.5, 0.95, 0.99)
USAGE_RANK_ERROR = 0.005

_HOST_TOPIC_KEYS = ("topic", "client_id")


def is_valid() -> Column:
    """Check that a message has a `client_id` and a decimal reading between 0 and 100."""
    in_range = parse_decimal(col("reading")).between(0, 100)
    return col("client_id").isNotNull() & coalesce(in_range, lit(False))


def parse_valid_readings(messages: DataFrame) -> DataFrame:
    """Filter to valid messages and replace the `reading` string with a numeric `percent` column."""
    return (
        messages.filter(is_valid())
        .withColumn("percent", parse_decimal(col("reading")))
        .drop("reading")
    )


def host_quantiles(messages: DataFrame) -> DataFrame:
    """Estimate p50, p95 and p99 usage per host and topic for capacity planning."""
    readings = parse_valid_readings(messages).distinct()
    estimates = quantiles(
        readings, _HOST_TOPIC_KEYS, "percent", USAGE_QUANTILES, USAGE_RANK_ERROR
    )
    return estimates.select(
        *_HOST_TOPIC_KEYS,
        "fraction",
        col("row_count").alias("readings"),
        col("estimate").alias("percent"),
    )


def start_minute_stats(
    spark: SparkSession,
    messages: FeedSource,
    output: str,
    run: StreamRun,
    lateness: timedelta | None = None,
) -> RunningJob:
    """Upsert each host's mean, min and max usage per topic and minute into `output/minutes`.

    Invalid messages are quarantined unchanged in `output/invalid`.
    """
    run.claim(spark, output)
    stream = MESSAGES.stream(spark, messages, run.files_per_batch)
    aggregations = [
        count("*").alias("readings"),
        avg("percent").alias("mean_pct"),
        F.min("percent").alias("min_pct"),
        F.max("percent").alias("max_pct"),
    ]
    readings = deduplicate_stream(parse_valid_readings(stream), "sent_time", lateness)
    stats = aggregate_windows(
        readings, "sent_time", timedelta(minutes=1), _HOST_TOPIC_KEYS, aggregations
    )
    keys = [*_HOST_TOPIC_KEYS, "window_start"]
    stats_job = run.upsert(
        stats.select(*keys, "readings", "mean_pct", "min_pct", "max_pct"),
        f"{output}/minutes",
        keys,
    )
    return stats_job.alongside(
        run.side_output("invalid").append(
            stream.filter(~is_valid()), f"{output}/invalid"
        )
    )


def start_fleet_status(
    spark: SparkSession, messages: FeedSource, output: str, run: StreamRun
) -> RunningJob:
    """Upsert the latest valid reading per host and topic. Stale and duplicate messages have no effect."""
    latest = F.max(struct("sent_time", "message_id", "percent")).alias("newest")
    status = (
        parse_valid_readings(MESSAGES.stream(spark, messages, run.files_per_batch))
        .groupBy(*_HOST_TOPIC_KEYS)
        .agg(latest)
    )
    updates = status.select(
        *_HOST_TOPIC_KEYS, "newest.message_id", "newest.sent_time", "newest.percent"
    )
    return run.upsert(updates, output, _HOST_TOPIC_KEYS)


def start_pairing(
    spark: SparkSession, messages: FeedSource, output: str, run: StreamRun
) -> RunningJob:
    """Join each CPU message to the memory messages its host sent within the next second, and append the pairs.

    Messages may arrive arbitrarily late, so no watermark could evict them from streaming state. Valid messages are
    instead stored by hour in a table under the checkpoint path, and each batch reads only the hours it can match.
    """
    message_table = UpsertTable(
        spark, f"{run.checkpoint}/messages", ["sent_time", "message_id"]
    )

    def process_batch(batch: DataFrame, batch_id: int) -> DataFrame:
        hours = array(
            *(
                segment_index(col("sent_time") + lit(offset))
                for offset in (-PAIRING_INTERVAL, PAIRING_INTERVAL)
            )
        )
        existing_df = batch.filter(lit(False))
        if batch_id:
            existing_df = message_table.read(
                batch_id - 1,
                {hour for (hour,) in batch.select(explode(hours)).distinct().collect()},
            )
        message_table.upsert(
            batch.distinct().join(existing_df, "message_id", "left_anti"), batch_id
        )
        new_df = message_table.changes.read([batch_id]).drop(BATCH_ID)
        return _join_new_pairs(
            new_df.withColumn("is_new", lit(True)).union(
                existing_df.withColumn("is_new", lit(False))
            )
        )

    readings = parse_valid_readings(
        MESSAGES.stream(spark, messages, run.files_per_batch)
    )
    return run.append_batches(
        readings.filter(col("sent_time").isNotNull()), output, process_batch
    )


def _join_new_pairs(readings: DataFrame) -> DataFrame:
    """Return CPU/memory pairs where at least one side `is_new`. Earlier batches already emitted the rest."""

    def build_join_side(topic: str, prefix: str) -> JoinSide:
        topic_df = readings.filter(col("topic") == topic).toDF(
            *(f"{prefix}_{name}" for name in readings.columns)
        )
        return JoinSide(topic_df, f"{prefix}_client_id", f"{prefix}_sent_time")

    join = IntervalJoin(
        events=build_join_side(MEMORY_TOPIC, "mem"),
        anchors=build_join_side(CPU_TOPIC, "cpu"),
        length=PAIRING_INTERVAL,
    )
    return (
        join.pairs()
        .filter("cpu_is_new OR mem_is_new")
        .select(
            "cpu_message_id",
            "mem_message_id",
            col("cpu_client_id").alias("client_id"),
            col("cpu_sent_time").alias("sent_time"),
            col("cpu_percent").alias("cpu_pct"),
            col("mem_percent").alias("mem_pct"),
        )
    )
