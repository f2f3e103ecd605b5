"""Telemetry jobs exposed as queries over the `host_samples` and `usage_messages` tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gableflow import storage
from gableflow.functions.numbers import finite_or_null
from gableflow.plans.telemetry import messages, monitor, samples
from gableflow.sources.parquet import table_path
from gableflow.streaming.backfill import backfill
from gableflow.streaming.running import StreamRun

SAMPLES_TABLE = "host_samples"
MESSAGES_TABLE = "usage_messages"


def usage_percentages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CPU and memory usage percentages for each sample."""
    return samples.percentages(_read_samples(spark, data_dir))


def cpu_usage_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CPU usage percentage for each sample, excluding nulls."""
    return (
        usage_percentages(spark, data_dir)
        .drop("mem_pct")
        .filter(col("cpu_pct").isNotNull())
    )


def memory_usage_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the memory usage percentage for each sample, excluding nulls."""
    return (
        usage_percentages(spark, data_dir)
        .drop("cpu_pct")
        .filter(col("mem_pct").isNotNull())
    )


def metric_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the stored samples to topic records without publishing them."""
    return _parse_consumed_records(
        samples.to_usage_records(_read_samples(spark, data_dir))
    )


def topic_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the sample stream to the CPU and memory topics and read all records back."""
    return _parse_consumed_records(
        backfill(
            spark,
            samples.start_publishing,
            {"samples": table_path(data_dir, SAMPLES_TABLE)},
        )
    )


def fleet_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the sample stream, then consume the topics to summarize usage per host."""
    work_dir = storage.create_work_folder(spark, "topics")
    publisher_run = StreamRun(f"{work_dir}/checkpoint")
    samples.start_publishing(
        spark, table_path(data_dir, SAMPLES_TABLE), f"{work_dir}/topics", publisher_run
    ).wait()
    return backfill(spark, monitor.start_monitoring, {"topics": f"{work_dir}/topics"})


def host_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps longer than ten seconds in each host's samples."""
    return samples.find_silences(_read_samples(spark, data_dir))


def cpu_overload_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods where a host's CPU usage was at least 90% for five or more consecutive samples."""
    return samples.find_overloads(_read_samples(spark, data_dir))


def usage_minute_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate usage from the message stream by host, topic and minute."""
    return backfill(
        spark,
        messages.start_minute_stats,
        {"messages": table_path(data_dir, MESSAGES_TABLE)},
    )


def usage_latest_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fleet status table after processing the entire message stream."""
    return backfill(
        spark,
        messages.start_fleet_status,
        {"messages": table_path(data_dir, MESSAGES_TABLE)},
    )


def cpu_memory_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the two topics to pair each sample's CPU and memory readings."""
    return backfill(
        spark,
        messages.start_pairing,
        {"messages": table_path(data_dir, MESSAGES_TABLE)},
    )


def usage_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p95 and p99 usage per host and topic."""
    return messages.host_quantiles(
        messages.MESSAGES.read(spark, table_path(data_dir, MESSAGES_TABLE))
    )


def _read_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return samples.SAMPLES.read(spark, table_path(data_dir, SAMPLES_TABLE))


def _parse_consumed_records(records: DataFrame) -> DataFrame:
    percent = finite_or_null(col("value").try_cast("double"))
    return records.select(
        "topic",
        col("key").alias("record_key"),
        col("value").alias("record_value"),
        percent.alias("percent"),
    )
