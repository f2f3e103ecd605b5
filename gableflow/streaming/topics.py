"""Publish and consume keyed text records using Kafka or file-backed topics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gableflow.sources.feeds import Feed
from gableflow.streaming.running import RunningJob, StreamRun

KAFKA_SCHEME = "kafka://"
_RECORDS = Feed("key string, value string, timestamp timestamp, topic string")


def publish(records_df: DataFrame, destination: str, run: StreamRun) -> RunningJob:
    """Write a stream of records with `topic`, `key`, `value` and `timestamp` columns.

    A `kafka://host:port[,host:port]` destination requires Spark's Kafka connector and delivers at least once.
    Any other destination is a directory partitioned by topic, where each record is written exactly once.
    """
    if not destination.startswith(KAFKA_SCHEME):
        return run.append(records_df, destination, partition_by=["topic"])
    brokers = destination.removeprefix(KAFKA_SCHEME)
    writer = records_df.writeStream.format("kafka").option(
        "kafka.bootstrap.servers", brokers
    )
    return RunningJob([run.start(records_df.sparkSession, writer)])


def subscribe(
    spark: SparkSession, source: str, topics: Sequence[str], run: StreamRun
) -> DataFrame:
    """Stream the records published to `topics` at `source`, starting from the earliest."""
    if not source.startswith(KAFKA_SCHEME):
        return _RECORDS.stream(spark, f"parquet::{source}", run.files_per_batch).filter(
            col("topic").isin(*topics)
        )
    reader = spark.readStream.format("kafka").option(
        "kafka.bootstrap.servers", source.removeprefix(KAFKA_SCHEME)
    )
    records_df = reader.load(subscribe=",".join(topics), startingOffsets="earliest")
    return records_df.select(
        col("key").cast("string"), col("value").cast("string"), "timestamp", "topic"
    )
