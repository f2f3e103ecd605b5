"""Fleet monitoring over the topics written by `samples.start_publishing`."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, struct, when

from gableflow.functions.numbers import parse_decimal
from gableflow.plans.telemetry.samples import CPU_TOPIC, MEMORY_TOPIC
from gableflow.streaming.running import RunningJob, StreamRun
from gableflow.streaming.topics import subscribe


def start_monitoring(
    spark: SparkSession, topics: str, output: str, run: StreamRun
) -> RunningJob:
    """Upsert record counts and mean, max and latest usage per host and topic.

    `topics` is the publisher's output location. Only numeric values between 0 and 100 count as usage. Ties on the
    latest timestamp resolve to the highest value. Late records are never dropped, and arrival order does not matter.
    """
    parsed_value = parse_decimal(col("value"))
    records = subscribe(spark, topics, [CPU_TOPIC, MEMORY_TOPIC], run)
    readings = records.withColumn(
        "percent", when(parsed_value.between(0, 100), parsed_value)
    )
    reading_struct = struct(
        col("timestamp").alias("last_time"), col("percent").alias("last_pct")
    )
    summary = readings.groupBy("topic", col("key").alias("client_id")).agg(
        count("*").alias("record_count"),
        count_if(col("percent").isNull()).alias("invalid_count"),
        avg("percent").alias("mean_pct"),
        F.max("percent").alias("max_pct"),
        F.max(when(col("percent").isNotNull(), reading_struct)).alias("last"),
    )
    return run.upsert(
        summary.select("*", "last.*").drop("last"), output, ["topic", "client_id"]
    )
