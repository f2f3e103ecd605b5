"""Raw host sample processing: usage percentages, topic publishing, and gap and overload detection."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from gableflow.functions.numbers import finite_or_null, ieee_divide
from gableflow.functions.times import seconds_between
from gableflow.operators.timelines import find_gaps, find_runs
from gableflow.sources.feeds import Feed, FeedSource
from gableflow.streaming.running import RunningJob, StreamRun
from gableflow.streaming.topics import publish

SAMPLES = Feed(
    "client_id string, sample_time timestamp, cpu_load double, free_bytes bigint, total_bytes bigint",
    fractional_times=True,
)

# Output topics for the CPU and memory usage percentages.
CPU_TOPIC = "cpu-monitor"
MEMORY_TOPIC = "mem-monitor"

# Samples are expected every two seconds. An interval above this limit is a gap and ends an overload period.
MAX_SAMPLE_GAP = timedelta(seconds=10)
OVERLOAD_THRESHOLD = 0.9
MIN_OVERLOAD_SAMPLES = 5


def cpu_percent() -> Column:
    return col("cpu_load") * 100


def memory_percent() -> Column:
    """Return used memory as an unclamped percentage. A zero total yields NaN or infinity."""
    total = col("total_bytes").cast("double")
    free = col("free_bytes").cast("double")
    return ieee_divide(total - free, total) * 100


def is_failed_reading() -> Column:
    return (
        col("cpu_load").isNull()
        | col("free_bytes").isNull()
        | col("total_bytes").isNull()
    )


def percentages(samples: DataFrame) -> DataFrame:
    """Compute CPU and memory usage percentages per sample. Missing or non-finite values become null."""
    return samples.select(
        "client_id",
        "sample_time",
        finite_or_null(cpu_percent()).alias("cpu_pct"),
        finite_or_null(memory_percent()).alias("mem_pct"),
    )


def to_usage_records(samples: DataFrame) -> DataFrame:
    """Unpivot each successful reading into a CPU record and a memory record.

    Output columns are `topic`, `key` (the host), `value` (the percentage as a string) and `timestamp`.
    """
    wide_df = samples.filter(~is_failed_reading()).select(
        col("client_id").alias("key"),
        col("sample_time").alias("timestamp"),
        cpu_percent().cast("string").alias(CPU_TOPIC),
        memory_percent().cast("string").alias(MEMORY_TOPIC),
    )
    records = wide_df.unpivot(
        ["key", "timestamp"], [CPU_TOPIC, MEMORY_TOPIC], "topic", "value"
    )
    return records.select("topic", "key", "value", "timestamp")


def start_publishing(
    spark: SparkSession, samples: FeedSource, output: str, run: StreamRun
) -> RunningJob:
    """Publish each streamed sample's CPU and memory percentages to their topics, keyed by host.

    `output` is `kafka://host:port` or a directory, which gets one subdirectory per topic. Failed readings are
    skipped and their count is logged per batch. Write failures are also logged.
    """
    stream = SAMPLES.stream(spark, samples, run.files_per_batch)
    observed_stream = stream.observe(
        "readings", count_if(is_failed_reading()).alias("failed_readings")
    )
    return publish(to_usage_records(observed_stream), output, run)


def find_silences(
    samples: DataFrame, max_pause: timedelta = MAX_SAMPLE_GAP
) -> DataFrame:
    """Find reporting gaps longer than `max_pause` per host. `resumed` is null if the gap is still open."""
    return find_gaps(samples, "client_id", "sample_time", max_pause).select(
        "client_id",
        col("gap_start").alias("last_seen"),
        when(~col("is_open"), col("gap_end")).alias("resumed"),
        seconds_between(col("gap_start"), col("gap_end")).alias("silent_seconds"),
    )


def find_overloads(
    samples: DataFrame,
    load: float = OVERLOAD_THRESHOLD,
    min_samples: int = MIN_OVERLOAD_SAMPLES,
) -> DataFrame:
    """Find periods where a host's CPU load stayed at or above `load` for at least `min_samples` samples.

    Loads outside [0, 1] are ignored. Samples are deduplicated by host and timestamp, keeping the highest load.
    """
    valid_samples = samples.filter(col("cpu_load").between(0, 1))
    max_loads = valid_samples.groupBy("client_id", "sample_time").agg(
        F.max("cpu_load").alias("cpu_load")
    )
    periods = find_runs(
        max_loads,
        "client_id",
        "sample_time",
        "cpu_load",
        col("cpu_load") >= load,
        MAX_SAMPLE_GAP,
    )
    return periods.filter(col("row_count") >= min_samples).select(
        "client_id",
        col("run_start").alias("spell_start"),
        col("run_end").alias("spell_end"),
        col("row_count").alias("samples"),
        (col("value_sum") / col("row_count") * 100).alias("mean_pct"),
    )
