"""Backfill or replay a streaming job over stored tables, using a dedicated checkpoint and output."""

from __future__ import annotations

import math
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from gableflow import storage
from gableflow.session import parse_size, session_settings
from gableflow.sources.feeds import OpenedFeed
from gableflow.sources.parquet import read_parquet
from gableflow.streaming.running import RunningJob, StreamRun

_INPUT_BYTES_PER_PARTITION = 32 * 2**20
# Parquet rows can expand to 40x their on-disk size when the scan task also sorts or aggregates them.
_INPUT_BYTES_PER_TASK = 16 * 2**20
_MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"

StreamingJob = Callable[..., RunningJob]


def backfill(
    spark: SparkSession,
    job: StreamingJob,
    inputs: Mapping[str, str],
    flush: bool = False,
    **options,
) -> DataFrame:
    """Run `job` over all input in a single batch, so no rows are late, and return its output.

    `inputs` maps the job's input parameters to paths, and `options` are its other arguments. Jobs that emit
    rows only after the watermark passes them need `flush`, which runs a final no-data batch.
    """
    work_dir = storage.create_work_folder(spark, "backfill")
    run = replace(
        _build_sized_run(spark, work_dir, inputs.values()), idle_batches=flush
    )
    with session_settings(spark, _small_split_conf(spark)):
        return job(
            spark, **inputs, output=f"{work_dir}/output", run=run, **options
        ).result()


@dataclass(frozen=True)
class ReplayResult:
    """A completed replay: its result DataFrame, its output path and the delivery ID of each micro-batch."""

    result: DataFrame
    output: str
    deliveries: list[int]


def replay(
    spark: SparkSession,
    job: StreamingJob,
    inputs: Mapping[str, str],
    delivery_col: str,
    flush: bool = False,
    **options,
) -> ReplayResult:
    """Replay Parquet tables through `job` in arrival order, with one micro-batch per value of `delivery_col`.

    The tables are partitioned by delivery in one parallel pass, and each partition is then moved into a watched
    directory. All inputs share that file source, so a delivery becomes visible atomically, however many files and
    inputs it spans. Requires a file system with atomic directory renames.
    """
    work_dir = storage.create_work_folder(spark, "replay")
    tables = {name: read_parquet(spark, path) for name, path in inputs.items()}
    # Nest each input in its own struct column, which is null for rows from the other inputs.
    nested_dfs = [
        table.select(delivery_col, struct("*").alias(name))
        for name, table in tables.items()
    ]
    union_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), nested_dfs
    )
    union_df.write.partitionBy(delivery_col).parquet(f"{work_dir}/waiting")

    partition_dirs = storage.glob_paths(spark, f"{work_dir}/waiting/{delivery_col}=*")
    delivery_ids = sorted(int(path.rpartition("=")[2]) for path in partition_dirs)
    batch_dirs = [
        f"{work_dir}/waiting/{delivery_col}={delivery_id}"
        for delivery_id in delivery_ids
    ]
    if flush or not batch_dirs:
        batch_dirs.append(f"{work_dir}/closing")
        union_df.drop(delivery_col).filter(lit(False)).write.parquet(batch_dirs[-1])

    storage.make_folder(spark, f"{work_dir}/arrived")
    stream_df = spark.readStream.schema(union_df.drop(delivery_col).schema).parquet(
        f"{work_dir}/arrived/*"
    )
    feeds = {
        name: OpenedFeed(
            stream_df.filter(col(name).isNotNull()).select(f"{name}.*"), history=table
        )
        for name, table in tables.items()
    }
    batch_sizes = [storage.size_in_bytes(spark, batch_dir) for batch_dir in batch_dirs]
    max_share = max(batch_sizes) / sum(batch_sizes)
    run = replace(
        _build_sized_run(spark, work_dir, inputs.values()),
        follow=True,
        idle_batches=False,
        batch_share=max_share,
    )
    with session_settings(spark, _small_split_conf(spark)):
        running_job = job(
            spark, **feeds, output=f"{work_dir}/output", run=run, **options
        )
        try:
            for batch_count, batch_dir in enumerate(batch_dirs, start=1):
                storage.move(spark, batch_dir, f"{work_dir}/arrived/{batch_count}")
                if running_job.wait_for_batches(batch_count) != batch_count:
                    raise OSError(
                        f"{batch_dir} arrived in pieces; a replay needs atomic renames in {work_dir}"
                    )
        finally:
            running_job.stop()
    return ReplayResult(running_job.read(), f"{work_dir}/output", delivery_ids)


def _small_split_conf(spark: SparkSession) -> dict[str, int]:
    """Return a conf that caps the split size, which file streams read from the source session, not the query."""
    return {
        _MAX_PARTITION_BYTES_KEY: min(
            _INPUT_BYTES_PER_TASK, parse_size(spark.conf.get(_MAX_PARTITION_BYTES_KEY))
        )
    }


def _build_sized_run(
    spark: SparkSession, work_dir: str, paths: Collection[str]
) -> StreamRun:
    """Build a run for bounded input, scaling the number of state partitions with the input size."""
    input_bytes = sum(storage.size_in_bytes(spark, path) for path in paths)
    cores = spark.sparkContext.defaultParallelism
    partitions_per_core = math.ceil(input_bytes / _INPUT_BYTES_PER_PARTITION / cores)
    return StreamRun(
        f"{work_dir}/checkpoint",
        state_partitions=cores * max(partitions_per_core, 1),
        known_input=True,
        # Tracking the state row count costs a lookup per write, and one-off runs do not need the metric.
        settings={
            "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": False
        },
    )
