"""Input partitioning and micro-batch sizing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

_MIN_BYTES = 768 * 2**10
_MAX_BYTES_PER_CORE = 128 * 2**20


def repartition_for_parallelism(
    df: DataFrame, key: str, backlog: DataFrame | None = None
) -> DataFrame:
    """Repartition a source DataFrame by its unique `key` if the scan would otherwise leave cores idle.

    Parquet row groups are not splittable, so a medium-sized single-file table runs in one task. A shuffle pays off
    before expensive per-row processing. Very small tables and those with enough files or bytes are left unchanged.
    A stream is repartitioned only if `backlog` is provided and meets the same criteria.
    """
    reference_df = df if backlog is None else backlog
    if reference_df.isStreaming:
        return df
    num_cores = reference_df.sparkSession.sparkContext.defaultParallelism
    size_bytes = int(
        reference_df._jdf.queryExecution().analyzed().stats().sizeInBytes()
    )
    if (
        _MIN_BYTES <= size_bytes <= num_cores * _MAX_BYTES_PER_CORE
        and len(reference_df.inputFiles()) < num_cores
    ):
        return df.repartition(num_cores, key)
    return df


def file_stream_reader(
    spark: SparkSession, schema: StructType | str, files_per_batch: int | None
) -> DataStreamReader:
    """Create a stream reader limited to `files_per_batch` new files per micro-batch, or unlimited if None."""
    reader = spark.readStream.schema(schema)
    return (
        reader
        if files_per_batch is None
        else reader.option("maxFilesPerTrigger", files_per_batch)
    )
