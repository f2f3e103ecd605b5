"""Batch and streaming readers for Parquet tables."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType, TimestampNTZType, TimestampType

from gableflow import storage
from gableflow.sources.partitioning import file_stream_reader


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table under `data_dir`. The table may be a single file or a directory."""
    return posixpath.join(data_dir, f"{table_name}.parquet")


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table, interpreting timezone-naive timestamps as UTC."""
    fields = [
        (
            StructField(field.name, TimestampType())
            if isinstance(field.dataType, TimestampNTZType)
            else field
        )
        for field in spark.read.parquet(path).schema
    ]
    return spark.read.schema(StructType(fields)).parquet(path)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return read_parquet(spark, table_path(data_dir, table_name))


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int | None,
) -> DataFrame:
    """Stream Parquet data from a directory, glob pattern or single file."""
    if storage.is_file(spark, path):
        # The file stream source rejects a plain file path but accepts a glob matching only that file.
        parent_dir, file_name = posixpath.split(path)
        path = posixpath.join(parent_dir, f"{{{file_name}}}")
    return file_stream_reader(spark, schema, files_per_batch).parquet(path)
