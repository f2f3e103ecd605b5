"""Streaming file I/O between tasks and shared storage, for formats that have no Spark data source.

Works with any filesystem that `pyarrow.fs` supports: a shared mount, HDFS or an object store.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gableflow import storage


def create_output_dir(spark: SparkSession, path: str) -> str:
    """Create an output directory, which must not already exist, and return its fully qualified URI for use in tasks."""
    if storage.exists(spark, path):
        raise FileExistsError(path)
    storage.make_folder(spark, path)
    return storage.qualify_path(spark, path)


def list_files(spark: SparkSession, path: str, pattern: str) -> DataFrame:
    """Return one row per non-empty `file` under `path` whose name matches a glob pattern, partitioned by file size."""
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter=pattern
    )
    return reader.load(path).select(col("path").alias("file"))


def _resolve_filesystem(address: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(quote(address, safe="/:@"))


def open_file(address: str) -> pa.NativeFile:
    filesystem, path = _resolve_filesystem(address)
    return filesystem.open_input_file(path)


@contextmanager
def create_file(address: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and move it to `address` once it is complete.

    A task that fails mid-write leaves a hidden temporary file, which readers ignore. A retried task overwrites the
    output of its previous attempt with identical content.
    """
    filesystem, path = _resolve_filesystem(address)
    temp_path = posixpath.join(posixpath.dirname(path), f".{uuid.uuid4().hex}.draft")
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        yield stream
    filesystem.move(temp_path, path)
