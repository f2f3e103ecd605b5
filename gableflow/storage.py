"""File system utilities and shared storage for intermediate tables.

All operations use the Hadoop FileSystem API, so local disks, HDFS and object stores behave the same way.
Caller-supplied paths are never overwritten or deleted.
"""

from __future__ import annotations

import json
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from gableflow.session import session_settings

_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": 4}


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified URI, so it resolves the same way on every node."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def is_mounted(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is on an OS-mounted file system rather than HDFS or an object store."""
    fs, _ = _get_fs_and_path(spark, path)
    return fs.getUri().getScheme() == "file"


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching a glob pattern, sorted by name."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def any_match(spark: SparkSession, pattern: str) -> bool:
    """Return whether a glob pattern matches any path, without fetching the matches from the JVM."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def first_data_file(spark: SparkSession, pattern: str) -> str | None:
    """Find one non-empty file that Spark would read for a path or glob pattern, without a full listing.

    Raises ValueError if files exist only in non-partition subdirectories, which Spark would silently skip.
    """
    fs, hadoop_path = _get_fs_and_path(spark, pattern)

    def find_file(statuses, include_all_dirs: bool) -> str | None:
        for status in statuses:
            if status.isDirectory():
                children = (
                    child
                    for child in fs.listStatus(status.getPath())
                    if _is_visible_to_spark(child, include_all_dirs)
                )
                if data_file := find_file(children, include_all_dirs):
                    return data_file
            elif status.getLen():
                return status.getPath().toString()
        return None

    matches = fs.globStatus(hadoop_path) or []
    data_file = find_file(matches, include_all_dirs=False)
    if not data_file and find_file(matches, include_all_dirs=True):
        raise ValueError(
            f"{pattern} has files only in subfolders; name those with a pattern such as {pattern}/*"
        )
    return data_file


def _is_visible_to_spark(status, include_all_dirs: bool) -> bool:
    name = status.getPath().getName()
    return (
        "=" in name
        and status.isDirectory()
        or name[0] not in "._"
        and (include_all_dirs or status.isFile())
    )


def read_first_bytes(spark: SparkSession, path: str, num_bytes: int) -> bytes:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readNBytes(num_bytes))


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of a directory tree."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename `source` to `target`, which must not exist yet."""
    fs, source_path = _get_fs_and_path(spark, source)
    _, target_path = _get_fs_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Write a small JSON document to a new file, via a temporary file so partial writes are never visible."""
    if exists(spark, path):
        raise FileExistsError(path)
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    fs, hadoop_path = _get_fs_and_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(json.dumps(value).encode())
    finally:
        stream.close()
    move(spark, temp_path, path)


def read_json(spark: SparkSession, path: str) -> Any:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def read_or_create_json(
    spark: SparkSession, path: str, default_factory: Callable[[], Any]
) -> Any:
    """Read the JSON document at `path`, first creating it from `default_factory` if it does not exist."""
    if not exists(spark, path):
        write_json(spark, path, default_factory())
    return read_json(spark, path)


def get_shared_root(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by `spark.checkpoint.dir`.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    fs, temp_dir = _get_fs_and_path(spark, tempfile.mkdtemp(prefix="gableflow-"))
    fs.deleteOnExit(temp_dir)
    sc.setCheckpointDir(temp_dir.toString())
    return sc.getCheckpointDir()


def create_work_folder(spark: SparkSession, purpose: str) -> str:
    """Create a working directory under the shared root. It is deleted when the application exits."""
    path = f"{get_shared_root(spark)}/gableflow-{purpose}-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def write_table(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write `rows` as a new Parquet table and return that table. Fails if `path` exists.

    Each task writes a few partitions concurrently, and sorts by partition only if it exceeds the writer limit.
    """
    with session_settings(
        rows.sparkSession, _CONCURRENT_WRITERS_CONF if partition_by else {}
    ):
        rows.write.partitionBy(*partition_by).parquet(path, mode="errorifexists")
    return (
        rows.sparkSession.read.schema(rows.schema)
        .parquet(path)
        .to(rows.schema.toNullable())
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize `rows` to shared storage, so the result can be reused even after executor loss.

    Upstream shuffle files are cleaned up immediately rather than at a later garbage collection.
    """
    spark = rows.sparkSession
    with session_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": True}
    ):
        return write_table(rows, f"{create_work_folder(spark, 'table')}/rows")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of the block. Lost partitions are recomputed from their lineage."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
