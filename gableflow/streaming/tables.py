"""Parquet tables that support exactly-once writes from `foreachBatch`.

Each batch attempt writes to its own directory and is committed only once Spark writes the `_SUCCESS` marker.
A crash therefore never exposes partial output, and files are never overwritten or deleted.
"""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Callable, Collection, Sequence
from datetime import timedelta
from functools import reduce
from itertools import count, takewhile

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull

from gableflow import storage
from gableflow.functions.times import period_index

BATCH_ID = "batch_id"
BATCHES_PER_SNAPSHOT = 32
SEGMENT_LENGTH = timedelta(hours=1)


class BatchLog:
    """An append-only table with one directory per micro-batch."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path

    def commit(self, df: DataFrame, batch_id: int, *partition_by: str) -> None:
        """Write a batch, unless it was already committed before a restart."""
        if self.has(batch_id):
            # A stateful query only commits its state if the batch is evaluated.
            df.write.format("noop").mode("append").save()
            return
        attempt_dir = f"{self._path}/{BATCH_ID}={batch_id}/attempt=a{uuid.uuid4().hex}"
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.partitionBy(*partition_by).parquet(attempt_dir)

    def folder(self, batch_id: int) -> str:
        return self._committed([batch_id])[batch_id]

    def has(self, batch_id: int) -> bool:
        return bool(self._committed([batch_id]))

    def batch_ids(self) -> list[int]:
        return sorted(self._committed())

    def read(self, batch_ids: Collection[int] | None = None) -> DataFrame:
        """Read the given batches (all by default), including the `batch_id` column."""
        paths = self._committed(batch_ids).values()
        if not paths:
            raise FileNotFoundError(f"no batch has been written to {self._path}")
        return (
            self._spark.read.option("basePath", self._path)
            .parquet(*paths)
            .drop("attempt")
        )

    def _committed(self, batch_ids: Collection[int] | None = None) -> dict[int, str]:
        batch_glob = (
            "*" if batch_ids is None else "{" + ",".join(map(str, batch_ids)) + "}"
        )
        markers = storage.glob_paths(
            self._spark, f"{self._path}/{BATCH_ID}={batch_glob}/attempt=*/_SUCCESS"
        )
        paths = [posixpath.dirname(marker) for marker in markers]
        return {int(re.search(r"=(\d+)/attempt=\w+$", path)[1]): path for path in paths}


def segment_index(time: Column) -> Column:
    """Return the index of the `UpsertTable` segment that contains `time`."""
    return zeroifnull(period_index(time, SEGMENT_LENGTH))


class UpsertTable:
    """A keyed table in which each batch replaces the existing rows for the keys it writes.

    Batch IDs are consecutive from 0, and each batch writes only its changed keys to the `changes` log. The table
    is partitioned into hourly segments by its first timestamp key, or has a single segment if there is none.
    Changed segments are periodically compacted into `snapshots`; unchanged segments are not rewritten.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        batches_per_snapshot: int = BATCHES_PER_SNAPSHOT,
    ):
        self.changes = BatchLog(spark, f"{path}/changes")
        self._spark = spark
        self._path = storage.qualify_path(spark, path)
        self._snapshots = BatchLog(spark, f"{path}/snapshots")
        self._keys = list(
            storage.read_or_create_json(spark, f"{path}/keys.json", lambda: keys)
        )
        self._batches_per_snapshot = batches_per_snapshot
        if self._keys != list(keys):
            raise ValueError(
                f"the table {path} has the keys {self._keys}, not {list(keys)}"
            )

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> UpsertTable:
        """Open an existing table using the key columns it was created with."""
        return cls(spark, path, storage.read_json(spark, f"{path}/keys.json"))

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Insert or replace the rows for the keys in `df`. Replaying a batch is idempotent."""
        self.changes.commit(df, batch_id)
        if (batch_id + 1) % self._batches_per_snapshot == 0:
            storage.read_or_create_json(
                self._spark,
                f"{self._path}/manifests/{batch_id}.json",
                lambda: self._compact(batch_id),
            )

    def merge(
        self, df: DataFrame, batch_id: int, combine: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Apply `combine` to `df` plus the existing rows for its keys, then upsert. Reads only affected segments."""
        if batch_id == 0:
            self.upsert(combine(df), batch_id)
            return
        with storage.cached(df):
            existing_df = self.read(batch_id - 1, self._segments_of(df))
            matched_df = self._join_keys(existing_df, df, "left_semi")
            self.upsert(combine(matched_df.select(*df.columns).union(df)), batch_id)

    def read(
        self, as_of: int | None = None, segments: Collection[int] | None = None
    ) -> DataFrame:
        """Read the latest version, or the version after batch `as_of`, optionally limited to `segments`."""
        paths, recent_ids = self._version(as_of)
        paths = {
            segment_id: path
            for segment_id, path in paths.items()
            if segments is None or segment_id in segments
        }
        # Read the last batch for its schema even if a snapshot already includes it; reapplying it is idempotent.
        changes_df = self.changes.read(recent_ids or [recent_ids.start - 1])
        if segments is not None:
            changes_df = changes_df.filter(
                self._segment(changes_df).isin(list(segments))
            )
        latest_df = (
            self._newest(changes_df)
            if len(recent_ids) > 1
            else changes_df.drop(BATCH_ID)
        )

        def read_segments(segment_ids: Collection[int]) -> DataFrame:
            return self._spark.read.schema(latest_df.schema).parquet(
                *(f"{self._path}/{paths[i]}" for i in segment_ids)
            )

        dfs = [latest_df]
        if changed_segments := paths and paths.keys() & self._segments_of(changes_df):
            dfs.append(
                self._join_keys(
                    read_segments(changed_segments), changes_df, "left_anti"
                )
            )
        if unchanged_segments := paths.keys() - changed_segments:
            dfs.append(read_segments(unchanged_segments))
        return reduce(DataFrame.union, dfs)

    def superseded(self) -> list[str]:
        """List the paths needed only for time travel with `read(as_of=...)`. They may be deleted at any time.

        Paths needed by the second-latest snapshot are excluded, since a restart may replay the last batch.
        """
        manifests = self._manifests()
        if len(manifests) < 2:
            return []
        *older_ids, previous_id, latest_id = sorted(manifests)
        live_dirs = {
            f"{self._path}/{path}"
            for i in (previous_id, latest_id)
            for path in self._version(i)[0].values()
        }
        snapshot_dirs = [
            self._snapshots.folder(i)
            for i in self._snapshots.batch_ids()
            if i < previous_id
        ]
        segment_dirs = [
            path
            for root in snapshot_dirs
            for path in storage.glob_paths(self._spark, f"{root}/segment=*")
        ]
        return [
            *(manifests[i] for i in older_ids),
            *(path for path in segment_dirs if path not in live_dirs),
            *(
                posixpath.dirname(self.changes.folder(i))
                for i in self.changes.batch_ids()
                if i < previous_id
            ),
        ]

    def _manifests(self) -> dict[int, str]:
        paths = storage.glob_paths(self._spark, f"{self._path}/manifests/*.json")
        return {
            int(posixpath.basename(path).removesuffix(".json")): path for path in paths
        }

    def _version(self, as_of: int | None) -> tuple[dict[int, str], range]:
        """Return the segment paths of the latest snapshot up to `as_of`, and the IDs of the batches since then."""

        def is_visible(batch_id: int) -> bool:
            return as_of is None or batch_id <= as_of

        manifests = self._manifests()
        snapshot_id = max(filter(is_visible, manifests), default=-1)
        manifest = (
            storage.read_json(self._spark, manifests[snapshot_id])
            if snapshot_id >= 0
            else {}
        )
        recent_ids = list(
            takewhile(
                lambda i: is_visible(i) and self.changes.has(i), count(snapshot_id + 1)
            )
        )
        paths = {int(segment_id): path for segment_id, path in manifest.items()}
        return paths, range(snapshot_id + 1, snapshot_id + 1 + len(recent_ids))

    def _compact(self, batch_id: int) -> dict[int, str]:
        paths, recent_ids = self._version(batch_id)
        df = self.read(batch_id, self._segments_of(self.changes.read(recent_ids)))
        segmented_df = df.withColumn("segment", self._segment(df)).hint(
            "rebalance", "segment"
        )
        self._snapshots.commit(segmented_df, batch_id, "segment")
        new_paths = storage.glob_paths(
            self._spark, f"{self._snapshots.folder(batch_id)}/segment=*"
        )
        return paths | {
            int(path.rpartition("=")[2]): path.removeprefix(f"{self._path}/")
            for path in new_paths
        }

    def _segment(self, df: DataFrame) -> Column:
        timestamp_keys = [
            key for key in self._keys if dict(df.dtypes)[key] == "timestamp"
        ]
        return segment_index(col(timestamp_keys[0])) if timestamp_keys else lit(0)

    def _segments_of(self, df: DataFrame) -> set[int]:
        """Collect the distinct segment IDs in `df`: one per hour of data, regardless of row count."""
        return {
            segment_id
            for (segment_id,) in df.select(self._segment(df)).distinct().collect()
        }

    def _join_keys(
        self, existing_df: DataFrame, changes_df: DataFrame, how: str
    ) -> DataFrame:
        keys_df = changes_df.select(*self._keys).distinct()
        return existing_df.join(
            keys_df,
            [existing_df[key].eqNullSafe(keys_df[key]) for key in self._keys],
            how,
        )

    def _newest(self, changes_df: DataFrame) -> DataFrame:
        latest_batch_id = F.max(BATCH_ID).over(Window.partitionBy(*self._keys))
        flagged_df = changes_df.withColumn(
            "_is_newest", col(BATCH_ID) == latest_batch_id
        )
        return flagged_df.filter("_is_newest").drop("_is_newest", BATCH_ID)
