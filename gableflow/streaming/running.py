"""Start and monitor checkpointed streaming queries."""

from __future__ import annotations

import logging
import math
import threading
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import timedelta
from typing import Any

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from gableflow import storage
from gableflow.functions.times import format_duration
from gableflow.session import session_settings, create_local_df
from gableflow.streaming.tables import BATCH_ID, BatchLog, UpsertTable

CONSOLE = "console"

_ALL_ROWS = 2**31 - 1
_REPORT_INTERVAL_SECONDS = 5
_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider"
}
# Do not enable `unloadOnCommit`: those stores do not register as active, so background maintenance started by
# any other stream would close them mid-task.
_HDFS_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.HDFSBackedStateStoreProvider"
}
# Number of versions of each join state partition retained on the executor heap after the task ends.
_CACHED_VERSIONS_KEY = "spark.sql.streaming.maxBatchesToRetainInMemory"
_HELD_ROWS_PER_TASK = 2**19
# Changelogs make commits cheap but rely on background compaction, which only runs in long-lived queries.
_CHANGELOG_CHECKPOINT_CONF = {
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": True
}
# A plain rename is atomic on a mounted file system, and the default manager spawns a process per rename.
_FS_CHECKPOINT_MANAGER_CONF = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
    )
}

_log = logging.getLogger(__name__)
_start_lock = threading.Lock()

Transform = Callable[[DataFrame], DataFrame]
BatchTransform = Callable[[DataFrame, int], DataFrame]


@dataclass(frozen=True)
class RunningJob:
    """A handle to a job's streaming queries, with a reader for the output written so far."""

    queries: Sequence[StreamingQuery]
    read: Callable[[], DataFrame] | None = None

    def alongside(self, other: RunningJob) -> RunningJob:
        """Return a copy of this job that also tracks the side-output queries of `other`."""
        return replace(self, queries=[*self.queries, *other.queries])

    def wait(self) -> None:
        """Block until the job terminates, logging every batch. If a query fails, stop the others and raise."""
        last_logged_ids = dict.fromkeys(self.queries, -1)
        try:
            while last_logged_ids:
                for query in list(last_logged_ids):
                    terminated = query.awaitTermination(_REPORT_INTERVAL_SECONDS)
                    last_logged_ids[query] = _log_batches(query, last_logged_ids[query])
                    if terminated:
                        del last_logged_ids[query]
        except StreamingQueryException as exc:
            _log.error(
                "a batch could not be written and will be retried at the next start: %s",
                exc,
            )
            raise
        finally:
            self.stop()

    def wait_for_batches(self, min_batches: int) -> int:
        """Block until a job in `follow` mode completes at least `min_batches`, and return the completed count."""
        query, completed = self.queries[0], 0
        while completed < min_batches:
            # One call is not enough: it can return based on a listing taken just before the latest files arrived.
            query.processAllAvailable()
            if not query.isActive:
                raise RuntimeError(
                    f"the job was stopped before it had finished {min_batches} batches"
                )
            if progress := query.lastProgress:
                completed = (
                    progress.batchId + 1
                    if _is_batch_progress(progress)
                    else progress.batchId
                )
        return completed

    def stop(self) -> None:
        for query in self.queries:
            if query.isActive:
                query.stop()

    def result(self) -> DataFrame:
        """Wait for an `availableNow` run to finish and return its output table."""
        self.wait()
        if self.read is None:
            raise ValueError("this job does not write to a table")
        return self.read()


@dataclass(frozen=True)
class StreamRun:
    """Run configuration for a streaming job. Restarting from the same checkpoint resumes where it stopped.

    Attributes:
        checkpoint: Shared directory for the job's progress and state.
        follow: Keep watching for new files. Otherwise process the available data and stop.
        every: Trigger interval in `follow` mode: the minimum time between batch starts.
        files_per_batch: Maximum number of files per input in each batch, oldest first. By default a batch
            reads all new files. Jobs that drop late rows reject this option, because rows in later files
            would be treated as late even though they arrived on time.
        state_partitions: Number of state partitions, fixed on the first start. Defaults to the session's
            shuffle partitions.
        idle_batches: Run a no-data batch when the watermark advances, so windows close immediately.
        chained_state: The job feeds a stateful operator with delayed output into another one. Spark must then
            drop late rows using the previous batch's watermark instead of the current one.
        known_input: The input is bounded and can be profiled at startup, so no new hot keys appear later.
        small_partitions: Every state partition fits in memory, so use the HDFS-backed store instead of RocksDB.
        batch_share: The largest fraction of a bounded input that arrives in one batch.
        settings: Additional Spark SQL settings for this job only.
    """

    checkpoint: str
    follow: bool = False
    every: timedelta = timedelta(0)
    files_per_batch: int | None = None
    state_partitions: int | None = None
    idle_batches: bool = True
    chained_state: bool = False
    settings: Mapping[str, str | int | bool] = field(default_factory=dict)
    known_input: bool = False
    small_partitions: bool = False
    batch_share: float = 1.0

    @property
    def query_checkpoint(self) -> str:
        return f"{self.checkpoint}/query"

    def partitions(self, spark: SparkSession) -> int:
        return self.state_partitions or int(
            spark.conf.get("spark.sql.shuffle.partitions")
        )

    def holding(self, spark: SparkSession, max_rows: int) -> StreamRun:
        """Return a run whose state partitions fit in memory, given up to `max_rows` evenly distributed state rows.

        State is cached between batches only if a batch fills at most one partition per core.
        Otherwise each task loads its partition from the checkpoint.
        """
        num_partitions = max(
            self.partitions(spark), math.ceil(max_rows / _HELD_ROWS_PER_TASK)
        )
        fits_in_memory = (
            max_rows * self.batch_share
            <= _HELD_ROWS_PER_TASK * spark.sparkContext.defaultParallelism
        )
        settings = {_CACHED_VERSIONS_KEY: int(fits_in_memory), **self.settings}
        return replace(
            self,
            state_partitions=num_partitions,
            small_partitions=True,
            settings=settings,
        )

    def side_output(self, name: str) -> StreamRun:
        """Return a run with its own checkpoint subdirectory, for an additional query of the same job."""
        return replace(self, checkpoint=f"{self.checkpoint}/{name}")

    def pinned(
        self, spark: SparkSession, name: str, default_factory: Callable[[], Any]
    ) -> Any:
        """Return a JSON value computed by `default_factory` on the first start and reused on every restart."""
        return storage.read_or_create_json(
            spark, f"{self.checkpoint}/{name}.json", default_factory
        )

    def require_same(self, spark: SparkSession, **options: Any) -> None:
        """Raise ValueError if a restart changes options that affect the state or the output."""
        requested = {name: str(value) for name, value in options.items()}
        if (
            stored := self.pinned(spark, "-".join(requested), lambda: requested)
        ) != requested:
            raise ValueError(
                f"this checkpoint was started with {stored}; use a new one for {requested}"
            )

    def require_whole_backlog(self) -> None:
        if self.files_per_batch:
            raise ValueError(
                "this job drops late rows, so files_per_batch would lose those of an unsorted backlog"
            )

    def claim(self, spark: SparkSession, output: str) -> None:
        """Register this checkpoint as the only writer of the output table.

        Sinks detect replayed batches by batch ID, so they would silently skip batches from another checkpoint.
        """
        if output == CONSOLE:
            raise ValueError("this job needs a table as its output")
        writer_id = self.pinned(spark, "identity", lambda: uuid.uuid4().hex)
        if (
            storage.read_or_create_json(
                spark, f"{output}/_writer.json", lambda: writer_id
            )
            != writer_id
        ):
            raise ValueError(
                f"{output} was written under another checkpoint; use that one or a new output"
            )

    def append(
        self, df: DataFrame, output: str, partition_by: Sequence[str] = ()
    ) -> RunningJob:
        """Append each row exactly once to the Parquet table at `output`, or print it if `output` is `console`."""
        self._check_lateness(df)
        if output == CONSOLE:
            return self._print(df, "append")
        spark = df.sparkSession
        self.claim(spark, output)
        writer = (
            df.writeStream.format("parquet")
            .option("path", output)
            .partitionBy(*partition_by)
        )
        query = self.start(spark, writer.outputMode("append"))
        return RunningJob(
            [query],
            lambda: spark.read.schema(df.schema).parquet(output).select(*df.columns),
        )

    def append_batches(
        self, df: DataFrame, output: str, transform: BatchTransform | None = None
    ) -> RunningJob:
        """Append each batch exactly once to a `BatchLog`, or print it, after applying the optional `transform`.

        Unlike Spark's file sink, this recomputes a batch replayed after a crash, so the watermark still advances.
        """
        batch_log = BatchLog(df.sparkSession, output)

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            output_df = transform(batch_df, batch_id) if transform else batch_df
            if output == CONSOLE:
                _show(output_df)
            else:
                batch_log.commit(output_df, batch_id)

        self._check_lateness(df)
        if output != CONSOLE:
            self.claim(df.sparkSession, output)
        query = self.each_batch(df, write_batch, rereads=transform is not None)
        return RunningJob(
            [query],
            None if output == CONSOLE else lambda: batch_log.read().drop(BATCH_ID),
        )

    def upsert(
        self,
        df: DataFrame,
        output: str,
        keys: Sequence[str],
        prepare: Transform | None = None,
        combine: Transform | None = None,
        mode: str = "update",
    ) -> RunningJob:
        """Upsert each batch's changed rows into the `UpsertTable` at `output`, or print them.

        `prepare` is applied to each batch first. With `combine`, the batch is merged with the existing rows for
        its keys instead of replacing them. In that case the batch is not cached, so `prepare` should read it once.
        """
        self._check_lateness(df)
        if output == CONSOLE and not (prepare or combine):
            return self._print(df, mode)
        if output == CONSOLE and not combine:
            return RunningJob(
                [
                    self.each_batch(
                        df, lambda batch_df, _: _show(prepare(batch_df)), mode
                    )
                ]
            )
        self.claim(df.sparkSession, output)
        table = UpsertTable(df.sparkSession, output, keys)

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            changes_df = prepare(batch_df) if prepare else batch_df
            if combine:
                table.merge(changes_df, batch_id, combine)
            else:
                table.upsert(changes_df, batch_id)

        def read_output() -> DataFrame:
            if table.changes.batch_ids():
                return table.read()
            empty_df = create_local_df(df.sparkSession, [], df.schema.toDDL())
            for transform in filter(None, (prepare, combine)):
                empty_df = transform(empty_df)
            return empty_df

        return RunningJob(
            [
                self.each_batch(
                    df, write_batch, mode, rereads=bool(prepare and not combine)
                )
            ],
            read_output,
        )

    def each_batch(
        self,
        df: DataFrame,
        handler: Callable[[DataFrame, int], None],
        mode: str = "append",
        rereads: bool = True,
    ) -> StreamingQuery:
        """Call `handler` with each batch and its ID. With `rereads`, cache the batch to avoid recomputing it."""

        def handle_cached(batch_df: DataFrame, batch_id: int) -> None:
            with storage.cached(batch_df):
                handler(batch_df, batch_id)

        writer = df.writeStream.outputMode(mode).foreachBatch(
            handle_cached if rereads else handler
        )
        return self.start(df.sparkSession, writer)

    def start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        """Start `writer` with this run's settings. The query copies them, so the session's own are then restored."""
        trigger = (
            {"processingTime": format_duration(self.every)}
            if self.follow
            else {"availableNow": True}
        )
        with _start_lock, session_settings(spark, self._all_settings(spark)):
            return (
                writer.trigger(**trigger)
                .option("checkpointLocation", self.query_checkpoint)
                .start()
            )

    def _check_lateness(self, df: DataFrame) -> None:
        if (
            self.files_per_batch
            and "EventTimeWatermark" in df._jdf.queryExecution().analyzed().toString()
        ):
            self.require_whole_backlog()

    def _print(self, df: DataFrame, mode: str) -> RunningJob:
        writer = df.writeStream.format("console").options(
            truncate=False, numRows=_ALL_ROWS
        )
        return RunningJob([self.start(df.sparkSession, writer.outputMode(mode))])

    def _all_settings(self, spark: SparkSession) -> dict[str, str | int | bool]:
        defaults = dict(
            _HDFS_STATE_CONF if self.small_partitions else _ROCKSDB_STATE_CONF
        )
        if self.follow:
            defaults.update(_CHANGELOG_CHECKPOINT_CONF)
        if storage.is_mounted(spark, self.checkpoint):
            defaults.update(_FS_CHECKPOINT_MANAGER_CONF)
        settings = {
            name: value
            for name, value in defaults.items()
            if spark.conf.get(name, None) is None
        }
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = self.state_partitions
        return {
            **settings,
            "spark.sql.streaming.noDataMicroBatches.enabled": self.idle_batches,
            "spark.sql.streaming.statefulOperator.allowMultiple": self.chained_state,
            # Merge a hot key's events into sessions before the shuffle.
            "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": True,
            **self.settings,
        }


def _show(df: DataFrame) -> None:
    df.show(_ALL_ROWS, truncate=False)


def _is_batch_progress(progress: StreamingQueryProgress) -> bool:
    """Return whether `progress` is for an executed batch. Idle queries also report, using the next batch's ID."""
    return "addBatch" in progress.durationMs


def _log_batches(query: StreamingQuery, last_logged_id: int) -> int:
    """Log the batches after `last_logged_id`, warning about dropped late rows and non-zero observed metrics."""
    for progress in query.recentProgress:
        if progress.batchId <= last_logged_id or not _is_batch_progress(progress):
            continue
        last_logged_id = progress.batchId
        late_count = sum(
            operator.numRowsDroppedByWatermark for operator in progress.stateOperators
        )
        _log.info("batch %d: read %d rows", last_logged_id, progress.numInputRows)
        if late_count:
            _log.warning(
                "batch %d: dropped %d late updates", last_logged_id, late_count
            )
        for metrics in progress.observedMetrics.values():
            for metric_name, count in metrics.asDict().items():
                if count:
                    _log.warning("batch %d: %d %s", last_logged_id, count, metric_name)
    return last_logged_id
