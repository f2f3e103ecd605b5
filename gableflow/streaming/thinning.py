"""Map-side deduplication and pre-aggregation for streams.

Spark's streaming deduplication and joins have no map-side combine. These operators add one over large chunks
of each task's input, so a heavily duplicated row or hot key does not skew the shuffle onto a single task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gableflow.functions.times import period_index
from gableflow.streaming.windows import with_watermark

# Grouping a chunk uses many times its size in memory, in each of an executor's Python workers.
_CHUNK_BYTES = 4 * 2**20


def deduplicate_stream(
    rows: DataFrame, time: str, lateness: timedelta | None
) -> DataFrame:
    """Emit each distinct row with a non-null event time once, treating nulls in other columns as equal.

    Rows stay in state until the watermark passes them, or indefinitely if `lateness` is None.
    """
    return with_watermark(thin_copies(rows), time, lateness).dropDuplicates()


def thin_copies(rows: DataFrame) -> DataFrame:
    """Drop duplicates within each chunk of a task's input."""

    def deduplicate_chunks(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(batches):
            yield from _distinct(chunk).to_batches()

    return rows.mapInArrow(deduplicate_chunks, rows.schema)


def period_extremes(
    rows: DataFrame, key: str, time: str, length: timedelta
) -> DataFrame:
    """Return a subset of (`key`, `time`) pairs that includes each key's earliest and latest per `length` bucket."""

    def aggregate_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(batches):
            bounds = chunk.group_by([key, "_period"], use_threads=False).aggregate(
                [(time, "min"), (time, "max")]
            )
            endpoints = [
                pa.table({key: bounds[key], time: bounds[f"{time}_{agg}"]})
                for agg in ("min", "max")
            ]
            yield from _distinct(pa.concat_tables(endpoints)).to_batches()

    pairs_df = rows.select(key, time)
    return pairs_df.withColumn("_period", period_index(col(time), length)).mapInArrow(
        aggregate_chunks, pairs_df.schema
    )


def _iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _CHUNK_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
            pa.default_memory_pool().release_unused()
    if buffer:
        yield pa.Table.from_batches(buffer)


def _distinct(table: pa.Table) -> pa.Table:
    return table.group_by(table.column_names, use_threads=False).aggregate([])
