"""Helpers for processing rows in size-limited Arrow batches and working with ragged arrays in NumPy."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession

from gableflow.session import parse_size

BATCH_BYTES = 4 * 2**20
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

Batches = Iterator[pa.RecordBatch]


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the session's Arrow batch size at `BATCH_BYTES`.

    A task needs tens of bytes of memory per byte of text in a batch. The previous value is not restored because
    Spark reads the setting at execution time, after the operator has returned.
    """
    if not 0 < parse_size(spark.conf.get(_BATCH_BYTES_CONF)) <= BATCH_BYTES:
        spark.conf.set(_BATCH_BYTES_CONF, BATCH_BYTES)


def map_batches(
    df: DataFrame, transform: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply `mapInArrow` to batches of about `BATCH_BYTES`. An oversized row gets its own batch."""
    limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(transform, schema)


class _PickleByValue:
    """Wrapper that unpickles as `value`, using cloudpickle to include its class definition as task closures do."""

    def __init__(self, value: object):
        self.value = value

    def __reduce__(self):
        return cloudpickle.loads, (cloudpickle.dumps(self.value),)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a vocabulary, model or plan whose size is independent of the data volume."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the strings' concatenated bytes and start offsets, ending with the total length. Nulls count as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Return zero-copy slices of `data` between consecutive offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, ending with the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def flatten_lists(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the lists' flattened values and start offsets, ending with the total length. Nulls count as empty."""
    return lists.flatten(), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def build_list_array(
    values: pa.Array | np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand [start, stop) ranges into parallel arrays of range indices and values."""
    counts = np.maximum(stops - starts, 0)
    range_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        range_indices,
        np.arange(len(range_indices))
        + (starts - lengths_to_offsets(counts)[:-1])[range_indices],
    )


def chunk_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices whose item sizes sum to at most `max_size`. An oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def extract_byte_runs(
    data: np.ndarray, offsets: np.ndarray, mask: np.ndarray
) -> tuple[pa.LargeBinaryArray, np.ndarray]:
    """Return the maximal byte runs selected by `mask` within each string, and offsets grouping the runs by string."""
    is_run_start = mask.copy()
    is_run_start[1:] &= ~mask[:-1]
    is_run_end = mask.copy()
    is_run_end[:-1] &= ~mask[1:]
    boundaries = offsets[(offsets > 0) & (offsets < len(data))]
    is_run_start[boundaries], is_run_end[boundaries - 1] = (
        mask[boundaries],
        mask[boundaries - 1],
    )
    starts = np.flatnonzero(is_run_start)
    return slices(
        data[mask], lengths_to_offsets(np.flatnonzero(is_run_end) + 1 - starts)
    ), np.searchsorted(starts, offsets)
