"""Task-local pairwise comparison of the rows in each bucket, with tiling to handle skewed buckets.

A bucket with more than `tile_rows` rows is hash-partitioned into parts, and each pair of parts forms a tile. Each
pair of rows in a bucket is compared in exactly one tile, tasks hold at most one tile at a time, and row pairs are
never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from gableflow.llm.batches import Batches, map_batches
from gableflow.storage import materialize


@dataclass(frozen=True)
class TileBatch:
    """A batch of complete, contiguous tiles. Row i must be compared with `rows[starts[i]:stops[i]]`."""

    rows: pa.RecordBatch
    bounds: np.ndarray
    starts: np.ndarray
    stops: np.ndarray

    @classmethod
    def of(cls, rows: pa.RecordBatch, bounds: np.ndarray) -> TileBatch:
        part, low_part, high_part = (
            rows[name].to_numpy() for name in ("part", "low_part", "high_part")
        )
        tile_sizes = np.diff(bounds)
        stops = np.repeat(bounds[1:], tile_sizes)
        high_part_starts = np.repeat(
            bounds[:-1] + np.add.reduceat(part == low_part, bounds[:-1]), tile_sizes
        )
        starts = np.select(
            [low_part == high_part, part == low_part],
            [np.arange(len(rows)) + 1, high_part_starts],
            stops,
        )
        return cls(rows, bounds, starts, stops)

    def column(self, name: str) -> np.ndarray:
        return self.rows[name].to_numpy(zero_copy_only=False)


def compare_in_buckets(
    df: DataFrame,
    bucket_cols: Sequence[str],
    id_col: str,
    tile_rows: int,
    compare: Callable[[TileBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply `compare` to the tiles of `df`. The input is scanned twice.

    `bucket_cols` must be non-null, and `id_col` must uniquely identify the rows within a bucket.
    """
    part_counts = df.groupBy(*bucket_cols).agg(
        ceil(count("*") / tile_rows).cast("int").alias("parts")
    )
    skewed_buckets = materialize(part_counts.filter(col("parts") > 1))
    tile_cols = [*bucket_cols, "low_part", "high_part"]
    tiled = (
        df.join(skewed_buckets, list(bucket_cols), "left")
        .fillna({"parts": 1})
        .withColumn("part", pmod(xxhash64(id_col), "parts").cast("int"))
        .withColumn("other", explode(sequence(lit(0), col("parts") - 1)))
        .withColumns(
            {"low_part": least("part", "other"), "high_part": greatest("part", "other")}
        )
        .drop("parts", "other")
        .repartition(*tile_cols)
        .sortWithinPartitions(*tile_cols, "part")
    )
    return map_batches(
        tiled,
        lambda batches: map(compare, _rebatch_by_tile(batches, tile_cols)),
        schema,
    )


def _rebatch_by_tile(batches: Batches, tile_cols: Sequence[str]) -> Iterator[TileBatch]:
    """Regroup sorted batches so that no tile spans a batch boundary."""
    buffer = None
    for batch in filter(len, batches):
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        key_changes = [
            pc.not_equal(buffer[name][1:], buffer[name][:-1]).to_numpy(
                zero_copy_only=False
            )
            for name in tile_cols
        ]
        bounds = np.concatenate([[0], np.flatnonzero(np.any(key_changes, axis=0)) + 1])
        if bounds[-1]:
            yield TileBatch.of(buffer.slice(0, bounds[-1]), bounds)
            buffer = buffer.slice(bounds[-1])
    if buffer is not None:
        yield TileBatch.of(buffer, np.array([0, len(buffer)]))
