"""Aggregate a DataFrame into the count, means and co-moments of its features and label."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement, groupby, islice
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, covar_pop, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_type

from gableflow.operators.features import FeatureSpace
from gableflow.session import get_parallelism

# Up to this many features, one built-in aggregate per column pair is faster than a matrix product in Python.
_MAX_BUILT_IN_WIDTH = 5
_MERGE_FAN_IN = 64
_MAX_CELLS_COLLECTED_PER_PART = 100_000
_MAX_SUMMARIES_PER_TASK = 4096

Batches = Iterable[pa.RecordBatch]


@dataclass(frozen=True)
class Moments:
    """Row count, column means and scatter matrix (centred cross products). The label is the last column.

    Moments of disjoint sets of rows can be merged with `+`. Centring avoids precision loss on large values and
    gives a constant column a variance of exactly zero.
    """

    count: int
    mean: np.ndarray
    scatter: np.ndarray

    @classmethod
    def empty(cls, columns: int) -> Moments:
        return cls(0, np.zeros(columns), np.zeros((columns, columns)))

    @classmethod
    def of_rows(
        cls, values: np.ndarray, level_indices: np.ndarray, slot_counts: Sequence[int]
    ) -> Moments:
        """Compute the moments of the numeric `values`, followed by the one-hot encoding of `level_indices`."""
        # Shift by the median rather than the mean so that sums of integer values stay exact.
        origin = np.median(values, axis=0)
        count, shifted = len(values), values - origin
        cooccurrence, sums = _slot_products(level_indices, slot_counts, shifted)
        products = np.block([[shifted.T @ shifted, sums.T], [sums, cooccurrence]])
        totals = np.concatenate([shifted.sum(axis=0), np.diag(cooccurrence)])
        mean = totals / count + np.pad(origin, (0, len(cooccurrence)))
        return cls(count, mean, (count * products - np.outer(totals, totals)) / count)

    @classmethod
    def of_numbers(cls, values: np.ndarray) -> Moments:
        return cls.of_rows(values, np.empty((len(values), 0), int), [])

    @classmethod
    def unpack(
        cls, row_count: int, mean: Sequence[float], scatter: Sequence[float]
    ) -> Moments:
        """Rebuild moments from their packed form, where `scatter` is the upper triangle in row-major order."""
        upper = np.triu_indices(len(mean))
        matrix = np.empty((len(mean), len(mean)))
        matrix[upper] = matrix.T[upper] = scatter
        return cls(row_count, np.asarray(mean, dtype=float), matrix)

    def __add__(self, other: Moments) -> Moments:
        if not self.count or not other.count:
            return self if self.count else other
        count = self.count + other.count
        delta = other.mean - self.mean
        correction = np.outer(delta, delta * (self.count * other.count / count))
        return Moments(
            count,
            self.mean + delta * (other.count / count),
            self.scatter + other.scatter + correction,
        )

    @property
    def deviation(self) -> np.ndarray:
        """The population standard deviation of each column."""
        return np.sqrt(self.scatter.diagonal() / max(self.count, 1))

    def correlation(self, i: int, j: int) -> float | None:
        """Return the Pearson correlation of columns `i` and `j`, or None if either is constant."""
        scale = math.sqrt(self.scatter[i, i] * self.scatter[j, j])
        return float(np.clip(self.scatter[i, j] / scale, -1, 1)) if scale else None

    def reordered(self, columns: Sequence[int]) -> Moments:
        return Moments(
            self.count, self.mean[columns], self.scatter[np.ix_(columns, columns)]
        )


def moment_aggregates(columns: Sequence[Column]) -> list[Column]:
    """Return built-in aggregates that compute the packed moments of a few columns. They also support streaming."""
    count = F.count("*")
    products = [
        covar_pop(x, y) * count for x, y in combinations_with_replacement(columns, 2)
    ]
    means = [avg(column) for column in columns]
    return [
        count.alias("row_count"),
        array(*means).alias("mean"),
        array(*products).alias("scatter"),
    ]


def collect_moments(
    encoded_df: DataFrame, space: FeatureSpace, label: str, part: Column
) -> dict[Any, Moments]:
    """Collect moments grouped by `part` in one scan. `part` should have low cardinality, like a split or a fold.

    Features, label and part must not be null. Each task keeps one partial aggregate per part, and these are
    merged by tree aggregation, so skewed part sizes are not a problem.
    """
    dense_cols = {**space.dense_values(), space.width: col(label).cast("double")}
    if space.vocabulary is None and space.width <= _MAX_BUILT_IN_WIDTH:
        summary_df = encoded_df.groupBy(part.alias("part")).agg(
            *moment_aggregates(list(dense_cols.values()))
        )
    else:
        df = encoded_df.select(
            part.alias("part"),
            array(*dense_cols.values()).alias("numbers"),
            "level_indices",
        )
        slot_counts = space.vocabulary.slot_counts if space.vocabulary else []
        summary_df = _summarise_partitions(
            df, slot_counts, positions=[*dense_cols, *space.slot_positions]
        )
    return _add_by_part(unpack_summaries(summary_df.toArrow().to_batches()))


def moments_by_part(df: DataFrame, columns: Sequence[str], part: Column) -> DataFrame:
    """Return the packed moments of `columns` grouped by `part`, which may have any cardinality.

    Columns and part must not be null. Partial aggregates are merged in two stages to spread large parts across tasks.
    """
    numeric_df = df.select(
        part.alias("part"), array(*columns).cast("array<double>").alias("numbers")
    )
    part_type = to_arrow_type(numeric_df.schema["part"].dataType)

    def summarise(batches: Batches) -> Batches:
        summaries = (
            (key, Moments.of_numbers(as_matrix(group["numbers"])))
            for key, group in _split_by_part(batches)
        )
        while totals := _add_by_part(islice(summaries, _MAX_SUMMARIES_PER_TASK)):
            yield from pack_summaries(totals, part_type)

    partial_df = numeric_df.mapInArrow(summarise, _summary_schema(numeric_df))
    return merge_by_part(
        merge_by_part(
            partial_df.withColumn("slice", spark_partition_id() % _MERGE_FAN_IN),
            "slice",
        )
    )


def merge_by_part(summary_df: DataFrame, *salt_cols: str) -> DataFrame:
    """Merge packed moments by `part`, one part at a time. With `salt_cols`, a part may still have several rows."""
    part_type = to_arrow_type(summary_df.schema["part"].dataType)

    def merge(batches: Batches) -> Batches:
        for _, group in groupby(unpack_summaries(batches), key=itemgetter(0)):
            yield from pack_summaries(_add_by_part(group), part_type)

    sorted_df = summary_df.repartition("part", *salt_cols).sortWithinPartitions("part")
    return sorted_df.mapInArrow(merge, _summary_schema(summary_df))


def _summary_schema(df: DataFrame) -> str:
    return f"part {dict(df.dtypes)['part']}, row_count bigint, mean array<double>, scatter array<double>"


def _summarise_partitions(
    df: DataFrame, slot_counts: Sequence[int], positions: Sequence[int]
) -> DataFrame:
    """Tree-aggregate `df` into a few rows of packed moments per part.

    `positions` gives the output index of each numeric column, followed by that of each one-hot slot.
    """
    schema = _summary_schema(df)
    part_type = to_arrow_type(df.schema["part"].dataType)

    def summarise(batches: Batches) -> Batches:
        totals = _add_by_part(_summarise_batches(batches, slot_counts))
        order = np.argsort(positions)
        return pack_summaries(
            {part: moments.reordered(order) for part, moments in totals.items()},
            part_type,
        )

    def merge(batches: Batches) -> Batches:
        return pack_summaries(_add_by_part(unpack_summaries(batches)), part_type)

    # Merges stream their input, so an estimate of the scan's task count is enough to size the tree.
    num_tasks = max(get_parallelism(df.sparkSession), len(df.inputFiles()))
    summary_df = df.mapInArrow(summarise, schema)
    while (
        num_tasks > 1
        and num_tasks * len(positions) ** 2 > _MAX_CELLS_COLLECTED_PER_PART
    ):
        num_tasks = math.ceil(num_tasks / _MERGE_FAN_IN)
        repartitioned_df = summary_df.withColumn(
            "task", spark_partition_id()
        ).repartition(num_tasks, "task")
        summary_df = repartitioned_df.mapInArrow(merge, schema)
    return summary_df


def _summarise_batches(
    batches: Batches, slot_counts: Sequence[int]
) -> Iterator[tuple[Any, Moments]]:
    for part, group in _split_by_part(batches):
        yield part, Moments.of_rows(
            as_matrix(group["numbers"]), as_matrix(group["level_indices"]), slot_counts
        )


def _split_by_part(batches: Batches) -> Iterator[tuple[Any, pa.RecordBatch]]:
    for batch in batches:
        for part in pc.unique(batch["part"]):
            yield part.as_py(), batch.filter(pc.equal(batch["part"], part))


def as_matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _slot_products(
    level_indices: np.ndarray, slot_counts: Sequence[int], values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the co-occurrence matrix of the one-hot slots and the per-slot sums of `values`.

    The one-hot vectors are never materialised, so the cost per row is independent of the number of levels.
    Levels without a slot are counted in a trailing overflow bin, which is then dropped.
    """
    num_slots = sum(slot_counts)
    width = values.shape[1]
    sizes = np.array(slot_counts, dtype=int).reshape(-1, 1)
    offsets = sizes.cumsum(axis=0) - sizes
    local_slots = np.ascontiguousarray(
        np.where(level_indices.T < 0, sizes, level_indices.T)
    )
    global_slots = np.where(local_slots == sizes, num_slots, offsets + local_slots)

    cooccurrence = np.zeros((num_slots, num_slots))
    sums = np.zeros((num_slots, width))
    for column, (slots, start, size) in enumerate(
        zip(local_slots, offsets.flat, slot_counts)
    ):
        cooccurrence[start : start + size] = _crosstab(
            slots, global_slots[column:], (size + 1, num_slots + 1)
        )[:-1, :-1]
        sums[start : start + size] = _crosstab(
            slots.reshape(-1, 1), np.arange(width), (size + 1, width), values
        )[:-1]
    return cooccurrence + np.triu(cooccurrence, 1).T, sums


def _crosstab(
    rows: np.ndarray,
    columns: np.ndarray,
    shape: tuple,
    weights: np.ndarray | None = None,
) -> np.ndarray:
    """Return a matrix with the count of each (row, column) pair, or the sum of its `weights` if given."""
    flat_indices = (rows * shape[1] + columns).ravel()
    return np.bincount(
        flat_indices, None if weights is None else weights.ravel(), math.prod(shape)
    ).reshape(shape)


def _add_by_part(summaries: Iterable[tuple[Any, Moments]]) -> dict[Any, Moments]:
    totals = {}
    for part, moments in summaries:
        totals[part] = totals[part] + moments if part in totals else moments
    return totals


def pack_summaries(totals: Mapping[Any, Moments], part_type: pa.DataType) -> Batches:
    for part, moments in totals.items():
        upper_triangle = moments.scatter[np.triu_indices(len(moments.mean))]
        columns = [
            pa.array([part], part_type),
            [moments.count],
            [moments.mean],
            [upper_triangle],
        ]
        yield pa.record_batch(columns, names=["part", "row_count", "mean", "scatter"])


def unpack_summaries(batches: Batches) -> Iterator[tuple[Any, Moments]]:
    for batch in batches:
        for part, count, mean, scatter in zip(
            batch["part"], batch["row_count"], batch["mean"], batch["scatter"]
        ):
            yield part.as_py(), Moments.unpack(
                count.as_py(), mean.values.to_numpy(), scatter.values.to_numpy()
            )
