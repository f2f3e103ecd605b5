"""Sparse moments for feature spaces too wide for a dense matrix.

Most pairs of one-hot slots never co-occur. A single scan aggregates the non-zero cross products, which any number
of fits can reuse without rescanning the input. The entries can outnumber the input rows, so they are materialised to
shared storage and multiplied on the executors. They are collected only if no larger than the widest dense summary.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, expr, inline, struct, when

from gableflow.operators.features import FeatureSpace
from gableflow.operators.regression.moments import Batches, Moments, as_matrix
from gableflow.storage import materialize

# Roughly the number of distinct entries in the widest dense summary. Up to this size, running a Spark job for every
# matrix-vector product is not worth the overhead.
_MAX_CELLS_COLLECTED = 2**21


class _CollectedProducts:
    """An in-memory symmetric matrix of upper-triangle (`first`, `second`, `product`) entries. Duplicates are summed."""

    def __init__(self, entries: pa.Table):
        summed = entries.group_by(["first", "second"]).aggregate([("product", "sum")])
        summed = summed.sort_by([("first", "ascending"), ("second", "ascending")])
        self._first = summed["first"].to_numpy()
        self._second = summed["second"].to_numpy()
        self._products = summed["product_sum"].to_numpy()
        self._mirrored = np.where(self._first == self._second, 0.0, self._products)

    def diagonal(self, size: int) -> np.ndarray:
        return np.bincount(self._first, self._products - self._mirrored, size)

    def multiply(self, vector: np.ndarray) -> np.ndarray:
        sums = np.zeros_like(vector)
        np.add.at(sums, self._first, self._products * vector[self._second])
        np.add.at(sums, self._second, self._mirrored * vector[self._first])
        return sums

    def among(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        mask = np.isin(self._first, positions) & np.isin(self._second, positions)
        return self._first[mask], self._second[mask], self._products[mask]


class _DistributedProducts:
    """A DataFrame-backed equivalent of `_CollectedProducts`. Only vectors and requested submatrices are collected."""

    def __init__(self, entries_df: DataFrame):
        self._cells = entries_df

    def diagonal(self, size: int) -> np.ndarray:
        return _sum_by_first(
            self._cells.filter(F.col("first") == F.col("second")),
            F.col("product"),
            size,
        )

    def multiply(self, vector: np.ndarray) -> np.ndarray:
        transposed = struct(
            F.col("second").alias("first"), F.col("first").alias("second")
        )
        index_pairs = array(
            struct("first", "second"),
            when(F.col("first") != F.col("second"), transposed),
        )
        vector_df = self._broadcast(
            second=np.arange(len(vector)), factor=vector.astype(float)
        )
        terms_df = self._cells.select(inline(index_pairs), "product").join(
            vector_df, "second"
        )
        return _sum_by_first(terms_df, F.col("product") * F.col("factor"), len(vector))

    def among(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        block_df = self._cells.join(self._broadcast(first=positions), "first")
        block_df = block_df.join(self._broadcast(second=positions), "second")
        return tuple(
            col.to_numpy()
            for col in block_df.groupBy("first", "second")
            .sum("product")
            .toArrow()
            .columns
        )

    def _broadcast(self, **columns: np.ndarray) -> DataFrame:
        return broadcast(self._cells.sparkSession.createDataFrame(pa.table(columns)))


def _sum_by_first(entries_df: DataFrame, value: Column, size: int) -> np.ndarray:
    positions, sums = entries_df.groupBy("first").agg(F.sum(value)).toArrow().columns
    return np.bincount(positions.to_numpy(), sums.to_numpy(), size)


class SparseScatter:
    """A scatter matrix centred on demand from the raw cross products of `size` columns and an intercept column."""

    def __init__(self, products: _CollectedProducts | _DistributedProducts, size: int):
        sums = products.multiply(np.append(np.zeros(size), 1.0))
        self._products = products
        self._squares = products.diagonal(size + 1)[:-1]
        self.totals, self.count = sums[:-1], int(sums[-1])
        self._divisor = max(self.count, 1)

    def diagonal(self) -> np.ndarray:
        centred = self._squares - self.totals**2 / self._divisor
        return np.where(centred > 1e-13 * self._squares, centred, 0.0)

    def __matmul__(self, vector: np.ndarray) -> np.ndarray:
        uncentred = self._products.multiply(np.append(vector, 0.0))[:-1]
        return uncentred - self.totals * (self.totals @ vector / self._divisor)

    def __getitem__(self, index: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        """Return the dense submatrix selected by `numpy.ix_(positions, positions)`."""
        positions = index[0].ravel()
        block_index = np.full(len(self.totals), -1)
        block_index[positions] = np.arange(len(positions))
        first, second, products = self._products.among(positions)
        block = np.zeros((len(positions), len(positions)))
        block[block_index[first], block_index[second]] = block[
            block_index[second], block_index[first]
        ] = products
        return (
            self._divisor * block
            - np.outer(self.totals[positions], self.totals[positions])
        ) / self._divisor


@dataclass(frozen=True)
class CrossProducts:
    """Summed cross products (`product`) per `part` for each pair of column indices with `first` <= `second`.

    The columns are the features, the label and an intercept column of ones. Numeric values are shifted by `origin`,
    taken from one input row, to avoid precision loss from large offsets.
    """

    cells: pa.Table | DataFrame
    origin: np.ndarray

    @classmethod
    def of_rows(
        cls, encoded_df: DataFrame, space: FeatureSpace, label: str, part: Column
    ) -> CrossProducts:
        dense_cols = {**space.dense_values(), space.width: F.col(label).cast("double")}
        df = encoded_df.select(
            part.alias("part"),
            array(*dense_cols.values()).alias("numbers"),
            "level_indices",
        )
        origin = np.zeros(space.width + 1)
        columns = np.array([*dense_cols, space.width + 1])
        origin[columns[:-1]] = (df.select("numbers").first() or [0])[0]
        slot_counts = np.array(
            space.vocabulary.slot_counts if space.vocabulary else [], np.int64
        )
        offsets = space.slot_positions.start + slot_counts.cumsum() - slot_counts

        def compute_partial_products(batches: Batches) -> Batches:
            for batch in batches:
                for key in pc.unique(batch["part"]):
                    group = batch.filter(pc.equal(batch["part"], key))
                    values = np.column_stack(
                        [
                            as_matrix(group["numbers"]) - origin[columns[:-1]],
                            np.ones(len(group)),
                        ]
                    )
                    levels = as_matrix(group["level_indices"])
                    slots = np.where(
                        (levels >= 0) & (levels < slot_counts), offsets + levels, -1
                    )
                    for cells, products in _products(values, columns, slots):
                        yield pa.record_batch(
                            {
                                "part": pa.repeat(key, len(cells)),
                                "cell": cells,
                                "product": products,
                            }
                        )

        partial_df = df.mapInArrow(
            compute_partial_products,
            f"part {dict(df.dtypes)['part']}, cell long, product double",
        )
        sums_df = (
            partial_df.filter("product != 0")
            .groupBy("part", "cell")
            .agg(F.sum("product").alias("product"))
        )
        first = expr(f"cell div {space.width + 2}")
        second = F.col("cell") % (space.width + 2)
        entries_df = materialize(
            sums_df.select(
                "part", first.alias("first"), second.alias("second"), "product"
            )
        )
        return cls(
            (
                entries_df.toArrow()
                if entries_df.count() <= _MAX_CELLS_COLLECTED
                else entries_df
            ),
            origin,
        )

    def moments(self, parts: Iterable) -> Moments:
        if isinstance(self.cells, DataFrame):
            products = _DistributedProducts(
                self.cells.filter(F.col("part").isin(list(parts)))
            )
        else:
            mask = pc.is_in(
                self.cells["part"], pa.array(parts, self.cells["part"].type)
            )
            products = _CollectedProducts(self.cells.filter(mask))
        scatter = SparseScatter(products, len(self.origin))
        return Moments(
            scatter.count, self.origin + scatter.totals / max(scatter.count, 1), scatter
        )


def _products(
    values: np.ndarray, columns: np.ndarray, slots: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield flat matrix indices and their cross products, summed over a batch of rows.

    `columns` gives the matrix position of each column of `values`. `slots` holds each row's active one-hot
    positions, with -1 for a level that has no slot.
    """
    size = columns[-1] + 1
    upper = np.triu_indices(len(columns))
    yield (columns[:, None] * size + columns)[upper], (values.T @ values)[upper]
    for i, column_slots in enumerate(slots.T):
        unique_slots, inverse = np.unique(column_slots, return_inverse=True)
        sums = np.stack(
            [np.bincount(inverse, column_values) for column_values in values.T], axis=1
        )
        yield (unique_slots[unique_slots >= 0, None] * size + columns).ravel(), sums[
            unique_slots >= 0
        ].ravel()
        remaining_slots = slots[column_slots >= 0, i:]
        pair_counts = pc.value_counts(
            (remaining_slots[:, :1] * size + remaining_slots)[remaining_slots >= 0]
        )
        yield pair_counts.field("values").to_numpy(), pair_counts.field(
            "counts"
        ).to_numpy().astype(float)
