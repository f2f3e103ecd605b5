"""Min-max scaling of multiple columns with a single aggregation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, size, when, zip_with

from gableflow import storage
from gableflow.functions.arrays import constant_array

_CONSTANT_COLUMN_VALUE = 0.5


@dataclass(frozen=True)
class MinMaxRanges:
    """The minimum and maximum of each column. Both are None if the column had no non-null values when fitted."""

    bounds: Mapping[str, Sequence[float | None]]

    @classmethod
    def fit(cls, rows: DataFrame, columns: Sequence[str]) -> MinMaxRanges:
        bounds_df = rows.agg(
            *[array(F.min(name), F.max(name)).alias(name) for name in columns]
        )
        return cls(bounds_df.first().asDict())

    @classmethod
    def load(cls, spark: SparkSession, directory: str) -> MinMaxRanges:
        return cls(storage.read_json(spark, f"{directory}/ranges.json"))

    def save(self, spark: SparkSession, directory: str) -> None:
        storage.write_json(spark, f"{directory}/ranges.json", self.bounds)

    @property
    def is_fitted(self) -> bool:
        return all(low is not None for low, _ in self.bounds.values())

    def scaled(self, column: str) -> Column:
        """Return `(x - min) / (max - min)` without clipping, or 0.5 for a constant column. Nulls are preserved."""
        low, high = self.bounds[column]
        if low is None:
            return lit(None).cast("double")
        if low == high:
            return when(col(column).isNotNull(), _CONSTANT_COLUMN_VALUE)
        return (col(column) - float(low)) / float(high - low)

    def outside_count(self) -> Column:
        """Count the values in each row that fall outside their column's fitted range."""
        values = array(*self.bounds)
        bounds = constant_array(self.bounds.values(), "array<double>")
        out_of_range = zip_with(
            values,
            bounds,
            lambda value, min_max: ~value.between(min_max[0], min_max[1]),
        )
        return size(F.filter(out_of_range, lambda flag: flag))
