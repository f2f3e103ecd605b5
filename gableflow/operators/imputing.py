"""Impute missing numeric values with exact medians."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    ifnull,
    shiftright,
    zip_with,
)

from gableflow import storage
from gableflow.functions.arrays import constant_array

_RANGE_BITS = 16


@dataclass(frozen=True)
class MedianImputer:
    """Imputer holding each column's median, or None if the column had no non-null training values."""

    values: Mapping[str, float | None]

    @classmethod
    def fit(cls, rows: DataFrame, columns: Sequence[str]) -> MedianImputer:
        """Compute exact medians of 32-bit integer columns in one scan, averaging the middle two for even counts.

        Values are counted first by range and then within the ranges containing the median, so no task sorts more
        than 65,536 counts, regardless of a column's row count or cardinality.
        """
        non_null_df = rows.unpivot([], list(columns), "name", "value").dropna()
        counts_df = (
            non_null_df.groupBy("name", "value")
            .count()
            .withColumn("range", shiftright("value", _RANGE_BITS))
        )
        counts_df = storage.materialize(counts_df)
        column_window = Window.partitionBy("name")
        size = col("size")
        total = col("total")
        contains_median = (2 * col("before") <= total) & (
            2 * (col("before") + size) >= total
        )
        median_ranges_df = (
            counts_df.groupBy("name", "range")
            .agg(F.sum("count").alias("size"))
            .withColumn("total", F.sum(size).over(column_window))
            .withColumn(
                "before", F.sum(size).over(column_window.orderBy("range")) - size
            )
            .filter(contains_median)
        )
        offset_in_range = F.sum("count").over(
            Window.partitionBy("name", "range").orderBy("value")
        ) - col("count")
        candidates_df = counts_df.join(median_ranges_df, ["name", "range"])
        middle_values_df = candidates_df.withColumns(
            {"before": col("before") + offset_in_range, "size": col("count")}
        ).filter(contains_median)
        return cls(
            dict.fromkeys(columns)
            | dict(middle_values_df.groupBy("name").avg("value").collect())
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> MedianImputer:
        return cls(storage.read_json(spark, f"{path}/medians.json"))

    def save(self, spark: SparkSession, path: str) -> None:
        storage.write_json(spark, f"{path}/medians.json", self.values)

    def filled(self) -> Column:
        """Return the columns as an array of doubles, replacing each null with its column's median if there is one."""
        return zip_with(
            array(*self.values), constant_array(self.values.values(), "double"), ifnull
        )

    def filled_count(self) -> Column:
        return F.size(array_compact(self.filled())) - F.size(
            array_compact(array(*self.values))
        )
