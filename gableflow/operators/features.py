"""Define the feature vector layout and assemble vectors from typed rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    array_remove,
    array_repeat,
    col,
    concat,
    concat_ws,
    lit,
    size,
    when,
)

from gableflow import storage
from gableflow.functions.arrays import constant_array, sparse_vector, wide_array
from gableflow.functions.numbers import bucket_index
from gableflow.operators.cleaning import drop_incomplete_rows
from gableflow.operators.encoding import UNSEEN_INDEX, Vocabulary
from gableflow.operators.scaling import MinMaxRanges
from gableflow.session import create_local_df


@dataclass(frozen=True)
class FeatureSpace:
    """Feature vector layout: the `numeric` columns, then the vocabulary's one-hot slots, then the bucket indices.

    If `ranges` is set, numeric columns are min-max scaled. `buckets` maps a numeric column to its split points.
    """

    numeric: Sequence[str]
    vocabulary: Vocabulary | None = None
    buckets: Mapping[str, Sequence[float]] = field(default_factory=dict)
    ranges: MinMaxRanges | None = None

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FeatureSpace:
        metadata = storage.read_json(spark, f"{path}/features.json")
        vocabulary = (
            Vocabulary.load(spark, f"{path}/vocabulary")
            if metadata["one_hot"]
            else None
        )
        ranges = MinMaxRanges.load(spark, path) if metadata["scaled"] else None
        return cls(metadata["numeric"], vocabulary, metadata["buckets"], ranges)

    def save(self, spark: SparkSession, path: str) -> None:
        if self.vocabulary:
            self.vocabulary.save(f"{path}/vocabulary")
        if self.ranges:
            self.ranges.save(spark, path)
        metadata = {
            "numeric": self.numeric,
            "buckets": self.buckets,
            "one_hot": self.vocabulary is not None,
            "scaled": self.ranges is not None,
        }
        storage.write_json(spark, f"{path}/features.json", metadata)

    @property
    def categorical(self) -> list[str]:
        return self.vocabulary.columns if self.vocabulary else []

    @property
    def numeric_positions(self) -> range:
        return range(len(self.numeric))

    @property
    def slot_positions(self) -> range:
        return range(
            len(self.numeric),
            len(self.numeric) + (self.vocabulary.width if self.vocabulary else 0),
        )

    @property
    def bucket_positions(self) -> range:
        return range(
            self.slot_positions.stop, self.slot_positions.stop + len(self.buckets)
        )

    @property
    def width(self) -> int:
        return self.bucket_positions.stop

    def dense_values(self) -> dict[int, Column]:
        """Return the numeric and bucket feature expressions, keyed by vector position."""
        numeric_exprs = [
            self.ranges.scaled(name) if self.ranges else col(name)
            for name in self.numeric
        ]
        bucket_exprs = [
            bucket_index(col(name), splits) for name, splits in self.buckets.items()
        ]
        positions = [*self.numeric_positions, *self.bucket_positions]
        return {
            position: value.cast("double")
            for position, value in zip(positions, [*numeric_exprs, *bucket_exprs])
        }

    def encode(self, df: DataFrame) -> DataFrame:
        """Add `level_indices`, `hot_positions` (the active one-hot slots) and `has_unseen_level`."""
        if self.vocabulary:
            indexed_df = self.vocabulary.index(df)
            hot_positions = self.vocabulary.hot_positions(self.slot_positions.start)
        else:
            indexed_df = df.withColumn("level_indices", constant_array([], "int"))
            hot_positions = constant_array([], "int")
        has_unseen_level = array_contains("level_indices", UNSEEN_INDEX)
        return indexed_df.withColumns(
            {"hot_positions": hot_positions, "has_unseen_level": has_unseen_level}
        )

    def assemble(self, encoded_df: DataFrame) -> DataFrame:
        """Add the non-zero entries of each encoded row as `feature_positions` and `feature_values`.

        Rows with a missing numeric feature are dropped.
        """
        dense_values = self.dense_values()

        def mask_zero_positions(positions: range) -> Column:
            return wide_array(
                [
                    when(dense_values[position] != 0, position).otherwise(-1)
                    for position in positions
                ]
            )

        positions = concat(
            mask_zero_positions(self.numeric_positions),
            "hot_positions",
            mask_zero_positions(self.bucket_positions),
        )
        values = concat(
            array(*[dense_values[position] for position in self.numeric_positions]),
            array_repeat(lit(1.0), size("hot_positions")),
            array(*[dense_values[position] for position in self.bucket_positions]),
        )
        return drop_incomplete_rows(encoded_df, self.numeric).withColumns(
            {
                "feature_positions": array_remove(positions, -1),
                "feature_values": array_remove(values, 0.0),
            }
        )

    def vector(self) -> Column:
        """Return an assembled row's features as a sparse MLlib vector for use with any `pyspark.ml` estimator."""
        return sparse_vector(
            self.width, col("feature_positions"), col("feature_values")
        )

    def layout(self, spark: SparkSession) -> DataFrame:
        """Return each feature's `position`, `column_name`, `level` (one-hot slots only) and readable `term`."""
        names = [*self.numeric, *[f"{name}_bucket" for name in self.buckets]]
        positions = [*self.numeric_positions, *self.bucket_positions]
        dense_entries = [
            (position, name, None) for position, name in zip(positions, names)
        ]
        layout_df = create_local_df(
            spark, dense_entries, "position int, column_name string, level string"
        )
        if self.vocabulary:
            layout_df = layout_df.unionByName(
                self.vocabulary.slots(self.slot_positions.start)
            )
        return layout_df.withColumn("term", concat_ws("=", "column_name", "level"))


def vectorize_columns(
    df: DataFrame, columns: Sequence[str], suffix: str = "_vector"
) -> DataFrame:
    """Add a one-element MLlib vector for each of `columns`, dropping rows where any of them is missing."""
    vectors = {
        name + suffix: array_to_vector(array(col(name).cast("double")))
        for name in columns
    }
    return drop_incomplete_rows(df, columns).withColumns(vectors)
