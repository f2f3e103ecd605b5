"""Categorical vocabularies and one-hot encoding for any number of columns and levels."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_remove,
    asc,
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)

from gableflow import storage
from gableflow.functions.arrays import constant_array, constant_map, wide_array
from gableflow.operators.counting import count_by
from gableflow.operators.joins import lookup
from gableflow.operators.ranking import row_number_per_group

MISSING_LEVEL = "NA"
MAX_INLINE_LEVELS = 256
UNSEEN_INDEX = -1


def to_level(column: str) -> Column:
    """Return a string column's value as a categorical level, mapping null to `NA`."""
    return coalesce(column, lit(MISSING_LEVEL))


def count_levels(
    rows: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the `row_count` per `column_name` and `level` of the string `columns` in a single scan."""
    unpivoted_df = rows.unpivot(list(by), list(columns), "column_name", "text")
    return count_by(
        unpivoted_df, ["column_name", to_level("text").alias("level"), *by], "row_count"
    )


@dataclass(frozen=True)
class Vocabulary:
    """Categorical levels per column, indexed from 0 by descending frequency, with ties broken in code point order.

    `levels` is a DataFrame of `column_name`, `level`, `level_index` and `row_count`. Only each column's
    cardinality and most frequent levels are held on the driver. Columns with no other levels are indexed
    by an inline expression, and all higher-cardinality columns by a single join to `levels`.

    One-hot encoding drops the last level, so a column with n levels has n - 1 slots.
    """

    levels: DataFrame
    sizes: Mapping[str, int]
    frequent: Mapping[str, Sequence[str]]

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        columns: Sequence[str],
        inline_levels: int = MAX_INLINE_LEVELS,
    ) -> Vocabulary:
        counts_df = storage.materialize(count_levels(rows, columns))
        ranked_df = row_number_per_group(
            counts_df, "column_name", [desc("row_count"), asc("level")], "level_index"
        )
        levels_df = storage.materialize(
            ranked_df.select("column_name", "level", "level_index", "row_count")
        )
        return cls._from_levels(levels_df, columns, inline_levels)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Vocabulary:
        columns = storage.read_json(spark, f"{path}/columns.json")
        return cls._from_levels(
            spark.read.parquet(f"{path}/levels"), columns, MAX_INLINE_LEVELS
        )

    @classmethod
    def _from_levels(
        cls, levels_df: DataFrame, columns: Sequence[str], inline_levels: int
    ) -> Vocabulary:
        frequent_level = when(
            col("level_index") < inline_levels, struct("level_index", "level")
        )
        summary_df = levels_df.groupBy("column_name").agg(
            F.count("*"), sort_array(collect_list(frequent_level))["level"]
        )
        sizes = dict.fromkeys(columns, 0)
        frequent = dict.fromkeys(columns, ())
        for name, size, top_levels in summary_df.collect():
            sizes[name], frequent[name] = size, top_levels
        return cls(levels_df, sizes, frequent)

    def save(self, path: str) -> None:
        storage.write_table(self.levels, f"{path}/levels")
        storage.write_json(
            self.levels.sparkSession, f"{path}/columns.json", self.columns
        )

    @property
    def columns(self) -> list[str]:
        return list(self.sizes)

    @property
    def slot_counts(self) -> list[int]:
        """The number of one-hot slots for each column."""
        return [max(size - 1, 0) for size in self.sizes.values()]

    @property
    def width(self) -> int:
        return sum(self.slot_counts)

    def index(self, rows: DataFrame) -> DataFrame:
        """Add `level_indices`: the row's level index for each column, or `UNSEEN_INDEX` for an unseen level."""
        high_cardinality_cols = [
            name
            for name, top_levels in self.frequent.items()
            if len(top_levels) < self.sizes[name]
        ]
        joined_df = rows
        if high_cardinality_cols:
            joined_df = (
                self._join_in_turn(rows, high_cardinality_cols)
                if rows.isStreaming
                else self._join_at_once(rows, high_cardinality_cols)
            )
        indices = [
            (
                coalesce(f"_{name}_index", lit(UNSEEN_INDEX))
                if name in high_cardinality_cols
                else array_position(
                    constant_array(top_levels, "string"), to_level(name)
                )
                - 1
            )
            for name, top_levels in self.frequent.items()
        ]
        return joined_df.select(
            *rows.columns, wide_array(indices).cast("array<int>").alias("level_indices")
        )

    def hot_positions(self, offset: int = 0) -> Column:
        """Return an indexed row's active one-hot positions in ascending order, with the columns' slots concatenated."""
        positions = []
        for col_index, (start, count) in enumerate(
            zip(self._starts(offset), self.slot_counts)
        ):
            index = f"level_indices[{col_index}]"
            positions.append(
                expr(
                    f"if({index} != {UNSEEN_INDEX} AND {index} < {count}, {start} + {index}, -1)"
                )
            )
        return array_remove(wide_array(positions), -1)

    def slots(self, offset: int = 0) -> DataFrame:
        """Return the `position`, `column_name` and `level` of every one-hot slot."""
        start, count = (
            constant_map(dict(zip(self.columns, values)), "string", "int")[
                col("column_name")
            ]
            for values in (self._starts(offset), self.slot_counts)
        )
        index = col("level_index")
        return self.levels.filter(index < count).select(
            (start + index).alias("position"), "column_name", "level"
        )

    def unseen_levels(self, rows: DataFrame) -> DataFrame:
        """Return the `column_name`, `level` and `row_count` of each out-of-vocabulary level in `rows`."""
        return count_levels(rows, self.columns).join(
            self.levels, ["column_name", "level"], "left_anti"
        )

    def _starts(self, offset: int) -> list[int]:
        return list(accumulate(self.slot_counts[:-1], initial=offset))

    def _join_at_once(self, rows: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Unpivot, look up all levels in one join and pivot back. Row IDs are materialized to be stable on retry."""
        with_id_df = storage.materialize(
            rows.withColumn("_row", monotonically_increasing_id())
        )
        unpivoted_df = with_id_df.unpivot(
            "_row", list(columns), "_column", "_text"
        ).withColumn("_level", to_level("_text"))
        joined_df = lookup(
            unpivoted_df,
            self.levels.drop("row_count"),
            {"_column": "column_name", "_level": "level"},
            "left",
        )
        indices_df = joined_df.groupBy("_row").agg(
            *(
                F.max(when(col("_column") == name, col("level_index"))).alias(
                    f"_{name}_index"
                )
                for name in columns
            )
        )
        return with_id_df.join(indices_df, "_row")

    def _join_in_turn(self, stream_df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Join once per column, since pivoting a stream back would require a stateful aggregation."""
        for name in columns:
            levels_df = self.levels.filter(col("column_name") == name).select(
                col("level").alias("_known_level"),
                col("level_index").alias(f"_{name}_index"),
            )
            stream_df = lookup(
                stream_df.withColumn("_level", to_level(name)),
                levels_df,
                {"_level": "_known_level"},
                "left",
            )
            stream_df = stream_df.drop("_level", "_known_level")
        return stream_df
