"""Salt the hot keys of a skewed equi-join to spread them across tasks without changing the result."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import compress
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from gableflow.functions.arrays import constant_map
from gableflow.operators.counting import find_heavy_hitters
from gableflow.session import get_parallelism

_SLICES_PER_TASK = 4
_MIN_ROWS_PER_SLICE = 1000
_BUCKETS_PER_TASK = 256


def key_bucket(keys: Sequence[str], num_buckets: int) -> Column:
    """Hash each row's key into one of `num_buckets` buckets."""
    return pmod(xxhash64(*keys), lit(num_buckets)).cast("int")


@dataclass(frozen=True)
class KeyHistogram:
    """Row counts per `key_bucket`. The histogram's size is bounded regardless of the table's size.

    `filled` lists each non-empty `bucket` with its `row_count` and any extra aggregates.
    """

    buckets: int
    filled: pd.DataFrame

    @classmethod
    def measure(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        num_buckets: int | None = None,
        extra_aggs: Sequence[Column] = (),
    ) -> KeyHistogram:
        """Build the histogram in one pass. By default, buckets without hot keys are far smaller than a salted slice."""
        num_buckets = num_buckets or _BUCKETS_PER_TASK * get_parallelism(
            df.sparkSession
        )
        counts_df = df.groupBy(key_bucket(keys, num_buckets).alias("bucket")).agg(
            F.count("*").alias("row_count"), *extra_aggs
        )
        return cls(num_buckets, counts_df.toArrow().to_pandas())

    @property
    def total_rows(self) -> int:
        return int(self.filled["row_count"].sum())

    def may_exceed(self, keys: Sequence[str], threshold: float) -> Column:
        """Return whether a row's key may have more than `threshold` rows, using its bucket count as an upper bound."""
        hot_buckets = self.filled["bucket"][self.filled["row_count"] > threshold]
        return key_bucket(keys, self.buckets).isin(hot_buckets.tolist())


@dataclass(frozen=True)
class SaltingPlan:
    """The number of salt values (slices) per key on one side of a join: `base`, or more for the keys in `hot`.

    `hot` holds (key hash, salt count) pairs, so the join keys must have the same types on both sides.
    """

    base: int = 1
    hot: Sequence[Sequence[int]] = ()

    @classmethod
    def measure(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        base: int = 1,
        tasks: int = 1,
        histogram: KeyHistogram | None = None,
    ) -> SaltingPlan:
        """Build a plan that splits each hot key into slices of a quarter of the average rows per task.

        This slice size bounds the length of `hot`. The join's task count is assumed to be the greater of the session's
        parallelism and `tasks`. Given a `histogram` of `df`, only keys in hot buckets are counted; if there are none,
        `df` is not scanned at all.
        """
        target_slices = _SLICES_PER_TASK * max(tasks, get_parallelism(df.sparkSession))
        min_share, total_rows = base / target_slices, None
        if histogram:
            total_rows = histogram.total_rows
            df = df.where(
                histogram.may_exceed(
                    keys, max(min_share * total_rows, _MIN_ROWS_PER_SLICE)
                )
            )
        hot_keys = find_heavy_hitters(
            df, xxhash64(*keys).alias("key_hash"), min_share, total_rows
        ).collect()
        salt_counts = {
            key: min(
                math.ceil(target_slices * count / total), count // _MIN_ROWS_PER_SLICE
            )
            for key, count, total in hot_keys
        }
        sorted_keys = sorted(salt_counts, key=salt_counts.get, reverse=True)
        return cls(
            base,
            [(key, salt_counts[key]) for key in sorted_keys if salt_counts[key] > base],
        )

    def slices(self, keys: Sequence[str]) -> Column:
        """Return the number of salt values for each row's key."""
        if not self.hot:
            return lit(self.base)
        return coalesce(
            constant_map(dict(self.hot), "bigint", "int")[xxhash64(*keys)],
            lit(self.base),
        )

    def cut(self, df: DataFrame, keys: Sequence[str]) -> SaltedSide:
        """Assign each row one of its key's salt values.

        The salt depends on the row's content and input partition, not on row order. It is therefore stable across
        task retries, while duplicate rows from different files are still spread out.
        """
        salt = pmod(
            xxhash64(spark_partition_id(), *df.columns), self.slices(keys)
        ).cast("int")
        return SaltedSide(
            df.withColumn("_slice", salt if self.cuts_any_key else lit(0)), keys, self
        )

    def each_slice(self, keys: Sequence[str]) -> Column:
        """Return an expression that explodes a row into one row per salt value of its key."""
        return (
            explode(sequence(lit(0), self.slices(keys) - 1))
            if self.cuts_any_key
            else lit(0)
        )

    @property
    def cuts_any_key(self) -> bool:
        return self.base > 1 or bool(self.hot)


class SaltedSide(NamedTuple):
    """One side of a join, salted by `SaltingPlan.cut`."""

    rows: DataFrame
    keys: Sequence[str]
    slicing: SaltingPlan


def salted_join(
    left: SaltedSide,
    right: SaltedSide,
    how: str,
    *conditions: Column,
    hint: str | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Join two salted sides on their join keys, both sides' salts and any extra `conditions`.

    Each row is replicated for every salt value of the other side, so each matching pair joins exactly once. An outer
    join returns every unmatched replica. The result also has the columns `_left_slice` and `_right_slice`, which hold
    the salts of the left replica. If `tasks` is not set, the session determines the number of partitions.
    """
    left_df = left.rows.withColumnRenamed("_slice", "_left_slice")
    left_df = left_df.withColumn("_right_slice", right.slicing.each_slice(left.keys))
    right_df = right.rows.withColumn(
        "_other_slice", left.slicing.each_slice(right.keys)
    )
    left_keys = [*left.keys, "_left_slice", "_right_slice"]
    right_keys = [*right.keys, "_other_slice", "_slice"]
    if tasks:
        # Spark drops a constant salt from the join keys, so partitioning by it would cause a second shuffle.
        partition_key_mask = [
            *(True for _ in left.keys),
            left.slicing.cuts_any_key,
            right.slicing.cuts_any_key,
        ]
        left_df = left_df.repartition(tasks, *compress(left_keys, partition_key_mask))
        right_df = right_df.repartition(
            tasks, *compress(right_keys, partition_key_mask)
        )
    key_conditions = [
        col(left_key) == col(right_key)
        for left_key, right_key in zip(left_keys, right_keys)
    ]
    joined_df = left_df.join(
        right_df.hint(hint) if hint else right_df, [*key_conditions, *conditions], how
    )
    return joined_df.drop("_slice", "_other_slice")
