"""A mergeable quantile sketch with relative error (DDSketch; Masson et al., 2019), stored as DataFrame rows.

Non-negative values are counted in buckets that grow geometrically. Sketches merge by adding counts, so they support
map-side aggregation, can be stored and updated incrementally, and give the same quantiles regardless of partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, log, when

RELATIVE_ERROR = 0.01
MIN_INDEXABLE_VALUE = 1e-6  # Smaller values count as zero, so values up to 1e9 need fewer than 2,000 buckets.
_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
_ZERO_BUCKET = math.floor(math.log(MIN_INDEXABLE_VALUE, _BUCKET_GROWTH_FACTOR)) - 1


def build_sketches(df: DataFrame, key_cols: Sequence[str], value_col: str) -> DataFrame:
    """Build a sketch of each key's non-null values, as rows of the key columns, `bucket` and `count`."""
    bucket = when(
        col(value_col) >= MIN_INDEXABLE_VALUE,
        ceil(log(_BUCKET_GROWTH_FACTOR, value_col)),
    ).otherwise(_ZERO_BUCKET)
    return (
        df.dropna(subset=value_col).groupBy(*key_cols, bucket.alias("bucket")).count()
    )


def merge_sketches(sketches_df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Merge sketches grouped by `key_cols`, summing their bucket counts."""
    return sketches_df.groupBy(*key_cols, "bucket").agg(F.sum("count").alias("count"))


def sketch_quantiles(
    sketches_df: DataFrame, key_cols: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return each key's `count` and, per named probability, the smallest value whose cumulative fraction reaches it."""
    key_window = Window.partitionBy(*key_cols)
    cumulative_fraction = F.sum("count").over(key_window.orderBy("bucket")) / F.sum(
        "count"
    ).over(key_window)
    bucket_value = when(
        col("bucket") > _ZERO_BUCKET,
        2 * F.pow(_BUCKET_GROWTH_FACTOR, "bucket") / (1 + _BUCKET_GROWTH_FACTOR),
    ).otherwise(0.0)
    quantiles = [
        F.min(when(col("covered") >= probability, bucket_value)).alias(name)
        for name, probability in probabilities.items()
    ]
    return (
        sketches_df.withColumn("covered", cumulative_fraction)
        .groupBy(*key_cols)
        .agg(F.sum("count").alias("count"), *quantiles)
    )
