"""Counts, heavy hitters and sketches. All use partial aggregation before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    inline,
    lit,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
)

# 2^14 retained hashes: exact up to that many values, then a standard error of 0.8% in 128 KB.
_SKETCH_LOG_SIZE = 14


def count_by(df: DataFrame, keys: Sequence[Column | str], count_col: str) -> DataFrame:
    """Count rows per key into `count_col`. Null keys are included."""
    return df.groupBy(*keys).agg(count("*").alias(count_col))


def find_heavy_hitters(
    df: DataFrame, key: Column | str, min_share: float, total_rows: int | None = None
) -> DataFrame:
    """Return the keys with more than `min_share` of the rows, with their exact `row_count` and `total_rows`.

    The result has fewer than 1 / `min_share` rows regardless of table size. If the table's `total_rows` is given,
    `df` only needs to contain the rows of the candidate keys.
    """
    counts_df = count_by(df, [key], "row_count")
    total = (
        counts_df.agg(F.sum("row_count")).scalar()
        if total_rows is None
        else lit(total_rows).cast("bigint")
    )
    return counts_df.withColumn("total_rows", total).filter(
        col("row_count") > min_share * col("total_rows")
    )


def estimate_distinct_count(column: str) -> Column:
    """Return an aggregate that estimates the number of distinct non-null values with a bounded-size theta sketch.

    The estimate depends only on the set of values, not on duplicates, order or partitioning.
    """
    return theta_sketch_estimate(theta_sketch_agg(column, _SKETCH_LOG_SIZE))


def quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    fractions: Sequence[float],
    relative_error: float,
) -> DataFrame:
    """Return one row per key and `fraction`, with the key's non-null `row_count` and a quantile `estimate`.

    Each estimate is an input value whose rank error is at most `relative_error` * `row_count`.
    """
    # Give the sketch half of the allowed error to leave room for rounding to integer ranks.
    estimates = percentile_approx(value_col, list(fractions), int(2 / relative_error))
    summary_df = (
        df.filter(col(value_col).isNotNull())
        .groupBy(*keys)
        .agg(count("*").alias("row_count"), estimates.alias("estimate"))
        .withColumn("fraction", lit(list(fractions)))
    )
    return summary_df.select(
        *keys, "row_count", inline(arrays_zip("fraction", "estimate"))
    )
