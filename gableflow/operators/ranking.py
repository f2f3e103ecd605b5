"""Top-k selection and row numbering that avoid sorting a large group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, spark_partition_id

from gableflow import storage

MAX_ROWS_PER_SORT = 1_000_000


def top_k(
    df: DataFrame, order_by: Sequence[Column], k: int, rank_col: str
) -> DataFrame:
    """Return the top `k` rows, ranked from 1 in `rank_col`. Each task emits only its local top `k`."""
    return (
        df.orderBy(*order_by)
        .limit(k)
        .withColumn(rank_col, row_number().over(Window.orderBy(*order_by)))
    )


def top_k_per_group(
    df: DataFrame, group_col: str, order_by: Sequence[Column], k: int, rank_col: str
) -> DataFrame:
    """Return the top `k` rows of each group, ranked from 1 in `rank_col`.

    Spark also applies the rank filter before the shuffle, so a group receives at most `k` rows per task.
    """
    ranked_df = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    )
    return ranked_df.filter(col(rank_col) <= k)


def row_number_per_group(
    df: DataFrame,
    group_col: str,
    order_by: Sequence[Column],
    output_col: str,
    max_rows_per_sort: int = MAX_ROWS_PER_SORT,
) -> DataFrame:
    """Assign consecutive row numbers from 0 within each non-null group. `df` is read more than once.

    Large inputs are range-partitioned. The partitions are numbered in parallel, then offset by the group's
    row count in the preceding partitions.
    """
    if df.count() <= max_rows_per_sort:
        return df.withColumn(
            output_col,
            row_number().over(Window.partitionBy(group_col).orderBy(*order_by)) - 1,
        )

    # Range boundaries are sampled, so materialize to ensure both reads below see the same partitioning.
    partitioned_df = storage.materialize(
        df.repartitionByRange(group_col, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    offset = F.sum("count").over(Window.partitionBy(group_col).orderBy("_range")) - col(
        "count"
    )
    offsets_df = (
        partitioned_df.groupBy(group_col, "_range")
        .count()
        .select(group_col, "_range", offset.alias("_before"))
    )
    local_row_number = (
        row_number().over(Window.partitionBy(group_col, "_range").orderBy(*order_by))
        - 1
    )
    return partitioned_df.join(offsets_df, [group_col, "_range"]).select(
        *df.columns, (col("_before") + local_row_number).cast("int").alias(output_col)
    )
