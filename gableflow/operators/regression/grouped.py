"""Fit one small regression per group, for any number of groups of any size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, first, struct, when

from gableflow.operators.regression.moments import Moments, moment_aggregates
from gableflow.operators.regression.solvers import least_squares
from gableflow.operators.splitting import TEST, TRAIN


def fit_per_group(
    df: DataFrame,
    group_col: str,
    feature_cols: Sequence[str],
    label_col: str,
    split: Column,
    min_train_rows: int,
) -> DataFrame:
    """Fit least squares on each group's training rows and evaluate it on the train and test splits.

    The result has the group column, `train_rows`, `test_rows`, `intercept`, the `coefficients` array, `train_rmse`
    and `test_rmse`. Groups below `min_train_rows` report only their counts. Rows are aggregated into moments
    before the shuffle, so shuffle cost does not depend on group size.
    """
    values = [col(name).cast("double") for name in [*feature_cols, label_col]]
    moments_df = df.groupBy(group_col, split.alias("side")).agg(
        struct(*moment_aggregates(values)).alias("moments")
    )
    pivot_exprs = [
        first(when(col("side") == split_name, col("moments")), ignorenulls=True).alias(
            split_name
        )
        for split_name in (TRAIN, TEST)
    ]
    schema = (
        f"`{group_col}` {dict(df.dtypes)[group_col]}, train_rows bigint, test_rows bigint, "
        "intercept double, coefficients array<double>, train_rmse double, test_rmse double"
    )
    solve = partial(_solve_groups, columns=len(values), min_train_rows=min_train_rows)
    return moments_df.groupBy(group_col).agg(*pivot_exprs).mapInArrow(solve, schema)


def _solve_groups(
    batches: Iterable[pa.RecordBatch], columns: int, min_train_rows: int
) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        {
            "train_rows": pa.int64(),
            "test_rows": pa.int64(),
            "intercept": pa.float64(),
            "coefficients": pa.list_(pa.float64()),
            "train_rmse": pa.float64(),
            "test_rmse": pa.float64(),
        }
    )
    for batch in batches:
        results = [
            _solve_group(moments_by_split, columns, min_train_rows)
            for moments_by_split in batch.to_pylist()
        ]
        yield pa.RecordBatch.from_pylist(results, schema).add_column(
            0, batch.field(0), batch.column(0)
        )


def _solve_group(moments_by_split: Mapping, columns: int, min_train_rows: int) -> dict:
    train, test = (
        (
            Moments.unpack(**moments_by_split[split])
            if moments_by_split[split]
            else Moments.empty(columns)
        )
        for split in (TRAIN, TEST)
    )
    counts = {"train_rows": train.count, "test_rows": test.count}
    weights = least_squares(train) if train.count >= min_train_rows else None
    if weights is None:
        return counts
    return {
        **counts,
        "intercept": weights.intercept,
        "coefficients": weights.coefficients,
        "train_rmse": weights.rmse(train),
        "test_rmse": weights.rmse(test),
    }
