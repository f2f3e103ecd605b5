"""Expanding-window backtests over any number of periods, without collecting to the driver.

Each period is aggregated into moments, and its training set is the prefix sum of the earlier periods. Blocks of
consecutive periods compute that sum in parallel, each starting from the total of the preceding blocks.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_first, col, shiftright
from pyspark.sql.pandas.types import from_arrow_schema

from gableflow.operators.regression.moments import (
    Batches,
    Moments,
    merge_by_part,
    moments_by_part,
    pack_summaries,
    unpack_summaries,
)
from gableflow.operators.regression.solvers import least_squares
from gableflow.storage import materialize

# Periods are 32-bit, so a task handles at most 65,536 periods per block and at most 65,536 blocks.
_BLOCK_BITS = 16
_REPORT_SCHEMA = pa.schema(
    {
        "period": pa.int32(),
        "train_rows": pa.int64(),
        "test_rows": pa.int64(),
        "train_rmse": pa.float64(),
        "test_rmse": pa.float64(),
        "mean_error": pa.float64(),
    }
)


def backtest(
    df: DataFrame, period_col: str, feature_cols: Sequence[str], label_col: str
) -> DataFrame:
    """For each period after the first, fit least squares on all earlier periods and evaluate on that period.

    `period_col` must be an int column, and no column may contain nulls. The result has `period`, `train_rows`,
    `test_rows`, `train_rmse`, `test_rmse` and `mean_error`, the mean test residual (label minus prediction).
    """
    periods_df = materialize(
        moments_by_part(df, [*feature_cols, label_col], col(period_col).cast("int"))
    )
    block_id = shiftright("part", _BLOCK_BITS)
    empty_moments = Moments.empty(len(feature_cols) + 1)
    blocks_df = (
        merge_by_part(periods_df.withColumn("part", block_id))
        .repartition(1)
        .sortWithinPartitions("part")
    )
    prefix_totals_df = blocks_df.mapInArrow(
        partial(_exclusive_prefix_totals, past=empty_moments), blocks_df.schema
    ).withColumnRenamed("part", "block")
    combined_df = periods_df.withColumn("block", block_id).unionByName(
        prefix_totals_df, allowMissingColumns=True
    )
    sorted_df = combined_df.repartition("block").sortWithinPartitions(
        "block", asc_nulls_first("part")
    )
    return sorted_df.mapInArrow(_backtest_blocks, from_arrow_schema(_REPORT_SCHEMA))


def _exclusive_prefix_totals(batches: Batches, past: Moments) -> Batches:
    for block_id, block_moments in unpack_summaries(batches):
        yield from pack_summaries({block_id: past}, pa.int32())
        past += block_moments


def _backtest_blocks(batches: Batches) -> Batches:
    """Backtest each block, which must start with the total of the preceding blocks, then its periods in order."""
    records = (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    )
    for _, block_rows in groupby(records, key=itemgetter("block")):
        summaries = (
            (row["part"], Moments.unpack(row["row_count"], row["mean"], row["scatter"]))
            for row in block_rows
        )
        _, train = next(summaries)
        for period, test in summaries:
            if weights := least_squares(train):
                metrics = (
                    weights.rmse(train),
                    weights.rmse(test),
                    weights.mean_error(test),
                )
                yield pa.record_batch(
                    [[value] for value in (period, train.count, test.count, *metrics)],
                    _REPORT_SCHEMA,
                )
            train += test
