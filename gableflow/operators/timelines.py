"""Time-series gaps, runs and running maxima, computed without sorting all rows of a hot key in one task.

Each operator first works within time blocks. Only the boundary rows, at most two per block, are then
merged per key.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    first,
    floor,
    greatest,
    lag,
    lead,
    lit,
    shiftright,
    when,
)

from gableflow.functions.times import period_index
from gableflow.storage import materialize

# Block lengths, as multiples of the gap threshold.
_GAP_BLOCK = 360
_RUN_BLOCK = 12

_STEP_BLOCK_BITS = 16


def exclusive_running_max(df: DataFrame, step_col: str, value: Column) -> DataFrame:
    """Return each distinct integer in `step_col` with the maximum `value` over earlier steps as `highest_before`.

    The maximum is null if no earlier step has a value. Rows with a null step are ignored.
    """
    step_maxima = materialize(
        df.dropna(subset=step_col).groupBy(step_col).agg(F.max(value).alias("highest"))
    )
    step_maxima = step_maxima.withColumn(
        "block", shiftright(step_col, _STEP_BLOCK_BITS)
    )
    preceding_blocks = Window.orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    preceding_steps = (
        Window.partitionBy("block")
        .orderBy(step_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_maxima = step_maxima.groupBy("block").agg(F.max("highest").alias("highest"))
    prefix_maxima = block_maxima.select(
        "block", F.max("highest").over(preceding_blocks).alias("carried")
    )
    running_max = greatest("carried", F.max("highest").over(preceding_steps))
    return materialize(
        step_maxima.join(prefix_maxima, "block").select(
            step_col, running_max.alias("highest_before")
        )
    )


def find_gaps(df: DataFrame, key: str, time: str, threshold: timedelta) -> DataFrame:
    """Find gaps longer than `threshold` between consecutive timestamps of each key.

    Returns `key`, `gap_start`, `gap_end` and `is_open`. An open gap runs from a key's last timestamp to the
    latest timestamp across all keys. No gap fits inside a period of length `threshold`, so only the first and
    last timestamps of each such period are sorted.
    """
    periods = df.groupBy(key, period_index(col(time), threshold).alias("period")).agg(
        F.min(time).alias("first_time"), F.max(time).alias("gap_start")
    )
    block_window = Window.partitionBy(key, floor(col("period") / _GAP_BLOCK)).orderBy(
        "period"
    )
    with_next_time = periods.withColumns(
        {
            "next_time": lead("first_time").over(block_window),
            "block_start": first("first_time").over(block_window),
        }
    )
    is_block_end = col("next_time").isNull()
    gap_starts = with_next_time.filter(
        is_block_end | (col("next_time") > col("gap_start") + lit(threshold))
    )
    boundary_window = Window.partitionBy(
        key, when(~is_block_end, col("period"))
    ).orderBy("period")
    gap_bounds = gap_starts.withColumn(
        "resumed", coalesce("next_time", lead("block_start").over(boundary_window))
    )

    max_time = df.agg(F.max(time)).scalar()
    candidates = gap_bounds.select(
        key,
        "gap_start",
        coalesce("resumed", max_time).alias("gap_end"),
        col("resumed").isNull().alias("is_open"),
    )
    return candidates.filter(col("gap_end") > col("gap_start") + lit(threshold))


def find_runs(
    df: DataFrame,
    key: str,
    time: str,
    value_col: str,
    condition: Column,
    max_gap: timedelta,
) -> DataFrame:
    """Find each key's maximal runs of consecutive rows that meet `condition` and are at most `max_gap` apart.

    Timestamps must be unique within a key. Returns `key`, `run_start`, `run_end`, `row_count` and
    `value_sum`.
    """
    partial_runs = _find_runs_within_blocks(
        df, key, time, value_col, condition, max_gap
    )
    inner_run_id = when(~(col("opens_block") | col("closes_block")), col("run_start"))
    merge_window = Window.partitionBy(key, "inner_run").orderBy("run_start")
    continues_run = (
        col("opens_block")
        & lag("closes_block").over(merge_window)
        & (col("run_start") <= lag("run_end").over(merge_window) + lit(max_gap))
    )
    return (
        partial_runs.withColumn("inner_run", inner_run_id)
        .withColumn("starts", when(continues_run, 0).otherwise(1))
        .withColumn("run", F.sum("starts").over(merge_window))
        .groupBy(key, "inner_run", "run")
        .agg(
            F.min("run_start").alias("run_start"),
            F.max("run_end").alias("run_end"),
            F.sum("row_count").alias("row_count"),
            F.sum("value_sum").alias("value_sum"),
        )
        .drop("inner_run", "run")
    )


def _find_runs_within_blocks(
    df: DataFrame,
    key: str,
    time: str,
    value_col: str,
    condition: Column,
    max_gap: timedelta,
) -> DataFrame:
    block = period_index(col(time), max_gap * _RUN_BLOCK)
    block_window = Window.partitionBy(key, "block").orderBy(time)
    previous_time = lag(time).over(block_window)
    continues_run = lag("qualifies").over(block_window) & (
        col(time) <= previous_time + lit(max_gap)
    )
    flagged = df.select(
        key, time, value_col, block.alias("block"), condition.alias("qualifies")
    ).withColumns(
        {
            "starts": when(continues_run, 0).otherwise(1),
            "opens_block": previous_time.isNull(),
            "closes_block": lead(time).over(block_window).isNull(),
        }
    )
    return (
        flagged.withColumn("run", F.sum("starts").over(block_window))
        .filter("qualifies")
        .groupBy(key, "block", "run")
        .agg(
            F.min(time).alias("run_start"),
            F.max(time).alias("run_end"),
            count("*").alias("row_count"),
            F.sum(value_col).alias("value_sum"),
            bool_or("opens_block").alias("opens_block"),
            bool_or("closes_block").alias("closes_block"),
        )
    )
