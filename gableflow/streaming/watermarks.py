"""Watermarks for a stream-stream join that advance consistently across restarts.

The join's global watermark follows the slower stream. Spark checkpoints that value but not the faster stream's
progress, so after a restart it would wait for new rows on both sides. Each side's latest row is still in the join's
state store, so its max event time is recovered from there.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from gableflow import storage
from gableflow.streaming.interval_join import JoinSide
from gableflow.streaming.running import StreamRun, Transform
from gableflow.streaming.windows import with_watermark


def with_join_lateness(
    events: JoinSide,
    anchors: JoinSide,
    lateness: timedelta,
    run: StreamRun,
    thin_events: Transform | None = None,
    thin_anchors: Transform | None = None,
) -> tuple[JoinSide, JoinSide]:
    """Apply watermarks to both sides of an `IntervalJoin`, preserving their progress across restarts.

    The join's watermark is the earlier of the two sides' max event times over all runs, minus `lateness`.
    `thin_events` and `thin_anchors` can drop redundant rows first, but must keep a row with the max event time.
    """

    def apply_watermark(
        side: JoinSide, prune: Transform | None, other: JoinSide, join_side: str
    ) -> JoinSide:
        max_time_micros = _max_time_in_state(
            side.rows.sparkSession, run.query_checkpoint, join_side, side.time
        )
        pruned_side = side._replace(rows=prune(side.rows)) if prune else side
        return side._replace(
            rows=_restore_watermark(pruned_side, other.rows, max_time_micros, lateness)
        )

    return apply_watermark(events, thin_events, anchors, "right"), apply_watermark(
        anchors, thin_anchors, events, "left"
    )


def _max_time_in_state(
    spark: SparkSession, checkpoint: str, join_side: str, time: str
) -> int | None:
    if not storage.any_match(spark, f"{checkpoint}/commits/[0-9]*"):
        return None
    join_op = (
        spark.read.format("state-metadata")
        .load(checkpoint)
        .filter("operatorName = 'symmetricHashJoin'")
        .first()
    )
    state_df = spark.read.format("statestore").load(
        checkpoint, operatorId=join_op.operatorId, joinSide=join_side
    )
    return state_df.agg(F.max(unix_micros(f"value.{time}"))).first()[0]


def _restore_watermark(
    side: JoinSide,
    other_df: DataFrame,
    max_time_micros: int | None,
    lateness: timedelta,
) -> DataFrame:
    """Restore this side's watermark by injecting a sentinel at its previous max event time for each `other_df` row.

    The first run has no time to restore, but the checkpoint requires the same sources in every run's query plan.
    """
    max_time = timestamp_micros(lit(max_time_micros).cast("long"))
    dummy_key = lit(0).cast(side.rows.schema[side.key].dataType)
    sentinel_df = other_df.select(
        dummy_key.alias(side.key),
        max_time.alias(side.time),
        lit(True).alias("_reminder"),
    )
    watermarked_df = with_watermark(
        side.rows.unionByName(sentinel_df, allowMissingColumns=True),
        side.time,
        lateness,
    )
    # Spark pushes a filter below the watermark unless it references the event-time column.
    return watermarked_df.filter(
        col("_reminder").isNull() | (col(side.time) != max_time)
    ).drop("_reminder")
