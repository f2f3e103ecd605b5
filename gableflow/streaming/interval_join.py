"""Stream-stream joins on a key and an event-time interval."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, lit, sequence

from gableflow.functions.times import period_index, is_within_interval
from gableflow.operators.salting import SaltingPlan, salted_join

_PERIODS_PER_SPAN = 2


class JoinSide(NamedTuple):
    """One input of the join. A stream needs a watermark on `time`, or its rows stay in state indefinitely.

    State is keyed by salt, so the `slicing` plan must not change for the lifetime of a checkpoint.
    `known` is an optional static table of every row the stream will produce.
    """

    rows: DataFrame
    key: str
    time: str
    slicing: SaltingPlan = SaltingPlan()
    known: DataFrame | None = None


@dataclass(frozen=True)
class IntervalJoin:
    """Joins each event to the anchors with the same key that precede it by at most `length`, bounds inclusive.

    The two sides must not share column names. Rows are also joined on a time bucket of size `length`, which
    limits how many buffered rows of a hot key each new row is compared with. An interval overlaps two buckets,
    so every anchor is replicated to both. If the anchors are known up front, events outside their time ranges
    still advance the watermark but are not stored in state.
    """

    events: JoinSide
    anchors: JoinSide
    length: timedelta

    def pairs(self) -> DataFrame:
        """Return one row per matching pair, with the event columns followed by the anchor columns."""
        return self._join("inner").select(
            *self.events.rows.columns, *self.anchors.rows.columns
        )

    def unmatched_anchors(self) -> DataFrame:
        """Return the anchors with no matching event, preserving duplicates.

        A streaming query emits them once the watermark passes their interval, and must run with `chained_state`.
        """
        columns = self.anchors.rows.columns
        unmatched_replicas_df = self._join("left").filter(col(self.events.key).isNull())
        is_first_replica = (col("_periods_later") == 0) & (col("_right_slice") == 0)
        counts_df = unmatched_replicas_df.groupBy(*columns, "_left_slice").agg(
            count("*").alias("_misses"), count_if(is_first_replica).alias("_repeats")
        )
        replica_count = (
            col("_repeats")
            * _PERIODS_PER_SPAN
            * self.events.slicing.slices([self.anchors.key])
        )
        unmatched_df = counts_df.filter(col("_misses") == replica_count)
        return unmatched_df.withColumn(
            "_repeat", explode(sequence(lit(1), "_repeats"))
        ).select(*columns)

    def _join(self, how: str) -> DataFrame:
        events, anchors = (
            side.slicing.cut(side.rows, [side.key])
            for side in (self.events, self.anchors)
        )
        event_time = col(self.events.time)
        anchor_time = col(self.anchors.time)
        events_df = events.rows.withColumn(
            "_period", period_index(event_time, self.length)
        )
        return salted_join(
            anchors._replace(rows=self._in_each_period(anchors.rows)),
            events._replace(
                rows=(
                    events_df
                    if self.anchors.known is None
                    else self._in_reach(events_df)
                )
            ),
            how,
            col("_anchor_period") == col("_period"),
            is_within_interval(event_time, anchor_time, self.length),
        )

    def _in_each_period(self, anchors_df: DataFrame) -> DataFrame:
        replicated_df = anchors_df.withColumn(
            "_periods_later", explode(lit(list(range(_PERIODS_PER_SPAN))))
        )
        period = period_index(col(self.anchors.time), self.length) + col(
            "_periods_later"
        )
        return replicated_df.withColumn("_anchor_period", period)

    def _in_reach(self, events_df: DataFrame) -> DataFrame:
        """Keep events between the first known anchor and `length` after the last, per key and time bucket."""
        key_col = self.anchors.key
        time_col = self.anchors.time
        anchor_bounds_df = (
            self._in_each_period(self.anchors.known)
            .groupBy(
                col(key_col).alias("_known_key"),
                col("_anchor_period").alias("_known_period"),
            )
            .agg(F.min(time_col).alias("_first"), F.max(time_col).alias("_last"))
            .withColumn("_known_slice", self.events.slicing.each_slice(["_known_key"]))
        )
        conditions = [
            col(self.events.key) == col("_known_key"),
            col("_slice") == col("_known_slice"),
            col("_period") == col("_known_period"),
            col(self.events.time).between(
                col("_first"), col("_last") + lit(self.length)
            ),
        ]
        return events_df.join(anchor_bounds_df.hint("shuffle_hash"), conditions, "semi")
