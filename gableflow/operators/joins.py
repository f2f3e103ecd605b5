"""Join a large table or stream to a lookup table of any size."""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping, Sequence
from functools import cached_property

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    get,
    lit,
    octet_length,
    shiftright,
    xxhash64,
)
from pyspark.sql.types import StringType

from gableflow.functions.arrays import constant_array
from gableflow.operators.salting import (
    KeyHistogram,
    SaltingPlan,
    key_bucket,
    salted_join,
)
from gableflow.session import parse_size

_FIELD_BYTES = 8
_ROWS_PER_TASK = 2**21
# Up to this many lookup bytes per input row, a hash join uses less memory than sorting. This is 16 MB per task.
_HASHED_BYTES_PER_ROW = 8
_FILTER_BITS_PER_ROW = 32
_MAX_FILTER_WORDS = 2**18

_log = logging.getLogger(__name__)


def measured_bytes(table: DataFrame) -> int:
    """Return the decoded size in bytes of a table of scalar columns. File sizes can greatly understate it."""
    string_cols = [
        field.name for field in table.schema if isinstance(field.dataType, StringType)
    ]
    fixed_bytes = lit(_FIELD_BYTES * (len(table.columns) + 1)).cast("bigint")
    row_bytes = sum(
        (coalesce(octet_length(name), lit(0)) for name in string_cols), fixed_bytes
    )
    return table.agg(F.sum(row_bytes)).first()[0] or 0


class LookupTable:
    """A static lookup table, measured once and reusable for joins on `keys` with any tables or micro-batches.

    It is broadcast only if its size is at most `broadcast_bytes`, which defaults to the session's threshold.
    Otherwise both sides are shuffled, with hot keys salted, into enough partitions that no task sorts more than a
    few million rows. The two sides must not share column names.

    A `unique` table has one row per key, so it partitions evenly. If it is also much smaller than the
    other side, a shuffle hash join is used to avoid sorting.
    """

    def __init__(
        self,
        table: DataFrame,
        keys: Sequence[str],
        broadcast_bytes: int | None = None,
        unique: bool = False,
    ):
        self._table = table
        self._keys = list(keys)
        self._unique = unique
        threshold = broadcast_bytes
        if threshold is None:
            threshold = parse_size(
                table.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
            )
        self._is_small = threshold > 0 and self._bytes <= threshold
        if broadcast_bytes and not self._is_small:
            _log.warning(
                "the table exceeds %d bytes, so it is shuffled instead of broadcast",
                threshold,
            )

    def join(
        self,
        df: DataFrame,
        keys: Sequence[str],
        how: str = "inner",
        history: DataFrame | None = None,
    ) -> DataFrame:
        """Inner or left join a large table or stream to the lookup table, keeping the columns of both sides.

        If given, `history` is used to detect hot keys. Pass a table with a similar key distribution when `df` is
        a stream or is expensive to recompute.
        """
        return self._join(
            df,
            keys,
            how,
            df if history is None and not df.isStreaming else history,
            self._table,
        )

    def join_batch(self, batch_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Inner join a micro-batch to the lookup table. The batch is read several times and should be cached.

        A large lookup table is pruned during the scan by a Bloom filter of the batch's keys, so the shuffle scales
        with the batch size. Hot keys are detected per batch. A single pass computes the batch's row count, Bloom
        filter and candidate hot keys.
        """
        if self._is_small:
            return self._join(batch_df, keys, "inner", batch_df, self._table)
        histogram = KeyHistogram.measure(
            batch_df,
            keys,
            _MAX_FILTER_WORDS,
            [bit_or(_bloom_filter_bits(keys)).alias("bits")],
        )
        return self._join(
            batch_df,
            keys,
            "inner",
            batch_df,
            self._table.filter(self._may_match(histogram)),
            histogram,
        )

    def _join(
        self,
        df: DataFrame,
        keys: Sequence[str],
        how: str,
        history: DataFrame | None,
        table: DataFrame,
        histogram: KeyHistogram | None = None,
    ) -> DataFrame:
        key_pairs = list(zip(keys, self._keys, strict=True))
        if how not in ("inner", "left"):
            raise ValueError(f"a lookup is an inner or left join, not {how!r}")
        if any(
            df.schema[key].dataType != table.schema[table_key].dataType
            for key, table_key in key_pairs
        ):
            raise TypeError(
                f"the key columns {dict(key_pairs)} must have the same types on both sides"
            )
        if self._is_small:
            return df.join(
                broadcast(table),
                [col(key) == col(table_key) for key, table_key in key_pairs],
                how,
            )

        if histogram is None and history is not None:
            histogram = KeyHistogram.measure(history, keys)
        row_count = histogram.total_rows if histogram else 0
        min_partitions = math.ceil(row_count / _ROWS_PER_TASK)
        default_partitions = int(
            df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        # Without a fixed count, Spark coalesces partitions by compressed size, including the lookup table's.
        num_partitions = (
            max(min_partitions, default_partitions)
            if min_partitions > default_partitions or self._unique
            else None
        )
        hint = (
            "shuffle_hash"
            if self._unique and self._bytes <= row_count * _HASHED_BYTES_PER_ROW
            else "merge"
        )
        input_salting = (
            SaltingPlan.measure(
                history, keys, tasks=min_partitions, histogram=histogram
            )
            if histogram
            else SaltingPlan()
        )
        # Salting the lookup table replicates input rows, and a left join would keep the unmatched replicas.
        table_salting = self._slicing if how == "inner" else SaltingPlan()
        salted_sides = input_salting.cut(df, keys), table_salting.cut(table, self._keys)
        return salted_join(*salted_sides, how, hint=hint, tasks=num_partitions).select(
            *df.columns, *table.columns
        )

    @cached_property
    def _bytes(self) -> int:
        return measured_bytes(self._table)

    @cached_property
    def _slicing(self) -> SaltingPlan:
        """The lookup table's salting plan. Null keys are excluded, as an inner join drops them before the shuffle."""
        non_null_df = self._table.na.drop(subset=self._keys)
        return SaltingPlan.measure(
            non_null_df,
            self._keys,
            histogram=KeyHistogram.measure(non_null_df, self._keys),
        )

    def _may_match(self, histogram: KeyHistogram) -> Column:
        """Build a Bloom filter predicate for the batch's keys. Capped at 2 MB; more keys only add false positives."""
        target_words = min(
            histogram.total_rows * _FILTER_BITS_PER_ROW // 64, len(histogram.filled)
        )
        # The word and bucket counts are powers of two, so all keys in a bucket map to the same word.
        words = np.zeros(
            min(histogram.buckets, 2 ** target_words.bit_length()), np.int64
        )
        np.bitwise_or.at(
            words,
            histogram.filled["bucket"].to_numpy() % len(words),
            histogram.filled["bits"].to_numpy(),
        )
        word_index = key_bucket(self._keys, len(words))
        bitmask = _bloom_filter_bits(self._keys)
        return (
            get(constant_array(words.tolist(), "bigint"), word_index).bitwiseAND(
                bitmask
            )
            == bitmask
        )


def _bloom_filter_bits(keys: Sequence[str]) -> Column:
    """Return a mask of the two bits that a key sets in its Bloom filter word."""
    key_hash = xxhash64(*keys)
    one = lit(1).cast("long")
    bit_positions = [
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (52, 58)
    ]
    first_bit, second_bit = (
        call_function("shiftleft", one, position) for position in bit_positions
    )
    return first_bit.bitwiseOR(second_bit)


def lookup(
    df: DataFrame,
    table: DataFrame,
    on: Mapping[str, str],
    how: str = "inner",
    history: DataFrame | None = None,
    broadcast_bytes: int | None = None,
    unique: bool = False,
) -> DataFrame:
    """Run a one-off `LookupTable.join`, where `on` maps the join keys of `df` to those of `table`."""
    return LookupTable(table, list(on.values()), broadcast_bytes, unique).join(
        df, list(on), how, history
    )
