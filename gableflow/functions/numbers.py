"""Numeric parsing and arithmetic expressions that tolerate invalid values."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    conv,
    isnan,
    lit,
    md5,
    substring,
    try_divide,
    when,
)

_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_DECIMAL_PATTERN = r"\A *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"


def strict_long(text: Column) -> Column:
    """Parse an optional sign and ASCII digits as a bigint. Return null for overflow, padding or any other input."""
    return when(text.rlike(_INTEGER_PATTERN), text).try_cast("bigint")


def parse_decimal(text: Column) -> Column:
    """Parse a double with optional decimal point, exponent and surrounding spaces. `NaN` or `5%` returns null."""
    return when(text.rlike(_DECIMAL_PATTERN), text).try_cast("double")


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return when(F.abs(value) < math.inf, value)


def ieee_divide(dividend: Column, divisor: Column) -> Column:
    """Divide floating-point values, returning NaN or infinity instead of raising on division by zero."""
    return when(divisor == 0, dividend * math.inf).otherwise(
        try_divide(dividend, divisor)
    )


def bucket_index(value: Column, splits: Sequence[float]) -> Column:
    """Return the index of the left-closed bucket for `value`: 0 below the first split, null for null or NaN."""
    if not splits or any(low >= high for low, high in zip(splits, splits[1:])):
        raise ValueError(
            f"splits must be one or more strictly rising numbers, got {splits}"
        )
    return when(~isnan(value), sum((value >= split).cast("int") for split in splits))


def seeded_hash(key: Column, seed: int) -> Column:
    """Return an unsigned 32-bit hash from the MD5 of `seed:key`, reproducible outside Spark."""
    digest = md5(concat(lit(f"{seed}:"), key.cast("string")))
    return conv(substring(digest, 1, 8), 16, 10).cast("bigint")
