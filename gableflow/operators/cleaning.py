"""Cast raw string columns and detect rows with missing or invalid values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, concat_ws, exists, explode, get, isnull, when

from gableflow.functions.arrays import wide_array

_FRACTIONAL_NUMBER_PATTERN = r"\A[\x00-\x20]*([+-]?)([0-9]*)\.[0-9]*[\x00-\x20]*\z"
_MAX_SEPARATE_CASTS = 8


def cast_integers(
    df: DataFrame, columns: Sequence[str], suffix: str = "", data_type: str = "int"
) -> DataFrame:
    """Leniently cast `columns` to integers and append `suffix` to their names. No rows are dropped.

    Accepts padded, signed and fractional decimal strings, truncating toward zero. Anything else (`NA`,
    `1e3`, `1,200`, non-ASCII digits) and values that overflow `data_type` become null.
    """
    parsed_df, cast_exprs = df, [_try_cast_integer(name, data_type) for name in columns]
    if len(columns) > _MAX_SEPARATE_CASTS:
        # Exploding a one-element array prevents each downstream filter from re-evaluating all the casts.
        parsed_df = df.withColumn("_all", wide_array(cast_exprs)).withColumn(
            "_numbers", explode(array("_all"))
        )
        cast_exprs = [get("_numbers", index) for index in range(len(columns))]
    typed_cols = {
        name: expr.alias(name + suffix) for name, expr in zip(columns, cast_exprs)
    }
    return parsed_df.select(*[typed_cols.get(name, name) for name in df.columns])


def flag_bad_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add `bad_columns`, a comma-separated list of the `columns` that `cast_integers` would set to null."""
    bad_columns = wide_array(
        [when(isnull(_try_cast_integer(name, "int")), name) for name in columns]
    )
    return df.withColumn("bad_columns", concat_ws(",", bad_columns))


def drop_incomplete_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null or NaN in any of `columns`."""
    # Avoid `na.drop`: Catalyst can derive 2^n constraints from its single predicate on n aliased columns.
    float_cols = {
        name for name, data_type in df.dtypes if data_type in ("float", "double")
    }
    not_null = [f"`{name}` IS NOT NULL" for name in columns]
    not_nan = [f"NOT isnan(`{name}`)" for name in columns if name in float_cols]
    return df.filter(" AND ".join(not_null + not_nan) or "true")


def any_missing(columns: Sequence[str]) -> Column:
    """Return a predicate that is true if any of the numeric `columns` is null."""
    return exists(array(*columns), lambda x: x.isNull())


def _try_cast_integer(column: str, data_type: str) -> Column:
    """Truncate any fractional part, then apply `try_cast`.

    Failed casts are slow, so strings such as `NA` are rejected up front. So is U+007F, which the cast would trim.
    """
    text = f"string(`{column}`)"
    truncated = f"if(contains({text}, '.'), regexp_replace({text}, r'{_FRACTIONAL_NUMBER_PATTERN}', r'$1\\0$2'), {text})"
    is_invalid = f"{text} > ':' OR contains({text}, chr(127))"
    return F.expr(f"if({is_invalid}, NULL, try_cast({truncated} AS {data_type}))")
