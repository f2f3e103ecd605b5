"""Read user profiles and join them to interactions."""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, when

from gableflow import storage
from gableflow.operators.cleaning import cast_integers
from gableflow.operators.joins import LookupTable, lookup
from gableflow.plans.engagement.feeds import INTERACTIONS
from gableflow.sources.csv import read_csv
from gableflow.sources.feeds import FeedSource
from gableflow.sources.formats import inspect_input
from gableflow.streaming.running import RunningJob, StreamRun, Transform

PROFILE_COLUMNS = ("id", "name", "age", "gender")
MAX_AGE = 120

_PROFILE_USER_COLUMN = "_profile_user"


def read_profiles(spark: SparkSession, path: str) -> DataFrame:
    """Read a profile export from Parquet or from CSV with a header. All CSV columns, including `id`, are strings."""
    path, is_parquet, _ = inspect_input(spark, path)
    if is_parquet:
        return spark.read.parquet(path).select(*PROFILE_COLUMNS)
    return read_csv(
        spark, path, ", ".join(f"{name} string" for name in PROFILE_COLUMNS)
    )


def find_latest_export(spark: SparkSession, exports: str) -> str:
    """Return the last subdirectory of `exports` by name with a `_SUCCESS` marker, or `exports` if there is none."""
    markers = storage.glob_paths(spark, f"{exports}/*/_SUCCESS")
    return posixpath.dirname(markers[-1]) if markers else exports


def cast_profiles(profiles: DataFrame) -> DataFrame:
    """Select `id`, `age` and `gender`, casting `id` and `age` to integers."""
    return cast_integers(
        _with_user_id(profiles).select(
            col(_PROFILE_USER_COLUMN).alias("id"), "age", "gender"
        ),
        ["age"],
    )


def valid_age_or_null(age_col: str = "age") -> Column:
    """Return the numeric age if it is between 0 and 120 inclusive, otherwise null."""
    return when(col(age_col).between(0, MAX_AGE), col(age_col))


def get_distinct_demographics(profiles: DataFrame) -> DataFrame:
    """Return the distinct combinations of `id`, `gender` and `age_decade`."""
    decade = (floor(valid_age_or_null() / 10) * 10).cast("int")
    return (
        cast_profiles(profiles)
        .select("id", "gender", decade.alias("age_decade"))
        .distinct()
    )


def join_profiles(
    df: DataFrame, profiles: DataFrame, history: DataFrame | None = None
) -> DataFrame:
    """Inner join `df` to `profiles` on `user_id`, producing one row per matching profile row."""
    return lookup(
        df, _with_user_id(profiles), {"user_id": _PROFILE_USER_COLUMN}, history=history
    ).drop(_PROFILE_USER_COLUMN)


def make_profile_joiner(
    profiles: DataFrame, broadcast_bytes: int | None = None
) -> Transform:
    """Return the equivalent of `join_profiles` for micro-batches. The profile table is sized only once, up front."""
    lookup_table = LookupTable(
        _with_user_id(profiles), [_PROFILE_USER_COLUMN], broadcast_bytes
    )
    return lambda batch_df: lookup_table.join_batch(batch_df, ["user_id"]).drop(
        _PROFILE_USER_COLUMN
    )


def export_changes(profiles: DataFrame, new_profiles: DataFrame) -> DataFrame:
    """Diff two profile exports, so that added, removed and changed users can be reviewed before going live.

    Returns each distinct row found in only one export, with `side` set to old or new. `change` is added or
    removed if the id is absent from the other export, and changed otherwise. Comparisons are exact and
    null-safe. Rows with a null id are ignored.
    """
    old_df, new_df = (
        export.select(*PROFILE_COLUMNS, lit(side).alias("side")).filter(
            col("id").isNotNull()
        )
        for side, export in (("old", profiles), ("new", new_profiles))
    )

    def resolve_side(side: Column) -> Column:
        return when(F.min(side) == F.max(side), F.min(side)).otherwise("both")

    row_sides = storage.materialize(
        old_df.union(new_df)
        .groupBy(*PROFILE_COLUMNS)
        .agg(resolve_side(col("side")).alias("side"))
    )
    user_sides = row_sides.groupBy(col("id").alias(_PROFILE_USER_COLUMN)).agg(
        resolve_side(col("side")).alias("user_side")
    )
    diff_df = lookup(
        row_sides.filter("side != 'both'"),
        user_sides.filter("user_side != 'both'"),
        {"id": _PROFILE_USER_COLUMN},
        "left",
    )
    change_type = when(col("user_side") == "new", "added").when(
        col("user_side") == "old", "removed"
    )
    return diff_df.select(
        *PROFILE_COLUMNS, "side", change_type.otherwise("changed").alias("change")
    )


def start_enrichment(
    spark: SparkSession,
    interactions: FeedSource,
    profiles: str,
    output: str,
    run: StreamRun,
    broadcast_bytes: int | None = None,
) -> RunningJob:
    """Append interactions enriched with their user's profile.

    The profiles are broadcast if their size is at most `broadcast_bytes`, which defaults to the session's
    threshold. Otherwise each batch shuffles only the profiles of its own users.
    """
    enrich = make_profile_joiner(read_profiles(spark, profiles), broadcast_bytes)
    stream = INTERACTIONS.stream(spark, interactions, run.files_per_batch)
    return run.append_batches(stream, output, lambda batch_df, _: enrich(batch_df))


def _with_user_id(profiles: DataFrame) -> DataFrame:
    """Add a bigint join key derived from `id`. String ids such as ` 7`, `+7` and `007` all map to user 7."""
    keyed = profiles.withColumn(_PROFILE_USER_COLUMN, col("id"))
    return (
        keyed
        if dict(profiles.dtypes)["id"] == "bigint"
        else cast_integers(keyed, [_PROFILE_USER_COLUMN], data_type="bigint")
    )
