"""Train/test splits and cross-validation folds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, rand, when

from gableflow import storage
from gableflow.functions.numbers import seeded_hash

TRAIN = "train"
TEST = "test"
TRAIN_PERCENT = 70
SEED = 42


def split_by_key(
    key: str, train_percent: int = TRAIN_PERCENT, seed: int = SEED
) -> Column:
    """Assign `train` or `test` by key hash, independent of row order, partitioning, retries and new rows."""
    return when(seeded_hash(col(key), seed) % 100 < train_percent, TRAIN).otherwise(
        TEST
    )


def fold_by_key(key: str, num_folds: int, seed: int = SEED) -> Column:
    """Assign a cross-validation fold from 0 to `num_folds` - 1 by key hash."""
    return (seeded_hash(col(key), seed) % num_folds).cast("int")


def write_random_split(
    df: DataFrame, path: str, train_percent: int = TRAIN_PERCENT, seed: int = SEED
) -> DataFrame:
    """Randomly split rows that have no key and write them to `path/split=train` and `path/split=test`.

    Random values depend on the partitioning, so sampling each set separately could put a row in both or neither.
    Instead, each row is assigned once and written out, and the returned DataFrame reads the written data.
    """
    split = when(rand(seed) < train_percent / 100, TRAIN).otherwise(TEST)
    return storage.write_table(df.withColumn("split", split), path, "split")
