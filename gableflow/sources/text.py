"""Plain text reader that returns one row per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gableflow.sources.formats import inspect_input, reject_parquet


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory of UTF-8 text files into a `line` column, or select that column from a Parquet archive."""
    path, is_parquet, _ = inspect_input(spark, path)
    if is_parquet:
        return spark.read.parquet(path).select("line")
    return reject_parquet(spark.read.text(path)).toDF("line")
