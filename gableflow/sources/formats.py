"""Strict input file format detection."""

from __future__ import annotations

import posixpath
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import assert_true, col, concat, lit

from gableflow import storage

_FORMATS = ("parquet", "csv", "text")
_PARQUET_MAGIC = b"PAR1"


class InputLocation(NamedTuple):
    """An input path without its format prefix, a Parquet flag, and a sample file if one exists."""

    path: str
    is_parquet: bool
    sample: str | None


def inspect_input(spark: SparkSession, source: str) -> InputLocation:
    """Detect Parquet or text input from the magic bytes of a sample file at any partition depth.

    An empty directory must declare its format with a prefix, as in `parquet::landing` or `csv::landing`, or with
    a `.parquet` or `.csv` suffix. Raise `ValueError` if the prefix conflicts with the detected format.
    """
    declared_format, _, path = source.partition("::")
    if declared_format not in _FORMATS:
        declared_format, path = None, source
    if sample_file := storage.first_data_file(spark, path):
        is_parquet = (
            storage.read_first_bytes(spark, sample_file, len(_PARQUET_MAGIC))
            == _PARQUET_MAGIC
        )
        if declared_format and is_parquet != (declared_format == "parquet"):
            raise ValueError(f"{sample_file} is not a {declared_format} file")
        return InputLocation(path, is_parquet, sample_file)
    declared_format = declared_format or posixpath.splitext(path.rstrip("/"))[1].lstrip(
        "."
    )
    if declared_format not in _FORMATS:
        raise ValueError(
            f"{path} has no files to tell its format by; write parquet::{path} or csv::{path}"
        )
    return InputLocation(path, declared_format == "parquet", None)


def reject_parquet(df: DataFrame) -> DataFrame:
    """Make a text scan fail on any `.parquet` file instead of reading its bytes as lines."""
    file_path = col("_metadata.file_path")
    error_message = concat(file_path, lit(" is a Parquet file among text files"))
    return df.filter(
        assert_true(~file_path.endswith(".parquet"), error_message).isNull()
    )
