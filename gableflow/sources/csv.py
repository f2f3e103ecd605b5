"""Readers for UTF-8 CSV files with a header. Quoted fields may contain commas and backslash-escaped quotes."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, from_csv, inline
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from gableflow.functions.numbers import strict_long
from gableflow.functions.times import parse_strict_timestamp
from gableflow.sources.formats import inspect_input, reject_parquet
from gableflow.sources.partitioning import file_stream_reader

# A CSV dialect whose special characters cannot occur within a line, so each line is one verbatim field.
# Unlike the text format, it treats the first line of every file as a header.
WHOLE_LINE_OPTIONS = {
    "header": "true",
    "sep": "\n",
    "quote": "\r",
    "escape": "\r",
    "comment": "\r",
}

_FIELD_PARSERS = {
    StringType(): lambda col: col,
    LongType(): strict_long,
    DoubleType(): lambda col: col.try_cast("double"),
}
_WRONG_FIELD_COUNT = "_wrong_field_count"


def read_csv(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read CSV files without type inference.

    If `schema` is omitted, all columns are strings named by the header, which must be the same in every file.
    """
    return reject_parquet(
        spark.read.csv(
            path, schema=schema, header=True, enforceSchema=schema is not None
        )
    )


def read_csv_or_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV or Parquet table using the column names in its files. CSV columns are read as strings."""
    path, is_parquet, _ = inspect_input(spark, path)
    return spark.read.parquet(path) if is_parquet else read_csv(spark, path)


def stream_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int | None,
) -> DataFrame:
    """Stream CSV files from a directory, reading each once. Fail if a header does not match the schema."""
    return reject_parquet(
        file_stream_reader(spark, schema, files_per_batch).csv(
            path, header=True, enforceSchema=False
        )
    )


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read raw CSV lines into a `line` column, skipping headers and blank lines."""
    return reject_parquet(
        spark.read.options(**WHOLE_LINE_OPTIONS).csv(path, schema="line string")
    )


def stream_csv_lines(
    spark: SparkSession, path: str, files_per_batch: int | None
) -> DataFrame:
    """Stream raw CSV lines from new files in a directory into a `line` column, skipping headers and blank lines."""
    return reject_parquet(
        file_stream_reader(spark, "line string", files_per_batch)
        .options(**WHOLE_LINE_OPTIONS)
        .csv(path)
    )


def parse_lines(
    lines: DataFrame, schema: str, fractional_times: bool = False
) -> DataFrame:
    """Parse each `line` into the schema's columns, followed by a `malformed` flag and the raw line.

    Whitespace is not trimmed. An unparseable field becomes null without affecting the others. A line is malformed
    if it has the wrong number of fields or a non-empty field that fails to parse.
    """
    target_schema = StructType.fromDDL(schema)
    string_schema = StructType(
        [
            StructField(name, StringType())
            for name in [*target_schema.names, _WRONG_FIELD_COUNT]
        ]
    )
    record = from_csv(
        "line", string_schema.toDDL(), {"columnNameOfCorruptRecord": _WRONG_FIELD_COUNT}
    )
    # Exploding a single-element array prevents each downstream filter from re-parsing the line.
    fields_df = lines.select("line", inline(array(record)))
    parsers = {
        **_FIELD_PARSERS,
        TimestampType(): lambda col: parse_strict_timestamp(col, fractional_times),
    }
    parsed_cols = {
        field.name: parsers[field.dataType](F.col(field.name))
        for field in target_schema
    }
    parse_failures = [
        F.col(name).isNotNull() & value.isNull() for name, value in parsed_cols.items()
    ]
    is_malformed = reduce(
        operator.or_, parse_failures, F.col(_WRONG_FIELD_COUNT).isNotNull()
    )
    return fields_df.select(
        *[value.alias(name) for name, value in parsed_cols.items()],
        is_malformed.alias("malformed"),
        "line",
    )
