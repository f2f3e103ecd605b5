"""Unpack line archives: tables that store raw files as (`file_id`, `line_no`, `line`) rows.

Each task writes its partition's lines unchanged to its own file. This avoids a shuffle, splits large files
and compacts small ones, but does not preserve the original file boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gableflow import storage
from gableflow.sources.csv import WHOLE_LINE_OPTIONS


def unpack_text(archive: DataFrame) -> str:
    """Write archived lines as text files to a new shared directory and return its path."""
    output_dir = (
        f"{storage.create_work_folder(archive.sparkSession, 'text')}/files.text"
    )
    archive.select("line").write.text(output_dir)
    return output_dir


def unpack_csv(archive: DataFrame, header: str) -> str:
    """Write archived CSV lines to files that each start with `header`, and return the output directory."""
    output_dir = f"{storage.create_work_folder(archive.sparkSession, 'csv')}/files.csv"
    records = archive.filter(col("line_no") > 1).select(col("line").alias(header))
    records.write.options(**WHOLE_LINE_OPTIONS).csv(
        output_dir,
        escapeQuotes=False,
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    return output_dir
