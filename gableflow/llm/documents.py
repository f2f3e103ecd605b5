"""Document helpers shared by the operators: document keys, the definition of a word, and character counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, length, lit, ltrim, struct, xxhash64

# A word is a run of characters other than ASCII whitespace.
WORD_CHARACTER = r"[^\x20\x09-\x0D]"


def is_blank(text: Column | str) -> Column:
    """Return whether the text is empty or all whitespace. Unlike a regex, this only scans up to the first word."""
    return ltrim(text, lit(" \t\n\v\f\r")) == ""


def document_key() -> Column:
    """Return a key that identifies and orders documents even when `doc_id` is null or duplicated.

    Keys sort by id, nulls last, and then by a hash of the text. Rows with the same id and text have the same key.
    """
    doc_id = col("doc_id").cast("long")
    return struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("doc_id"),
        xxhash64("text").alias("digest"),
    )


def with_document_key(docs: DataFrame) -> DataFrame:
    """Return the document key as `doc`, with all input columns nested in `row` to avoid column name collisions."""
    return docs.select(document_key().alias("doc"), struct("*").alias("row"))


def hash128(*columns: Column | str) -> Column:
    """Return a 128-bit hash to shuffle in place of large values; 64 bits would collide across billions of values."""
    return struct(
        xxhash64(*columns).alias("high"), xxhash64(lit(1), *columns).alias("low")
    )


def update_char_count(docs: DataFrame) -> DataFrame:
    """Recompute `n_chars` from `text` if the DataFrame has an `n_chars` column."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )
