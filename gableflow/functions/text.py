"""Word tokenization expressions. Case, punctuation, tabs and Unicode normalization form are preserved."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, array_remove, lit, replace, rtrim, split, when


def tokenize_line(line: Column) -> Column:
    """Split a line on each space, matching `String.split(" ")` on the JVM.

    Leading and consecutive spaces produce empty tokens; trailing spaces do not. An empty line produces one empty
    token, and a line containing only spaces produces none.
    """
    trimmed = rtrim(line)
    return when((trimmed == "") & (line != ""), array()).otherwise(split(trimmed, " "))


def split_words(text: Column) -> Column:
    """Split text on spaces and line breaks, dropping empty tokens."""
    single_line = replace(replace(text, lit("\n"), lit(" ")), lit("\r"), lit(" "))
    return array_remove(split(single_line, " "), "")
