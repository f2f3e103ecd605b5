"""Text jobs exposed as queries over the `article_lines` and `documents` tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode

from gableflow.functions.text import tokenize_line
from gableflow.plans.text import words
from gableflow.sources.archives import unpack_text
from gableflow.sources.parquet import read_table, table_path
from gableflow.sources.partitioning import repartition_for_parallelism
from gableflow.sources.text import read_lines
from gableflow.streaming.backfill import backfill

LINES_TABLE = "article_lines"
DOCUMENTS_TABLE = "documents"


def text_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack the archived articles to plain text files and read all lines back."""
    return read_lines(spark, unpack_text(read_table(spark, data_dir, LINES_TABLE)))


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article token with its line number and zero-based position in the line."""
    tokens = posexplode(tokenize_line(col("line"))).alias("token_no", "token")
    return read_table(spark, data_dir, LINES_TABLE).select("file_id", "line_no", tokens)


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word in the articles."""
    return words.count_tokens(read_lines(spark, table_path(data_dir, LINES_TABLE)))


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent words in the articles."""
    return words.commonest_tokens(read_lines(spark, table_path(data_dir, LINES_TABLE)))


def word_count_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word frequency table after streaming all documents."""
    return backfill(
        spark,
        words.start_word_counts,
        {"documents": table_path(data_dir, DOCUMENTS_TABLE)},
    )


def top_words_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent words per document language."""
    return words.commonest_words_by(_read_documents(spark, data_dir), "lang")


def distinct_words_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total and approximate distinct word counts per document source."""
    return words.vocabulary_sizes(_read_documents(spark, data_dir), "source")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_for_parallelism(
        read_table(spark, data_dir, DOCUMENTS_TABLE), "doc_id"
    )
