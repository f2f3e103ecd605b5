"""Word counts. Map-side aggregation shuffles at most one row per word per task, even for hot keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode

from gableflow.functions.text import split_words, tokenize_line
from gableflow.operators.counting import count_by, estimate_distinct_count
from gableflow.operators.ranking import top_k, top_k_per_group
from gableflow.sources.feeds import Feed, FeedSource
from gableflow.sources.partitioning import repartition_for_parallelism
from gableflow.streaming.running import RunningJob, StreamRun

DOCUMENTS = Feed("doc_id bigint, text string", optional=("doc_id",))
TOP_WORDS = 10


def count_tokens(lines: DataFrame) -> DataFrame:
    """Count the `occurrences` of each space-separated `word`, including the empty token."""
    return count_by(
        lines.select(explode(tokenize_line(col("line"))).alias("word")),
        ["word"],
        "occurrences",
    )


def commonest_tokens(lines: DataFrame, count: int = TOP_WORDS) -> DataFrame:
    """Return the `count` most frequent words, breaking ties by word in descending order."""
    return top_k(
        count_tokens(lines), _frequency_desc_order(), count, "word_rank"
    ).select("word_rank", "word", "occurrences")


def commonest_words_by(
    documents: DataFrame, group: str = "lang", count: int = TOP_WORDS
) -> DataFrame:
    """Return the `count` most frequent words per document group, such as language."""
    counts = count_by(_words(documents, group), [group, "word"], "occurrences")
    ranked = top_k_per_group(counts, group, _frequency_desc_order(), count, "word_rank")
    return ranked.select(group, "word_rank", "word", "occurrences")


def vocabulary_sizes(documents: DataFrame, group: str = "source") -> DataFrame:
    """Compute total and approximate distinct word counts per group without shuffling individual words."""
    return (
        _words(documents, group)
        .groupBy(group)
        .agg(
            F.count("*").alias("total_words"),
            estimate_distinct_count("word").alias("distinct_words"),
        )
    )


def start_word_counts(
    spark: SparkSession, documents: FeedSource, output: str, run: StreamRun
) -> RunningJob:
    """Upsert running word counts as documents arrive. Each batch writes only the words it contains."""
    stream = DOCUMENTS.stream(spark, documents, run.files_per_batch)
    stream = repartition_for_parallelism(
        stream, "doc_id", backlog=DOCUMENTS.read(spark, documents)
    )
    return run.upsert(
        count_by(_words(stream), ["word"], "occurrences"), output, ["word"]
    )


def _words(documents: DataFrame, *passthrough_cols: str) -> DataFrame:
    return documents.select(
        *passthrough_cols, explode(split_words(col("text"))).alias("word")
    )


def _frequency_desc_order() -> list[Column]:
    return [desc("occurrences"), desc("word")]
