"""Queries that run each operator over a full table in a data directory. Each takes `(spark, data_dir)`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
    try_element_at,
)

from gableflow.llm.byte_bpe import ByteBpe
from gableflow.llm.embedding_dedup import EmbeddingDedup
from gableflow.llm.packing import split_into_pieces, pack_pieces
from gableflow.llm.pii import RULES, detect_pii, format_spans
from gableflow.llm.quality import QualityRules
from gableflow.llm.simhash import simhash_groups
from gableflow.llm.token_store import read_token_store, write_token_store
from gableflow.llm.tokenizing import ids_to_bytes, resolve_tokenizer_path
from gableflow.llm.toxicity import score_documents, train_toxicity
from gableflow.sources.parquet import read_table
from gableflow.sources.partitioning import repartition_for_parallelism
from gableflow.storage import create_work_folder

BYTE_RANKS_FILE = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_LENGTH = 2048


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_for_parallelism(
        read_table(spark, data_dir, "documents"), "doc_id"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of three-word shingles and its near-duplicate group (Hamming distance <= 2)."""
    return simhash_groups(read_documents(spark, data_dir), shingle_words=3, radius=2)


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate links and group within its label (cosine similarity >= 0.93)."""
    return EmbeddingDedup(min_cosine=0.93).groups(
        read_table(spark, data_dir, "embeddings")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the toxicity model on labels outside the holdout set, then score every document."""
    model = train_toxicity(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )
    return score_documents(read_documents(spark, data_dir), model)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule match counts by PII type, a hash of those matches, and all rule and tagger spans."""
    rule_spans = F.filter("spans", lambda span: span.by_rule)
    counts = [
        (size(rule_spans) - size(array_remove(rule_spans.kind, kind))).cast("long")
        for kind in RULES
    ]
    return detect_pii(read_documents(spark, data_dir)).select(
        "doc_id",
        *(count.alias(f"n_{kind}") for kind, count in zip(RULES, counts)),
        sha2(format_spans(rule_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and whether it passes the base rules and its language and source thresholds."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    report_df = QualityRules().report(read_documents(spark, data_dir))
    return report_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "failed_signals"
    )


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, returning hashes of both and the number of characters its tokens cover."""
    codec = ByteBpe(spark, resolve_tokenizer_path(BYTE_RANKS_FILE))
    return codec.encode(read_documents(spark, data_dir)).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(ids_to_bytes("ids"), 256).alias("ids_sha256"),
        sha2(codec.decode_bytes("ids"), 256).alias("decoded_sha256"),
        coalesce(try_element_at("ends", lit(-1)), lit(0))
        .cast("long")
        .alias("covered_chars"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed training sequences, with a checksum in place of its ids."""
    pieces_df = split_into_pieces(
        read_documents(spark, data_dir),
        resolve_tokenizer_path(WORD_TOKENIZER_FILE),
        SEQUENCE_LENGTH,
        end_id=0,
    )
    return pack_pieces(
        pieces_df.withColumn("ids_crc32", crc32(ids_to_bytes("ids"))).drop("ids"),
        SEQUENCE_LENGTH,
    )


def token_store_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store, read it back, and return each document's offset, length and checksum."""
    store_path = f"{create_work_folder(spark, 'tokens')}/store"
    write_token_store(
        read_table(spark, data_dir, "documents"),
        store_path,
        resolve_tokenizer_path(WORD_TOKENIZER_FILE),
        end_id=1,
    )
    return read_token_store(spark, store_path, as_bytes=True).select(
        "doc_id",
        "start",
        (length("ids") / 4).cast("long").alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )
