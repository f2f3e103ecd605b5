"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. All stages except the last preserve the input columns. See the
operator docstrings for how null, empty and duplicate rows are handled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from gableflow.llm.line_dedup import LineDedup
from gableflow.llm.packing import pack_documents
from gableflow.llm.pii import mask_pii
from gableflow.llm.queries import SEQUENCE_LENGTH, WORD_TOKENIZER_FILE, read_documents
from gableflow.llm.simhash import drop_near_duplicates
from gableflow.llm.tokenizing import ids_to_bytes, resolve_tokenizer_path
from gableflow.llm.toxicity import drop_toxic, train_toxicity
from gableflow.sources.parquet import read_table
from gableflow.storage import materialize


def remove_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labels in `sf_dir`. Documents with no words are kept."""
    return drop_toxic(
        docs,
        train_toxicity(
            read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
        ),
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines within 5% or two edits of an earlier line, and drop documents that contain only such lines."""
    return LineDedup().apply(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash cluster, linked by Hamming distance <= 2. Documents with no words form one cluster."""
    return drop_near_duplicates(docs, shingle_words=3, radius=2)


def mask_personal_details(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace addresses, account numbers and credentials with PII type placeholders. No rows are dropped."""
    return mask_pii(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its token ids, their checksum and its position in a training sequence."""
    packed = pack_documents(
        docs, resolve_tokenizer_path(WORD_TOKENIZER_FILE), SEQUENCE_LENGTH, end_id=0
    )
    checksum = crc32(ids_to_bytes("ids")).alias("ids_crc32")
    return packed.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset", "ids"
    )


STAGES = [
    ("toxicity", remove_toxic_documents),
    ("line_dedup", remove_repeated_lines),
    ("simhash_dedup", remove_near_duplicates),
    ("pii", mask_personal_details),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output to shared storage."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
