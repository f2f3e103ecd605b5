"""CLI jobs that wrap the corpus operators. Each function's parameters become its command-line options."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gableflow.llm import pii, toxicity
from gableflow.llm.arc_conversion import convert_archives
from gableflow.llm.byte_bpe import ByteBpe
from gableflow.llm.embedding_dedup import EmbeddingDedup
from gableflow.llm.line_dedup import LineDedup
from gableflow.llm.packing import assemble_sequences, pack_documents
from gableflow.llm.quality import QualityRules
from gableflow.llm.simhash import drop_near_duplicates, simhash_groups
from gableflow.llm.token_store import read_token_store, write_token_store
from gableflow.llm.warc import read_warc


def convert(
    spark: SparkSession, source: str, target: str, min_revisit_bytes: int = 100
) -> DataFrame:
    """Convert a directory of ARC files to WARC, replacing duplicate payloads with revisit records."""
    return convert_archives(spark, source, target, min_revisit_bytes)


def filter_quality(
    docs: DataFrame, min_words: int = 50, fence: float = 4.0
) -> DataFrame:
    """Drop documents whose quality signals are outliers for their language and source."""
    return QualityRules(min_words, fence).apply(docs)


def train_toxicity(
    docs: DataFrame, labels: DataFrame, model: str, rows_per_class: int = 2000
) -> DataFrame:
    """Train and save a toxicity model, and return its confusion matrix on the held-out documents."""
    trained_model = toxicity.train_toxicity(docs, labels, rows_per_class)
    toxicity.save_model(docs.sparkSession, trained_model, model)
    scored = toxicity.score_documents(
        docs.filter(toxicity.is_held_out(docs.doc_id)), trained_model
    )
    return (
        scored.join(labels.select("doc_id", "toxic"), "doc_id")
        .groupBy("toxic", "predicted")
        .count()
    )


def drop_toxic(
    docs: DataFrame, model: str, threshold: float = toxicity.THRESHOLD
) -> DataFrame:
    """Keep the documents that a saved toxicity model scores below the threshold."""
    return toxicity.drop_toxic(
        docs, toxicity.load_model(docs.sparkSession, model), threshold
    )


def drop_repeated_lines(
    docs: DataFrame, max_edits: int = 2, min_length: int = 20, edit_percent: int = 5
) -> DataFrame:
    """Deduplicate lines, keeping the first. Lines of at least `min_length` match within `edit_percent` or `max_edits`."""
    return LineDedup(max_edits, min_length, edit_percent=edit_percent).apply(docs)


def group_embeddings(embeddings: DataFrame, min_cosine: float = 0.93) -> DataFrame:
    """Group each label's vectors by cosine similarity, and mark one vector per group as kept."""
    return EmbeddingDedup(min_cosine).groups(embeddings)


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """Replace addresses, account numbers and credentials with placeholders for their PII type."""
    return pii.mask_pii(docs)


def encode_bytes(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Tokenize each text with a byte-level BPE vocabulary, returning token ids and character offsets."""
    return ByteBpe(docs.sparkSession, ranks_path).encode(docs)


def pack(
    docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize the documents and pack them into as few training sequences as possible."""
    return assemble_sequences(pack_documents(docs, tokenizer_path, capacity, end_id))


JOBS = {
    "convert-arc": convert,
    "read-warc": read_warc,
    "filter-quality": filter_quality,
    "train-toxicity": train_toxicity,
    "drop-toxic": drop_toxic,
    "drop-repeated-lines": drop_repeated_lines,
    "simhash-groups": simhash_groups,
    "drop-near-duplicates": drop_near_duplicates,
    "embedding-groups": group_embeddings,
    "mask-personal-data": mask_personal_data,
    "encode-bytes": encode_bytes,
    "pack": pack,
    "write-tokens": write_token_store,
    "read-tokens": read_token_store,
}
