"""Test full-table queries against the tokenizer libraries, reference SQL and labels, and test the CLI."""

import hashlib
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from gableflow.cli import main
from gableflow.llm import queries, sql
from gableflow.llm.jobs import JOBS
from gableflow.llm.tokenizing import resolve_tokenizer_path
from tests.helpers import assert_matches_sql
from tests.llm.test_packing import assert_gapless
from tests.llm.test_pii import reference_rule_spans


def as_bytes(ids):
    return np.array(ids, "<u4").tobytes()


def sha256(data):
    return hashlib.sha256(data).hexdigest()


@pytest.fixture(scope="module")
def texts(data_dir):
    rows = pq.read_table(f"{data_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    return {row["doc_id"]: row["text"] for row in rows}


@pytest.fixture(scope="module")
def labels(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def encode_texts(texts, tokenizer_file):
    encodings = Tokenizer.from_file(
        resolve_tokenizer_path(tokenizer_file)
    ).encode_batch(list(texts.values()), add_special_tokens=False)
    return {doc_id: encoding.ids for doc_id, encoding in zip(texts, encodings)}


def test_byte_bpe_round_trip_digests_match_reference(spark, data_dir, texts):
    assert sorted(queries.byte_bpe_round_trip(spark, data_dir).collect()) == [
        (
            doc_id,
            len(ids),
            sha256(as_bytes(ids)),
            sha256(texts[doc_id].encode()),
            len(texts[doc_id]),
        )
        for doc_id, ids in encode_texts(texts, "byte_bpe_50k.json").items()
    ]


def test_stored_and_packed_tokens_match_reference(spark, data_dir, texts):
    expected_stored = []
    expected_pieces = []
    start = 0
    for doc_id, ids in encode_texts(texts, queries.WORD_TOKENIZER_FILE).items():
        expected_stored.append(
            (doc_id, start, len(ids) + 1, zlib.crc32(as_bytes([*ids, 1])))
        )
        expected_pieces += [
            (doc_id, offset, zlib.crc32(as_bytes([*ids, 0][offset : offset + 2048])))
            for offset in range(0, len(ids) + 1, 2048)
        ]
        start += len(ids) + 1
    assert (
        sorted(queries.token_store_round_trip(spark, data_dir).collect())
        == expected_stored
    )
    packed = queries.packed_pieces(spark, data_dir).collect()
    assert (
        sorted((row.doc_id, row.start, row.ids_crc32) for row in packed)
        == expected_pieces
    )
    assert assert_gapless(packed, 2048) < start / 2048 + 2


def test_pii_counts_and_digests_match_reference(spark, data_dir, texts):
    for doc_id, *counts, digest, spans in queries.personal_data_spans(
        spark, data_dir
    ).collect():
        rule_spans = reference_rule_spans(texts[doc_id])
        serialized_spans, counts_by_kind = [
            ":".join(map(str, span)) for span in rule_spans
        ], Counter(kind for kind, _, _ in rule_spans)
        assert counts == [
            counts_by_kind[kind] for kind in ("email", "ip", "card", "phone")
        ]
        assert digest == sha256(",".join(serialized_spans).encode()) and set(
            serialized_spans
        ) <= set(spans.split(","))


def test_quality_counts_match_sql_and_verdicts_match_labels(
    spark, data_dir, odd_dir, labels
):
    counts_df = queries.quality_verdicts(spark, odd_dir).drop("kept", "failed_signals")
    assert_matches_sql(counts_df, sql.QUALITY_COUNTS, odd_dir)
    labeled_rows = (
        queries.quality_verdicts(spark, data_dir)
        .filter("NOT base_failed")
        .join(labels, "doc_id")
        .collect()
    )
    assert np.mean([row.kept == row.quality for row in labeled_rows]) >= 0.99


def test_toxicity_is_accurate_on_held_out_labels(spark, data_dir, labels):
    rows = (
        queries.toxicity_scores(spark, data_dir)
        .filter("held_out")
        .join(labels, "doc_id")
        .collect()
    )
    assert np.mean([row.predicted == row.toxic for row in rows]) >= 0.95


def test_pack_job_runs_from_cli(spark, odd_dir, output):
    options = f"--docs {odd_dir}/documents.parquet --tokenizer-path {resolve_tokenizer_path(queries.WORD_TOKENIZER_FILE)}"
    main(f"pack {options} --capacity 256 --save-to {output}".split(), JOBS)
    assert max(len(row.ids) for row in spark.read.parquet(output).collect()) == 256
