"""Test tokenization, byte-level round trips and the token store against the tokenizer libraries' full-text output."""

import base64
import itertools
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from gableflow.llm.byte_bpe import (
    SPLIT_PATTERN,
    ByteBpe,
    bytes_to_unicode,
    tokenizer_from_ranks,
)
from gableflow.llm.elias_fano import EliasFano
from gableflow.llm.queries import BYTE_RANKS_FILE, WORD_TOKENIZER_FILE
from gableflow.llm.token_store import Shard, read_token_store, write_token_store
from gableflow.llm.tokenizing import TextEncoder, resolve_tokenizer_path
from gableflow.session import session_settings, create_local_df
from tests.llm.helpers import EDGE_CASE_ROWS

FRAGMENTS = [
    *"ab Z9'.,!<|\n\t\r\x00\x1c\x85\xa0 ́éßİΣяЙ日🙂",
    "  ",
    "'s",
    "'ll",
    " the",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.none() | st.text(max_size=9) | st.lists(st.sampled_from(FRAGMENTS)).map("".join),
    max_size=5,
)


@pytest.fixture(scope="module")
def ranked():
    lines = Path(resolve_tokenizer_path(BYTE_RANKS_FILE)).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def byte_encoder():
    return TextEncoder(tokenizer_from_ranks(resolve_tokenizer_path(BYTE_RANKS_FILE)))


@pytest.fixture(scope="module")
def word_encoder():
    return TextEncoder.from_file(resolve_tokenizer_path(WORD_TOKENIZER_FILE))


@pytest.fixture(scope="module")
def codec(spark):
    return ByteBpe(spark, resolve_tokenizer_path(BYTE_RANKS_FILE))


@settings(max_examples=400, deadline=None)
@given(texts=TEXTS)
def test_per_word_encoding_matches_full_text_encoding(
    ranked, byte_encoder, word_encoder, texts
):
    batch = pa.array(["sliced off", *texts], pa.string())[1:]
    assert byte_encoder.encode(batch).to_pylist() == [
        ranked.encode_ordinary(text or "") for text in texts
    ]
    expected = [
        word_encoder.tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        for text in texts
    ]
    assert word_encoder.encode(batch, end_id=0).to_pylist() == expected


def test_cache_eviction_does_not_change_token_ids(monkeypatch, ranked, byte_encoder):
    monkeypatch.setattr("gableflow.llm.tokenizing._MEMO_BYTES", 10)
    for text in ("one two three", "three four one"):
        assert byte_encoder.encode(pa.array([text])).to_pylist() == [
            ranked.encode_ordinary(text)
        ]


def test_rejects_context_dependent_tokenizer():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    with pytest.raises(ValueError, match="independently"):
        TextEncoder(tokenizer)


def test_bytes_to_unicode_matches_tokenizers_alphabet():
    assert sorted(bytes_to_unicode()) == sorted(pre_tokenizers.ByteLevel.alphabet())
    assert bytes_to_unicode()[ord(" ")] == "Ġ"


def test_edge_case_documents_round_trip_and_match_reference_offsets(
    codec, ranked, byte_encoder, odd_docs
):
    rows = codec.encode(odd_docs).withColumn("text", codec.decode("ids")).collect()
    assert [(row.doc_id, row.text) for row in rows] == [
        (doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS
    ]
    for row in rows:
        assert row.ids == ranked.encode_ordinary(row.text)
        assert (
            list(zip(row.starts, row.ends))
            == byte_encoder.tokenizer.encode(row.text).offsets
        )


def test_decode_handles_split_characters_and_unknown_ids(spark, codec, ranked):
    ids = ranked.encode_ordinary("a🙂")
    assert len(ids) == 3
    df = create_local_df(
        spark, [(ids,), (ids[:2],), ([None, -1, 10**6],), (None,)], "ids array<int>"
    )
    assert df.select(codec.decode("ids"), codec.decode_each("ids")).collect() == [
        ("a🙂", ["a", "", "🙂"]),
        ("a�", ["a", "�"]),
        ("�" * 3, ["�"] * 3),
        ("", []),
    ]


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 50) | st.integers(0, 2**64 - 1), min_size=1),
    st.integers(1, 300),
)
def test_elias_fano_take_and_search_match_numpy(values, repeats):
    values = np.repeat(np.array(sorted(values), np.uint64), repeats)
    encoded = EliasFano.from_bytes(EliasFano.encode(values).to_bytes())
    assert np.array_equal(encoded.take(np.arange(len(values))[::-1]), values[::-1])
    probes = np.concatenate([values[::repeats], values[::repeats] // 2])
    for side in ("left", "right"):
        assert np.array_equal(
            encoded.search(probes, side), np.searchsorted(values, probes, side)
        )


def test_elias_fano_size_is_near_optimal():
    offsets = np.cumsum(np.random.default_rng(0).integers(1, 2048, 100_000))
    assert 8 * len(EliasFano.encode(offsets).to_bytes()) / len(offsets) < 2.2 + np.log2(
        offsets[-1] / len(offsets)
    )
    with pytest.raises(ValueError):
        EliasFano.encode([2, 1])


def test_token_store_orders_edge_case_documents_by_id_across_shards(
    spark, odd_docs, word_encoder, tmp_path
):
    store_path = str(tmp_path / "a store with 100% odd name")
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 2}):
        manifest_df = write_token_store(
            odd_docs,
            store_path,
            resolve_tokenizer_path(WORD_TOKENIZER_FILE),
            end_id=1,
            shard_tokens=300,
        )
    docs_with_id = sorted(
        (doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS if doc_id is not None
    )
    ids = [
        word_encoder.tokenizer.encode(text, add_special_tokens=False).ids + [1]
        for _, text in docs_with_id
    ]
    expected = list(
        zip(
            (doc_id for doc_id, _ in docs_with_id),
            itertools.accumulate(map(len, ids), initial=0),
            ids,
        )
    )
    assert manifest_df.count() > 2
    assert sorted(read_token_store(spark, store_path).collect()) == expected
    assert sorted(read_token_store(spark, store_path, 1, 3).collect()) == [
        row for row in expected if 1 <= row[0] <= 3
    ]
    with pytest.raises(FileExistsError):
        write_token_store(
            odd_docs, store_path, resolve_tokenizer_path(WORD_TOKENIZER_FILE), end_id=1
        )


def test_token_store_handles_large_token_ids_and_sparse_doc_ids(
    spark, odd_docs, output
):
    write_token_store(
        odd_docs.filter("length(text) < 99"),
        output,
        resolve_tokenizer_path(WORD_TOKENIZER_FILE),
        end_id=70_000,
    )
    assert {row.ids[-1] for row in read_token_store(spark, output).collect()} == {
        70_000
    }
    assert read_token_store(spark, output, 100, 200).collect() == []


def test_rejects_truncated_shard():
    with pytest.raises(ValueError, match="complete"):
        Shard(pa.BufferReader(bytes(100)))


def test_codec_and_token_store_handle_empty_input(spark, codec, no_docs, output):
    assert codec.encode(no_docs).collect() == []
    write_token_store(
        no_docs, output, resolve_tokenizer_path(WORD_TOKENIZER_FILE), end_id=1
    )
    assert read_token_store(spark, output).collect() == []


def test_cache_eviction_retains_frequent_words(monkeypatch):
    monkeypatch.setattr("gableflow.llm.tokenizing._MEMO_BYTES", 3000)
    encoder = TextEncoder.from_file(resolve_tokenizer_path(WORD_TOKENIZER_FILE))
    tokenized_words = []
    original_tokenize = encoder._tokenize_plain
    encoder._tokenize_plain = lambda groups: original_tokenize(
        tokenized_words.extend(words) or words for words in groups
    )
    for first in "abcdefghijklmnopqrst":
        text = " Often" + "".join(
            f" {first}{second}rare" for second in "abcdefghijklmnoÉßЖяZ"
        )
        assert (
            encoder.encode(pa.array([text]))[0].as_py()
            == encoder.tokenizer.encode(text).ids
        )
    assert tokenized_words.count(" Often") == 1 and len(encoder._words) < 200
