"""Byte-level BPE: encode text to token ids with character offsets, and decode ids to bytes or text."""

from __future__ import annotations

import base64
import codecs
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from gableflow.llm.batches import (
    Batches,
    limit_arrow_batch_size,
    map_batches,
    build_list_array,
    lengths_to_offsets,
    broadcast_model,
    slices,
    flatten_lists,
    utf8_bytes,
)
from gableflow.llm.tokenizing import TextEncoder

# Standard byte-level BPE pre-tokenization pattern: contractions, then letters, digits, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_REPLACEMENT_BYTES = "\N{REPLACEMENT CHARACTER}".encode()


def bytes_to_unicode() -> list[str]:
    """Map each byte to a character: itself if visible in Latin-1, otherwise the next unused code point from U+0100."""
    visible_bytes = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    fallback_code_points = iter(range(0x100, 0x200))
    return [
        chr(byte if byte in visible_bytes else next(fallback_code_points))
        for byte in range(256)
    ]


def tokenizer_from_ranks(path: str) -> Tokenizer:
    """Build a tokenizer from a rank file with one base64-encoded token and its id per line."""
    lines = Path(path).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in (line.split() for line in lines if line)
    }
    byte_encoder = bytes_to_unicode()
    token_strings = {
        token: token.decode("latin-1").translate(byte_encoder) for token in ranks
    }
    merge_pairs = (
        _last_merge(token, ranks)
        for token in sorted(ranks, key=ranks.get)
        if len(token) > 1
    )
    merges = [
        (token_strings[left], token_strings[right]) for left, right in merge_pairs
    ]
    tokenizer = Tokenizer(
        models.BPE(
            {token_strings[token]: rank for token, rank in ranks.items()}, merges
        )
    )
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [
            pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated"),
            pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
        ]
    )
    return tokenizer


def _last_merge(token: bytes, ranks: dict[bytes, int]) -> list[bytes]:
    """Merge the token's bytes in rank order until two parts remain, and return that pair."""
    parts = [token[i : i + 1] for i in range(len(token))]
    while len(parts) > 2:
        pairs = [left + right for left, right in zip(parts, parts[1:])]
        candidates = [(ranks[pair], i) for i, pair in enumerate(pairs) if pair in ranks]
        if not candidates:
            raise ValueError(f"no sequence of merges forms the token {token!r}")
        _, i = min(candidates)
        parts[i : i + 2] = [pairs[i]]
    return parts


class ByteBpe:
    """Byte-level BPE tokenizer with a broadcast vocabulary. Special token strings are treated as plain text."""

    def __init__(self, spark: SparkSession, ranks_path: str):
        tokenizer = tokenizer_from_ranks(ranks_path)
        byte_decoder = {
            ord(character): byte for byte, character in enumerate(bytes_to_unicode())
        }
        tokens = {
            i: token.translate(byte_decoder).encode("latin-1")
            for token, i in tokenizer.get_vocab().items()
        }
        # The extra last entry is the fallback for out-of-vocabulary ids.
        token_table = pa.array(
            [tokens.get(i, _REPLACEMENT_BYTES) for i in range(max(tokens) + 2)],
            pa.large_binary(),
        )
        limit_arrow_batch_size(spark)
        self._encoder = broadcast_model(spark, TextEncoder(tokenizer))
        self._tokens = broadcast_model(spark, token_table)

    def encode(self, docs: DataFrame) -> DataFrame:
        """Tokenize each row, returning `doc_id`, `ids`, and token `starts` and exclusive `ends` in code points.

        When a character is split across tokens, each token's span covers the whole character. Null or empty text
        produces no tokens, and text is never truncated. Null and duplicate `doc_id` values pass through; other
        columns are ignored.
        """
        encoder, tokens = self._encoder, self._tokens

        def encode_batches(batches: Batches) -> Batches:
            data, byte_offsets = utf8_bytes(tokens.value)
            is_continuation = (data & 0xC0) == 0x80
            lead_byte_counts = np.diff(
                lengths_to_offsets(~is_continuation)[byte_offsets]
            )
            span_lengths = (
                lead_byte_counts + is_continuation[byte_offsets[:-1]]
            ).astype(np.int32)
            for batch in batches:
                encoded = encoder.value.encode(batch["text"])
                ids = encoded.values.to_numpy()
                row_offsets = encoded.offsets.to_numpy()
                char_offsets = lengths_to_offsets(lead_byte_counts[ids])
                ends = (
                    char_offsets[1:]
                    - np.repeat(char_offsets[row_offsets[:-1]], np.diff(row_offsets))
                ).astype(np.int32)
                columns = [
                    batch["doc_id"],
                    encoded,
                    build_list_array(ends - span_lengths[ids], row_offsets),
                    build_list_array(ends, row_offsets),
                ]
                yield pa.record_batch(columns, ["doc_id", "ids", "starts", "ends"])

        texts = docs.select(col("doc_id").cast("long"), "text")
        return map_batches(
            texts,
            encode_batches,
            "doc_id long, ids array<int>, starts array<int>, ends array<int>",
        )

    def decode_bytes(self, ids: Column | str) -> Column:
        """Decode an array of token ids to bytes. A null array counts as empty; null or unknown ids decode to U+FFFD."""
        tokens = self._tokens

        def decode(id_lists: pa.Array) -> pa.Array:
            token_bytes, row_offsets = _ids_to_tokens(id_lists, tokens.value)
            data, byte_offsets = utf8_bytes(token_bytes)
            return slices(data, byte_offsets[row_offsets]).cast(pa.binary())

        return arrow_udf(decode, "binary")(ids)

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token ids to text. Incomplete UTF-8 sequences become U+FFFD."""
        return make_valid_utf8(self.decode_bytes(ids).cast("string"))

    def decode_each(self, ids: Column | str) -> Column:
        """Decode ids to one string per token. A character split across tokens is emitted with its last token."""
        tokens = self._tokens

        def decode(id_lists: pa.Array) -> pa.Array:
            rows = []
            for row_tokens in build_list_array(
                *_ids_to_tokens(id_lists, tokens.value)
            ).to_pylist():
                decoder = codecs.getincrementaldecoder("utf-8")("replace")
                rows.append(
                    [
                        decoder.decode(token, final=i == len(row_tokens))
                        for i, token in enumerate(row_tokens, 1)
                    ]
                )
            return pa.array(rows, pa.list_(pa.string()))

        return arrow_udf(decode, "array<string>")(ids)


def _ids_to_tokens(id_lists: pa.Array, tokens: pa.Array) -> tuple[pa.Array, np.ndarray]:
    ids, row_offsets = flatten_lists(id_lists)
    ids = ids.fill_null(-1).to_numpy()
    return (
        tokens.take(np.where((ids >= 0) & (ids < len(tokens)), ids, len(tokens) - 1)),
        row_offsets,
    )
