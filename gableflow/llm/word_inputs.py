"""Split texts into word sequences and extract hashed word and character n-gram features."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gableflow.llm.batches import (
    extract_byte_runs,
    expand_ranges,
    lengths_to_offsets,
    flatten_lists,
    utf8_bytes,
)

FEATURE_BITS = 22
NGRAM_SIZES = (5, 7)
_IS_WORD_BYTE = np.isin(
    np.arange(256), list((string.ascii_letters + string.digits).encode())
) | (np.arange(256) > 127)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)  # 2**64 divided by the golden ratio


@dataclass(frozen=True)
class WordInputs:
    """Dictionary-encoded texts. Text t is `words[offsets[t]:offsets[t + 1]]`, as indices into `spellings`."""

    words: np.ndarray
    offsets: np.ndarray
    spellings: pa.Array

    @classmethod
    def of(cls, texts: pa.Array) -> WordInputs:
        """Split texts into words: lowercased runs of letters, marks and digits. A null text has no words."""
        data, offsets = utf8_bytes(texts)
        runs, run_offsets = extract_byte_runs(data, offsets, _IS_WORD_BYTE[data])
        runs = runs.dictionary_encode()
        # The byte-level pass only detects ASCII separators, so split the few distinct runs again by Unicode category.
        lowercased = pc.utf8_lower(runs.dictionary.cast(pa.large_string()))
        data, offsets = utf8_bytes(
            pc.replace_substring_regex(lowercased, r"[^\pL\pM\pN]+", " ")
        )
        tokens, token_offsets = extract_byte_runs(data, offsets, data != ord(" "))
        tokens = tokens.dictionary_encode()
        word_ids, word_offsets = flatten_lists(
            pa.LargeListArray.from_arrays(token_offsets, tokens.indices).take(
                runs.indices
            )
        )
        return cls(word_ids.to_numpy(), word_offsets[run_offsets], tokens.dictionary)

    def word_features(self) -> tuple[np.ndarray, np.ndarray]:
        """Return (word id, feature id) arrays with one hashed feature per distinct word."""
        data, offsets = utf8_bytes(self.spellings)
        word_idx, byte_idx = expand_ranges(offsets[:-1], offsets[1:])
        positional_hashes = _mix_hash(
            (byte_idx - offsets[word_idx]).astype(np.uint64) << 8 | data
        )
        return np.arange(len(self.spellings)), _hash_to_feature_index(
            np.diff(lengths_to_offsets(positional_hashes.view(np.int64))[offsets])
        )

    def character_features(self) -> tuple[np.ndarray, np.ndarray]:
        """Return (word id, feature id) arrays for the byte n-grams of each distinct word.

        Words are wrapped in boundary markers, and n-grams are extracted for each length in `NGRAM_SIZES`.
        """
        prefix, suffix, separator = (
            pa.scalar(value, pa.large_binary()) for value in (b"<", b">", b"")
        )
        data, offsets = utf8_bytes(
            pc.binary_join_element_wise(prefix, self.spellings, suffix, separator)
        )
        byte_windows = np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=(1,))
        word_ids, feature_ids = [], []
        for size in NGRAM_SIZES:
            word_idx, byte_idx = expand_ranges(offsets[:-1], offsets[1:] - size + 1)
            word_ids.append(word_idx.astype(np.int32))
            feature_ids.append(
                _hash_to_feature_index(byte_windows[byte_idx] & (1 << 8 * size) - 1)
            )
        return np.concatenate(word_ids), np.concatenate(feature_ids)


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = values.view(np.uint64) * _HASH_MULTIPLIER
    return (values ^ values >> 29) * _HASH_MULTIPLIER


def _hash_to_feature_index(values: np.ndarray) -> np.ndarray:
    return (_mix_hash(values) >> 64 - FEATURE_BITS).astype(np.int32)
