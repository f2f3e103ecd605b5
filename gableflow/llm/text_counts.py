"""Word, symbol and repetition counts used by the text quality rules."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from gableflow.llm.batches import extract_byte_runs, utf8_bytes

COUNT_FIELDS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_capitals",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)
SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3


def text_counts(text: Column | str) -> Column:
    """Return a struct of `COUNT_FIELDS` for the full text, all zero for null. Words are split on ASCII whitespace.

    `word_chars` counts the code points in words, `n_symbols` the `SYMBOLS`, and `n_capitals` the letters A to Z.
    `n_lines` counts non-blank lines, and `n_dup_lines` those that duplicate an earlier line. `n_repeat_words`
    counts the words covered by any word trigram that occurs more than once in the text.
    """
    return arrow_udf(
        _compute_counts, ", ".join(f"{name} long" for name in COUNT_FIELDS)
    )(text)


def _compute_counts(texts: pa.Array) -> pa.Array:
    data, offsets = utf8_bytes(texts)
    is_whitespace = (data == 0x20) | (data >= 0x09) & (data <= 0x0D)
    words, word_offsets = extract_byte_runs(data, offsets, ~is_whitespace)
    lines_per_text = [
        list(filter(bytes.strip, data[start:stop].tobytes().split(b"\n")))
        for start, stop in zip(offsets, offsets[1:])
    ]
    counts = {
        "n_words": np.diff(word_offsets),
        "word_chars": np.diff(offsets)
        - _count_per_text(is_whitespace | (data & 0xC0 == 0x80), offsets),
        "n_symbols": _count_per_text(
            np.isin(np.arange(256), list(SYMBOLS))[data], offsets
        ),
        "n_capitals": _count_per_text((data >= ord("A")) & (data <= ord("Z")), offsets),
        "n_lines": [len(lines) for lines in lines_per_text],
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_per_text],
        "n_repeat_words": _count_per_text(
            _in_repeated_window(words, word_offsets), word_offsets
        ),
    }
    return pa.StructArray.from_arrays(
        [pa.array(counts[name], pa.int64()) for name in COUNT_FIELDS], COUNT_FIELDS
    )


def _count_per_text(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def _in_repeated_window(words: pa.Array, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by an n-gram that repeats within the same text.

    N-gram ids start as the text index and are extended one word at a time, pruning unique prefixes at each step.
    """
    word_ids = words.dictionary_encode().indices.to_numpy()
    text_idx = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    starts = np.flatnonzero(
        np.arange(len(word_ids)) + REPEAT_WINDOW <= offsets[text_idx + 1]
    )
    ngram_ids = text_idx[starts]
    for shift in range(REPEAT_WINDOW):
        ngram_ids = (
            pa.array(ngram_ids * len(word_ids) + word_ids[starts + shift])
            .dictionary_encode()
            .indices.to_numpy()
        )
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated].astype(np.int64)
    mask = np.zeros(len(word_ids), bool)
    mask[starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return mask
