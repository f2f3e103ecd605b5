"""Tokenization, candidate span generation and span-level features for PII detection."""

from __future__ import annotations

import re
import zlib
from collections.abc import Sequence

import numpy as np

from gableflow.llm.batches import lengths_to_offsets

MAX_SPAN_WIDTH = 16
FEATURE_BITS = 17
_MARKER_PATTERN = r"[0-9@]|[\[(]at[\])]|\bdot\b|\bat +[^ \n.]+\.[a-z]"
_CREDENTIAL_KEYWORD_PATTERN = (
    r"pass(?:word|wd|phrase|code)?|pwd|secret|token|key|bearer"
)
# A span is anchored if it contains a marker or follows a credential keyword. Only lines that match this can have one.
ANCHOR_PATTERN = rf"(?i){_MARKER_PATTERN}|(?:{_CREDENTIAL_KEYWORD_PATTERN})\b"

_TOKEN_PATTERN = re.compile(r"(\s*)(\w+|\S)")
_PUNCTUATION = ".-:+()@[/,"
_CREDENTIAL_NAME_PATTERN = re.compile(
    f"(?:{_CREDENTIAL_KEYWORD_PATTERN})$", re.IGNORECASE
)
_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)  # 2**64 divided by the golden ratio
_TOKEN_ATTRIBUTE_FIELDS = [
    *((name, np.uint64) for name in ("word", "kind", "shape", "sign")),
    *(
        (name, bool)
        for name in (
            "is_word",
            "has_letter",
            "exceeds_byte",
            "names_credential",
            "opens",
        )
    ),
]


def _token_attributes(token: str) -> tuple:
    length = len(token)
    is_word = token[0].isalnum() or token[0] == "_"
    is_number = token.isascii() and token.isdigit()
    if not is_word:
        kind = shape = token if token in _PUNCTUATION + "]=\"'" else "*"
    elif is_number:
        kind, shape = "number", f"number {min(length, 20)}"
    elif token.isalpha():
        looks_random = (
            length >= 12
            and sum(map(str.isupper, token)) > length // 5
            and not token.isupper()
        )
        kind, shape = "letters", (
            token.lower()
            if token.lower() in ("at", "dot")
            else f"letters {looks_random}"
        )
    elif re.fullmatch(r"[A-Z]{2}[0-9]{2}([0-9]{12,26})?", token):
        kind, shape = "mixed", f"account {length > 4}"
    else:
        kind, shape = (
            "mixed",
            f"mixed {min(length // 5, 3)} {bool(re.fullmatch('[0-9a-f]+', token))}",
        )
    punctuation_bit = 0 if is_word else 1 << _PUNCTUATION.find(token) + 1
    hashes = (
        zlib.crc32(text.encode())
        for text in (token.lower() if token.isalpha() else kind, kind, shape)
    )
    exceeds_byte = is_number and (length > 3 or int(token) > 255)
    is_credential_name = bool(_CREDENTIAL_NAME_PATTERN.search(token[-8:]))
    return (
        *hashes,
        punctuation_bit,
        is_word,
        is_word and not is_number,
        exceeds_byte,
        is_credential_name,
        is_word or token in "+(",
    )


class TokenizedLines:
    """Lines split into words and single punctuation characters. `starts` and `ends` are per-line code point offsets."""

    def __init__(self, lines: Sequence[str], anchored_only: bool = True):
        tokens_by_line = [_TOKEN_PATTERN.findall(line.rstrip()) for line in lines]
        self.offsets = lengths_to_offsets([len(tokens) for tokens in tokens_by_line])
        vocab: dict[str, int] = {}
        token_records = [
            (len(gap), len(text), vocab.setdefault(text, len(vocab)))
            for tokens in tokens_by_line
            for gap, text in tokens
        ]
        gap_lengths, token_lengths, token_ids = (
            np.array(token_records, np.int64).reshape(-1, 3).T
        )
        self._tokens = np.array(
            [_token_attributes(text) for text in vocab], _TOKEN_ATTRIBUTE_FIELDS
        )[token_ids]

        line_idx = np.repeat(np.arange(len(lines)), np.diff(self.offsets))
        self._line_start, self._line_stop = (
            self.offsets[line_idx],
            self.offsets[line_idx + 1],
        )
        char_offsets = lengths_to_offsets(gap_lengths + token_lengths)
        self.ends = char_offsets[1:] - char_offsets[self._line_start]
        self.starts = self.ends - token_lengths
        self._spaced = (gap_lengths > 0) | (self.starts == 0)
        self._last_word = np.maximum.accumulate(
            np.where(self._tokens["is_word"], np.arange(len(line_idx)), -1)
        )

        text = "\n".join(lines)
        token_positions = np.append(
            lengths_to_offsets([len(line) + 1 for line in lines])[line_idx]
            + self.starts,
            len(text),
        )
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        digit_positions = np.flatnonzero(
            (code_points >= ord("0")) & (code_points <= ord("9"))
        )
        marker_positions = [
            match.start()
            for match in re.finditer(f"(?={_MARKER_PATTERN})", text, re.IGNORECASE)
        ]
        self._marks_before = np.searchsorted(marker_positions, token_positions)
        prev_word_idx = np.append(-1, self._last_word)[:-1]
        self._needs_mark = anchored_only & ~(
            (prev_word_idx >= self._line_start)
            & self._tokens["names_credential"][prev_word_idx]
        )
        self._digits_before = np.searchsorted(digit_positions, token_positions)
        digits = code_points[digit_positions] - ord("0")
        parity = np.arange(len(digit_positions)) % 2
        doubled = 2 * digits % 10 + digits // 5
        self._luhn_sums = np.stack(
            [
                lengths_to_offsets(np.where(parity == doubled_parity, doubled, digits))
                for doubled_parity in (0, 1)
            ]
        )

    def candidates(
        self, last_tokens: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return candidate spans as (index into `last_tokens`, width - 1, hashed features with a row per template)."""
        span_tokens = np.maximum(last_tokens[:, None] - np.arange(MAX_SPAN_WIDTH), -1)
        has_marker = (
            self._marks_before[last_tokens + 1, None] > self._marks_before[span_tokens]
        )
        is_candidate = (
            (span_tokens >= self._line_start[last_tokens, None])
            & (has_marker | ~self._needs_mark[span_tokens])
            & self._tokens["opens"][span_tokens]
            & self._tokens["is_word"][last_tokens, None]
        )
        candidate_rows = np.flatnonzero(is_candidate.any(axis=1))
        row_idx, width_idx = np.nonzero(is_candidate[candidate_rows])
        return (
            candidate_rows[row_idx],
            width_idx,
            self._features(span_tokens[candidate_rows], row_idx, width_idx),
        )

    def _features(
        self, span_tokens: np.ndarray, row_idx: np.ndarray, width_idx: np.ndarray
    ) -> np.ndarray:
        tokens = self._tokens
        first = span_tokens[row_idx, width_idx]
        last = span_tokens[row_idx, 0]

        def reduce_span(ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
            return ufunc.accumulate(values, axis=1)[row_idx, width_idx]

        def hash_span(attribute: np.ndarray) -> np.ndarray:
            space_after = self._spaced.take(span_tokens + 1, mode="clip") & (
                np.arange(MAX_SPAN_WIDTH) > 0
            )
            return reduce_span(
                np.add,
                (2 * attribute[span_tokens] + space_after)
                * np.cumprod(np.full(MAX_SPAN_WIDTH, _HASH_BASE)),
            )

        def get_in_line(
            attribute: np.ndarray, token_idx: np.ndarray, default: int = 0
        ) -> np.ndarray:
            in_bounds = (token_idx >= self._line_start[last]) & (
                token_idx < self._line_stop[last]
            )
            return np.where(
                in_bounds, attribute[np.where(in_bounds, token_idx, 0)], default
            )

        digit_start = self._digits_before[first]
        digit_end = self._digits_before[last + 1]
        n_digits = np.minimum(digit_end - digit_start, 24)
        luhn_valid = (
            self._luhn_sums[digit_end % 2, digit_end]
            - self._luhn_sums[digit_end % 2, digit_start]
        ) % 10 == 0
        punctuation_mask = reduce_span(np.bitwise_or, tokens["sign"][span_tokens])
        has_letter, exceeds_byte = (
            reduce_span(np.logical_or, tokens[name][span_tokens])
            for name in ("has_letter", "exceeds_byte")
        )
        n_spaces = reduce_span(np.add, self._spaced[span_tokens]) - self._spaced[first]
        shape_hash = hash_span(tokens["shape"])
        kind = tokens["kind"]
        shape = tokens["shape"]
        prev_word_idx = get_in_line(self._last_word, first - 1, -1)
        space_left = self._spaced[first]
        space_right = get_in_line(self._spaced, last + 1, 1)
        continues_left = (
            ~space_left
            & ~get_in_line(self._spaced, first - 1, True)
            & get_in_line(tokens["is_word"], first - 2, False)
        )
        continues_right = (
            (1 - space_right)
            * (1 - get_in_line(self._spaced, last + 2, 1))
            * get_in_line(tokens["is_word"], last + 2)
        )
        follows_credential_name = get_in_line(tokens["names_credential"], prev_word_idx)
        separator = np.where(
            prev_word_idx + 1 < first, get_in_line(kind, prev_word_idx + 1), 0
        )
        features = [
            (),
            (shape_hash, exceeds_byte),
            (shape_hash, luhn_valid, continues_left, continues_right),
            (hash_span(tokens["sign"] + 1),),
            (punctuation_mask, has_letter, np.minimum(n_spaces, 7)),
            (
                n_spaces > 0,
                punctuation_mask & 2 << _PUNCTUATION.index("@"),
                space_left,
                continues_right,
                kind[last],
            ),
            (n_digits, has_letter, luhn_valid),
            (n_digits, punctuation_mask, has_letter),
            (width_idx, exceeds_byte, has_letter, continues_left, continues_right),
            (shape[first], shape[last]),
            (kind[first], space_left, get_in_line(kind, first - 1)),
            (kind[last], space_right, get_in_line(kind, last + 1), continues_right),
            (get_in_line(tokens["word"], prev_word_idx),),
            (follows_credential_name, shape[first], np.minimum(width_idx, 2)),
            (follows_credential_name, separator, kind[first], np.minimum(width_idx, 2)),
            (get_in_line(tokens["word"], prev_word_idx), separator, width_idx > 0),
            (tokens["word"][last], get_in_line(kind, last - 1)),
        ]
        hashes = np.empty((len(features), len(row_idx)), np.uint64)
        for feature_idx, parts in enumerate(features):
            hashes[feature_idx] = feature_idx + 1
            for part in parts:
                hashes[feature_idx] = (
                    hashes[feature_idx] ^ hashes[feature_idx] >> 31
                ) * _HASH_BASE + part.astype(np.uint64)
        return (hashes * _HASH_BASE >> 64 - FEATURE_BITS).astype(np.int32)
