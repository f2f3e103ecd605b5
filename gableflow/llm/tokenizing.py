"""Running a `tokenizers` model over Arrow batches, once per distinct word."""

from __future__ import annotations

import os
import re
from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import BinaryType
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import CharDelimiterSplit

from gableflow.llm.batches import (
    chunk_by_size,
    build_list_array,
    lengths_to_offsets,
    slices,
    flatten_lists,
    utf8_bytes,
)

_MEMO_BYTES = 48 * 2**20
_BYTES_PER_CALL = 2048
_PLAIN_WORD_PATTERN = r"^[ \n]?[A-Za-zÀ-ÖØ-öø-ÿА-я]+$"
_PLAIN_LETTERS = "".join(
    letter for letter in map(chr, range(0x450)) if re.match(_PLAIN_WORD_PATTERN, letter)
)
_IS_PUNCTUATION = np.isin(np.arange(256), list(b".,;:!?#$%&*"))


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file in `folder`, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Encodes texts as the tokenizer would with `add_special_tokens=False`, but each distinct word only once.

    This is exact for tokenizers that start a new token at spaces and punctuation, as byte-level and word-end BPE
    do; the constructor refuses one that fails a trial of this. Broadcast the encoder: every Python worker then
    keeps the ids of recent and recurring words, up to `_MEMO_BYTES`, from one task to the next.
    """

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.tokenizer = tokenizer
        self._bare, self._spelling = _build_model_only_tokenizer(tokenizer)
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.list_(pa.int32()))
        self._uses = np.zeros(0, np.float32)
        trial = "It's a  trial,\n of the 2 spaces \n\nin café é text. "
        if (
            self.encode(pa.array([trial]))[0].as_py()
            != tokenizer.encode(trial, add_special_tokens=False).ids
        ):
            raise ValueError(
                "this tokenizer does not encode words independently of their neighbours"
            )

    @classmethod
    def from_file(cls, path: str) -> TextEncoder:
        return cls(Tokenizer.from_str(Path(path).read_text(encoding="utf-8")))

    def encode(self, texts: pa.Array, end_id: int | None = None) -> pa.ListArray:
        """The ids of each whole text, null as empty, followed by `end_id` if one is given."""
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # A task has one core.
        words, first_words = _pre_tokenize(texts)
        coded = words.dictionary_encode()
        ids, word_offsets = flatten_lists(
            self._look_up(coded.dictionary).take(coded.indices)
        )
        ids = ids.to_numpy()
        offsets = word_offsets[first_words]
        if end_id is not None:
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
        return build_list_array(ids, offsets)

    def _forget_rare_words(self) -> None:
        """Keep the most used words that fill half the memo. Earlier uses count half as much from now on."""
        most_used = np.argsort(-self._uses, kind="stable")
        sizes = (
            pc.binary_length(self._words).to_numpy()
            + 4 * self._ids.value_lengths().to_numpy()
            + 12
        )
        kept = np.sort(most_used[np.cumsum(sizes[most_used]) <= _MEMO_BYTES // 2])
        self._words, self._ids, self._uses = (
            self._words.take(kept),
            self._ids.take(kept),
            self._uses[kept] / 2,
        )

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        if self._words.nbytes + self._ids.nbytes > _MEMO_BYTES:
            self._forget_rare_words()
        # Hashing the batch's words and scanning the memo is cheaper than hashing the larger memo.
        hits = pc.index_in(self._words, value_set=words)
        places = np.full(len(words), -1)
        places[hits.drop_null().to_numpy()] = pc.indices_nonzero(
            hits.is_valid()
        ).to_numpy()
        new = np.flatnonzero(places < 0)
        is_plain = pc.match_substring_regex(
            words.take(new).cast(pa.large_string()), _PLAIN_WORD_PATTERN
        ).to_numpy(False)
        for members, tokenize in (
            (new[is_plain], self._tokenize_plain),
            (new[~is_plain], self._tokenize_any),
        ):
            places[members] = len(self._words) + np.arange(len(members))
            added = words.take(members)
            texts = (
                added.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
            )
            parts = chunk_by_size(pc.binary_length(added).to_numpy(), _BYTES_PER_CALL)
            self._ids = pa.concat_arrays(
                [self._ids, tokenize(texts[part] for part in parts)]
            )
            self._words = pa.concat_arrays([self._words, added])
        self._uses = np.pad(self._uses, (0, len(new)))
        self._uses[places] += 1
        pa.default_memory_pool().release_unused()  # The pool would otherwise keep the memo's outgrown copies.
        return self._ids.take(places)

    def _tokenize_plain(self, groups: Iterable[list[str]]) -> pa.ListArray:
        """Words of letters can go in as one text with full stops between them, which saves a third of the time."""
        ids = []
        for words in groups:
            text = (".".join(words) + ".").translate(self._spelling)
            ids += self._bare.encode_batch_fast([text], add_special_tokens=False)[0].ids
        ids = np.array(ids, np.int32)
        stops = np.flatnonzero(ids == ids[-1:])
        return build_list_array(
            np.delete(ids, stops), np.append(0, stops - np.arange(len(stops)))
        )

    def _tokenize_any(self, groups: Iterable[list[str]]) -> pa.ListArray:
        ids, counts = [], []
        for words in groups:
            encoding = self.tokenizer.encode(
                words, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoding.ids
            counts += np.bincount(
                np.array(encoding.word_ids, np.int64), minlength=len(words)
            ).tolist()
        return build_list_array(np.array(ids, np.int32), lengths_to_offsets(counts))


def _build_model_only_tokenizer(
    tokenizer: Tokenizer,
) -> tuple[Tokenizer, dict[int, str]]:
    """The tokenizer's model alone, and a table that spells plain words as its normalizer and pre-tokenizer would.

    Those two steps take longer than the model. If a trial shows that they do not work letter by letter, or an
    added token could occur among plain words, this is the whole tokenizer and an empty table.
    """

    def pieces(text: str) -> str:
        text = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return "\0".join(
            piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)
        )

    added = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
    if tokenizer.pre_tokenizer is None or any(
        not content.strip(f"{_PLAIN_LETTERS}. \n") for content in added
    ):
        return tokenizer, {}
    spelling = {ord(letter): pieces(letter) for letter in _PLAIN_LETTERS}
    spelling |= {
        ord(blank): pieces(f"{blank}a").removesuffix(pieces("a")) for blank in " \n"
    }
    spelling[ord(".")] = f"\0{pieces('.')}\0"
    trial = "".join(
        f"{blank}{letter}a{letter * 3}."
        for letter in _PLAIN_LETTERS
        for blank in ("", " ", "\n")
    )
    if "\0".join(filter(None, trial.translate(spelling).split("\0"))) != pieces(trial):
        return tokenizer, {}
    bare = Tokenizer(tokenizer.model)
    bare.pre_tokenizer = CharDelimiterSplit("\0")
    return bare, spelling


def _pre_tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Cut texts at places that ASCII bytes alone show to lie between tokens.

    These are a space before a visible character, a space or line feed after one, and punctuation after a letter.
    """
    data, offsets = utf8_bytes(texts)
    visible = (data > 0x20) & (data < 0x7F)
    space = data == 0x20
    letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_cut = np.zeros(len(data) + 1, bool)
    is_cut[1:-1] = (
        visible[:-1] & (space | (data == 0x0A))[1:]
        | letter[:-1] & _IS_PUNCTUATION[data[1:]]
    )
    is_cut[:-2] |= space[:-1] & visible[1:]
    is_cut[offsets] = True
    cuts = np.flatnonzero(is_cut)
    return slices(data, cuts), np.searchsorted(cuts, offsets)


def serialize_ids(lists: pa.Array) -> pa.Array:
    values, offsets = flatten_lists(lists)
    return slices(values.to_numpy().astype("<u4").view(np.uint8), 4 * offsets).cast(
        pa.binary()
    )


def ids_to_bytes(ids: Column | str) -> Column:
    """An array of ids as little-endian unsigned 32-bit integers, the form in which they are checksummed."""
    return arrow_udf(serialize_ids, BinaryType())(ids)
