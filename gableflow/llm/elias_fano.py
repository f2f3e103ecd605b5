"""Elias-Fano encoding of a non-decreasing sequence, with random access through a sampled select index.

Encoding n values up to u takes about `2 + log2(u / n)` bits per value. The low bits are bit-packed. The value at
index i with high bits h sets bit `h + i` of a bit vector, so h is recovered from the position of the i-th set bit.
"""

from __future__ import annotations

import struct
from dataclasses import dataclass

import numpy as np

SELECT_STRIDE = 256
_HEADER_FORMAT = "<IIB"  # value count, word count of the high bits, low bits per value
_ONE = np.uint64(1)


@dataclass(frozen=True)
class EliasFano:
    size: int
    low_width: int
    low: np.ndarray
    high: np.ndarray
    samples: np.ndarray  # 32-bit position of every SELECT_STRIDE-th set bit in `high`

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        """Encode between 1 and 2**30 unsigned values, which must be in non-decreasing order."""
        values = np.asarray(values, np.uint64)
        size = len(values)
        if not 0 < size <= 2**30 or np.any(values[1:] < values[:-1]):
            raise ValueError("expected 1 to 2**30 values in non-decreasing order")
        width = max(0, (int(values[-1]) // size).bit_length() - 1)
        indices = np.arange(size, dtype=np.uint64)

        low = np.zeros(_low_word_count(size, width), "<u8")
        bits, (word, shift) = values & _mask(width), np.divmod(indices * width, 64)
        np.bitwise_or.at(low, word, bits << shift)
        np.bitwise_or.at(low, word + 1, bits >> _ONE >> (63 - shift))

        positions = (values >> width) + indices
        high = np.zeros(int(positions[-1]) // 64 + 1, "<u8")
        np.bitwise_or.at(high, positions // 64, _ONE << positions % 64)
        return cls(size, width, low, high, positions[::SELECT_STRIDE].astype("<u4"))

    def take(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at `indices` without decoding the rest of the sequence."""
        indices = np.asarray(indices).astype(np.uint64)
        if np.any(indices >= self.size):
            raise IndexError(f"the sequence has {self.size} values")
        word, shift = np.divmod(indices * self.low_width, 64)
        low = (
            self.low[word] >> shift | self.low[word + 1] << _ONE << (63 - shift)
        ) & _mask(self.low_width)
        return (self._select(indices) - indices) << self.low_width | low

    def search(self, values: np.ndarray, side: str = "left") -> np.ndarray:
        """Return the indices at which to insert `values` to maintain order, like `numpy.searchsorted`."""
        precedes = np.less if side == "left" else np.less_equal
        count = np.zeros(len(values), np.int64)
        for bit in reversed(range(self.size.bit_length())):
            candidate = np.minimum(count + (1 << bit), self.size)
            count = np.where(
                precedes(self.take(candidate - 1), values), candidate, count
            )
        return count

    def _select(self, ranks: np.ndarray) -> np.ndarray:
        """Locate set bits by rank: start at the preceding sample, skip whole words, then binary search the last."""
        sample, skip = np.divmod(ranks, SELECT_STRIDE)
        word, shift = np.divmod(self.samples[sample].astype(np.uint64), 64)
        bits = self.high[word] >> shift << shift
        pending = np.arange(len(ranks))
        while len(pending := pending[np.bitwise_count(bits[pending]) <= skip[pending]]):
            skip[pending] -= np.bitwise_count(bits[pending])
            word[pending] += _ONE
            bits[pending] = self.high[word[pending]]
        bit_offset = np.zeros_like(word)
        for width in (32, 16, 8, 4, 2, 1):
            lower_popcount = np.bitwise_count(bits >> bit_offset & _mask(width))
            in_upper_half = lower_popcount <= skip
            skip -= lower_popcount * in_upper_half
            bit_offset += np.uint64(width) * in_upper_half
        return word * 64 + bit_offset

    def to_bytes(self) -> bytes:
        header = struct.pack(_HEADER_FORMAT, self.size, len(self.high), self.low_width)
        return (
            header + self.low.tobytes() + self.high.tobytes() + self.samples.tobytes()
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> EliasFano:
        size, high_words, width = struct.unpack_from(_HEADER_FORMAT, data)
        words = np.frombuffer(
            data,
            "<u8",
            _low_word_count(size, width) + high_words,
            struct.calcsize(_HEADER_FORMAT),
        )
        samples = np.frombuffer(
            data, "<u4", offset=struct.calcsize(_HEADER_FORMAT) + words.nbytes
        )
        return cls(size, width, words[:-high_words], words[-high_words:], samples)


def _low_word_count(size: int, width: int) -> int:
    """Return the word count for the low bits, plus a padding word so any value can be read from two adjacent words."""
    return size * width // 64 + 2


def _mask(width: int) -> np.uint64:
    return np.uint64((1 << width) - 1)
