"""Bit-sliced Hamming distance search that compares one fingerprint against 64 others at a time.

Fingerprints are stored as bit planes: word w of plane b holds bit b of fingerprints 64 * w to 64 * w + 63, one per
lane. Each block's 64 distance counters use the same layout, with one word per counter bit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from gableflow.llm.batches import chunk_by_size, expand_ranges

LANES = 64
_ALL_LANES = np.uint64(2**64 - 1)
_BLOCKS_PER_CHUNK = 2**15


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose unsigned 64-bit fingerprints into 64 bit planes, padding the last block with zeros."""
    bits = unpack_bits(np.pad(fingerprints, (0, -len(fingerprints) % LANES)))
    return np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view(
        "<u8"
    )


def unpack_bits(words: np.ndarray) -> np.ndarray:
    """Unpack each 64-bit word into a row of bits, least significant first."""
    return np.unpackbits(
        words.astype("<u8", copy=False).view(np.uint8), bitorder="little"
    ).reshape(-1, 64)


def find_hamming_pairs(
    fingerprints: np.ndarray, starts: np.ndarray, stops: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index arrays (i, j) of pairs within Hamming distance `radius`, where `starts[i] <= j < stops[i]`."""
    planes = to_bit_planes(fingerprints)
    queries = np.flatnonzero(stops > starts)
    start_blocks = starts[queries] // LANES
    stop_blocks = (stops[queries] - 1) // LANES + 1
    for chunk in chunk_by_size(stop_blocks - start_blocks, _BLOCKS_PER_CHUNK):
        range_indices, blocks = expand_ranges(start_blocks[chunk], stop_blocks[chunk])
        query_indices = queries[chunk][range_indices]
        skip_low = np.maximum(starts[query_indices] - blocks * LANES, 0).astype(
            np.uint64
        )
        skip_high = np.maximum((blocks + 1) * LANES - stops[query_indices], 0).astype(
            np.uint64
        )
        lane_masks = (_ALL_LANES << skip_low) & (_ALL_LANES >> skip_high)
        match_indices, lane_masks = _lanes_within_radius(
            planes, fingerprints[query_indices], blocks, lane_masks, radius
        )
        rows, lanes = np.nonzero(unpack_bits(lane_masks))
        yield query_indices[match_indices[rows]], blocks[
            match_indices[rows]
        ] * LANES + lanes


def _lanes_within_radius(
    planes: np.ndarray,
    queries: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of (query, block) pairs with a match within `radius`, and bitmasks of the matching lanes."""
    # Initialize the counters to overflow exactly when a distance exceeds the radius.
    counter_width = max(1, radius.bit_length())
    initial_count = 2**counter_width - 1 - radius
    counters = np.stack(
        [
            np.full(len(blocks), _ALL_LANES * (initial_count >> i & 1))
            for i in range(counter_width)
        ]
    )
    indices = np.arange(len(blocks))
    for bit in range(0, 64, 2):
        diff_a, diff_b = (
            planes[plane][blocks] ^ (queries >> plane & 1) * _ALL_LANES
            for plane in (bit, bit + 1)
        )
        # Add two planes to the lowest counter bit with a carry-save adder, then propagate only the carry.
        partial_sum = diff_a ^ diff_b
        carry = diff_a & diff_b | partial_sum & counters[0]
        counters[0] ^= partial_sum
        for counter_plane in counters[1:]:
            counter_plane ^= carry
            carry &= ~counter_plane
        lane_masks = lane_masks & ~carry
        if not lane_masks.all():
            active = np.flatnonzero(lane_masks)
            indices, queries, blocks, lane_masks = (
                indices[active],
                queries[active],
                blocks[active],
                lane_masks[active],
            )
            counters = counters[:, active]
    return indices, lane_masks
