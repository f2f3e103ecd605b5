"""Batched inference in a semi-Markov conditional random field (Sarawagi and Cohen, 2004).

A token sequence is split into labelled segments of bounded width. A segmentation's score is the sum of its segment
scores and label transition scores. Sequences are concatenated, with their boundaries given by `offsets`.
Label 0 means outside any entity, and also serves as the start and end label of every sequence.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from gableflow.llm.batches import chunk_by_size, lengths_to_offsets

FORBIDDEN_SCORE = -1e9
_TOKENS_PER_CHUNK = 4096

# Takes token indices and returns scores[token, width - 1, label] for the segments that end at each token.
SegmentScorer = Callable[[np.ndarray], np.ndarray]


class _Lattice:
    """Dynamic programming table for a batch of sequences, with one slot per token and padding between sequences."""

    def __init__(self, offsets: np.ndarray, transitions: np.ndarray, max_width: int):
        lengths = np.diff(offsets)
        longest_first = np.argsort(-lengths, kind="stable")
        self.running = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        self.back = np.arange(max_width)
        self._starts = offsets[longest_first]
        self._spare = (longest_first + 1) * max_width
        self.final_slots = offsets[longest_first + 1] + self._spare
        # Forward score of the prefix before each slot, including the transition to each label.
        self.entry = np.zeros(
            (offsets[-1] + len(offsets) * max_width, len(transitions))
        )
        self.entry[self._starts + self._spare] = transitions[0]

    def tokens(self, step: int) -> np.ndarray:
        return self._starts[: self.running[step]] + step

    def slots(self, step: int) -> np.ndarray:
        return self.tokens(step) + self._spare[: self.running[step]]


def viterbi_decode(
    offsets: np.ndarray, scorer: SegmentScorer, transitions: np.ndarray, max_width: int
) -> list[tuple[int, int, int, int]]:
    """Return (sequence index, first token, last token, label) for each entity in the highest-scoring segmentations."""
    lattice = _Lattice(offsets, transitions, max_width)
    width_backpointers, label_backpointers = np.zeros(
        (2, offsets[-1], len(transitions)), np.uint8
    )
    for chunk in chunk_by_size(lattice.running, _TOKENS_PER_CHUNK):
        steps = range(chunk.start, chunk.stop)
        scores = scorer(np.concatenate([lattice.tokens(step) for step in steps]))
        for step, score_offset in zip(
            steps, lengths_to_offsets(lattice.running[chunk])
        ):
            tokens = lattice.tokens(step)
            slots = lattice.slots(step)
            path_scores = (
                scores[score_offset : score_offset + len(tokens)]
                + lattice.entry[slots[:, None] - lattice.back]
            )
            next_scores = path_scores.max(axis=1)[:, :, None] + transitions
            width_backpointers[tokens], label_backpointers[tokens] = path_scores.argmax(
                axis=1
            ), next_scores.argmax(axis=1)
            lattice.entry[slots + 1] = next_scores.max(axis=1)

    entities = []
    for sequence_idx, (start, stop) in enumerate(
        zip(offsets[:-1].tolist(), offsets[1:].tolist())
    ):
        last, label = stop - 1, 0
        while last >= start:
            label = label_backpointers.item(last, label)
            first = last - width_backpointers.item(last, label)
            if label:
                entities.append((sequence_idx, first, last, label))
            last = first - 1
    return sorted(entities)


def compute_marginals(
    offsets: np.ndarray, scores: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the marginal probability of each segment in `scores` and the expected count of each transition."""
    lattice = _Lattice(offsets, transitions, scores.shape[1])
    forward_cache = []
    for step in range(len(lattice.running)):
        tokens = lattice.tokens(step)
        slots = lattice.slots(step)
        log_alpha, width_probs = _logsumexp_and_softmax(
            scores[tokens] + lattice.entry[slots[:, None] - lattice.back]
        )
        lattice.entry[slots + 1], label_probs = _logsumexp_and_softmax(
            log_alpha[:, :, None] + transitions
        )
        forward_cache.append((tokens, slots, width_probs, label_probs))

    segment_probs = np.zeros_like(scores)
    expected_transitions = np.zeros_like(transitions)
    start_probs = np.zeros_like(lattice.entry)
    start_probs[lattice.final_slots, 0] = 1
    for tokens, slots, width_probs, label_probs in reversed(forward_cache):
        transition_probs = label_probs * start_probs[slots + 1, None]
        expected_transitions += transition_probs.sum(axis=0)
        segment_probs[tokens] = width_probs * transition_probs.sum(axis=2)[:, None]
        start_probs[slots[:, None] - lattice.back] += segment_probs[tokens]
    expected_transitions[0] += start_probs[lattice.slots(0)].sum(axis=0)
    return segment_probs, expected_transitions


def _logsumexp_and_softmax(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the log-sum-exp and the softmax along axis 1."""
    max_values = values.max(axis=1, keepdims=True)
    exp_values = np.exp(np.maximum(values - max_values, -80))
    total = exp_values.sum(axis=1, keepdims=True)
    return (max_values + np.log(total))[:, 0], exp_values / total
