"""A semi-Markov CRF that jointly predicts PII span boundaries and entity types."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from gableflow.llm.pii_examples import Example, Span
from gableflow.llm.semi_crf import FORBIDDEN_SCORE, viterbi_decode, compute_marginals
from gableflow.llm.span_features import FEATURE_BITS, MAX_SPAN_WIDTH, TokenizedLines

KINDS = ("email", "ip", "card", "phone", "ssn", "iban", "secret")
_NUM_LABELS = 1 + len(KINDS)


@dataclass(frozen=True)
class SpanTagger:
    weights: np.ndarray  # [hashed feature, kind]
    transitions: np.ndarray  # [label, next label]
    anchored_only: bool = True  # whether spans and lines without an anchor are skipped

    def tag(self, lines: Sequence[str]) -> list[list[Span]]:
        """Return the entity spans of each line, ordered from left to right."""
        tokens = TokenizedLines(lines, self.anchored_only)
        spans = [[] for _ in lines]

        def score_segments(last_tokens: np.ndarray) -> np.ndarray:
            return self.segment_scores(
                len(last_tokens), *tokens.candidates(last_tokens)
            )

        for line_idx, first, last, label in viterbi_decode(
            tokens.offsets, score_segments, self.transitions, MAX_SPAN_WIDTH
        ):
            spans[line_idx].append(
                (KINDS[label - 1], int(tokens.starts[first]), int(tokens.ends[last]))
            )
        return spans

    def segment_scores(
        self,
        n_tokens: int,
        token_idx: np.ndarray,
        width_idx: np.ndarray,
        features: np.ndarray,
    ) -> np.ndarray:
        scores = np.full(
            (n_tokens, MAX_SPAN_WIDTH, _NUM_LABELS), FORBIDDEN_SCORE, np.float32
        )
        scores[:, 0, 0] = 0  # Non-entity text is modelled as single-token segments.
        scores[token_idx, width_idx, 1:] = self.weights.take(features, axis=0).sum(
            axis=0
        )
        return scores

    @classmethod
    def fit(
        cls,
        examples: Sequence[Example],
        epochs: int = 3,
        batch_size: int = 100,
        learning_rate: float = 0.5,
    ) -> SpanTagger:
        """Train a tagger by maximising the conditional likelihood of annotated lines with AdaGrad.

        If every annotated span has an anchor, the tagger scores only anchored spans. If any lacks one, such as a name,
        it scores all spans of all lines, which is much slower. Spans must not overlap. A span is treated as non-entity
        text if it exceeds `MAX_SPAN_WIDTH` tokens, ends in punctuation, or begins with punctuation other than + or (.
        """
        chunks = [
            examples[start : start + batch_size]
            for start in range(0, len(examples), batch_size)
        ]
        batches = [_TrainingBatch(chunk, anchored_only=True) for chunk in chunks]
        if not (anchored_only := all(batch.complete for batch in batches)):
            batches = [_TrainingBatch(chunk, anchored_only=False) for chunk in chunks]
        tagger = cls(
            np.zeros((2**FEATURE_BITS, len(KINDS)), np.float32),
            np.zeros((_NUM_LABELS, _NUM_LABELS)),
            anchored_only,
        )
        weight_grad_sq = np.full_like(tagger.weights, 0.1)
        transition_grad_sq = np.full_like(tagger.transitions, 0.1)
        # Nearly all candidates are non-entities. Starting from this prior keeps early gradients from stalling AdaGrad.
        tagger.transitions[:, 1:] = -6
        for batch in batches * epochs:
            d_weights, d_transitions = batch.gradient(tagger)
            weight_grad_sq[batch.used] += d_weights**2
            transition_grad_sq += d_transitions**2
            tagger.weights[batch.used] -= (
                learning_rate * d_weights / np.sqrt(weight_grad_sq[batch.used])
            )
            tagger.transitions[:] -= (
                learning_rate * d_transitions / np.sqrt(transition_grad_sq)
            )
        return tagger


class _TrainingBatch:
    def __init__(self, examples: Sequence[Example], anchored_only: bool):
        tokens = TokenizedLines([line for line, _ in examples], anchored_only)
        self._offsets = tokens.offsets
        self._candidates = last_tokens, width_idx, features = tokens.candidates(
            np.arange(tokens.offsets[-1])
        )
        self.used, self._feature_rows = np.unique(features.ravel(), return_inverse=True)

        candidate_lookup = np.full((tokens.offsets[-1], MAX_SPAN_WIDTH), -1)
        candidate_lookup[last_tokens, width_idx] = np.arange(len(last_tokens))
        self._true_spans = np.zeros((len(last_tokens), len(KINDS)))
        self._true_moves = np.zeros((_NUM_LABELS, _NUM_LABELS))
        for (_, spans), line_start, line_stop in zip(
            examples, tokens.offsets, tokens.offsets[1:]
        ):
            labels, next_token = [0], line_start
            for kind, start, end in sorted(spans, key=lambda span: span[1]):
                span_tokens = line_start + np.flatnonzero(
                    (tokens.ends[line_start:line_stop] > start)
                    & (tokens.starts[line_start:line_stop] < end)
                )
                if (
                    0 < len(span_tokens) <= MAX_SPAN_WIDTH
                    and (
                        candidate_idx := candidate_lookup[
                            span_tokens[-1], len(span_tokens) - 1
                        ]
                    )
                    >= 0
                ):
                    self._true_spans[candidate_idx, KINDS.index(kind)] = 1
                    labels += [0] * (span_tokens[0] - next_token) + [
                        1 + KINDS.index(kind)
                    ]
                    next_token = span_tokens[-1] + 1
            labels += [0] * (line_stop - next_token + 1)
            np.add.at(self._true_moves, (labels[:-1], labels[1:]), 1)
        self.complete = self._true_spans.sum() == sum(
            len(spans) for _, spans in examples
        )

    def gradient(self, tagger: SpanTagger) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradients (expected minus observed counts) for the features in `used` and the transitions."""
        last_tokens, width_idx, features = self._candidates
        scores = tagger.segment_scores(
            self._offsets[-1], last_tokens, width_idx, features
        )
        segment_probs, expected_transitions = compute_marginals(
            self._offsets, scores, tagger.transitions
        )
        errors = segment_probs[last_tokens, width_idx, 1:] - self._true_spans
        grads_by_kind = [
            np.bincount(self._feature_rows, np.tile(error, len(features)))
            for error in errors.T
        ]
        return np.stack(grads_by_kind, axis=1), expected_transitions - self._true_moves
