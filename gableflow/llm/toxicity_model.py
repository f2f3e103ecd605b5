"""A toxicity classifier over sliding windows of words, trained on document-level labels.

A bidirectional GRU takes each word's embedding concatenated with the summed embeddings of its character n-grams.
Attention pooling produces one logit per window, and a document's score is the maximum over its windows. Training
backpropagates through the same max pooling, so it needs no window-level labels.
"""

from __future__ import annotations

import io
import json
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa

from gableflow.llm.batches import expand_ranges, lengths_to_offsets
from gableflow.llm.recurrent import Adam, ForwardPass, Weights, init_weights, sigmoid
from gableflow.llm.word_inputs import FEATURE_BITS, WordInputs

_WINDOWS_PER_CHUNK = 512
_EVIDENCE_WORDS = 200
_MAX_EVIDENCE_PER_TEXT = 2
_CHANNELS = {
    "word": WordInputs.word_features,
    "character": WordInputs.character_features,
}


@dataclass(frozen=True)
class NetworkSettings:
    window: int = 96
    stride: int = 72
    embedding_size: int = 4
    hidden_size: int = 8
    vocabulary_size: int = 1024  # embeddings per channel (words and character n-grams)
    steps: int = 200
    documents_per_step: int = 32
    learning_rate: float = 0.03
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.stride <= self.window:
            raise ValueError("a stride beyond the window would skip words")


@dataclass(frozen=True)
class ToxicityModel:
    settings: NetworkSettings
    weights: Weights
    vocabularies: dict[
        str, np.ndarray
    ]  # per channel, the feature id of each embedding row in `weights`

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return each text's maximum toxicity probability over its windows, or 0 if it has no words."""
        inputs = WordInputs.of(texts)
        nonempty_idx = np.flatnonzero(np.diff(inputs.offsets))
        scores = np.zeros(len(texts))
        if len(nonempty_idx):
            vectors = self._word_vectors(self._look_up(inputs), len(inputs.spellings))
            logits, _, _ = self._worst_windows(inputs, vectors, nonempty_idx)
            scores[nonempty_idx] = sigmoid(logits.astype(np.float64))
        return scores

    @classmethod
    def fit(
        cls, texts: pa.Array, is_toxic: np.ndarray, settings: NetworkSettings
    ) -> ToxicityModel:
        """Train on texts with boolean labels. If either class has no words, the model scores every text as 0."""
        rng = np.random.default_rng(settings.seed)
        inputs = WordInputs.of(texts)
        class_indices = [
            np.flatnonzero((is_toxic == label) & (np.diff(inputs.offsets) > 0))
            for label in (False, True)
        ]
        model = cls(
            settings,
            init_weights(2 * settings.embedding_size, settings.hidden_size, rng),
            {},
        )
        for channel, extract_features in _CHANNELS.items():
            features, initial_values = _select_discriminative_features(
                inputs,
                *extract_features(inputs),
                class_indices,
                settings.vocabulary_size,
            )
            embeddings = rng.normal(0, 0.02, (len(features), settings.embedding_size))
            embeddings[:, 0] = initial_values
            model.vocabularies[channel], model.weights[channel] = (
                features,
                embeddings.astype(np.float32),
            )
        if all(len(indices) for indices in class_indices):
            model._train(inputs, class_indices, rng)
        else:
            model.weights["output_bias"][:] = -np.inf
        return model

    def _train(
        self,
        inputs: WordInputs,
        class_indices: list[np.ndarray],
        rng: np.random.Generator,
    ) -> None:
        settings = self.settings
        lookups = self._look_up(inputs)
        network_optimiser = Adam(self.weights)
        embedding_optimiser = Adam(self.weights)
        docs_per_class = settings.documents_per_step // 2
        labels = np.repeat(np.float32([0, 1]), docs_per_class)
        for step in range(settings.steps):
            doc_indices = np.concatenate(
                [rng.choice(indices, docs_per_class) for indices in class_indices]
            )
            vectors = self._word_vectors(lookups, len(inputs.spellings))
            _, starts, lengths = self._worst_windows(inputs, vectors, doc_indices)
            window_words = self._window_words(inputs, starts)
            forward = ForwardPass(self.weights, vectors[window_words].mT, lengths)
            grads, d_inputs = forward.backward(
                (sigmoid(forward.logits) - labels) / len(labels)
            )

            d_vectors = np.zeros_like(vectors)
            np.add.at(d_vectors, window_words, d_inputs.mT)
            d_embeddings = {
                channel: np.zeros_like(self.weights[channel]) for channel in lookups
            }
            for (channel, (word_ids, embedding_rows)), d_channel in zip(
                lookups.items(), np.hsplit(d_vectors, len(lookups))
            ):
                np.add.at(d_embeddings[channel], embedding_rows, d_channel[word_ids])
            learning_rate = settings.learning_rate * min(
                1, 2 - 2 * step / settings.steps
            )
            network_optimiser.step(grads, learning_rate)
            # Use a lower learning rate for embeddings to avoid overfitting to rare words in individual documents.
            embedding_optimiser.step(d_embeddings, learning_rate / 10)

    def _look_up(self, inputs: WordInputs) -> dict[str, tuple[np.ndarray, np.ndarray]]:
        """Return (word id, embedding row) arrays for the in-vocabulary features of each channel."""
        lookups = {}
        for channel, extract_features in _CHANNELS.items():
            word_ids, feature_ids = extract_features(inputs)
            in_vocab = np.isin(feature_ids, self.vocabularies[channel], kind="table")
            lookups[channel] = word_ids[in_vocab], np.searchsorted(
                self.vocabularies[channel], feature_ids[in_vocab]
            )
        return lookups

    def _word_vectors(
        self, lookups: dict[str, tuple[np.ndarray, np.ndarray]], n_words: int
    ) -> np.ndarray:
        vectors = np.zeros(
            (n_words, len(lookups) * self.settings.embedding_size), np.float32
        )
        for (channel, (word_ids, embedding_rows)), channel_vectors in zip(
            lookups.items(), np.hsplit(vectors, len(lookups))
        ):
            np.add.at(channel_vectors, word_ids, self.weights[channel][embedding_rows])
        return vectors

    def _window_words(self, inputs: WordInputs, starts: np.ndarray) -> np.ndarray:
        return inputs.words.take(
            np.arange(self.settings.window)[:, None] + starts, mode="clip"
        )

    def _worst_windows(
        self, inputs: WordInputs, vectors: np.ndarray, doc_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the logit, start and length of the highest-scoring window in each of the given documents."""
        window = self.settings.window
        stride = self.settings.stride
        doc_starts = inputs.offsets[doc_indices]
        doc_ends = inputs.offsets[doc_indices + 1]
        window_counts = 1 + np.maximum(
            0, -((window - (doc_ends - doc_starts)) // stride)
        )
        window_to_doc, window_idx = expand_ranges(
            np.zeros_like(window_counts), window_counts
        )
        lengths = np.minimum(window, doc_ends - doc_starts)[window_to_doc]
        starts = np.minimum(
            doc_starts[window_to_doc] + window_idx * stride,
            doc_ends[window_to_doc] - lengths,
        )
        logits = np.empty(len(starts), np.float32)
        for chunk_start in range(0, len(starts), _WINDOWS_PER_CHUNK):
            chunk = slice(chunk_start, chunk_start + _WINDOWS_PER_CHUNK)
            embedded = vectors.take(self._window_words(inputs, starts[chunk]), axis=0)
            logits[chunk] = ForwardPass(
                self.weights, embedded.mT, lengths[chunk]
            ).logits
        max_idx = np.lexsort((-logits, window_to_doc))[
            lengths_to_offsets(window_counts)[:-1]
        ]
        return logits[max_idx], starts[max_idx], lengths[max_idx]

    def to_bytes(self) -> bytes:
        vocabularies = {
            f"{channel}_features": features
            for channel, features in self.vocabularies.items()
        }
        np.savez(
            buffer := io.BytesIO(),
            settings=json.dumps(asdict(self.settings)),
            **self.weights,
            **vocabularies,
        )
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> ToxicityModel:
        arrays = dict(np.load(io.BytesIO(data)))
        vocabularies = {
            channel: arrays.pop(f"{channel}_features") for channel in _CHANNELS
        }
        return cls(
            NetworkSettings(**json.loads(arrays.pop("settings").item())),
            arrays,
            vocabularies,
        )


def _select_discriminative_features(
    inputs: WordInputs,
    word_ids: np.ndarray,
    feature_ids: np.ndarray,
    class_indices: list[np.ndarray],
    max_features: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features whose frequency depends most on the class, and an initial embedding value for each.

    The value grows with the log ratio of the feature's rates in toxic and clean texts, minus two standard errors.
    This initialization lets max pooling select the right window of a toxic text from the first training step.
    """
    feature_ids = feature_ids[np.argsort(word_ids, kind="stable")]
    feature_offsets = lengths_to_offsets(
        np.bincount(word_ids, minlength=len(inputs.spellings))
    )
    counts = np.zeros((2, 2**FEATURE_BITS), np.float32)
    for label, indices in enumerate(class_indices):
        for doc_idx in indices:
            words = inputs.words[inputs.offsets[doc_idx] : inputs.offsets[doc_idx + 1]]
            doc_features, term_counts = np.unique(
                feature_ids[
                    expand_ranges(feature_offsets[words], feature_offsets[words + 1])[1]
                ],
                return_counts=True,
            )
            # Normalize by length, as long toxic texts contain many benign words. A feature in a clean text counts at least 1.
            normalized_counts = term_counts * min(1, _EVIDENCE_WORDS / len(words))
            counts[label, doc_features] += np.clip(
                normalized_counts, 1 - label, _MAX_EVIDENCE_PER_TEXT
            )
    candidates = np.flatnonzero(counts.sum(axis=0) > 1)
    counts = counts[:, candidates] + 0.5
    class_sizes = np.array([[len(indices) + 1] for indices in class_indices])
    expected = counts.sum(axis=0) * class_sizes / class_sizes.sum()
    selected_idx = np.sort(
        np.argsort(-(counts * np.log(counts / expected)).sum(axis=0), kind="stable")[
            :max_features
        ]
    )
    counts = counts[:, selected_idx]
    log_ratio_lower_bound = np.diff(np.log(counts / class_sizes), axis=0)[
        0
    ] - 2 * np.sqrt((1 / counts).sum(axis=0))
    return candidates[selected_idx], np.clip(log_ratio_lower_bound - 0.5, 0, 1.5)
