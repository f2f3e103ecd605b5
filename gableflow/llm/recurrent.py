"""A NumPy bidirectional GRU with attention pooling, including backpropagation and an optimiser.

Arrays are laid out as (step, direction, feature, window), so each step is vectorised over both directions and all
windows, and every gate is one contiguous block.
"""

from __future__ import annotations

import numpy as np

Weights = dict[str, np.ndarray]


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialise the weights. Gate matrix rows are ordered as update gate, reset gate, candidate state."""
    weights = {
        "input": rng.normal(0, input_size**-0.5, (2, 3 * hidden_size, input_size)),
        "state": rng.normal(
            0, 0.5 * hidden_size**-0.5, (2, 3 * hidden_size, hidden_size)
        ),
        "gate_bias": np.zeros((2, 3 * hidden_size, 1)),
        "attention": rng.normal(0, 0.1, 2 * hidden_size),
        "output": rng.normal(0, 0.1, 2 * hidden_size),
        "output_bias": np.zeros(1),
    }
    # Initialise memory timescales from one step to dozens, so that some units can capture long-range dependencies.
    weights["gate_bias"][:, :hidden_size, 0] = np.linspace(1, -4, hidden_size)
    return {name: values.astype(np.float32) for name, values in weights.items()}


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class ForwardPass:
    """Computes the `logits` for a batch of windows given as `inputs[step, feature, window]`.

    Window w has `lengths[w]` steps, which must be at least one. Trailing padding is masked in both directions.
    """

    def __init__(self, weights: Weights, inputs: np.ndarray, lengths: np.ndarray):
        n_steps, _, n_windows = inputs.shape
        self._weights = weights
        self._hidden = weights["state"].shape[2]
        valid_mask = np.arange(n_steps)[:, None] < lengths
        self._present = _stack_bidirectional(valid_mask[:, None].astype(inputs.dtype))
        self._inputs = _stack_bidirectional(inputs)
        self._states = np.zeros((n_steps + 1, 2, self._hidden, n_windows), inputs.dtype)
        for step, state in enumerate(self._states[:-1]):
            update, _, _, candidate = self._gates(step)
            np.add(
                state,
                self._present[step] * update * (candidate - state),
                out=self._states[step + 1],
            )

        self._outputs = np.concatenate(
            [self._states[1:, 0], self._states[:0:-1, 1]], axis=1
        )
        energy = np.where(valid_mask, weights["attention"] @ self._outputs, -np.inf)
        self._attention = np.exp(energy - energy.max(axis=0))
        self._attention /= self._attention.sum(axis=0)
        self._values = weights["output"] @ self._outputs
        self._pooled = (self._attention * self._values).sum(axis=0)
        self.logits = self._pooled + weights["output_bias"]

    def _gates(
        self, step: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        hidden_size = self._hidden
        input_proj = (
            self._weights["input"] @ self._inputs[step] + self._weights["gate_bias"]
        )
        state_proj = self._weights["state"] @ self._states[step]
        gates = sigmoid(
            input_proj[:, : 2 * hidden_size] + state_proj[:, : 2 * hidden_size]
        )
        update = gates[:, :hidden_size]
        reset = gates[:, hidden_size:]
        candidate_state_proj = state_proj[:, 2 * hidden_size :]
        return (
            update,
            reset,
            candidate_state_proj,
            np.tanh(input_proj[:, 2 * hidden_size :] + reset * candidate_state_proj),
        )

    def backward(self, d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Compute the weight and input gradients by backpropagation through time."""
        weights, hidden_size = self._weights, self._hidden
        d_values = d_logits * self._attention
        d_energy = d_values * (self._values - self._pooled)
        grads = {name: np.zeros_like(values) for name, values in weights.items()}
        grads["output_bias"] += d_logits.sum()
        grads["output"] += np.einsum("tfw,tw->f", self._outputs, d_values)
        grads["attention"] += np.einsum("tfw,tw->f", self._outputs, d_energy)
        d_outputs = (
            weights["output"][:, None] * d_values[:, None]
            + weights["attention"][:, None] * d_energy[:, None]
        )
        d_states = np.stack(
            [d_outputs[:, :hidden_size], d_outputs[::-1, hidden_size:]], axis=1
        )

        d_inputs, d_state = np.empty_like(self._inputs), 0
        for step in reversed(range(len(d_inputs))):
            state, (update, reset, candidate_state_proj, candidate) = self._states[
                step
            ], self._gates(step)
            d_state = d_state + d_states[step]
            d_new = d_state * self._present[step] * update
            d_update = d_new * (1 - update) * (candidate - state)
            d_candidate = d_new * (1 - candidate**2)
            d_reset = d_candidate * candidate_state_proj * reset * (1 - reset)
            d_input_proj = np.concatenate([d_update, d_reset, d_candidate], axis=1)
            d_state_proj = np.concatenate(
                [d_update, d_reset, d_candidate * reset], axis=1
            )
            grads["input"] += d_input_proj @ self._inputs[step].mT
            grads["state"] += d_state_proj @ state.mT
            grads["gate_bias"] += d_input_proj.sum(axis=2, keepdims=True)
            d_inputs[step] = weights["input"].mT @ d_input_proj
            d_state = d_state - d_new + weights["state"].mT @ d_state_proj
        return grads, d_inputs[:, 0] + d_inputs[::-1, 1]


def _stack_bidirectional(values: np.ndarray) -> np.ndarray:
    return np.stack([values, values[::-1]], axis=1)


class Adam:
    """Adam optimiser (Kingma and Ba, 2015). Updates weights in place."""

    def __init__(self, weights: Weights):
        self._weights, self._steps = weights, 0
        self._moments = {
            name: np.zeros((2, *values.shape), values.dtype)
            for name, values in weights.items()
        }

    def step(self, grads: Weights, learning_rate: float) -> None:
        self._steps += 1
        bias_correction = (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, grad in grads.items():
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            self._weights[name] -= (
                learning_rate
                * bias_correction
                * first_moment
                / (np.sqrt(second_moment) + 1e-8)
            )
