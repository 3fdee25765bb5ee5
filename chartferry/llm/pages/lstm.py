"""A small bidirectional LSTM in NumPy for binary sequence labelling."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

_DIRECTIONS = np.array([[0], [1]])


class BiLstm:
    """An embedding layer, forward and backward LSTMs, and a logistic output layer over all three.

    Methods take a batch of sequences as concatenated rows plus the length of each sequence.
    """

    def __init__(
        self,
        input_dim: int,
        embedding: int = 32,
        hidden: int = 16,
        seed: int = 0,
        dtype=np.float32,
    ) -> None:
        rng = np.random.default_rng(seed)
        self.hidden = hidden
        # Gates are concatenated in the order input, forget, output, candidate.
        gate_bias = np.zeros((2, 1, 4 * hidden))
        gate_bias[..., hidden : 2 * hidden] = 1
        weights = {
            "embed": rng.normal(0, 0.03, (input_dim, embedding)),
            "embed_bias": np.zeros(embedding),
            "input": rng.normal(0, embedding**-0.5, (2, embedding, 4 * hidden)),
            "recurrent": rng.normal(0, hidden**-0.5, (2, hidden, 4 * hidden)),
            "gate_bias": gate_bias,
            "output": rng.normal(0, 0.1, 2 * hidden + embedding),
            "output_bias": np.zeros(1),
        }
        self.weights = {name: values.astype(dtype) for name, values in weights.items()}

    def embed(self, features: np.ndarray) -> np.ndarray:
        """Project feature rows to the low-dimensional embeddings that :meth:`logits` takes."""
        return np.maximum(
            features @ self.weights["embed"] + self.weights["embed_bias"], 0
        )

    def logits(self, embedded: np.ndarray, lengths: Sequence[int]) -> np.ndarray:
        """Return the positive-class logit for each embedded row, given its whole sequence."""
        states = np.empty((2, len(embedded), self.hidden), embedded.dtype)
        for rows, *_, state in self._steps(embedded, lengths):
            states[_DIRECTIONS, rows] = state
        return (
            np.hstack((*states, embedded)) @ self.weights["output"]
            + self.weights["output_bias"]
        )

    def gradients(
        self, features: np.ndarray, lengths: Sequence[int], labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute gradients of the mean cross-entropy loss. Labels are 0, 1 or NaN (unlabelled)."""
        weights, dim = self.weights, self.hidden
        embedded = self.embed(features)
        steps = list(self._steps(embedded, lengths))
        states, prev_states = np.empty((2, 2, len(embedded), dim), embedded.dtype)
        for rows, prev_state, *_, state in steps:
            prev_states[_DIRECTIONS, rows], states[_DIRECTIONS, rows] = (
                prev_state,
                state,
            )
        concat = np.hstack((*states, embedded))
        d_logits = (
            _sigmoid(concat @ weights["output"] + weights["output_bias"]) - labels
        )
        d_logits = np.nan_to_num(d_logits) / max(int(np.isfinite(labels).sum()), 1)

        d_concat = np.outer(d_logits, weights["output"])
        d_gates = self._back_in_time(
            steps, np.stack(np.hsplit(d_concat[:, : 2 * dim], 2))
        )
        d_embedded = d_concat[:, 2 * dim :] + (
            d_gates @ weights["input"].swapaxes(1, 2)
        ).sum(axis=0)
        d_embedded *= embedded > 0
        return {
            "embed": features.T @ d_embedded,
            "embed_bias": d_embedded.sum(axis=0),
            "input": embedded.T @ d_gates,
            "recurrent": prev_states.swapaxes(1, 2) @ d_gates,
            "gate_bias": d_gates.sum(axis=1, keepdims=True),
            "output": d_logits @ concat,
            "output_bias": d_logits.sum(keepdims=True),
        }

    def fit(
        self,
        examples: Sequence[tuple[np.ndarray, np.ndarray]],
        epochs: int,
        batch_size: int = 24,
        learning_rate: float = 0.015,
        weight_decay: float = 0.1,
    ) -> None:
        """Train on (features, labels) sequences using AdamW with linear learning rate decay."""
        rng = np.random.default_rng(0)
        order = np.concatenate([rng.permutation(len(examples)) for _ in range(epochs)])
        batches = np.array_split(order, len(order) // batch_size + 1)
        moments = {
            name: np.zeros((2, *weight.shape)) for name, weight in self.weights.items()
        }
        for step, batch in enumerate(batches, 1):
            features, labels = zip(*(examples[index] for index in batch))
            lengths = [len(sequence_labels) for sequence_labels in labels]
            gradients = self.gradients(
                np.vstack(features), lengths, np.concatenate(labels)
            )
            step_size = learning_rate * (1 - (step - 1) / len(batches))
            for name, gradient in gradients.items():
                avg_grad, avg_sq_grad = moments[name]
                avg_grad += 0.1 * (gradient - avg_grad)
                avg_sq_grad += 0.01 * (gradient**2 - avg_sq_grad)
                update = (
                    avg_grad
                    / (1 - 0.9**step)
                    / (np.sqrt(avg_sq_grad / (1 - 0.99**step)) + 1e-4)
                )
                self.weights[name] -= step_size * (
                    update + weight_decay * self.weights[name]
                )

    def _steps(self, embedded: np.ndarray, lengths: Sequence[int]) -> Iterator[tuple]:
        """Yield batched activations per time step in both directions, skipping ended sequences."""
        weights, dim = self.weights, self.hidden
        longest_first = np.argsort(lengths, kind="stable")[::-1]
        end_offsets = np.cumsum(lengths)[longest_first]
        lengths = np.asarray(lengths)[longest_first]
        rows = np.stack((end_offsets - lengths, end_offsets - 1))
        state = cell = np.zeros((2, len(lengths), dim), embedded.dtype)
        for n_active in np.searchsorted(-lengths, -np.arange(lengths[0])):
            rows = rows[:, :n_active]
            prev_state = state[:, :n_active]
            prev_cell = cell[:, :n_active]
            preacts = (
                embedded[rows] @ weights["input"] + prev_state @ weights["recurrent"]
            )
            preacts += weights["gate_bias"]
            gates = _sigmoid(preacts[..., : 3 * dim])
            candidate = np.tanh(preacts[..., 3 * dim :])
            cell = gates[..., dim : 2 * dim] * prev_cell + gates[..., :dim] * candidate
            cell_tanh = np.tanh(cell)
            state = gates[..., 2 * dim :] * cell_tanh
            yield rows, prev_state, prev_cell, gates, candidate, cell_tanh, state
            rows = rows + 1 - 2 * _DIRECTIONS

    def _back_in_time(self, steps: list[tuple], d_states: np.ndarray) -> np.ndarray:
        """Backpropagate through time from states to gate pre-activations, per direction and row."""
        dim = self.hidden
        recurrent_transposed = self.weights["recurrent"].swapaxes(1, 2)
        d_preacts = np.empty((*d_states.shape[:2], 4 * dim), d_states.dtype)
        d_state_next, d_cell_next = np.zeros((2, *steps[0][1].shape), d_states.dtype)
        for rows, _, prev_cell, gates, candidate, cell_tanh, _ in reversed(steps):
            n_active = rows.shape[1]
            d_state = d_states[_DIRECTIONS, rows] + d_state_next[:, :n_active]
            d_cell = d_cell_next[:, :n_active] + d_state * gates[..., 2 * dim :] * (
                1 - cell_tanh**2
            )
            d_gates = np.dstack(
                (d_cell * candidate, d_cell * prev_cell, d_state * cell_tanh)
            )
            d_candidate = d_cell * gates[..., :dim] * (1 - candidate**2)
            d_step = np.dstack((d_gates * gates * (1 - gates), d_candidate))
            d_preacts[_DIRECTIONS, rows] = d_step
            d_state_next[:, :n_active] = d_step @ recurrent_transposed
            d_cell_next[:, :n_active] = d_cell * gates[..., dim : 2 * dim]
        return d_preacts


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
