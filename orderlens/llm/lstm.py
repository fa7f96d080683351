"""A NumPy bidirectional LSTM for binary sequence labeling."""

from collections.abc import Callable, Sequence

import numpy as np

_LEARNING_RATE = 0.02
_MAX_BATCH_CELLS = 8192


class BiLstm:
    """A bidirectional LSTM with a logistic output over both hidden states and the input features.

    Both directions are computed together along a leading axis of size two. The last axis of the
    gate weights holds the input, forget and output gates, then the candidate state.
    """

    def __init__(self, input_size: int, hidden_size: int, rng: np.random.Generator):
        self.hidden = hidden_size
        self.weights = {
            "input": rng.normal(0, 0.1, (2, input_size, 4 * hidden_size)),
            "state": rng.normal(0, 0.1, (2, hidden_size, 4 * hidden_size)),
            "bias": np.tile(np.repeat([0.0, 1.0, 0.0, 0.0], hidden_size), (2, 1, 1)),
            "context": rng.normal(0, 0.1, (2, hidden_size)),
            "direct": np.zeros(input_size),
        }

    def label(self, sequences: Sequence[np.ndarray]) -> list[np.ndarray]:
        """Predict labels for variable-length sequences, batching those of similar length."""
        predictions = [np.zeros(0, bool)] * len(sequences)
        pending = sorted(
            range(len(sequences)), key=lambda index: -len(sequences[index])
        )
        while pending and (max_length := len(sequences[pending[0]])):
            batch_size = max(_MAX_BATCH_CELLS // max_length, 1)
            batch, pending = pending[:batch_size], pending[batch_size:]
            logits = self.logits(*pad_sequences([sequences[index] for index in batch]))
            for index, sequence_logits in zip(batch, logits.T):
                predictions[index] = sequence_logits[: len(sequences[index])] > 0
        return predictions

    def fit(
        self, sample_batch: Callable[[], tuple[Sequence, Sequence]], steps: int
    ) -> None:
        """Train with Adam on ``steps`` batches of sequences and labels from ``sample_batch``."""
        first_moments = dict.fromkeys(self.weights, 0.0)
        second_moments = dict.fromkeys(self.weights, 0.0)
        for step in range(1, steps + 1):
            sequences, labels = sample_batch()
            learning_rate = _LEARNING_RATE * min(2 * (1 - step / steps), 1)
            for name, grad in self.gradients(
                *pad_sequences(sequences), pad_sequences(labels)[0]
            ).items():
                first_moments[name] = 0.9 * first_moments[name] + 0.1 * grad
                second_moments[name] = 0.99 * second_moments[name] + 0.01 * grad**2
                grad_rms = np.sqrt(second_moments[name] / (1 - 0.99**step)) + 1e-8
                self.weights[name] -= (
                    learning_rate * first_moments[name] / (1 - 0.9**step) / grad_rms
                )

    def logits(
        self, inputs: np.ndarray, mask: np.ndarray, cache: list | None = None
    ) -> np.ndarray:
        """Return logits of shape (time, batch). ``cache`` collects activations for backpropagation."""
        weights, size = self.weights, self.hidden
        projected_inputs = _stack_directions(
            *(inputs @ kernel for kernel in weights["input"])
        )
        projected_inputs += weights["bias"]
        stacked_mask = _stack_directions(mask, mask)[..., None]
        states = np.empty((*stacked_mask.shape[:3], size))
        state = cell = np.zeros(states.shape[1:])
        for step in range(len(inputs)):
            preactivation = projected_inputs[step] + state @ weights["state"]
            gates = _sigmoid(preactivation[..., :-size])
            candidate = np.tanh(preactivation[..., -size:])
            prev_states = state, cell
            cell = (
                gates[..., :size] * candidate + gates[..., size:-size] * cell
            ) * stacked_mask[step]
            cell_tanh = np.tanh(cell)
            state = states[step] = gates[..., -size:] * cell_tanh
            if cache is not None:
                cache.append((*prev_states, gates, candidate, cell_tanh, state))
        forward, backward = np.einsum("tdbh,dh->dtb", states, weights["context"])
        return forward + backward[::-1] + inputs @ weights["direct"]

    def gradients(
        self, inputs: np.ndarray, mask: np.ndarray, labels: np.ndarray
    ) -> dict:
        """Compute the gradients of the mean cross-entropy using backpropagation through time."""
        weights = self.weights
        size = self.hidden
        cache = []
        d_logits = (
            (_sigmoid(self.logits(inputs, mask, cache)) - labels) * mask / mask.sum()
        )
        stacked_d_logits = _stack_directions(d_logits, d_logits)[..., None]
        stacked_mask = _stack_directions(mask, mask)[..., None]
        grads = {name: np.zeros_like(weights[name]) for name in ("state", "context")}
        d_preactivations = np.empty((*stacked_mask.shape[:3], 4 * size))
        d_state = d_cell = 0.0
        for step in reversed(range(len(inputs))):
            prev_state, prev_cell, gates, candidate, cell_tanh, state = cache[step]
            grads["context"] += (stacked_d_logits[step] * state).sum(axis=1)
            d_state = d_state + stacked_d_logits[step] * weights["context"][:, None]
            d_cell = (
                d_cell + d_state * gates[..., -size:] * (1 - cell_tanh**2)
            ) * stacked_mask[step]
            d_gates = np.dstack(
                [d_cell * candidate, d_cell * prev_cell, d_state * cell_tanh]
            )
            d_preactivations[step, ..., :-size] = d_gates * gates * (1 - gates)
            d_preactivations[step, ..., -size:] = (
                d_cell * gates[..., :size] * (1 - candidate**2)
            )
            grads["state"] += prev_state.swapaxes(1, 2) @ d_preactivations[step]
            d_state = d_preactivations[step] @ weights["state"].swapaxes(1, 2)
            d_cell = d_cell * gates[..., size:-size]
        time_aligned_grads = d_preactivations[:, 0], d_preactivations[::-1, 1]
        d_input_weights = [
            (inputs.swapaxes(1, 2) @ grad).sum(axis=0) for grad in time_aligned_grads
        ]
        return grads | {
            "input": np.stack(d_input_weights),
            "bias": d_preactivations.sum(axis=(0, 2))[:, None],
            "direct": np.einsum("tb,tbf->f", d_logits, inputs),
        }


def pad_sequences(sequences: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Zero-pad sequences into a time-major batch and return it with a mask of the valid steps."""
    lengths = np.array([len(sequence) for sequence in sequences])
    padded = np.zeros((lengths.max(), len(sequences), *sequences[0].shape[1:]))
    for index, sequence in enumerate(sequences):
        padded[: len(sequence), index] = sequence
    return padded, np.arange(len(padded))[:, None] < lengths


def _stack_directions(forward: np.ndarray, backward: np.ndarray) -> np.ndarray:
    return np.stack([forward, backward[::-1]], axis=1)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
