"""A bidirectional GRU that classifies every byte in a window of text.

See Cho et al., 2014, for the cell, and Kocmi and Bojar, 2017, for its use in language
identification. Windows are passed as ``tokens`` of shape (position, window). Gates are stacked as
reset, update and candidate (``_PROPOSAL``), and both directions share the same array operations.
"""

from collections.abc import Iterator

import numpy as np

from kerbside.llm.arrays import optimise_with_adam, expand_ranges, sigmoid

WINDOW_BYTES = 64
PADDING = 256
_VOCAB_SIZE = PADDING + 1
_RESET, _UPDATE, _PROPOSAL = range(3)
_ROW_OFFSETS = _VOCAB_SIZE * np.arange(6).reshape(3, 2, 1)
_TRAINING_BATCH_SIZE = 96
_LEARNING_RATE = 0.03
# Large enough to amortise NumPy call overhead, small enough to fit in a core's cache.
_INFERENCE_BATCH_SIZE = 1024


def extract_windows(
    data: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Return the token windows beginning at ``starts``, padded from ``stops`` onwards."""
    positions = starts + np.arange(WINDOW_BYTES)[:, None]
    return np.where(
        positions < stops, data.take(positions, mode="clip").astype(np.intp), PADDING
    )


class ByteGru:
    """A byte-level bidirectional GRU classifier with randomly initialised weights."""

    def __init__(self, classes: int, hidden: int, random: np.random.Generator):
        def init_weights(std: float, *shape: int) -> np.ndarray:
            return random.normal(0, std, shape).astype(np.float32)

        self.inputs = init_weights(0.3, 3, 2, _VOCAB_SIZE, hidden)
        # Padding forces the update gate to zero, so it changes no state and gets no gradient.
        self.inputs[_UPDATE, :, PADDING] = -1e4
        self.recurrent = init_weights(0.5 / hidden**0.5, 3, 2, hidden, hidden)
        self.outputs = init_weights(0.1, 2, classes, hidden)
        self.bias = np.zeros((classes, 1), np.float32)

    def parameters(self) -> list[np.ndarray]:
        """Return the trainable parameters, in the same order as ``gradients``."""
        return [self.inputs, self.recurrent, self.outputs, self.bias]

    def label_positions(self, tokens: np.ndarray) -> np.ndarray:
        """Return probabilities of shape (position, class, window), zeroed at padded positions."""
        scores = np.stack(
            [self.outputs @ state.mT for state, *_ in self._steps(tokens)]
        )
        return self._probabilities(scores) * (tokens != PADDING)[:, None]

    def label_texts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the mean per-byte class probabilities for each text delimited by ``offsets``."""
        lengths = np.diff(offsets)
        text_indices, window_indices = expand_ranges(0, -(-lengths // WINDOW_BYTES))
        totals = np.zeros((len(lengths), len(self.bias)))
        for batch_start in range(0, len(text_indices), _INFERENCE_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _INFERENCE_BATCH_SIZE)
            starts = offsets[text_indices[batch]] + WINDOW_BYTES * window_indices[batch]
            tokens = extract_windows(data, starts, offsets[text_indices[batch] + 1])
            np.add.at(
                totals, text_indices[batch], self.label_positions(tokens).sum(axis=0).T
            )
        return totals / np.maximum(lengths, 1)[:, None]

    def fit(
        self,
        tokens: np.ndarray,
        labels: np.ndarray,
        steps: int,
        random: np.random.Generator,
    ) -> None:
        """Train on random minibatches, using each window's label as the target for all its bytes."""

        def compute_batch_gradients() -> list[np.ndarray]:
            batch = random.integers(len(labels), size=_TRAINING_BATCH_SIZE)
            return self.gradients(tokens[:, batch], labels[batch])

        optimise_with_adam(
            self.parameters(), compute_batch_gradients, steps, _LEARNING_RATE
        )

    def gradients(self, tokens: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute gradients of the mean per-byte cross-entropy by backpropagation through time."""
        states, gates, hidden_projs, candidates = zip(*self._steps(tokens))
        states = np.stack(states)
        prev_states = np.concatenate([np.zeros_like(states[:1]), states[:-1]])
        valid_mask = tokens != PADDING
        grad_logits = self._probabilities(self.outputs @ states.mT)
        grad_logits[:, labels, np.arange(len(labels))] -= 1
        grad_logits *= valid_mask[:, None] / valid_mask.sum()
        grad_scores = np.stack([grad_logits, grad_logits[::-1]], axis=1)
        grad_from_outputs = grad_scores.mT @ self.outputs

        grad_input_projs = np.empty((len(tokens), 3, *states.shape[1:]), states.dtype)
        grad_recurrent = np.zeros_like(self.recurrent)
        grad_state = np.zeros_like(states[0])
        for step in reversed(range(len(tokens))):
            (reset, update), candidate, grad_input_proj = (
                gates[step],
                candidates[step],
                grad_input_projs[step],
            )
            grad_state += grad_from_outputs[step]
            grad_input_proj[_PROPOSAL] = grad_state * update * (1 - candidate**2)
            grad_input_proj[_UPDATE] = (
                grad_state * (candidate - prev_states[step]) * update * (1 - update)
            )
            grad_input_proj[_RESET] = (
                grad_input_proj[_PROPOSAL] * hidden_projs[step] * reset * (1 - reset)
            )
            grad_hidden_proj = grad_input_proj.copy()
            grad_hidden_proj[_PROPOSAL] *= reset
            grad_recurrent += prev_states[step].mT @ grad_hidden_proj
            grad_state = grad_state * (1 - update) + (
                grad_hidden_proj @ self.recurrent.mT
            ).sum(axis=0)

        hidden = states.shape[-1]
        flat_indices = self._input_rows(tokens)[..., None] * hidden + np.arange(hidden)
        grad_inputs = np.bincount(
            flat_indices.ravel(), grad_input_projs.ravel(), self.inputs.size
        )
        grad_outputs = (grad_scores @ states).sum(axis=0)
        grad_bias = grad_logits.sum(axis=(0, 2))[:, None]
        return [
            grad_inputs.reshape(self.inputs.shape),
            grad_recurrent,
            grad_outputs,
            grad_bias,
        ]

    def _steps(self, tokens: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield (hidden state, gates, candidate's recurrent term, candidate) for each time step."""
        embeddings = self.inputs.reshape(-1, self.inputs.shape[-1])
        state = np.zeros((2, tokens.shape[1], embeddings.shape[1]), embeddings.dtype)
        for rows in self._input_rows(tokens):
            input_proj = embeddings.take(rows, axis=0)
            hidden_proj = state @ self.recurrent
            gates = input_proj[:_PROPOSAL]
            candidate = input_proj[_PROPOSAL]
            gates += hidden_proj[:_PROPOSAL]
            sigmoid(gates, out=gates)
            delta = gates[_RESET] * hidden_proj[_PROPOSAL]
            candidate += delta
            np.subtract(np.tanh(candidate, out=candidate), state, out=delta)
            delta *= gates[_UPDATE]
            state = np.add(state, delta, out=delta)
            yield state, gates, hidden_proj[_PROPOSAL], candidate

    def _input_rows(self, tokens: np.ndarray) -> np.ndarray:
        """Return the input weight row index for each step, gate, direction and window."""
        return np.stack([tokens, tokens[::-1]], axis=1)[:, None] + _ROW_OFFSETS

    def _probabilities(self, scores: np.ndarray) -> np.ndarray:
        """Sum the forward and backward scores at each position, add the bias and apply softmax."""
        logits = scores[:, 0] + scores[::-1, 1] + self.bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)
