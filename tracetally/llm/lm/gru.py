"""A NumPy gated recurrent unit (GRU) network over token ids, with a class-factored softmax.

Batches have shape ``(steps, batch_size)``, and each column is a sequence of concatenated texts.
The hidden state is reset whenever the input is :data:`END_ID`.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from tracetally.llm.common.arrays import lengths_to_offsets, offsets_to_row_indices

END_ID = 0
# Padding targets are excluded from both training and scoring.
PADDING_ID = -1


class Weights(NamedTuple):
    """Views into one flat vector. Gate rows are in the order reset, update, candidate."""

    embedding: np.ndarray
    from_input: np.ndarray
    from_state: np.ndarray
    gate_bias: np.ndarray
    # The output layers store their bias in the last column.
    to_class: np.ndarray
    to_token: np.ndarray


class _ForwardCache(NamedTuple):
    """Activations cached for the backward pass; arrays are ``(steps, features, batch_size)``."""

    embedded: np.ndarray
    carried: np.ndarray
    before: np.ndarray
    recurrent: np.ndarray
    gates: np.ndarray
    after: np.ndarray


@dataclass(frozen=True)
class GRUNetwork:
    """The model architecture. Class ``c`` covers ids from ``class_starts[c]`` to the next start."""

    class_starts: np.ndarray
    hidden: int

    @cached_property
    def _class_of(self) -> np.ndarray:
        """The class of each id, followed by one past the last class for :data:`PADDING_ID`."""
        return np.append(
            offsets_to_row_indices(self.class_starts), len(self.class_starts) - 1
        ).astype(np.uint16)

    @cached_property
    def _shapes(self) -> list[tuple[int, int]]:
        size = self.hidden
        vocab_size = self.class_starts[-1]
        num_classes = len(self.class_starts) - 1
        gate_shapes = [(3 * size, size), (3 * size, size), (3 * size, 1)]
        return [
            (vocab_size, size),
            *gate_shapes,
            (num_classes, size + 1),
            (vocab_size, size + 1),
        ]

    def weights(self, flat: np.ndarray) -> Weights:
        """Split a flat parameter or gradient vector into named views."""
        parts = np.split(
            flat, np.cumsum([rows * columns for rows, columns in self._shapes])[:-1]
        )
        return Weights(
            *(part.reshape(shape) for part, shape in zip(parts, self._shapes))
        )

    def initial(self, counts: np.ndarray, seed: int = 0) -> np.ndarray:
        """Return initial parameters that give each id a probability proportional to ``counts``."""
        num_params = sum(rows * columns for rows, columns in self._shapes)
        params = (
            np.random.default_rng(seed)
            .normal(0, self.hidden**-0.5, num_params)
            .astype(np.float32)
        )
        weights = self.weights(params)
        weights.gate_bias[...] = weights.to_class[...] = weights.to_token[...] = 0
        # Spread the update gate biases so that memory spans range from one token to a few dozen.
        weights.gate_bias[self.hidden : 2 * self.hidden, 0] = np.linspace(
            -1, 3, self.hidden
        )
        class_counts = np.add.reduceat(counts, self.class_starts[:-1])
        weights.to_class[:, -1] = np.log(class_counts / class_counts.sum())
        weights.to_token[:, -1] = np.log(counts / class_counts[self._class_of[:-1]])
        return params

    def log_likelihoods(
        self,
        params: np.ndarray,
        inputs: np.ndarray,
        targets: np.ndarray,
        state: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the natural log probability of each target in a window, and the final state."""
        weights = self.weights(params)
        states = self._forward(weights, inputs, state).after
        return self._predict(weights, states, targets, None)[0], states[-1]

    def gradient(
        self,
        params: np.ndarray,
        inputs: np.ndarray,
        targets: np.ndarray,
        state: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the summed loss gradient, truncated at the window start, and the final state."""
        gradient = np.zeros_like(params)
        weights = self.weights(params)
        grads = self.weights(gradient)
        cache = self._forward(weights, inputs, state)
        _, state_grads = self._predict(weights, cache.after, targets, grads)
        self._backward(weights, inputs, cache, state_grads, grads)
        return gradient, cache.after[-1]

    def _forward(
        self, weights: Weights, inputs: np.ndarray, state: np.ndarray
    ) -> _ForwardCache:
        size = self.hidden
        embedded = weights.embedding.take(inputs, axis=0).transpose(0, 2, 1)
        gates = weights.from_input @ embedded
        gates += weights.gate_bias
        state_masks = (inputs != END_ID).astype(gates.dtype)
        prev_states, new_states = np.empty((2, *embedded.shape), gates.dtype)
        state_projs = np.empty_like(gates)
        for gate, mask, h_prev, h_new, h_proj in zip(
            gates, state_masks, prev_states, new_states, state_projs
        ):
            np.multiply(state, mask, out=h_prev)
            np.matmul(weights.from_state, h_prev, out=h_proj)
            reset_update = gate[: 2 * size]
            candidate = gate[2 * size :]
            reset_update += h_proj[: 2 * size]
            _sigmoid_in_place(reset_update)
            candidate += gate[:size] * h_proj[2 * size :]
            np.tanh(candidate, out=candidate)
            np.subtract(h_prev, candidate, out=h_new)
            h_new *= gate[size : 2 * size]
            h_new += candidate
            state = h_new
        return _ForwardCache(
            embedded, state_masks, prev_states, state_projs, gates, new_states
        )

    def _predict(
        self,
        weights: Weights,
        states: np.ndarray,
        targets: np.ndarray,
        grads: Weights | None,
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return log P(class) + log P(token | class), and state gradients if ``grads`` is given."""
        steps, size, batch_size = states.shape
        classes = self._class_of[targets.ravel()]
        class_offsets = lengths_to_offsets(
            np.bincount(classes, minlength=len(self.class_starts))
        )[:-1].tolist()
        order = np.argsort(classes, kind="stable")[: class_offsets[-1]]
        features = np.ones((steps, batch_size, size + 1), states.dtype)
        features[:, :, :size] = states.transpose(0, 2, 1)
        features = features.reshape(-1, size + 1).take(order, axis=0)
        classes = classes[order]
        indices_in_class = targets.take(order) - self.class_starts[classes]

        layers = [("to_class", slice(None), slice(None), classes)]
        for ids, rows in zip(
            pairwise(self.class_starts.tolist()), pairwise(class_offsets)
        ):
            if ids[1] - ids[0] > 1 and rows[1] > rows[0]:
                layers.append(
                    (
                        "to_token",
                        slice(*ids),
                        slice(*rows),
                        indices_in_class[slice(*rows)],
                    )
                )
        likelihoods = np.ones(len(order))
        feature_grads = np.zeros_like(features)
        for name, ids, rows, labels in layers:
            layer = getattr(weights, name)[ids]
            probs = _softmax(layer @ features[rows].T)
            label_indices = labels.astype(np.int64) * len(labels) + np.arange(
                len(labels)
            )
            likelihoods[rows] *= probs.take(label_indices)
            if grads:
                probs.ravel()[label_indices] -= 1
                getattr(grads, name)[ids] = probs @ features[rows]
                feature_grads[rows] += probs.T @ layer

        log_probs = np.zeros(steps * batch_size)
        log_probs[order] = np.log(np.maximum(likelihoods, np.finfo(np.float32).tiny))
        if not grads:
            return log_probs.reshape(steps, batch_size), None
        state_grads = np.zeros((steps * batch_size, size + 1), states.dtype)
        state_grads[order] = feature_grads
        state_grads = state_grads.reshape(steps, batch_size, -1)[:, :, :size].transpose(
            0, 2, 1
        )
        return log_probs.reshape(steps, batch_size), np.ascontiguousarray(state_grads)

    def _backward(
        self,
        weights: Weights,
        inputs: np.ndarray,
        cache: _ForwardCache,
        state_grads: np.ndarray,
        grads: Weights,
    ) -> None:
        size, batch_size = self.hidden, inputs.shape[1]
        embedded_grads = np.empty((size, *inputs.shape), state_grads.dtype)
        d_gates = np.empty((3 * size, batch_size), state_grads.dtype)
        d_reset, d_update, d_candidate = d_gates.reshape(3, size, batch_size)
        ones = np.ones((batch_size, 1), state_grads.dtype)
        d_next = 0
        for step in reversed(range(len(inputs))):
            reset, update, candidate = cache.gates[step].reshape(3, size, batch_size)
            d_state = state_grads[step] + d_next
            d_prev_direct = d_state * update
            d_candidate_out = d_state - d_prev_direct
            np.multiply(d_candidate_out, 1 - candidate * candidate, out=d_candidate)
            np.multiply(d_candidate_out, cache.after[step] - candidate, out=d_update)
            d_recurrent = d_candidate * reset
            np.multiply(
                d_recurrent * cache.recurrent[step, 2 * size :], 1 - reset, out=d_reset
            )

            grads.gate_bias[...] += d_gates @ ones
            grads.from_input[...] += d_gates @ cache.embedded[step].T
            embedded_grads[:, step] = weights.from_input.T @ d_gates
            d_candidate[...] = d_recurrent
            grads.from_state[...] += d_gates @ cache.before[step].T
            d_next = (d_prev_direct + weights.from_state.T @ d_gates) * cache.carried[
                step
            ]
        ids = inputs.astype(np.intp).ravel()
        for column, column_grads in zip(grads.embedding.T, embedded_grads):
            column[...] = np.bincount(ids, column_grads.ravel(), len(column))


class Adam:
    """The Adam optimiser (Kingma and Ba, 2015). Updates a flat parameter vector in place."""

    _MOMENTUM, _MEMORY, _FLOOR = 0.9, 0.99, 1e-10

    def __init__(self, params: np.ndarray, learning_rate: float):
        self._flat = params
        self._rate = learning_rate
        self._steps = 0
        self._mean = np.zeros_like(params)
        self._square = np.zeros_like(params)

    def step(self, gradient: np.ndarray) -> None:
        """Apply one update from a mean gradient, after clipping its L2 norm to 1."""
        # The epsilon terms keep unused entries from decaying into slow denormal numbers.
        gradient = gradient / max(1.0, float(np.linalg.norm(gradient))) + 1e-15
        self._steps += 1
        self._mean += (1 - self._MOMENTUM) * (gradient - self._mean)
        self._square += (1 - self._MEMORY) * (
            gradient * gradient + self._FLOOR - self._square
        )
        bias_correction = (1 - self._MEMORY**self._steps) ** 0.5 / (
            1 - self._MOMENTUM**self._steps
        )
        self._flat -= self._rate * bias_correction * self._mean / np.sqrt(self._square)


def _sigmoid_in_place(values: np.ndarray) -> None:
    np.negative(values, out=values)
    with np.errstate(over="ignore"):
        np.exp(values, out=values)
    values += 1
    np.reciprocal(values, out=values)


def _softmax(logits: np.ndarray) -> np.ndarray:
    logits -= logits.max(axis=0)
    np.exp(logits, out=logits)
    logits *= 1 / logits.sum(axis=0)
    return logits
