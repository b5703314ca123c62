"""Sequence packing and windowing for the GRU, with the hidden state carried across windows."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np

from tracetally.llm.common.arrays import concat_ranges, row_sums
from tracetally.llm.lm.gru import END_ID, PADDING_ID, Adam, GRUNetwork

_MIN_LANES, _MAX_LANES = 8, 512
# Small inputs use a smaller batch size so that they still get about this many updates.
_TARGET_UPDATES = 128
_SCORING_BATCH_SIZE = 2**13


def train_epoch(
    network: GRUNetwork,
    params: np.ndarray,
    optimiser: Adam,
    ids: np.ndarray,
    window_steps: int,
) -> None:
    """Run one epoch of truncated backpropagation on ``ids``, where each text ends in ``END_ID``."""
    batch_size = int(
        np.clip(len(ids) // (_TARGET_UPDATES * window_steps), _MIN_LANES, _MAX_LANES)
    )
    stream = np.append(ids, np.full(-len(ids) % batch_size, PADDING_ID, ids.dtype))
    inputs, targets = (
        part.reshape(batch_size, -1) for part in (_shift_right(stream), stream)
    )
    state = np.zeros((network.hidden, batch_size), params.dtype)
    for window in _iter_windows(inputs, targets, window_steps):
        gradient, state = network.gradient(params, *window, state)
        optimiser.step(gradient / (batch_size * window_steps))


def text_log_likelihoods(
    network: GRUNetwork, params: np.ndarray, ids: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the natural log probability of each text. Texts are never split across sequences."""
    lengths = np.diff(offsets)
    batch_size = int(np.clip(len(ids) // lengths.max(), 1, _MAX_LANES))
    seq_indices, start_steps = _pack_sequences(lengths, batch_size)
    steps = int((start_steps + lengths).max())
    positions = concat_ranges(seq_indices * steps + start_steps, lengths)
    stream = np.full(batch_size * steps, PADDING_ID, ids.dtype)
    stream[positions] = ids
    inputs, targets = (
        part.reshape(batch_size, -1) for part in (_shift_right(stream), stream)
    )

    state = np.zeros((network.hidden, batch_size), params.dtype)
    scores = []
    for window in _iter_windows(inputs, targets, _SCORING_BATCH_SIZE // batch_size):
        log_probs, state = network.log_likelihoods(params, *window, state)
        scores.append(log_probs.T)
    return row_sums(np.concatenate(scores, axis=1).take(positions), offsets)


def _shift_right(stream: np.ndarray) -> np.ndarray:
    return np.maximum(np.insert(stream[:-1], 0, END_ID), END_ID)


def _iter_windows(
    inputs: np.ndarray, targets: np.ndarray, window_steps: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for start in range(0, inputs.shape[1], window_steps):
        window = slice(start, start + window_steps)
        yield inputs[:, window].T.copy(), targets[:, window].T.copy()


def _pack_sequences(
    lengths: np.ndarray, batch_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sequence index and start step of each text.

    Texts are packed greedily, longest first, into the currently shortest sequence.
    """
    heap = [(0, seq_index) for seq_index in range(batch_size)]
    seq_indices, start_steps = np.empty((2, len(lengths)), np.int64)
    for text_index in np.argsort(-lengths, kind="stable"):
        start_steps[text_index], seq_indices[text_index] = start, seq_index = heap[0]
        heapq.heapreplace(heap, (start + int(lengths[text_index]), seq_index))
    return seq_indices, start_steps
