"""Tokenize batches of texts into words represented as 64-bit hashes."""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from tracetally.llm.common.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    to_utf8_bytes,
)

_SPACE = ord(" ")
# Words up to this size are hashed in vectorized 8-byte steps; longer ones are hashed individually.
_SHORT_WORD_BYTES = 32
_BYTE_PREFIX_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def _make_translation_table(separators: str) -> bytes:
    return bytes.maketrans(
        (string.ascii_uppercase + separators).encode(),
        (string.ascii_lowercase + " " * len(separators)).encode(),
    )


WHITESPACE_TABLE = _make_translation_table(string.whitespace)
WHITESPACE_AND_PUNCTUATION_TABLE = _make_translation_table(
    string.whitespace + string.punctuation
)


class Words(NamedTuple):
    """The words of a batch, in order. The words of text ``i`` start at ``offsets[i]``."""

    hashes: np.ndarray
    byte_lengths: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array, translation_table: bytes = WHITESPACE_TABLE) -> Words:
    """Lowercase ASCII letters and split on ASCII separators. A null text has no words."""
    encoded = to_utf8_bytes(texts)
    buffer = b" ".join([b"", *encoded, b" " * 8]).translate(translation_table)
    in_word = np.frombuffer(buffer, np.uint8) != _SPACE
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts = boundaries[0::2] + 1
    lengths = boundaries[1::2] - boundaries[0::2]
    text_starts = lengths_to_offsets([len(text) + 1 for text in encoded])
    return Words(
        _hash_words(buffer, starts, lengths),
        lengths,
        np.searchsorted(starts, text_starts),
    )


def _hash_words(buffer: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    uint64_windows = np.ndarray(len(buffer) - 7, "<u8", buffer, strides=(1,))
    prefixes = uint64_windows[starts] & _BYTE_PREFIX_MASKS.take(lengths, mode="clip")
    hashes = mix64(prefixes + lengths.view(np.uint64) * GOLDEN_GAMMA)
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _SHORT_WORD_BYTES, 8):
        remaining = lengths[pending] - offset
        chunks = uint64_windows[starts[pending] + offset] & _BYTE_PREFIX_MASKS.take(
            remaining, mode="clip"
        )
        hashes[pending] = mix64(hashes[pending] ^ chunks)
        pending = pending[remaining > 8]
    for i in pending:
        hashes[i] = xxhash.xxh3_64_intdigest(buffer[starts[i] : starts[i] + lengths[i]])
    return hashes
