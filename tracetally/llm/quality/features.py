"""Document-level text quality features for any language with whitespace-delimited words."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from tracetally.llm.common.arrays import count_by_row, row_sums, to_utf8_bytes
from tracetally.llm.common.tasks import slice_by_bytes
from tracetally.llm.common.words import split_words

_BYTE_CLASSES = {
    "letter_share": string.ascii_letters.encode() + bytes(range(0x80, 0x100)),
    "capital_share": string.ascii_uppercase.encode(),
    "digit_share": string.digits.encode(),
    "full_stop_share": b".",
    "comma_share": b",;:",
    "exclamation_share": b"!?",
    "markup_share": b"|<>{}[]\\/=_",
    "symbol_share": b"#$%&*+@^~`",
    "line_break_share": b"\n",
}
_WORD_FEATURES = (
    "words",
    "mean_word_bytes",
    "short_word_share",
    "long_word_share",
    "distinct_word_share",
    "word_concentration",
    "stutter_share",
)
FEATURE_NAMES = (*_BYTE_CLASSES, *_WORD_FEATURES)

_BYTE_CLASS_MATRIX = np.array(
    [
        [byte in byte_class for byte_class in _BYTE_CLASSES.values()]
        for byte in range(256)
    ],
    float,
)


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of :data:`FEATURE_NAMES` values per text; all zeros for null or empty text."""
    features = np.zeros((len(texts), len(FEATURE_NAMES)))
    for span in slice_by_bytes(texts):
        features[span] = np.column_stack(
            [_compute_byte_ratios(texts[span]), *_compute_word_features(texts[span])]
        )
    return features


def _compute_byte_ratios(texts: pa.Array) -> np.ndarray:
    counts = np.array(
        [
            np.bincount(np.frombuffer(t, np.uint8), minlength=256)
            for t in to_utf8_bytes(texts)
        ]
    )
    return (
        counts @ _BYTE_CLASS_MATRIX / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    )


def _compute_word_features(texts: pa.Array) -> list[np.ndarray]:
    hashes, lengths, offsets = split_words(texts)
    _, counts, distinct_offsets = count_by_row(hashes, offsets)
    num_words = np.diff(offsets)
    divisor = np.maximum(num_words, 1)
    repeats_previous = np.zeros(len(hashes) + 1, bool)
    repeats_previous[1:-1] = hashes[1:] == hashes[:-1]
    repeats_previous[offsets] = False
    return [
        num_words,
        row_sums(lengths, offsets) / divisor,
        row_sums((lengths == 2) | (lengths == 3), offsets) / divisor,
        row_sums(lengths > 20, offsets) / divisor,
        np.diff(distinct_offsets) / divisor,
        row_sums(counts * (counts - 1), distinct_offsets) / divisor**2,
        row_sums(repeats_previous[:-1], offsets) / divisor,
    ]
