"""Pre-tokenize UTF-8 text into the pieces that byte-level BPE never merges across.

A piece is a contraction, a run of whitespace, or a run of letters, digits or symbols with an
optional leading space. Piece boundaries depend only on a few surrounding bytes, so a whole buffer
can be split with vectorized operations, and a stream can be split with a sliding window.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers.pre_tokenizers import ByteLevel

from tracetally.llm.common.arrays import (
    to_binary_array,
    flatten_list_array,
    concat_ranges,
)

_LETTER, _DIGIT, _SIGN, _BLANK = range(4)
# Suffixes that form a single piece with the preceding apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
# Split rules need at most four characters of context, of up to four bytes each, on either side.
_RULE_CONTEXT_BYTES = 16
_MAX_CACHED_PIECES = 2**20


def is_plain_byte_bpe(definition: dict) -> bool:
    """Return whether a tokenizer only splits like :class:`PreTokenizer` and merges bytes."""
    model = definition["model"]
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        model.get("type") == "BPE"
        and not any(map(model.get, unsupported_options))
        and not definition.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            token.get(option)
            for token in definition.get("added_tokens", ())
            for option in ("single_word", "lstrip", "rstrip")
        )
    )


class PreTokenizer:
    """Finds piece boundaries. Each special token is its own piece and ends the preceding text."""

    def __init__(self, special_tokens: Sequence[bytes]):
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special = (
            re.compile(b"|".join(map(re.escape, longest_first)))
            if special_tokens
            else None
        )
        self.reach = _RULE_CONTEXT_BYTES + max(map(len, special_tokens), default=0)

    def starts(self, data: bytes, text_ends: np.ndarray) -> np.ndarray:
        """Return a mask of piece starts and text ends for positions 0 through ``len(data)``."""
        padded = data + bytes(4)
        byte_values = np.frombuffer(padded, np.uint8)
        is_text_boundary = np.zeros(len(padded), bool)
        is_text_boundary[text_ends] = is_text_boundary[0] = is_text_boundary[
            len(data)
        ] = True
        special_spans = self._special_spans(data, is_text_boundary)
        is_text_boundary[special_spans] = True

        char_classes = _classify_bytes(padded)
        is_start = np.concatenate([[True], char_classes[1:] != char_classes[:-1]])
        # Split the last whitespace character from its run when non-whitespace follows. If it is a
        # space, attach it to the next piece.
        is_last_whitespace = (
            (char_classes[:-1] == _BLANK) & is_start[1:] & ~is_text_boundary[1:]
        )
        is_start[1:] &= ~(is_last_whitespace & (byte_values[:-1] == ord(" ")))
        is_ascii = byte_values[:-1] < 0x80
        is_start[:-1] |= is_last_whitespace & is_ascii
        multibyte_ends = np.flatnonzero(is_last_whitespace & ~is_ascii)
        is_start[
            np.where(
                byte_values[multibyte_ends - 1] >= 0xC0,
                multibyte_ends - 1,
                multibyte_ends - 2,
            )
        ] = True
        is_start |= is_text_boundary

        apostrophes = np.flatnonzero((byte_values == ord("'")) & is_start)
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for offset, byte in enumerate(suffix, 1):
                matches = matches[
                    (byte_values[matches + offset] == byte)
                    & ~is_text_boundary[matches + offset]
                ]
            is_start[matches + 1] = False
            is_start[matches + len(suffix) + 1] = True
        is_start[
            concat_ranges(
                special_spans[:, 0] + 1, special_spans[:, 1] - special_spans[:, 0] - 1
            )
        ] = False
        return is_start[: len(data) + 1]

    def _special_spans(self, data: bytes, is_text_boundary: np.ndarray) -> np.ndarray:
        spans = (
            (match.span() for match in self._special.finditer(data))
            if self._special
            else ()
        )
        valid_spans = [
            (start, stop)
            for start, stop in spans
            if not is_text_boundary[start + 1 : stop].any()
        ]
        return np.array(valid_spans, np.int64).reshape(-1, 2)


class PieceCache:
    """Encodes each distinct piece once, caching the token ids of up to about a million pieces."""

    def __init__(self, encode_fn: Callable[[pa.Array], pa.ListArray]):
        self._encode = encode_fn
        self._pieces = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(
        self, data: bytes, piece_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Split ``data`` at ``piece_offsets`` and return the ids and per-piece token offsets."""
        dict_array = to_binary_array(data, piece_offsets).dictionary_encode()
        distinct_pieces = dict_array.dictionary
        dict_indices = (
            pc.index_in(self._pieces, distinct_pieces).fill_null(-1).to_numpy()
        )
        cache_hits = np.flatnonzero(dict_indices >= 0)
        cache_indices = np.full(len(distinct_pieces), -1)
        cache_indices[dict_indices[cache_hits]] = cache_hits
        new_pieces = distinct_pieces.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._pieces) + np.arange(
            len(new_pieces)
        )
        pieces = pa.concat_arrays([self._pieces, new_pieces])
        ids = pa.concat_arrays([self._ids, self._encode(new_pieces)])
        if (
            len(pieces) <= _MAX_CACHED_PIECES
            and pieces.nbytes <= 32 * _MAX_CACHED_PIECES
        ):
            self._pieces, self._ids = pieces, ids
        return flatten_list_array(ids.take(cache_indices).take(dict_array.indices))


def _classify_bytes(padded: bytes) -> np.ndarray:
    """Return the class of the character that each byte belongs to."""
    byte_values = np.frombuffer(padded, np.uint8)
    char_classes = np.frombuffer(
        bytearray(padded.translate(_build_ascii_class_table())), np.uint8
    )
    lead_indices = np.flatnonzero(byte_values >= 0xC0)
    widths = (
        2 + (byte_values[lead_indices] >= 0xE0) + (byte_values[lead_indices] >= 0xF0)
    )
    code_points = byte_values[lead_indices] & (0x7F >> widths)
    for offset in (1, 2, 3):
        code_points = np.where(
            offset < widths,
            code_points << 6 | byte_values[lead_indices + offset] & 0x3F,
            code_points,
        )
    class_table = np.zeros(code_points.max(initial=0) + 1, np.uint8)
    class_table[code_points] = 1
    distinct_code_points = np.flatnonzero(class_table)
    class_table[distinct_code_points] = [
        _kind(code_point) for code_point in distinct_code_points.tolist()
    ]
    char_classes[concat_ranges(lead_indices, widths)] = np.repeat(
        class_table[code_points], widths
    )
    return char_classes


@cache
def _build_ascii_class_table() -> bytes:
    return bytes(_kind(byte) if byte < 0x80 else _SIGN for byte in range(256))


@cache
def _kind(code_point: int) -> int:
    """Classify a character using ``tokenizers``, whose Unicode version may differ from Python's."""
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    for char_class, example in ((_LETTER, "a"), (_DIGIT, "1"), (_SIGN, "!")):
        if len(pre_tokenizer.pre_tokenize_str(example + chr(code_point))) == 1:
            return char_class
    return _BLANK
