"""Streaming BPE encoder (bytes to token ids) and decoder (token ids to text) with bounded state."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from tracetally.llm.tokens.merges import MergeList
from tracetally.llm.tokens.pieces import PieceCache, PreTokenizer


class Encoder:
    """Encodes a stream of UTF-8 texts, split into blocks at arbitrary positions, into token ids.

    A token is emitted as soon as it is stable: when its piece has ended, or when the merge list's
    lookahead has been read past it. The buffer stays bounded even for an arbitrarily long word.
    """

    def __init__(self, merges: MergeList):
        self._merges = merges
        self._splitter = PreTokenizer(list(merges.specials))
        self._memo = PieceCache(merges.encode_pieces)
        # The leading bytes of the tail are already encoded and only serve as pre-tokenizer context.
        self._tail, self._context = b"", 0

    @property
    def held_bytes(self) -> int:
        """The number of bytes buffered for the next block."""
        return len(self._tail)

    def feed(
        self, block: bytes, text_ends: Sequence[int] = ()
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode a block in which texts end at the ascending byte offsets ``text_ends``.

        Returns the ids that have become stable, and how many of them precede each text's end.
        """
        window = self._tail + block
        context_size = self._splitter.reach
        end_offsets = np.asarray(text_ends, np.int64) + len(self._tail)
        last_end = int(end_offsets.max(initial=0))
        stable_end = max(len(window) - context_size, last_end, self._context)
        is_start = self._splitter.starts(window, end_offsets)[
            self._context : stable_end + 1
        ]
        is_start[0] = True
        piece_offsets = np.flatnonzero(is_start) + self._context
        ids, token_offsets = self._memo.encode(window, piece_offsets)

        consumed = int(piece_offsets[-1])
        if stable_end - consumed > context_size:
            prefix_ids, prefix_length = self._merges.stable_prefix(
                window[consumed:stable_end]
            )
            ids = np.concatenate([ids, np.array(prefix_ids, np.int32)])
            consumed = consumed + prefix_length
        tail_start = max(consumed - context_size, last_end)
        self._tail, self._context = window[tail_start:], consumed - tail_start
        return ids, token_offsets[np.searchsorted(piece_offsets, end_offsets)]


class Decoder:
    """Decodes a stream of token ids into text, buffering only an incomplete UTF-8 sequence."""

    def __init__(self, merges: MergeList):
        self._spellings = pa.array([*merges.spellings, b""], pa.large_binary())
        self._unfinished = b""

    def spell(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """Return the bytes of ``ids`` and per-token offsets. Unknown ids map to empty bytes."""
        unknown_id = len(self._spellings) - 1
        token_bytes = self._spellings.take(
            np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
        )
        _, offsets, data = token_bytes.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(ids) + 1)
        return data[: offsets[-1]].to_pybytes(), offsets

    def feed(self, ids: Sequence[int], final: bool = False) -> str:
        """Decode ``ids`` and return the completed characters. ``final`` flushes the buffer."""
        return self.feed_bytes(self.spell(np.asarray(ids, np.int64))[0], final)

    def feed_bytes(self, data: bytes, final: bool = False) -> str:
        """Decode ``data`` and return the completed characters. Invalid UTF-8 becomes U+FFFD."""
        data = self._unfinished + data
        complete_end = (
            len(data) if final else len(data) - _count_incomplete_bytes(data[-3:])
        )
        self._unfinished = data[complete_end:]
        return data[:complete_end].decode(errors="replace")


def _count_incomplete_bytes(suffix: bytes) -> int:
    """Return the number of trailing bytes that form an incomplete UTF-8 sequence."""
    buffered = remaining = 0
    for byte in suffix:
        if remaining and 0x80 <= byte <= 0xBF:
            buffered, remaining = buffered + 1, remaining - 1
        elif 0xC2 <= byte <= 0xF4:
            buffered = 1
            remaining = 1 + (byte >= 0xE0) + (byte >= 0xF0)
        else:
            remaining = 0
    return buffered if remaining else 0
