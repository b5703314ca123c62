"""Apply the merge rules of a byte-level BPE tokenizer and compute their lookahead bound."""

from __future__ import annotations

import heapq
import json
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tracetally.llm.common.arrays import (
    to_list_array,
    lengths_to_offsets,
    to_utf8_bytes,
)
from tracetally.llm.tokens.pieces import is_plain_byte_bpe

# Pieces up to this many bytes use vectorized merging; longer ones use a sliding window.
_SHORT_PIECE = 48
_MIN_WINDOW_STEP = 4096


class MergeList:
    """The vocabulary and merge rules parsed from a ``tokenizers`` JSON definition.

    ``spellings`` maps each token id to its bytes. ``lookahead`` is the number of bytes that must
    follow a token to guarantee that further input cannot change it.
    """

    def __init__(self, definition_json: str):
        definition = json.loads(definition_json)
        model = definition["model"]
        if not is_plain_byte_bpe(definition):
            raise ValueError("the tokenizer is not a plain byte-level BPE")
        vocab = model["vocab"]
        alphabet = _build_byte_alphabet()
        added_tokens = definition.get("added_tokens", ())
        self.specials = {
            token["content"].encode(): token["id"] for token in added_tokens
        }
        char_to_byte = {ord(char): byte for byte, char in enumerate(alphabet)}
        id_to_bytes = {token_id: text for text, token_id in self.specials.items()}
        for token, token_id in vocab.items():
            if token_id not in id_to_bytes:
                id_to_bytes[token_id] = token.translate(char_to_byte).encode("latin-1")
        self.spellings = [
            id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)
        ]

        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merges = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        self._byte_ids = np.array([vocab[char] for char in alphabet], np.int32)
        self.lookahead = self._sufficient_lookahead(merges)
        left_ids, right_ids, self._results = np.array(merges, np.int32).reshape(-1, 3).T
        self._pairs = pd.Index(_pair_keys(left_ids, right_ids))
        self._rank_of = {
            (left, right): rank for rank, (left, right, _) in enumerate(merges)
        }

    def _sufficient_lookahead(self, merges: list[tuple[int, int, int]]) -> int:
        """Return an upper bound on the trailing bytes whose tokens can change if text is appended.

        Consider applying the merges in order to a text and to an extension of it. Their tokens
        match up to a boundary, initially the end of the shorter text. A merge moves the boundary
        back, by the length of its left token, only if its right token is at the boundary.
        ``depth`` is the maximum distance from the end at which each token can be at the boundary.
        This refines the chain length of Berglund and van der Merwe (NCMA 2023).
        """
        depth = dict.fromkeys(self._byte_ids.tolist(), 0)
        for left, right, merged in merges:
            if left not in depth or right not in depth or merged in depth:
                raise ValueError(
                    "each merge must make a new token from tokens made before it"
                )
            depth[merged] = depth[left] = max(
                depth[left], depth[right] + len(self.spellings[left])
            )
        return max(depth.values())

    def encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """Return the token ids of each complete piece."""
        piece_bytes = to_utf8_bytes(pieces)
        lengths = pc.binary_length(pieces).to_numpy()
        offsets = lengths_to_offsets(lengths)
        is_special = pc.is_in(pieces, pa.array(self.specials, pieces.type))
        needs_fallback = (lengths > _SHORT_PIECE) | is_special.to_numpy(
            zero_copy_only=False
        )
        byte_ids = self._byte_ids[np.frombuffer(b"".join(piece_bytes), np.uint8)]
        padded_ids = self._merge_side_by_side(
            byte_ids, offsets[:-1][~needs_fallback], lengths[~needs_fallback]
        )
        for row in np.flatnonzero(needs_fallback):
            ids = self._encode_alone(piece_bytes[row])
            padded_ids[offsets[row] : offsets[row] + len(ids)] = ids
        valid_indices = np.flatnonzero(padded_ids >= 0)
        return to_list_array(
            padded_ids[valid_indices], np.searchsorted(valid_indices, offsets)
        )

    def stable_prefix(self, piece: bytes) -> tuple[list[int], int]:
        """Return the leading ids of ``piece`` that more input cannot change, and the bytes consumed.

        Uses a sliding window, emitting tokens that end at least ``lookahead`` bytes before its end.
        """
        ids, consumed = [], 0
        window_size = self.lookahead + max(4 * self.lookahead, _MIN_WINDOW_STEP)
        while len(piece) - consumed > self.lookahead:
            window = piece[consumed : consumed + window_size]
            window_start = consumed
            for token_id in self.merge(window):
                if (
                    consumed + len(self.spellings[token_id])
                    > window_start + len(window) - self.lookahead
                ):
                    break
                ids.append(token_id)
                consumed += len(self.spellings[token_id])
            if consumed == window_start or len(window) < window_size:
                break
        return ids, consumed

    def merge(self, piece: bytes) -> list[int]:
        """Apply the merges to the bytes of ``piece``, lowest rank first and leftmost on ties."""
        tokens = [*self._byte_ids[np.frombuffer(piece, np.uint8)].tolist(), None]
        prev_pos = list(range(-1, len(piece)))
        next_pos = list(range(1, len(piece) + 2))
        ranks = self._rank_of
        heap = [
            (ranks[pair], pos)
            for pos, pair in enumerate(pairwise(tokens))
            if pair in ranks
        ]
        heapq.heapify(heap)
        while heap:
            rank, pos = heapq.heappop(heap)
            right_pos = next_pos[pos]
            if ranks.get((tokens[pos], tokens[right_pos])) != rank:
                continue
            tokens[pos], tokens[right_pos] = int(self._results[rank]), None
            next_pos[pos] = next_pos[right_pos]
            prev_pos[next_pos[pos]] = pos
            for left, right in ((prev_pos[pos], pos), (pos, next_pos[pos])):
                if (pair := (tokens[left], tokens[right])) in ranks:
                    heapq.heappush(heap, (ranks[pair], left))
        return [token for token in tokens if token is not None]

    def _encode_alone(self, piece: bytes) -> list[int]:
        if piece in self.specials:
            return [self.specials[piece]]
        ids, consumed = self.stable_prefix(piece)
        return ids + self.merge(piece[consumed:])

    def _merge_side_by_side(
        self, byte_ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return a flat array of each piece's token ids, right-padded with -1 to its byte length.

        Merging is vectorized, starting with a matrix of the longest pieces. Each step applies one
        merge per row, shortening the rows by one token, then appends the pieces of that length.
        """
        padded_ids = np.full(len(byte_ids), -1, np.int32)
        max_length = int(lengths.max(initial=1))
        row_starts = np.empty(0, np.int64)
        tokens = np.empty((0, max_length), np.int32)
        ranks = np.empty((0, max_length - 1), np.uint32)
        for width in range(max_length, 0, -1):
            new_starts = starts[lengths == width]
            new_tokens = byte_ids[new_starts[:, None] + np.arange(width)]
            row_starts = np.concatenate([row_starts, new_starts])
            tokens = np.concatenate([tokens, new_tokens])
            if width == 1:
                padded_ids[row_starts] = tokens[:, 0]
                break
            ranks = np.concatenate(
                [ranks, self._ranks(new_tokens[:, :-1], new_tokens[:, 1:])]
            )
            merge_pos = ranks.argmin(axis=1)
            can_merge = ranks[np.arange(len(merge_pos)), merge_pos] < len(self._results)
            padded_ids[row_starts[~can_merge, None] + np.arange(width)] = tokens[
                ~can_merge
            ]
            row_starts = row_starts[can_merge]
            tokens, ranks = self._merge_at(
                tokens[can_merge], ranks[can_merge], merge_pos[can_merge]
            )
        return padded_ids

    def _merge_at(
        self, tokens: np.ndarray, ranks: np.ndarray, merge_pos: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge one pair per row and update the ranks of only the two affected pairs."""
        rows = np.arange(len(merge_pos))
        width = tokens.shape[1] - 1
        merged_ids = self._results[ranks[rows, merge_pos]]
        is_before_merge = np.arange(width) < merge_pos[:, None]
        tokens = np.where(is_before_merge, tokens[:, :-1], tokens[:, 1:])
        ranks = np.where(is_before_merge[:, :-1], ranks[:, :-1], ranks[:, 1:])
        tokens[rows, merge_pos] = merged_ids
        for pair_pos in (merge_pos - 1, merge_pos):
            in_bounds = (pair_pos >= 0) & (pair_pos < width - 1)
            row, left = rows[in_bounds], pair_pos[in_bounds]
            ranks[row, left] = self._ranks(tokens[row, left], tokens[row, left + 1])
        return tokens, ranks

    def _ranks(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair, or the maximum uint32 value if it has no merge."""
        ranks = self._pairs.get_indexer(_pair_keys(left_ids, right_ids).ravel())
        return ranks.astype(np.uint32).reshape(left_ids.shape)


def _pair_keys(left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
    return left_ids.astype(np.int64) * (2**31 + 1_000_003) + right_ids


def _build_byte_alphabet() -> list[str]:
    """Return the vocabulary character for each byte. Visible characters map to themselves."""
    substitutes = iter(range(256, 512))
    is_visible = [chr(byte).isprintable() and byte != ord(" ") for byte in range(256)]
    return [chr(byte if is_visible[byte] else next(substitutes)) for byte in range(256)]
