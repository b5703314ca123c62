"""Encode batches of texts with the ``tokenizers`` library."""

from __future__ import annotations

import json
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tracetally.llm.common.arrays import (
    flatten_list_array,
    to_list_array,
    lengths_to_offsets,
    to_utf8_bytes,
)
from tracetally.llm.common.tasks import slice_by_bytes
from tracetally.llm.tokens.pieces import PieceCache, PreTokenizer, is_plain_byte_bpe

# Limit memory use: the library holds about 100 bytes per token in each call.
_BYTES_PER_CALL = 2**15
# Pieces are batched into strings, each piece terminated by a byte that appears in no merge.
_SEPARATOR = b"\0"
_PIECES_PER_STRING = 32


class LibraryEncoder:
    """Batch ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    A byte-level tokenizer encodes the pieces of a text independently, so pieces are deduplicated
    before encoding. Other tokenizers receive whole texts.
    """

    def __init__(self, definition_json: str):
        self._tokenizer, self._splitter, self._separator_id = _load(definition_json)
        self._memo = PieceCache(self._encode_pieces)

    def id_limit(self) -> int:
        """Return the largest token id plus one."""
        return max(self._tokenizer.get_vocab().values()) + 1

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text offsets. Null texts are treated as empty."""
        if not self._splitter:
            return flatten_list_array(self._encode_each(texts.fill_null("")))
        utf8_texts = to_utf8_bytes(texts)
        data = b"".join(utf8_texts)
        text_offsets = lengths_to_offsets([len(text) for text in utf8_texts])
        piece_offsets = np.flatnonzero(self._splitter.starts(data, text_offsets))
        ids, token_offsets = self._memo.encode(data, piece_offsets)
        return ids, token_offsets[np.searchsorted(piece_offsets, text_offsets)]

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        piece_bytes = to_utf8_bytes(pieces)
        chunk_starts = range(0, len(piece_bytes), _PIECES_PER_STRING)
        strings = [
            _SEPARATOR.join([*piece_bytes[i : i + _PIECES_PER_STRING], b""])
            for i in chunk_starts
        ]
        ids, _ = flatten_list_array(
            self._encode_each(pa.array(strings, pa.large_binary()))
        )
        # A piece may itself contain separator bytes; skip those to find its terminator.
        separator_counts = pc.count_substring(pieces, _SEPARATOR).to_numpy()
        terminator_indices = np.flatnonzero(ids == self._separator_id)[
            np.cumsum(separator_counts + 1) - 1
        ]
        return to_list_array(
            np.delete(ids, terminator_indices),
            lengths_to_offsets(np.diff(terminator_indices, prepend=-1) - 1),
        )

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        chunks = [pa.array([], pa.list_(pa.int32()))]
        strings = texts.cast(pa.large_string())
        for row_slice in slice_by_bytes(strings, _BYTES_PER_CALL):
            encodings = self._tokenizer.encode_batch_fast(
                strings[row_slice].to_numpy(zero_copy_only=False).tolist(),
                add_special_tokens=False,
            )
            id_lists = [encoding.ids for encoding in encodings]
            ids = np.fromiter(chain.from_iterable(id_lists), np.int32)
            chunks.append(
                to_list_array(ids, lengths_to_offsets(list(map(len, id_lists))))
            )
        return pa.concat_arrays(chunks)


@lru_cache(maxsize=1)
def _load(definition_json: str) -> tuple[Tokenizer, PreTokenizer | None, int | None]:
    tokenizer = Tokenizer.from_str(definition_json)
    definition = json.loads(definition_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if not is_plain_byte_bpe(definition):
        return tokenizer, None, None
    separator = tokenizer.encode(_SEPARATOR.decode(), add_special_tokens=False)
    if sum(separator.tokens[0] in token for token in definition["model"]["vocab"]) > 1:
        return tokenizer, None, None
    tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
    special_tokens = [
        token["content"].encode() for token in definition.get("added_tokens", ())
    ]
    return tokenizer, PreTokenizer(special_tokens), separator.ids[0]
