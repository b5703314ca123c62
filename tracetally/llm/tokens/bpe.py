"""Encode documents to byte-level BPE token ids and decode them, without a shuffle."""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_compact, col

from tracetally.llm.common.arrays import (
    flatten_list_array,
    to_list_array,
    lengths_to_offsets,
    spans,
    to_utf8_bytes,
)
from tracetally.llm.common.documents import select_id_and_text
from tracetally.llm.common.tasks import Batches, rebatch_by_bytes, map_batches
from tracetally.llm.tokens.merges import MergeList
from tracetally.llm.tokens.transducers import Decoder, Encoder

BLOCK_BYTES = 2 * 2**20
_BLOCK_IDS = 2**19


def resolve_tokenizer_path(
    name: str = "byte_bpe_50k.json", folder: str | None = None
) -> Path:
    """Return the path of a ``tokenizers`` file in ``folder`` (default: ``$TOKENIZER_DIR``)."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def encode_documents(
    docs: DataFrame,
    tokenizer_path: Path,
    with_decoded: bool = False,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id`` and the token ``ids`` of each full text, matching ``tokenizers`` output.

    No special tokens are added, but any that appear literally in a text are encoded. Each partition
    streams through one encoder in blocks of ``block_bytes``, so working memory does not grow with
    text or word length. ``with_decoded`` adds a ``decoded`` column with the round-tripped text.
    The tokenizer file is read on the driver and sent to the executors.

    Null or empty text produces no token ids. Rows with a null ``doc_id`` and duplicate rows are
    preserved. Other columns are ignored, and empty input produces an empty result.
    """
    definition = _read_validated_definition(tokenizer_path)

    def encode_partition(batches: Batches) -> Batches:
        merges = _load_merge_list(definition)
        encoder = Encoder(merges)
        decoder = Decoder(merges)
        for batch in rebatch_by_bytes(batches, max(block_bytes, BLOCK_BYTES)):
            ids, offsets = _encode_texts(
                encoder, to_utf8_bytes(batch["text"]), block_bytes
            )
            columns = {"doc_id": batch["doc_id"], "ids": to_list_array(ids, offsets)}
            if with_decoded:
                columns["decoded"] = _decode_texts(decoder, ids, offsets)
            yield pa.record_batch(columns)

    schema = "doc_id bigint, ids array<int>" + (
        ", decoded string" if with_decoded else ""
    )
    return map_batches(select_id_and_text(docs), encode_partition, schema)


def decode_documents(encoded: DataFrame, tokenizer_path: Path) -> DataFrame:
    """Decode ``encoded (doc_id, ids)`` to ``doc_id`` and ``text``, keeping special tokens.

    Invalid UTF-8 is replaced with U+FFFD. Null and unknown token ids are skipped, and a null array
    decodes to an empty string. Each input row produces one output row. Other columns are ignored.
    """
    definition = _read_validated_definition(tokenizer_path)

    def decode_partition(batches: Batches) -> Batches:
        decoder = Decoder(_load_merge_list(definition))
        for batch in batches:
            texts = _decode_texts(decoder, *flatten_list_array(batch["ids"]))
            yield pa.record_batch({"doc_id": batch["doc_id"], "text": texts})

    rows = encoded.select(
        col("doc_id").cast("bigint"), array_compact("ids").alias("ids")
    )
    return map_batches(rows, decode_partition, "doc_id bigint, text string")


@lru_cache(maxsize=1)
def _load_merge_list(definition: str) -> MergeList:
    return MergeList(definition)


def _read_validated_definition(tokenizer_path: Path) -> str:
    """Read the tokenizer definition, loading it once to fail fast on unsupported tokenizers."""
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    _load_merge_list(definition)
    return definition


def _encode_texts(
    encoder: Encoder, texts: list[bytes], block_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    stream = b"".join(texts)
    ends = lengths_to_offsets([len(text) for text in texts])[1:]
    ids, offsets, num_emitted = [], [[0]], 0
    for start in range(0, max(len(stream), 1), block_bytes):
        ends_in_block, ends = np.split(
            ends, [np.searchsorted(ends, start + block_bytes, "right")]
        )
        new_ids, id_offsets = encoder.feed(
            stream[start : start + block_bytes], ends_in_block - start
        )
        ids.append(new_ids)
        offsets.append(id_offsets + num_emitted)
        num_emitted += len(new_ids)
    return np.concatenate(ids), np.concatenate(offsets)


def _decode_texts(decoder: Decoder, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    texts = []
    for start, stop in spans(offsets, _BLOCK_IDS):
        chunk_ids = ids[offsets[start] : offsets[stop]]
        if len(chunk_ids) > _BLOCK_IDS:
            blocks = np.split(chunk_ids, range(_BLOCK_IDS, len(chunk_ids), _BLOCK_IDS))
            texts.append(
                "".join([*map(decoder.feed, blocks), decoder.feed([], final=True)])
            )
        else:
            data, byte_offsets = decoder.spell(chunk_ids)
            boundaries = byte_offsets[
                offsets[start : stop + 1] - offsets[start]
            ].tolist()
            texts += [
                decoder.feed_bytes(data[a:b], final=True)
                for a, b in pairwise(boundaries)
            ]
    return pa.array(texts, pa.string())
