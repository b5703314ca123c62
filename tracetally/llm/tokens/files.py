"""Write and read a tokenized corpus as compact files, sorted by ``doc_id``, for trainers to stream.

Token ids are mapped to their corpus-wide frequency rank, so that the 256 most frequent take one
byte, and the ranks are encoded with Stream VByte. All integers are little-endian. File layout:

* Header: the 8-byte magic ``TTOKENS1``, a 32-bit count, and that many 32-bit ids in rank order.
* Blocks of whole documents. Each block header has 64-bit counts of documents, tokens and data
  bytes, and a CRC-32 of the body. The body has three per-document arrays (64-bit ``doc_id``,
  one-byte flag that is 1 for a null id, 64-bit token count), the control bytes and the data bytes.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, xxhash64

from tracetally.llm.common import shards
from tracetally.llm.common.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    to_utf8_bytes,
)
from tracetally.llm.common.documents import select_id_and_text
from tracetally.llm.common.tasks import (
    Batches,
    rebatch_by_bytes,
    map_batches,
    sum_over_partitions,
    slice_by_bytes,
    iter_tuples,
)
from tracetally.llm.tokens import stream_vbyte
from tracetally.llm.tokens.library import LibraryEncoder
from tracetally.storage import Folder, scratch_folder

_ENCODE_BATCH_BYTES = 4 * 2**20
_MAGIC = b"TTOKENS1"
_FILE_HEADER = struct.Struct("<8sI")
_BLOCK_HEADER = struct.Struct("<QQQI")
_MANIFEST_SCHEMA = (
    "name string, bytes bigint, sha256 string, documents bigint, tokens bigint"
)


def write_token_files(
    docs: DataFrame,
    folder: Folder,
    tokenizer_path: Path,
    end_id: int,
    target_file_bytes: int = 2**28,
) -> DataFrame:
    """Tokenize ``docs (doc_id, text)``, write files sorted by ``doc_id``, and return the manifest.

    Each text is encoded once, in full, with the ``tokenizers`` library, and ``end_id`` is appended.
    Files roll over after the block that reaches ``target_file_bytes``. Output is deterministic.

    A null or empty text encodes to just ``end_id``. Null ids sort first, ties on ``doc_id`` are
    broken by a hash of the token ids, and duplicate rows are preserved. Other columns are ignored,
    and empty input gives an empty manifest. Fails if the folder already contains a dataset.
    """
    if not 0 <= end_id < 2**24:
        raise ValueError("end_id must be from 0 to 2**24 - 1")
    spark, uri = docs.sparkSession, folder.uri()
    definition_json = Path(tokenizer_path).read_text(encoding="utf-8")
    id_limit = max(LibraryEncoder(definition_json).id_limit(), end_id + 1)
    id_dtype = np.dtype("<u2" if id_limit <= 2**16 else "<u4")

    with scratch_folder(spark, "token-ids") as scratch:
        tokenized_df = _tokenize_documents(
            docs, definition_json, end_id, id_limit, id_dtype
        )
        tokenized_df.write.parquet(scratch.path, compression="zstd")
        staged_df = spark.read.schema(tokenized_df.schema).parquet(scratch.path)
        ranked_ids = _rank_ids_by_frequency(
            staged_df.select("counts").dropna(), id_limit
        )
        doc_rows_df = staged_df.filter(col("bytes").isNotNull())
        sorted_df = shards.KeyRanges(doc_rows_df).sort(
            doc_rows_df.select("id", "tie", "ids")
        )

        def write_partition(batches: Batches) -> Batches:
            return _write_rolling_files(
                _encode_blocks(batches, ranked_ids, id_dtype),
                uri,
                ranked_ids,
                target_file_bytes,
            )

        return shards.commit_manifest(
            map_batches(sorted_df, write_partition, _MANIFEST_SCHEMA), folder
        )


def read_token_files(folder: Folder, packed: bool = False) -> DataFrame:
    """Return one row per document with ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's token offset across all files. ``ids`` is an array or, if
    ``packed``, a binary value of little-endian unsigned 32-bit integers.
    Files are read block by block, and a corrupt block fails the read.
    """
    uri = folder.uri()

    def read_partition(batches: Batches) -> Batches:
        for file_name, file_size, token_offset in iter_tuples(batches):
            with shards.open_shard(uri, file_name, file_size) as stream:
                for doc_ids, ids, offsets in _read_blocks(stream, file_name):
                    if packed:
                        ids_array = to_binary_array(ids, 4 * offsets).cast(pa.binary())
                    else:
                        ids_array = to_list_array(ids.view(np.int32), offsets)
                    columns = [
                        doc_ids,
                        token_offset + offsets[:-1],
                        np.diff(offsets),
                        ids_array,
                    ]
                    yield pa.record_batch(
                        columns, ["doc_id", "start", "n_tokens", "ids"]
                    )
                    token_offset += len(ids)

    # An unpartitioned window is safe here: the manifest has only one row per file.
    running_window = Window.orderBy("name").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    start_offset = F.sum("tokens").over(running_window) - col("tokens")
    files_df = shards.manifest(folder).select(
        "name", "bytes", start_offset.alias("start")
    )
    ids_type = "binary" if packed else "array<int>"
    schema = f"doc_id bigint, start bigint, n_tokens bigint, ids {ids_type}"
    return map_batches(shards.repartition_manifest(files_df), read_partition, schema)


def _tokenize_documents(
    docs: DataFrame,
    definition_json: str,
    end_id: int,
    id_limit: int,
    id_dtype: np.dtype,
) -> DataFrame:
    """Return the packed ``ids`` of each document, plus a final row of token ``counts`` per task."""

    def tokenize_partition(batches: Batches) -> Batches:
        # Each Spark task gets one core, so keep the library from starting a thread per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = LibraryEncoder(definition_json)
        counts = np.zeros(id_limit, np.int64)
        schema = pa.schema(
            {"id": pa.int64(), "ids": pa.binary(), "counts": pa.binary()}
        )
        for batch in rebatch_by_bytes(batches, _ENCODE_BATCH_BYTES):
            ids, offsets = encoder.encode(batch["text"])
            ids = np.insert(ids.astype(id_dtype), offsets[1:], end_id)
            counts += np.bincount(ids, minlength=id_limit)
            packed_ids = to_binary_array(
                ids, (offsets + np.arange(len(offsets))) * id_dtype.itemsize
            )
            columns = [
                batch["doc_id"],
                packed_ids.cast(pa.binary()),
                pa.nulls(len(batch), pa.binary()),
            ]
            yield pa.record_batch(columns, schema)
        yield pa.RecordBatch.from_pylist([{"counts": counts.tobytes()}], schema)

    tokenized_df = map_batches(
        select_id_and_text(docs),
        tokenize_partition,
        "id bigint, ids binary, counts binary",
    )
    return tokenized_df.withColumns({"tie": xxhash64("ids"), "bytes": length("ids")})


def _rank_ids_by_frequency(task_counts_df: DataFrame, id_limit: int) -> np.ndarray:
    """Return the observed token ids by descending frequency, breaking ties by ascending id."""

    def sum_counts(batches: Batches) -> np.ndarray:
        count_arrays = (
            np.frombuffer(counts, np.int64)
            for (counts,) in iter_tuples(batches, at_once=8)
        )
        return sum(count_arrays, np.zeros(id_limit))

    totals = sum_over_partitions(task_counts_df, sum_counts, (id_limit,))
    return np.argsort(-totals, kind="stable")[: np.count_nonzero(totals)].astype("<u4")


def _encode_blocks(
    batches: Batches, ranked_ids: np.ndarray, id_dtype: np.dtype
) -> Iterator[tuple[int, bytes]]:
    """Yield the range partition number and serialized bytes of each block."""
    id_to_rank = np.zeros(int(ranked_ids.max(initial=0)) + 1, np.uint32)
    id_to_rank[ranked_ids] = np.arange(len(ranked_ids))
    for batch in batches:
        for row_slice in slice_by_bytes(batch["ids"], 2**18):
            doc_ids, packed_ids = batch["id"][row_slice], to_utf8_bytes(
                batch["ids"][row_slice]
            )
            ids = np.frombuffer(b"".join(packed_ids), id_dtype)
            control, data = stream_vbyte.encode(id_to_rank.take(ids))
            index_columns = (
                doc_ids.fill_null(0).to_numpy().astype("<i8"),
                doc_ids.is_null().to_numpy(zero_copy_only=False),
                np.array([len(row) // id_dtype.itemsize for row in packed_ids], "<i8"),
            )
            body = b"".join(
                [*(column.tobytes() for column in index_columns), control, data]
            )
            header = _BLOCK_HEADER.pack(
                len(packed_ids), len(ids), len(data), zlib.crc32(body)
            )
            yield batch["part"][0].as_py(), header + body


def _write_rolling_files(
    blocks: Iterator[tuple[int, bytes]],
    uri: str,
    ranked_ids: np.ndarray,
    target_file_bytes: int,
) -> Batches:
    file_numbers = count()
    partition, block = next(blocks, (None, None))
    while block:
        num_docs = num_tokens = 0
        with shards.new_shard(uri, partition, next(file_numbers), ".tokens") as file:
            file.write(
                _FILE_HEADER.pack(_MAGIC, len(ranked_ids)) + ranked_ids.tobytes()
            )
            while block and (not num_docs or file.size < target_file_bytes):
                file.write(block)
                block_docs, block_tokens, _, _ = _BLOCK_HEADER.unpack_from(block)
                num_docs, num_tokens = num_docs + block_docs, num_tokens + block_tokens
                partition, block = next(blocks, (None, None))
        yield file.manifest_row(documents=num_docs, tokens=num_tokens)


def _read_blocks(
    stream: pa.NativeFile, file_name: str
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield the ``doc_id`` column, token ids and per-document offsets of each block."""
    magic, num_ranks = _FILE_HEADER.unpack(stream.read(_FILE_HEADER.size))
    if magic != _MAGIC:
        raise ValueError(f"{file_name} is not a token file")
    ranked_ids = np.frombuffer(stream.read(4 * num_ranks), "<u4")
    while header := stream.read(_BLOCK_HEADER.size):
        num_docs, num_tokens, data_size, checksum = _BLOCK_HEADER.unpack(header)
        section_sizes = (
            8 * num_docs,
            num_docs,
            8 * num_docs,
            stream_vbyte.count_control_bytes(num_tokens),
        )
        sections = [stream.read(size) for size in (*section_sizes, data_size)]
        if zlib.crc32(b"".join(sections)) != checksum:
            raise ValueError(f"a block of {file_name} is damaged")
        doc_ids, null_mask, lengths, control, data = sections
        yield (
            pa.array(
                np.frombuffer(doc_ids, "<i8"), mask=np.frombuffer(null_mask, bool)
            ),
            ranked_ids.take(stream_vbyte.decode(control, data, num_tokens)),
            lengths_to_offsets(np.frombuffer(lengths, "<i8")),
        )
