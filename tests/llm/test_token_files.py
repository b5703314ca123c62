"""Tests for token file encoding, ordering and lossless round trips."""

from __future__ import annotations

import struct
import zlib
from itertools import accumulate
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import documents, edge_case_documents, random_text
from tests.support.tables import assert_same_rows, read_rows, to_tuples
from tracetally.llm.queries import token_file_index
from tracetally.llm.tokens import stream_vbyte
from tracetally.llm.tokens.bpe import resolve_tokenizer_path
from tracetally.llm.tokens.files import read_token_files, write_token_files


def encode_with_eos(
    texts: list[str | None], name: str = "byte_bpe_50k.json"
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(name)))
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, 2] for encoding in encodings]


def test_stream_vbyte_stores_lengths_in_control_bytes_and_uses_minimal_data_bytes():
    control, data = stream_vbyte.encode(np.array([255, 256, 65_536, 2**24, 0]))
    assert control == bytes([0b11_10_01_00, 0])
    assert data == bytes.fromhex("ff 0001 000001 00000001 00")


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 32).flatmap(lambda bits: st.integers(0, 2**bits - 1))))
def test_stream_vbyte_round_trips_uint32_values(values):
    encoded = stream_vbyte.encode(np.array(values, np.uint32))
    assert stream_vbyte.decode(*encoded, len(values)).tolist() == values


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_edge_case_documents_round_trip_in_order(spark, folder, name):
    rows = edge_case_documents()
    write_token_files(
        documents(spark, rows), folder, resolve_tokenizer_path(name), end_id=2
    )
    stored = read_token_files(folder).orderBy("start").toArrow()
    doc_ids, texts = zip(*rows)
    assert_same_rows(
        stored.select(["doc_id", "ids"]), zip(doc_ids, encode_with_eos(texts, name))
    )
    assert stored["doc_id"].to_pylist() == [None, None, *sorted(filter(None, doc_ids))]
    assert (
        stored["start"].to_pylist()
        == [0, *accumulate(stored["n_tokens"].to_pylist())][:-1]
    )


def test_files_are_contiguous_and_independent_of_partitioning(spark, folder):
    rng = Random(0)
    texts = [random_text(rng, 1000) for _ in range(40)] * 8
    docs = documents(spark, enumerate(texts))
    first, second = (
        write_token_files(
            docs.repartition(n), folder / str(n), resolve_tokenizer_path(), 2, 100_000
        )
        for n in (1, 3)
    )
    assert first.count() > 4 and sorted(to_tuples(first)) == sorted(to_tuples(second))
    offsets = accumulate(map(len, encode_with_eos(texts[:-1])), initial=0)
    assert_same_rows(
        read_token_files(folder / "3").select("doc_id", "start"), enumerate(offsets)
    )


def test_most_frequent_token_ranks_first_and_corruption_is_detected(
    spark, folder, tmp_path
):
    docs = documents(spark, [(1, " gazed" * 1000 + " a a")])
    write_token_files(docs, folder, resolve_tokenizer_path(), end_id=2)
    [path] = tmp_path.glob("*.tokens")
    content = path.read_bytes()
    assert struct.unpack_from("<8s4I", content) == (
        b"TTOKENS1",
        3,
        *encode_with_eos([" gazed a"])[0],
    )
    assert len(content) < 1350
    with pytest.raises(FileExistsError):
        write_token_files(docs, folder, resolve_tokenizer_path(), end_id=2)
    # Simulate corruption by overwriting the last byte.
    path.write_bytes(content[:-1] + b"\x01")
    with pytest.raises(Exception, match="damaged"):
        read_token_files(folder).count()


def test_empty_input_writes_no_token_files(spark, folder):
    assert (
        write_token_files(
            documents(spark, []), folder, resolve_tokenizer_path(), 2
        ).count()
        == 0
    )
    assert to_tuples(read_token_files(folder)) == []


def test_token_file_index_on_sample_corpus(spark, sample_dir):
    rows = sorted(
        (row["doc_id"], row["text"]) for row in read_rows(sample_dir, "documents")
    )
    doc_ids, texts = zip(*rows)
    ids = encode_with_eos(texts)
    checksums = [zlib.crc32(struct.pack(f"<{len(row)}I", *row)) for row in ids]
    expected = zip(
        doc_ids, accumulate(map(len, ids), initial=0), map(len, ids), checksums
    )
    assert_same_rows(token_file_index(spark, sample_dir), expected)
