"""Tests for the streaming BPE encoder and decoder, using ``tokenizers`` as the reference."""

from __future__ import annotations

import json
from hashlib import sha256
from itertools import product
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import documents, edge_case_documents, table
from tests.support.tables import assert_same_rows, read_rows, to_tuples
from tracetally.llm.queries import bpe_round_trip
from tracetally.llm.tokens.bpe import (
    decode_documents,
    encode_documents,
    resolve_tokenizer_path,
)
from tracetally.llm.tokens.merges import MergeList
from tracetally.llm.tokens.transducers import Decoder, Encoder

FRAGMENTS = [
    *(
        "a",
        "the",
        "S",
        "re",
        "ll",
        "'",
        "'s",
        "'ve",
        "1",
        "٣",
        "é",
        "😀",
        "!",
        "=",
        "\x00",
        "\x1c",
    ),
    *(
        " ",
        "  ",
        "\n",
        "\x85",
        "\xa0",
        "\u3000",
        "<|endoftext|>",
        "<|endof",
        "text|>",
        "e" * 200,
    ),
]
PARTS = st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8")
TEXTS = st.lists(PARTS, max_size=20).map("".join)


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(str(resolve_tokenizer_path()))


@pytest.fixture(scope="module")
def merges() -> MergeList:
    return MergeList(resolve_tokenizer_path().read_text(encoding="utf-8"))


def encode_with_reference(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, max_examples=150, database=None, derandomize=True)
@given(
    texts=st.lists(TEXTS, min_size=1, max_size=3),
    block=st.sampled_from([7, 64, 10_000]),
)
def test_encoder_matches_reference_across_block_boundaries(
    library, merges, texts, block
):
    encoder = Encoder(merges)
    for text in texts:
        data, ids = text.encode(), []
        for start in range(0, len(data), block):
            ids += encoder.feed(data[start : start + block])[0].tolist()
        assert ids + encoder.feed(b"", [0])[0].tolist() == encode_with_reference(
            library, text
        )


@pytest.mark.parametrize("alphabet", ["a", "thein", "=-", "0123", " ", "é語"])
def test_encoder_streams_long_word_in_constant_memory(library, merges, alphabet):
    text = "".join(Random(0).choices(alphabet, k=15_000))
    data = text.encode()
    encoder = Encoder(merges)
    ids = []
    for start in range(0, len(data), 500):
        ids += encoder.feed(data[start : start + 500])[0].tolist()
        assert encoder.held_bytes < 3 * merges.lookahead
    assert ids + encoder.feed(b"", [0])[0].tolist() == encode_with_reference(
        library, text
    )


def test_lookahead_equals_merge_chain_length_and_yields_stable_prefix():
    tokenizer_config = json.loads(resolve_tokenizer_path().read_text(encoding="utf-8"))
    chain = ["de", "cd", "bc", "ab"]
    vocabulary = {
        token: id_
        for token, id_ in tokenizer_config["model"]["vocab"].items()
        if id_ < 256
    }
    vocabulary |= {token: 256 + rank for rank, token in enumerate(chain)}
    tokenizer_config["model"] |= {
        "vocab": vocabulary,
        "merges": [list(pair) for pair in chain],
    }
    merges = MergeList(json.dumps(tokenizer_config | {"added_tokens": []}))
    assert merges.lookahead == 4
    assert merges.merge(b"abcd")[0] != merges.merge(b"abcde")[0]
    for text in map(bytes, product(b"abcde", repeat=6)):
        prefix, _ = merges.stable_prefix(text[:-1])
        assert merges.merge(text)[: len(prefix)] == prefix


@settings(deadline=None, database=None, derandomize=True)
@given(ids=st.lists(st.integers(90, 255) | st.integers(0, 50_300), max_size=12))
def test_incremental_decoding_matches_reference(library, merges, ids):
    decoder = Decoder(merges)
    text = "".join(decoder.feed([id_]) for id_ in ids) + decoder.feed([], final=True)
    assert text == library.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("block_bytes", [1001, 2**22])
def test_edge_case_documents_round_trip(spark, library, block_bytes):
    rng = Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(6))) for _ in range(600)]
    rows = [*enumerate(texts), *edge_case_documents()]
    encoded = encode_documents(
        documents(spark, rows), resolve_tokenizer_path(), True, block_bytes
    )
    assert_same_rows(
        encoded,
        [
            (doc_id, encode_with_reference(library, text), text or "")
            for doc_id, text in rows
        ],
    )
    decoded = decode_documents(
        encoded.withColumn("text", encoded.doc_id), resolve_tokenizer_path()
    )
    assert_same_rows(decoded, [(doc_id, text or "") for doc_id, text in rows])


def test_decode_handles_nulls_unknown_ids_and_long_sequences(spark, library):
    long_sequence = encode_with_reference(library, "😀a") * 200_000
    rows = [(1, None), (2, [64, None, -1, 10**6, 65]), (None, []), (3, long_sequence)]
    decoded = decode_documents(
        table(spark, "doc_id long, ids array<int>", rows), resolve_tokenizer_path()
    )
    assert_same_rows(decoded, [(1, ""), (2, "ab"), (None, ""), (3, "😀a" * 200_000)])


def test_encode_handles_empty_input_and_rejects_unsupported_tokenizer(spark):
    assert (
        to_tuples(encode_documents(documents(spark, []), resolve_tokenizer_path()))
        == []
    )
    with pytest.raises(ValueError, match="byte-level"):
        encode_documents(
            documents(spark, []), resolve_tokenizer_path("word_bpe_49k.json")
        )


def test_sample_corpus_digests_match_reference(spark, sample_dir, library):
    def build_expected_row(doc_id: int, text: str, **_) -> tuple:
        ids = encode_with_reference(library, text)
        digests = (
            sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, ids)), text)
        )
        return doc_id, len(ids), *digests

    rows = read_rows(sample_dir, "documents")
    assert_same_rows(
        bpe_round_trip(spark, sample_dir), [build_expected_row(**row) for row in rows]
    )
