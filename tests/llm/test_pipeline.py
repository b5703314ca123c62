"""Corpus pipeline tests on synthetic documents, with targeted cases for each stage."""

from __future__ import annotations

from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import documents, mutate_text, edge_case_documents, random_text
from tests.support.tables import assert_same_rows, to_tuples
from tracetally.llm.tokens.bpe import resolve_tokenizer_path
from tracetally.storage import CHECKPOINT_DIR_KEY, materialize, releasing_interim_tables


def write_corpus(
    spark, directory: Path, docs: list, labels: dict, items: list[str]
) -> str:
    long = pa.int64()
    tables = {
        "documents": documents(spark, docs).toArrow(),
        "labels": {
            "doc_id": pa.array(labels, long),
            "quality": pa.array(labels.values(), long),
        },
        "benchmark": {
            "item_id": pa.array(range(len(items)), long),
            "text": pa.array(items, "str"),
        },
    }
    for name, content in tables.items():
        pq.write_table(pa.table(content), directory / f"{name}.parquet")
    return str(directory)


def test_each_stage_removes_only_expected_documents(spark, folder, tmp_path):
    rng = Random(0)
    clean = [
        "\n".join(random_text(rng, rng.randrange(9, 60)) for _ in range(4))
        for _ in range(60)
    ]
    single_line = random_text(rng, 200)
    benchmark_item = random_text(rng, 30)
    unique_line = random_text(rng, 90)
    texts = dict(enumerate(clean)) | {
        100 + n: clean[n].replace(" ", " | ") for n in range(30)
    }
    texts |= {200: clean[0], 201: f"{clean[1]}\n{unique_line}"}
    texts |= {300: single_line, 301: single_line, 302: mutate_text(rng, single_line, 2)}
    texts |= {400: f"{random_text(rng, 99)} {benchmark_item} {random_text(rng, 50)}"}
    labels = {n: int(n not in range(100, 130)) for n in [*range(125), *range(-8, 0)]}
    data_dir = write_corpus(
        spark,
        tmp_path,
        [*texts.items(), *edge_case_documents()],
        labels,
        [benchmark_item],
    )

    docs = input_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    removed_by_stage = [set(range(100, 130)), {200}, {301, 302}, {400}]
    for (name, stage), removed_ids in zip(corpus_pipeline.STAGES, removed_by_stage):
        docs = materialize(stage(spark, docs, data_dir), folder / name)
        rows = to_tuples(docs.select("doc_id", "text"))
        assert docs.dtypes == input_df.dtypes
        assert texts.keys() - dict(rows).keys() == removed_ids, name
        texts = {doc_id: text for doc_id, text in rows if doc_id in texts}
    assert (
        texts[201] == unique_line
        and texts[1] == clean[1]
        and len(set(rows)) == len(rows)
    )

    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path()))
    encoded = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir).select(
        "doc_id", "ids"
    )
    assert_same_rows(
        encoded, [(doc_id, tokenizer.encode(text or "").ids) for doc_id, text in rows]
    )


def test_pipeline_handles_empty_input_and_cleans_up_interim_tables(spark, tmp_path):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_DIR_KEY))
    files_before = set(checkpoint_dir.rglob("*.parquet"))
    with releasing_interim_tables():
        result = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], {}, []))
        assert result.columns == ["doc_id", "ids", "n_tokens", "decoded_sha256"]
        assert result.isEmpty()
    assert set(checkpoint_dir.rglob("*.parquet")) == files_before
