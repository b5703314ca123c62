"""Pipeline that turns raw documents into a cleaned, tokenized training corpus.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and
processes the previous stage's output. Every stage except the last preserves its input columns,
including any extra ones. Empty input produces empty output at every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2, size

from tracetally.llm.dedup.lines import remove_duplicate_lines
from tracetally.llm.dedup.near import remove_near_duplicates
from tracetally.llm.quality.classifier import filter_by_quality
from tracetally.llm.queries import train_with_holdout
from tracetally.llm.search.decontamination import decontaminate
from tracetally.llm.tables import read_corpus_table, read_documents
from tracetally.llm.tokens.bpe import encode_documents, resolve_tokenizer_path
from tracetally.storage import (
    create_intermediate_folder,
    materialize,
    releasing_interim_tables,
)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a quality classifier trained on ``labels``. Keep all rows if there are no labels.

    Null text is scored as empty text. Null ids and duplicate rows get no special handling.
    """
    return filter_by_quality(docs, train_with_holdout(docs, sf_dir))


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove previously seen three-line spans and drop documents that become empty as a result.

    Null and empty texts are unchanged. Rows with the same id and text get the same result.
    """
    return remove_duplicate_lines(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each near-duplicate cluster.

    Texts with no words count as duplicates of each other, as do identical rows.
    """
    return remove_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain a ``benchmark`` item. Null and empty texts are kept."""
    return decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, BPE ``ids``, ``n_tokens`` and the decoded text's SHA-256 for each row.

    Null or empty text produces no token ids.
    """
    return encode_documents(docs, resolve_tokenizer_path(), with_decoded=True).select(
        "doc_id",
        "ids",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality_classifier", keep_good),
    ("line_dedup", cut_repeated_lines),
    ("minhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each stage's output is materialized to shared storage and deleted once the next stage finishes.
    """
    docs = read_documents(spark, sf_dir)
    previous_folder = None
    for name, stage in STAGES:
        folder = create_intermediate_folder(spark, name)
        with releasing_interim_tables():
            docs = materialize(stage(spark, docs, sf_dir), folder)
        if previous_folder:
            previous_folder.discard()
        previous_folder = folder
    return docs
