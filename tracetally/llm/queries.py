"""Queries that run each corpus operator with its default settings on a data folder's tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_join, col, crc32, lit, sha2, size, struct

from tracetally.llm.dedup.lines import dedup_lines
from tracetally.llm.dedup.near import cluster_near_duplicates
from tracetally.llm.lm.scoring import score_documents, train_language_model
from tracetally.llm.quality.additive import AdditiveModel
from tracetally.llm.quality.classifier import score_quality, train_quality_model
from tracetally.llm.search.decontamination import find_leaks
from tracetally.llm.search.neighbours import build_index, nearest_neighbours
from tracetally.llm.tables import read_corpus_table, read_documents
from tracetally.llm.tokens.bpe import encode_documents, resolve_tokenizer_path
from tracetally.llm.tokens.files import read_token_files, write_token_files
from tracetally.llm.web.url_filter import classify_urls
from tracetally.llm.web.warc import read_warc, write_warc
from tracetally.storage import resolve_job_folder

END_OF_DOCUMENT_ID = 2
# The crawl's URL filtering rules, as (host, path, verdict).
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document to a cluster of exact and near duplicates."""
    return cluster_near_duplicates(read_documents(spark, data_dir))


def token_file_index(
    spark: SparkSession, data_dir: str, work_dir: str = ""
) -> DataFrame:
    """Write ``documents`` as token files and return each document's offset, length and checksum."""
    folder = resolve_job_folder(spark, "token-files", work_dir)
    write_token_files(
        read_documents(spark, data_dir),
        folder,
        resolve_tokenizer_path(),
        END_OF_DOCUMENT_ID,
    )
    tokenized_docs = read_token_files(folder, packed=True)
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every page's URL using :data:`URL_RULES`. URLs that match no rule are allowed."""
    rule_array = array(*(struct(*map(lit, rule)) for rule in URL_RULES))
    rules = spark.tvf.inline(rule_array).toDF("host", "path", "verdict")
    return classify_urls(read_corpus_table(spark, data_dir, "pages"), rules)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, and return digests of its token ids and decoded text."""
    encoded = encode_documents(
        read_documents(spark, data_dir), resolve_tokenizer_path(), with_decoded=True
    )
    return encoded.select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, excluding the ``held_out`` fold (1 of 5) from training."""
    docs = read_documents(spark, data_dir)
    scored = score_quality(docs, train_with_holdout(docs, data_dir))
    return scored.select(
        "doc_id", _in_fold(0, of=5).alias("held_out"), "score", "predicted"
    )


def train_with_holdout(docs: DataFrame, data_dir: str) -> AdditiveModel:
    """Train on ``docs`` and the folder's ``labels``, holding out 20% of labels for evaluation."""
    labels = read_corpus_table(docs.sparkSession, data_dir, "labels")
    return train_quality_model(docs, labels.filter(~_in_fold(0, of=5)))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model trained on all but the ``held_out`` fold (1 of 7)."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(2, of=7)
    scored = score_documents(docs, train_language_model(docs.filter(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])


def warc_index(spark: SparkSession, data_dir: str, work_dir: str = "") -> DataFrame:
    """Write ``pages`` as WARC files and return the metadata of their records."""
    folder = resolve_job_folder(spark, "warc", work_dir)
    write_warc(read_corpus_table(spark, data_dir, "pages"), folder)
    return read_warc(folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def embedding_neighbours(
    spark: SparkSession, data_dir: str, work_dir: str = ""
) -> DataFrame:
    """Index ``embeddings`` and find the 20 nearest neighbours of each 20th id, excluding itself."""
    index_folder = resolve_job_folder(spark, "vector-index", work_dir)
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    build_index(vectors, index_folder)
    queries = vectors.filter(col("vec_id") % 20 == 0)
    return nearest_neighbours(index_folder, queries, count=20, skip_own_id=True)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate three-line spans from the documents, keeping the first occurrence."""
    return dedup_lines(read_corpus_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents that contain a ``benchmark`` item, with the item and match evidence."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_leaks(read_documents(spark, data_dir), benchmark)


def _in_fold(fold: int, of: int) -> Column:
    """Return whether a document is in ``fold`` when ``doc_id`` is hashed into ``of`` folds."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
