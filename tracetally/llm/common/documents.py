"""Document keys and helpers for joining results back to a document table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, struct, when, xxhash64

from tracetally.storage import Folder, materialize

MAX_BROADCAST_BYTES = 16 * 2**20
# Estimated size of a broadcast table row holding a key and a few numeric columns.
KEYED_ROW_BYTES = 128


def document_key() -> Column:
    """Build a key that orders documents by ``doc_id``, even when IDs are null or duplicated.

    Null IDs sort last, and ties are broken by a hash of the text. Rows with the same ID and
    text share a key and are treated as duplicates of one document.
    """
    return struct(
        col("doc_id").isNull().alias("unnamed"),
        coalesce(col("doc_id").cast("bigint"), lit(0)).alias("id"),
        xxhash64("text").alias("content"),
    )


def extract_doc_id(key: str) -> Column:
    """Extract the original ``doc_id`` from the document key column ``key``."""
    return when(~col(key)["unnamed"], col(key)["id"])


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, cast to the types that tasks expect."""
    return docs.select(col("doc_id").cast("bigint"), col("text").cast("string"))


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Return ``key`` and a ``row`` struct of all columns, avoiding name collisions in joins."""
    return docs.select(document_key().alias("key"), struct("*").alias("row"))


def materialize_for_join(
    rows: DataFrame, folder: Folder, row_bytes: Column | None = None
) -> DataFrame:
    """Materialize ``rows`` for a join, adding a broadcast hint if the observed size allows it."""
    observation = Observation()
    bytes_per_row = lit(KEYED_ROW_BYTES) if row_bytes is None else row_bytes
    materialized = materialize(
        rows.observe(observation, F.sum(bytes_per_row).alias("bytes")), folder
    )
    return (
        broadcast(materialized)
        if (observation.get["bytes"] or 0) <= MAX_BROADCAST_BYTES
        else materialized
    )
