"""Write and read crawled pages as sorted, compressed WARC files."""

from __future__ import annotations

import gzip
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import count, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    sha2,
    struct,
    when,
    xxhash64,
)

from tracetally.llm.common import shards
from tracetally.llm.common.tasks import CHUNK_BYTES, Batches, map_batches, iter_tuples
from tracetally.llm.web import warc_records
from tracetally.llm.web.warc_records import Capture
from tracetally.storage import Folder, materialize, scratch_folder

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_HEADER_BYTES = 500
_MANIFEST_SCHEMA = "name string, bytes bigint, sha256 string, records bigint"
_RECORD_SCHEMA = """page_id bigint, url string, record_type string, refers_to bigint,
    payload_bytes bigint, payload_digest string, payload binary, file string"""
_LONG, _TEXT = pa.int64(), pa.string()
_RECORD_ARROW_TYPES = (_LONG, _TEXT, _TEXT, _LONG, _LONG, _TEXT, pa.binary(), _TEXT)


def write_warc(
    pages: DataFrame,
    folder: Folder,
    captured_at: datetime = EPOCH,
    max_file_bytes: int = 10**9,
    min_revisit_bytes: int = 100,
) -> DataFrame:
    """Write one WARC record per row of ``pages (page_id, url, html)`` and return the manifest.

    Records are range-sorted by ``page_id`` and compressed individually. Files roll over before
    exceeding ``max_file_bytes``, but always contain at least one page record. All headers and
    digests are derived from the rows, so the same input gives byte-identical files regardless of
    partitioning. Payloads are shuffled once.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the smallest ``page_id`` gets a
    ``response`` record and the others get ``revisit`` records that refer to it. A null ``html`` is
    an empty payload, a null ``url`` or ``page_id`` is read back as null, and a page with a null id
    is never referenced. Duplicate rows each get a record of the same type. Other columns are
    ignored, and empty input gives an empty manifest. Fails if the folder already has an archive.
    """
    payload = coalesce(col("html").cast("binary"), lit(b""))
    payloads_df = pages.select(
        col("page_id").cast("bigint").alias("id"),
        xxhash64("url", payload).alias("tie"),
        "url",
        payload.alias("payload"),
    )
    digests_df = payloads_df.withColumns(
        {"digest": sha2("payload", 256), "bytes": length("payload")}
    ).drop("payload")
    uri = folder.uri()
    warc_date = warc_records.format_warc_date(captured_at)

    def write_partition(batches: Batches) -> Batches:
        for partition, members in groupby(
            _compress_records(batches, warc_date), itemgetter(0)
        ):
            yield from _write_rolling_files(
                map(itemgetter(1), members), uri, partition, warc_date, max_file_bytes
            )

    with scratch_folder(pages.sparkSession, "page-digests") as scratch:
        digests_df = materialize(digests_df, scratch / "all")
        key_ranges = shards.KeyRanges(
            digests_df.withColumn("bytes", col("bytes") + _HEADER_BYTES)
        )
        dedup_candidates_df = digests_df.filter(col("bytes") >= min_revisit_bytes)
        revisit_markers_df = _find_revisits(dedup_candidates_df, scratch / "originals")
        # A revisit marker has a null payload, so it sorts just before its page. This avoids a join
        # that would shuffle the payloads again.
        sorted_df = key_ranges.sort(
            payloads_df.unionByName(revisit_markers_df, allowMissingColumns=True),
            "url",
            "payload",
        )
        return shards.commit_manifest(
            map_batches(sorted_df, write_partition, _MANIFEST_SCHEMA), folder
        )


def read_warc(folder: Folder) -> DataFrame:
    """Read the pages of a WARC archive. A digest mismatch in any record fails the read.

    Returns ``page_id``, ``url`` (with whitespace and control characters percent-encoded),
    ``record_type``, ``refers_to``, ``payload_bytes`` and ``payload_digest`` (hex SHA-256; both of
    the full payload), ``payload`` (null in a revisit) and ``file``. Files are read as streams.
    """
    uri = folder.uri()

    def read_partition(batches: Batches) -> Batches:
        for file_name, file_size in iter_tuples(batches):
            with shards.open_shard(uri, file_name, file_size) as raw, gzip.open(
                raw
            ) as stream:
                yield from _iter_record_batches(
                    warc_records.read_pages(stream), file_name
                )

    files_df = shards.manifest(folder).select("name", "bytes")
    return map_batches(
        shards.repartition_manifest(files_df), read_partition, _RECORD_SCHEMA
    )


def _find_revisits(digests_df: DataFrame, folder: Folder) -> DataFrame:
    """Return pages with a duplicate payload, each with its ``original`` (the smallest-id page)."""
    page_ref = when(col("id").isNotNull(), struct("id", "url"))
    originals_df = (
        digests_df.groupBy("digest")
        .agg(F.min(page_ref).alias("original"), F.count("*").alias("copies"))
        .filter((col("copies") > 1) & col("original").isNotNull())
    )
    # Spark only splits a skewed join key across tasks if both sides of the join are plain scans.
    originals_df = materialize(originals_df, folder)
    revisits_df = digests_df.join(originals_df, "digest").filter(
        ~col("id").eqNullSafe(col("original.id"))
    )
    return revisits_df.select("id", "tie", "url", "original")


def _compress_records(batches: Batches, warc_date: str) -> Iterator[tuple[int, bytes]]:
    """Yield each page's range partition and gzip member from sorted pages and revisit markers."""
    for _, rows in groupby(iter_tuples(batches), itemgetter(0, 1, 2)):
        original, duplicate_counter = None, count()
        for page_id, _, url, payload, revisit_marker, partition in rows:
            if revisit_marker:
                original = Capture(revisit_marker["id"], revisit_marker["url"])
            else:
                page = Capture(page_id, url, next(duplicate_counter))
                yield partition, warc_records.build_page_record(
                    page, payload, warc_date, original
                )


def _write_rolling_files(
    members: Iterator[bytes],
    uri: str,
    partition: int,
    warc_date: str,
    max_file_bytes: int,
) -> Batches:
    file_numbers = count()
    member = next(members, None)
    while member:
        with shards.new_shard(uri, partition, next(file_numbers), ".warc.gz") as file:
            file.write(warc_records.build_warcinfo_record(file.name, warc_date))
            num_records = 0
            while member and (
                not num_records or file.size + len(member) <= max_file_bytes
            ):
                file.write(member)
                num_records += 1
                member = next(members, None)
        yield file.manifest_row(records=num_records)


def _iter_record_batches(
    pages: Iterator[warc_records.ArchivedPage], file_name: str
) -> Batches:
    column_names = [*warc_records.ArchivedPage._fields, "file"]
    while True:
        rows, batch_bytes = [], 0
        while batch_bytes < CHUNK_BYTES and (page := next(pages, None)):
            rows.append((*page, file_name))
            batch_bytes += _HEADER_BYTES + len(page.payload or b"")
        if not rows:
            return
        yield pa.record_batch(
            list(map(pa.array, zip(*rows), _RECORD_ARROW_TYPES)), column_names
        )
