"""Tests for lossless WARC round trips, file layout and commits. All pages are synthetic."""

from __future__ import annotations

import gzip
import io
import re
from hashlib import sha256
from pathlib import Path
from random import Random

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import expr, lit, xxhash64

from tests.llm.corpus import with_extra_columns, run_sql_on_pages, table
from tests.support.tables import assert_same_rows, assert_same_table, to_tuples
from tracetally.jobs.catalog import load_equivalent_sql
from tracetally.llm.common import shards
from tracetally.llm.common.tasks import map_batches
from tracetally.llm.queries import warc_index
from tracetally.llm.web.warc import read_warc, write_warc
from tracetally.llm.web.warc_records import Capture, build_page_record, read_pages

URL = "http://example.com/"


def pages(spark, rows):
    return with_extra_columns(
        table(spark, "page_id bigint, url string, html string", rows)
    )


def test_edge_case_pages_round_trip_and_duplicates_reference_first_capture(
    spark, folder
):
    large = "é" * 50
    small = "x" * 99
    forged = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    # Each case is a page and the ID its revisit record should reference, or None for a response.
    cases = [
        *(((page_id, URL, large), 2) for page_id in (9, 9, None)),
        *(((2, f"{URL}first", large), None) for _ in range(2)),
        *(((page_id, URL, small), None) for page_id in (3, 4)),
        ((5, None, None), None),
        ((6, "", ""), None),
        ((9, URL, forged), None),
        ((-(2**63), URL, "<p>long</p>" * 300_000), None),
        ((None, None, "nobody else has this " * 9), None),
    ]
    archive = folder / "with space"
    write_warc(pages(spark, [page for page, _ in cases]), archive)

    def build_expected_row(page_id, url, html, original_id) -> tuple:
        payload = (html or "").encode()
        record_type = "revisit" if original_id else "response"
        payload_fields = (
            len(payload),
            sha256(payload).hexdigest(),
            None if original_id else payload,
        )
        return page_id, url, record_type, original_id, *payload_fields

    assert_same_rows(
        read_warc(archive).drop("file"),
        [build_expected_row(*page, original_id) for page, original_id in cases],
    )
    text = b"".join(
        gzip.decompress(p.read_bytes()) for p in Path(archive.path).glob("*.warc.gz")
    )
    record_ids = re.findall(rb"WARC-Record-ID: (\S+)", text)
    assert len(set(record_ids)) == len(record_ids)
    assert [
        ref_id in record_ids for ref_id in re.findall(rb"Refers-To: (\S+)", text)
    ] == [True] * 3


def test_files_are_sorted_rolled_by_size_and_independent_of_partitioning(
    spark, folder, tmp_path
):
    rng = Random(0)
    pages_df = pages(
        spark, [(n, f"{URL}{n}", rng.randbytes(2500).hex()) for n in range(900)]
    )
    first, second = (
        sorted(
            to_tuples(
                write_warc(
                    pages_df.repartition(n), folder / str(n), max_file_bytes=200_000
                )
            )
        )
        for n in (1, 5)
    )
    assert first == second and len({name[:12] for name, *_ in first}) == 3
    page_ids = []
    for name, size, digest, _ in first:
        content = (tmp_path / "5" / name).read_bytes()
        assert len(content) == size <= 200_000 and sha256(content).hexdigest() == digest
        page_ids += map(int, re.findall(rb"\nPage-ID: (\d+)", gzip.decompress(content)))
    assert page_ids == list(range(900))


def test_skewed_key_is_split_across_ranges(spark):
    sizes = spark.range(30_000).select(
        expr("if(id % 3 = 0, 77, id)").alias("id"),
        xxhash64("id").alias("tie"),
        lit(10_000).alias("bytes"),
    )
    rows = to_tuples(shards.KeyRanges(sizes).sort(sizes).groupBy("part").count())
    assert max(count for _, count in rows) < 3000


def test_task_retry_leaves_only_complete_files_and_one_manifest(
    spark, folder, tmp_path
):
    uri = folder.uri()

    def write_shards(_):
        for shard_index in range(2):
            with shards.new_shard(uri, 0, shard_index, ".txt") as file:
                file.write(b"content")
                if shard_index and TaskContext.get().attemptNumber() == 0:
                    raise OSError("made-up loss of an executor")
            yield file.manifest_row()

    files = map_batches(
        spark.range(1).coalesce(1),
        write_shards,
        "name string, bytes long, sha256 string",
    )
    names = sorted(row.name for row in shards.commit_manifest(files, folder).collect())
    assert sorted(path.name for path in tmp_path.iterdir()) == ["manifest", *names]
    assert len(names) == 2
    with pytest.raises(FileExistsError):
        shards.commit_manifest(files, folder)


def test_url_cannot_inject_headers_and_corruption_is_detected():
    page = Capture(1, "x\r\nPage-ID: 2")
    record = gzip.decompress(
        build_page_record(page, b"payload", "1970-01-01T00:00:00Z", None)
    )
    [parsed] = read_pages(io.BytesIO(record))
    assert (parsed.page_id, parsed.url) == (1, "x%0D%0APage-ID:%202")
    with pytest.raises(ValueError, match="damaged"):
        list(read_pages(io.BytesIO(record.replace(b"payload\r", b"PAYLOAD\r"))))


def test_empty_input_writes_empty_archive(spark, folder):
    assert write_warc(pages(spark, []), folder).count() == 0
    assert to_tuples(read_warc(folder)) == []


def test_warc_index_matches_sql_on_sample_pages(spark, sample_dir):
    expected = run_sql_on_pages(sample_dir, load_equivalent_sql(warc_index))
    assert_same_table(warc_index(spark, sample_dir), expected)
