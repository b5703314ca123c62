"""Datasets of sorted shard files, written directly by tasks and committed with a manifest.

A task writes each shard to a temporary path and renames it on completion. File names and contents
depend only on the rows, so task retries are idempotent. The dataset is committed once its
manifest, the table listing its shards, is renamed into place.
"""

from __future__ import annotations

import hashlib
import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, xxhash64

from tracetally.storage import Folder

MANIFEST = "manifest"
_SAMPLES_PER_RANGE = 64
_TASKS_PER_CORE = 4


class KeyRanges:
    """Range partitioner that balances rows ``(id, tie, bytes)`` by size in bytes.

    Rows are ordered by ``id``, nulls first, and then by the tiebreaker hash ``tie``, so a skewed
    id can span several ranges. Both the number of ranges and their size grow with the square root
    of the data size: 1 GB gives 32 ranges, and 100 TB gives 10,000. Boundaries are estimated from
    64 samples per range and do not depend on the input partitioning.
    """

    def __init__(self, sizes_df: DataFrame):
        total_bytes, min_id = sizes_df.agg(F.sum("bytes"), F.min("id")).first()
        null_position = math.nextafter((min_id or 0) - 1.0, -math.inf)
        id_position = coalesce(col("id").cast("double"), lit(null_position))
        self._position = id_position + (col("tie") / 2.0**66 + 0.125)
        num_ranges = math.ceil(math.sqrt((total_bytes or 0) / 2**20))
        self._cuts = (
            self._even_cuts(sizes_df, total_bytes, num_ranges) if num_ranges > 1 else []
        )

    def _even_cuts(
        self, sizes_df: DataFrame, total_bytes: int, num_ranges: int
    ) -> list[float]:
        bytes_per_sample = total_bytes // (num_ranges * _SAMPLES_PER_RANGE)
        sampled_df = sizes_df.filter(
            pmod(xxhash64("id", "tie"), bytes_per_sample) < col("bytes")
        )
        samples = sorted(
            sampled_df.select(self._position).distinct().toArrow()[0].to_pylist()
        )
        if not samples:
            return []
        return sorted(
            {samples[len(samples) * i // num_ranges] for i in range(1, num_ranges)}
        )

    def sort(self, df: DataFrame, *secondary_cols: str) -> DataFrame:
        """Return one sorted partition per range, appending the range index as column ``part``."""
        if self._cuts:
            splits = [-math.inf, *self._cuts, math.inf]
            bucketizer = Bucketizer(
                splits=splits, inputCol="position", outputCol="bucket"
            )
            bucketed_df = bucketizer.transform(
                df.withColumn("position", self._position)
            )
            df = bucketed_df.select(
                *df.columns, col("bucket").cast("int").alias("part")
            )
        else:
            df = df.withColumn("part", lit(0))
        partitioned_df = df.repartitionById(len(self._cuts) + 1, "part")
        return partitioned_df.sortWithinPartitions("id", "tie", *secondary_cols)


class ShardFile:
    """Shard writer that tracks the size and checksum of the data written so far."""

    def __init__(self, name: str, stream: pa.NativeFile):
        self.name = name
        self.size = 0
        self._stream = stream
        self._digest = hashlib.sha256()

    def write(self, data: bytes) -> None:
        """Append to the file."""
        self._stream.write(data)
        self._digest.update(data)
        self.size += len(data)

    def manifest_row(self, **counts: int) -> pa.RecordBatch:
        """Return the shard's ``name``, ``bytes`` and ``sha256``, followed by ``counts``."""
        row = {
            "name": self.name,
            "bytes": self.size,
            "sha256": self._digest.hexdigest(),
        }
        return pa.RecordBatch.from_pylist([row | counts])


@contextmanager
def new_shard(
    folder_uri: str, part: int, number: int, suffix: str
) -> Iterator[ShardFile]:
    """Open a range's next shard for writing in a task, renaming it into place only on success."""
    filesystem, base_path = fs.FileSystem.from_uri(folder_uri)
    name = f"shard-{part:06d}-{number:06d}{suffix}"
    temp_path = f"{base_path}/_{name}.{uuid.uuid4().hex}.open"
    stream = filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    )
    try:
        with stream:
            yield ShardFile(name, stream)
    except BaseException:
        filesystem.delete_file(temp_path)
        raise
    filesystem.move(temp_path, f"{base_path}/{name}")


def open_shard(folder_uri: str, name: str, expected_size: int) -> pa.NativeFile:
    """Open a shard for reading in a task, checking that it has the size listed in the manifest."""
    filesystem, base_path = fs.FileSystem.from_uri(folder_uri)
    stream = filesystem.open_input_file(f"{base_path}/{name}")
    if stream.size() != expected_size:
        stream.close()
        raise ValueError(
            f"{name} does not have the {expected_size} bytes that were written"
        )
    return stream


def commit_manifest(manifest_df: DataFrame, folder: Folder) -> DataFrame:
    """Trigger the shard writes behind ``manifest_df``, then commit and return the manifest."""
    if (folder / MANIFEST).exists():
        raise FileExistsError(f"{folder.path} already holds a data set")
    folder.create()
    staging_folder = folder.new_child("_manifest")
    manifest_df.write.parquet(staging_folder.path)
    staging_folder.move_to(folder / MANIFEST)
    return manifest(folder)


def manifest(folder: Folder) -> DataFrame:
    """Read the manifest of a committed dataset. Shard names sort in the order of their rows."""
    return folder.spark.read.parquet((folder / MANIFEST).path)


def repartition_manifest(manifest_df: DataFrame) -> DataFrame:
    """Repartition a manifest for parallel reads, since each small row refers to a large file."""
    num_cores = manifest_df.sparkSession.sparkContext.defaultParallelism
    return manifest_df.repartition(
        max(1, min(manifest_df.count(), num_cores * _TASKS_PER_CORE))
    )
