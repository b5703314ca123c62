"""Helpers for accessing shared storage and materializing intermediate results."""

from __future__ import annotations

import logging
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache, cached_property
from itertools import islice

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, count_if
from pyspark.sql.types import StructType

from tracetally.session import is_single_machine

log = logging.getLogger(__name__)

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_intermediate_folders: ContextVar[list[ManagedFolder]] = ContextVar("interim_folders")


@cache
def _get_java_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, name)


class Folder:
    """A folder on any Hadoop-compatible file system. Does not support deletion."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return type(self)(self.spark, f"{self.path}/{name}")

    def __repr__(self) -> str:
        return f"{type(self).__name__}({self.path!r})"

    @cached_property
    def _location(self):
        return _get_java_class(self.spark, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _files(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, using the cluster's default scheme if none is set."""
        return self._files.makeQualified(self._location).toUri().toASCIIString()

    def is_local(self) -> bool:
        """Return whether the folder is on the local file system."""
        return self._files.getScheme() == "file"

    def exists(self) -> bool:
        """Return whether a folder or file exists at this path."""
        return self._files.exists(self._location)

    def create(self) -> None:
        """Create the folder and its parents if they do not exist."""
        self._files.mkdirs(self._location)

    def values(self, partition_col: str) -> list[str]:
        """List the partition values of the immediate ``<partition_col>=<value>`` subfolders."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName()
            for status in self._files.listStatus(self._location)
        )
        prefix = f"{partition_col}="
        return sorted(
            name.removeprefix(prefix) for name in names if name.startswith(prefix)
        )

    def holds(self, pattern: str) -> bool:
        """Return whether any path under this folder matches a glob such as ``*/name``."""
        return bool(self._files.globStatus((self / pattern)._location))

    def new_child(self, label: str) -> ManagedFolder:
        """Return a uniquely named subfolder without creating it."""
        return ManagedFolder(self.spark, f"{self.path}/{label}-{uuid.uuid4().hex}")

    def read_text(self, name: str) -> str:
        """Read a small text file in this folder."""
        stream = self._files.open((self / name)._location)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_file(self, content: bytes) -> None:
        """Write a small file at this path, which must not already exist."""
        stream = self._files.create(self._location, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def remember(self, name: str, text: str) -> str:
        """Write ``text`` to the file ``name`` unless it exists, and return the file's contents."""
        if (self / name).exists():
            return self.read_text(name)
        temp_file = self.new_child("_draft")
        temp_file.write_file(text.encode())
        try:
            temp_file.move_to(self / name)
        except FileExistsError:
            temp_file.discard()
            return self.read_text(name)
        return text


class ManagedFolder(Folder):
    """A folder created by the current run. Only managed folders can be moved or deleted."""

    def move_to(self, target: Folder) -> ManagedFolder:
        """Rename this folder to ``target``, which must not already exist."""
        if target.exists():
            raise FileExistsError(target.path)
        self._files.mkdirs(target._location.getParent())
        if not self._files.rename(self._location, target._location):
            raise OSError(f"cannot move {self.path} to {target.path}")
        return ManagedFolder(self.spark, target.path)

    def discard(self) -> None:
        """Delete the folder recursively."""
        self._files.delete(self._location, True)


def iter_data_files(spark: SparkSession, path: str) -> Iterator[str]:
    """Lazily yield the paths of a table's non-hidden files, recursing into partition folders."""
    table_dir = Folder(spark, path)
    statuses = table_dir._files.listStatusIterator(table_dir._location)
    while statuses.hasNext():
        status = statuses.next()
        entry_path = status.getPath().toString()
        if not entry_path.rpartition("/")[2].startswith(("_", ".")):
            yield from (
                [entry_path] if status.isFile() else iter_data_files(spark, entry_path)
            )


def get_row_group_sizes(spark: SparkSession, path: str, enough: int) -> list[int]:
    """Return a Parquet table's uncompressed row group sizes, stopping once ``enough`` are found."""
    hadoop_conf = spark._jsc.hadoopConfiguration()
    sizes = []
    parquet_reader = _get_java_class(
        spark, "org.apache.parquet.hadoop.ParquetFileReader"
    )
    for file_path in iter_data_files(spark, path):
        row_groups = parquet_reader.readFooter(
            hadoop_conf, Folder(spark, file_path)._location
        ).getBlocks()
        sizes += [
            row_group.getTotalByteSize() for row_group in islice(row_groups, enough)
        ]
        if len(sizes) >= enough:
            break
    return sizes


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimiser's size estimate for ``rows``, which is very large if unknown."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


@cache
def _get_local_temp_root() -> str:
    return tempfile.mkdtemp(prefix="tracetally-")


def create_run_folder(spark: SparkSession, label: str) -> ManagedFolder:
    """A fresh folder for one run, under the folder that ``spark.checkpoint.dir`` names.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    root = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not is_single_machine(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder all executors share"
            )
        root = _get_local_temp_root()
    return Folder(spark, root).new_child(label)


@contextmanager
def scratch_folder(spark: SparkSession, label: str) -> Iterator[ManagedFolder]:
    """Yield a run folder for tables that are read only inside the block, and delete it on exit."""
    folder = create_run_folder(spark, label)
    try:
        yield folder
    finally:
        folder.discard()


def create_intermediate_folder(spark: SparkSession, label: str) -> ManagedFolder:
    """Return a run folder for a table that a lazy DataFrame still reads after its job returns."""
    folder = create_run_folder(spark, label)
    _intermediate_folders.get([]).append(folder)
    return folder


@contextmanager
def releasing_interim_tables() -> Iterator[None]:
    """Delete the block's intermediate folders on exit. Write or collect results before exiting."""
    folders = []
    token = _intermediate_folders.set(folders)
    try:
        yield
    finally:
        _intermediate_folders.reset(token)
        for folder in folders:
            folder.discard()


def resolve_job_folder(spark: SparkSession, label: str, work_dir: str) -> Folder:
    """Return the folder for a job's tables and checkpoints: ``work_dir`` or a new run folder."""
    folder = Folder(spark, work_dir) if work_dir else create_run_folder(spark, label)
    log.info("the job's files are in %s", folder.path)
    return folder


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across writes. Blocks lost to executor failure are recomputed."""
    rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield rows
    finally:
        rows.unpersist()


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that launches no tasks when read."""
    return spark.read.schema(schema).parquet()


def materialize(rows: DataFrame, folder: Folder) -> DataFrame:
    """Write ``rows`` to a new folder and read them back.

    This truncates the lineage. The result is on shared storage, so it can be read repeatedly and
    survives executor loss.
    """
    rows.write.parquet(folder.path)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)


def materialize_with_count(
    rows: DataFrame, folder: Folder, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Run :func:`materialize` and count all rows, or those matching ``condition``, in one pass."""
    observation = Observation()
    count_expr = count("*") if condition is None else count_if(condition)
    return (
        materialize(rows.observe(observation, count_expr.alias("rows")), folder),
        observation.get["rows"],
    )
