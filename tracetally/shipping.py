"""Distribute the library to executors so Python tasks can import it without installation."""

from __future__ import annotations

import io
import threading
import zipfile
from functools import cache
from pathlib import Path

from pyspark import SparkContext
from pyspark.sql import SparkSession

from tracetally.storage import create_run_folder

_ARCHIVE_NAME = "tracetally-modules.zip"
_ship_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Ship the library's modules to the executors, once per Spark application."""
    with _ship_lock:
        if not _is_shipped(spark.sparkContext):
            archive_path = create_run_folder(spark, "library") / _ARCHIVE_NAME
            archive_path.write_file(_build_package_zip())
            spark.sparkContext.addPyFile(archive_path.uri())


def _is_shipped(sc: SparkContext) -> bool:
    return any(path.endswith(_ARCHIVE_NAME) for path in sc.listFiles)


@cache
def _build_package_zip() -> bytes:
    package_dir = Path(__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    return buffer.getvalue()
