"""Spark session setup."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Small Arrow batches fit in the CPU cache and let Python decode payloads while Spark reads.
SMALL_ARROW_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"}
# A task that writes to only a few partitions keeps one file open for each, avoiding a sort.
CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "8"}
# Each streaming query runs in a cloned session. With artifact isolation, each would start its own
# Python workers and recompile its code, and just a few configs would thrash the codegen cache.
_CODEGEN_CACHE_SETTINGS = {
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}
DEFAULT_SETTINGS = {
    **SMALL_ARROW_BATCH_SETTINGS,
    **_CODEGEN_CACHE_SETTINGS,
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session for the jobs. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("tracetally")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def is_aqe_enabled(spark: SparkSession) -> bool:
    """Return whether adaptive query execution (AQE) is enabled."""
    return spark.conf.get("spark.sql.adaptive.enabled").lower() == "true"


@contextmanager
def overriding(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
