"""Fault injection: simulate worker failure by dropping the shuffle output of running jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

from pyspark.sql import SparkSession

_POLL_SECONDS = 0.002
_MAX_ATTEMPTS = 10


def run_with_shuffle_loss(spark: SparkSession, check: Callable[[], None]) -> None:
    """Run ``check`` while injecting shuffle loss, repeating until at least one task has failed."""
    context = spark.sparkContext._jsc.sc()
    failures_before = _count_failed_tasks(context)
    for _ in range(_MAX_ATTEMPTS):
        with _inject_shuffle_loss(context):
            check()
        if _count_failed_tasks(context) > failures_before:
            return
    raise AssertionError("no task missed its input")


def _count_failed_tasks(context) -> int:
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorList(True).head().failedTasks()


@contextmanager
def _inject_shuffle_loss(context) -> Iterator[None]:
    """Drop all shuffle output as each job starts. Once per job is within the stage retry limit."""
    scheduler = context.dagScheduler()
    host = context.env().blockManager().blockManagerId().host()
    stop_event = Event()

    def drop_output_on_new_jobs(last_job_count: int) -> None:
        while not stop_event.wait(_POLL_SECONDS):
            if (job_count := scheduler.numTotalJobs()) > last_job_count:
                scheduler.workerRemoved("worker", host, "made-up loss of a machine")
                last_job_count = job_count

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(drop_output_on_new_jobs, scheduler.numTotalJobs())
        try:
            yield
        finally:
            stop_event.set()
        future.result()
