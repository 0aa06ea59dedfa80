"""SparkSession configuration and helpers for running jobs and handling their errors."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 12

# Exceptions raised by a failed Spark job, as opposed to a bug in the calling code.
JOB_ERRORS = (PySparkException, Py4JJavaError, OSError)
# Spark error classes for missing or corrupt input. These are not retryable.
INPUT_ERROR_CLASSES = (
    "PATH_NOT_FOUND",
    "UNABLE_TO_INFER_SCHEMA",
    "COLUMN_ALREADY_EXISTS",
    "MALFORMED_RECORD_IN_PARSING",
    "MALFORMED_CSV_RECORD",
    "FAILED_READ_FILE.PARQUET_COLUMN_DATA_TYPE_MISMATCH",
)

# These settings do not affect results; every job also runs on an externally created session.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Jobs repeat many small plans per export or batch; the default 100-entry cache evicts them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("weirhouse")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run `job` for each item concurrently, so small tables do not leave the cluster idle.

    Results preserve the order of `items`. If any job fails, the others finish before the first
    error is raised. Jobs inherit the caller's job group, so cancelling it cancels them too.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]


def describe_error(error: Exception) -> str:
    """Return a one-line error summary without Spark query plans or stack traces."""
    messages = [] if isinstance(error, Py4JJavaError) else [str(error)]
    cause = getattr(error, "java_exception", None)
    while cause is not None:
        messages.append(cause.getMessage() or cause.toString())
        cause = cause.getCause()
    return " ".join(message.partition("\n")[0] for message in messages)


def is_input_error(error: Exception) -> bool:
    """Return whether a Spark job failed due to bad input rather than a cluster or storage issue."""
    description = describe_error(error)
    return any(f"[{error_class}" in description for error_class in INPUT_ERROR_CLASSES)
