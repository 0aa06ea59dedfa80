"""Temporary folders on storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from weirhouse.session import temporary_settings
from weirhouse.sources.filesystem import NO_SUCCESS_MARKER, StoragePath

Store = Callable[[DataFrame], DataFrame]

# Without this setting, Spark keeps a query's shuffle files until its plan is garbage-collected.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_application_folders: dict[tuple[str, str], str] = {}
_lock = Lock()


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return tempfile.gettempdir()


def allocate_temp_folder(spark: SparkSession, purpose: str) -> StoragePath:
    """An unused path under `spark.checkpoint.dir` that lasts until the application ends."""
    with _lock:
        root = _get_shared_root(spark)
        key = (spark.sparkContext.applicationId, root)
        if key not in _application_folders:
            folder = StoragePath(spark, root).absolute() / f"weirhouse-{uuid4().hex}"
            folder.make_folder()
            folder.remove_at_exit()
            _application_folders[key] = folder.uri
    return (
        StoragePath(spark, _application_folders[key]) / f"{purpose}-{uuid4().hex[:16]}"
    )


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[StoragePath]:
    """Yield a temporary folder that is deleted when the context exits, even on error."""
    folder = allocate_temp_folder(spark, purpose)
    try:
        yield folder
    finally:
        folder.remove()


def _materialize(rows: DataFrame, folder: StoragePath) -> DataFrame:
    rows.write.options(**NO_SUCCESS_MARKER).parquet(folder.uri)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.uri)


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to shared storage and read it back, to avoid recomputing a reused result.

    This truncates the lineage and survives executor loss. Unlike a checkpoint, the copy is columnar
    and has a known size, which enables column pruning and better join planning downstream.
    """
    return _materialize(rows, allocate_temp_folder(rows.sparkSession, "rows"))


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the files when the context exits."""
    with temporary_folder(rows.sparkSession, "rows") as folder:
        yield _materialize(rows, folder)


@contextmanager
def scratch_store(spark: SparkSession) -> Iterator[Store]:
    """Yield a function that materializes intermediate results, deleted when the context exits.

    Within the context, each step's shuffle files are cleaned up as soon as its result is written.
    """
    with temporary_folder(spark, "steps") as folder, temporary_settings(
        spark, SHUFFLE_CLEANUP_CONF
    ):
        yield lambda rows: _materialize(rows, folder / uuid4().hex[:16])
