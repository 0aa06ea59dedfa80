"""Discover the jobs that run on a data folder, so they can be listed and run by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]

JOB_PACKAGES = ("plans", "quality", "reports", "models", "streaming")


def all_jobs() -> dict[str, Job]:
    """Return all public functions in the job packages whose parameters start with (spark, data_dir)."""
    jobs = {}
    for package_name in JOB_PACKAGES:
        package = importlib.import_module(f"{__package__}.{package_name}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                param_names = list(inspect.signature(function).parameters)
                if not name.startswith("_") and param_names[:2] == [
                    "spark",
                    "data_dir",
                ]:
                    jobs[name] = function
    return jobs


def get_equivalent_sql(job: Job) -> str | None:
    """Return the job's equivalent DuckDB query, or None if the job has no SQL equivalent."""
    path = Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"
    return path.read_text(encoding="utf-8") if path.exists() else None
