"""Discovery of built-in jobs and their equivalent SQL queries."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame

import millrace.jobs

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return all jobs, keyed by name.

    A job is a public function in a job module that takes `spark, input_dir` and returns a DataFrame.
    """
    jobs = {}
    for module_info in pkgutil.walk_packages(millrace.jobs.__path__, "millrace.jobs."):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            signature = inspect.signature(function)
            has_job_params = list(signature.parameters)[:2] == ["spark", "input_dir"]
            is_public_definition = (
                function.__module__ == module.__name__ and not name.startswith("_")
            )
            if (
                is_public_definition
                and has_job_params
                and signature.return_annotation == "DataFrame"
            ):
                jobs[name] = function
    return jobs


def get_equivalent_sql(job: Job) -> str | None:
    """Return the DuckDB query over the input tables that matches the job's result with default settings, if any."""
    sql_file = files(job.__module__.rpartition(".")[0]) / f"{job.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
