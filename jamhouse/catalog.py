"""Job discovery. A job is any function whose first two parameters are ``spark`` and ``data_dir``."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from jamhouse import plans, streaming

JobFunction = Callable[[SparkSession, str], DataFrame]


def get_jobs() -> dict[str, JobFunction]:
    """Return all jobs keyed by name, in module order."""
    modules = [
        importlib.import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        )
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def summary(job: JobFunction) -> str:
    """Return the first paragraph of a job's docstring as a single line."""
    return " ".join(inspect.getdoc(job).partition("\n\n")[0].split())
