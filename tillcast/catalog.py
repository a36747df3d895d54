"""Job discovery. A job is any public function in a job module that takes (spark, data_dir, ...)."""

import inspect
from collections.abc import Callable
from importlib import import_module
from pkgutil import iter_modules
from types import ModuleType

from pyspark.sql import DataFrame

from tillcast import plans, streaming


def get_module_jobs(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs defined in a module, keyed by name."""
    return {
        name: job
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(job).parameters)[:2] == ["spark", "data_dir"]
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all batch and streaming jobs, keyed by name."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in iter_modules(package.__path__, f"{package.__name__}."):
            jobs |= get_module_jobs(import_module(module_info.name))
    return jobs
