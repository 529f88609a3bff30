"""Discovery of the library's jobs, indexed by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from staycast import models, plans, streaming


def _is_job_function(func: Callable) -> bool:
    signature = inspect.signature(func, eval_str=True)
    return (
        list(signature.parameters)[:2] == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all public ``(spark, data_dir, ...) -> DataFrame`` functions in the job packages, keyed by name."""
    jobs = {}
    for package in (plans, streaming, models):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for name, func in inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            ):
                if (
                    func.__module__ == module.name
                    and not name.startswith("_")
                    and _is_job_function(func)
                ):
                    jobs[name] = func
    return dict(sorted(jobs.items()))
