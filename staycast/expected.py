"""Reference SQL queries that define each job's expected output.

Each query lives in the ``sql`` directory next to its job and runs on DuckDB, with the input tables as views.
They favor readability over speed and share no logic with the jobs, so they serve as test oracles.
"""

from __future__ import annotations

from collections.abc import Callable
from importlib.resources import files


def with_shared_views(query: str) -> str:
    """Prepend the view definitions from ``plans/sql/shared_views.sql`` to a query."""
    views_sql = (files("staycast.plans") / "sql" / "shared_views.sql").read_text()
    return f"{views_sql}\nSELECT * FROM (\n{query})"


def get_expected_sql(job: Callable) -> str | None:
    """Return the job's reference query, or None if it has no SQL equivalent."""
    if not (package := job.__module__.rpartition(".")[0]):
        return None
    path = files(package) / "sql" / f"{job.__name__}.sql"
    return with_shared_views(path.read_text()) if path.is_file() else None
