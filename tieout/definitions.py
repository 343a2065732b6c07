"""Reference SQL for job results, written in DuckDB's dialect against views named after the source tables.

A job's definition is the file ``sql/<job name>.sql`` in the job's package. The definitions are written for
clarity, not scale, and the tests validate the Spark jobs against them.
"""

from __future__ import annotations

from collections.abc import Callable
from importlib.resources import files
from importlib.resources.abc import Traversable

_PACKAGES_WITH_CTES = ("tieout.plans", "tieout.matching")


def _get_sql_file(package: str, name: str) -> Traversable:
    return files(package) / "sql" / f"{name}.sql"


def with_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs, such as ``entries`` and ``breaks``, to make a query self-contained."""
    ctes = (
        _get_sql_file(package, "shared_terms").read_text()
        for package in _PACKAGES_WITH_CTES
    )
    return f"WITH {','.join(ctes)}SELECT * FROM (\n{query}\n)"


def get_sql_definition(job: Callable) -> str | None:
    """Return the reference SQL for a job with its default arguments, or ``None`` if it has no fixed expected result."""
    package = job.__module__.rpartition(".")[0]
    if package and (sql_file := _get_sql_file(package, job.__name__)).is_file():
        return with_shared_ctes(sql_file.read_text())
    return None
