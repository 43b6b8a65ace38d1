"""Job entry points: functions of ``(spark, data_dir)`` that run the operators on input tables.

``data_dir`` holds the input tables as ``<name>.parquet``. If a job can be expressed in plain SQL,
``sql/<job>.sql`` contains a DuckDB reference query that the tests compare its output against.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from waystation.plans import (
    demand,
    learning,
    network,
    releases,
    service,
    stations,
    streams,
)

_JOB_MODULES = (
    service,
    network,
    stations,
    demand,
    releases,
    streams,
    learning,
)
_SQL_DIR = resources.files(__name__) / "sql"


def get_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs, keyed by name."""
    return {
        name: member
        for module in _JOB_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member) and member.__module__ == module.__name__
    }


def plain_sql(job: str) -> str | None:
    """Return a job's reference SQL query over the input tables, or None if it has none."""
    sql_file = _SQL_DIR / f"{job}.sql"
    return with_shared_ctes(sql_file.read_text("utf-8")) if sql_file.is_file() else None


def with_shared_ctes(statement: str) -> str:
    """Prepend the shared CTEs, such as ``calls``, to a SQL statement."""
    ctes = (_SQL_DIR / "shared_terms.sql").read_text("utf-8")
    return f"{ctes}SELECT * FROM (\n{statement})"
