"""Registry of jobs by name, and their equivalent SQL queries."""

import inspect
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame

from storepulse.plans import (
    audits,
    dashboard,
    deliveries,
    insights,
    landing,
    predictions,
    transform,
    warehouse,
)
from storepulse.streaming import aggregates, logs

Job = Callable[..., DataFrame]

JOB_MODULES = (
    landing,
    transform,
    dashboard,
    deliveries,
    warehouse,
    audits,
    insights,
    predictions,
    aggregates,
    logs,
)

# Every public function defined in one of these modules is registered as a job.
JOBS: dict[str, Job] = {
    name: function
    for module in JOB_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}


def equivalent_sql(job: Job) -> str | None:
    """Return the job's equivalent DuckDB query over views named after the feeds, or None if it has none."""
    sql_file = files(inspect.getmodule(job).__package__) / "sql" / f"{job.__name__}.sql"
    return with_common_ctes(sql_file.read_text("utf-8")) if sql_file.is_file() else None


def with_common_ctes(query: str) -> str:
    """Prepend the shared CTEs for the cleaned and staged tables to a DuckDB query."""
    common_ctes = (files("storepulse.plans") / "sql" / "common_tables.sql").read_text(
        "utf-8"
    )
    return f"{common_ctes}\nSELECT * FROM (\n{query})"
