"""Registry of built-in jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from hitparade.plans import (
    dashboard,
    estimates,
    exploration,
    learning,
    live,
    loading,
    networks,
    quality,
    series,
    trends,
    upkeep,
    uploads,
)

Job = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    loading,
    uploads,
    dashboard,
    exploration,
    series,
    quality,
    upkeep,
    trends,
    networks,
    estimates,
    live,
    learning,
)

# A job is a public function defined in one of these modules with a DataFrame return annotation.
JOBS: dict[str, Job] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and inspect.getmodule(member) is module
    and not name.startswith("_")
    and inspect.signature(member).return_annotation is DataFrame
}


def get_reference_sql(job_name: str) -> str | None:
    """Return the job's DuckDB reference query, or None if it has no SQL equivalent."""
    return getattr(inspect.getmodule(JOBS[job_name]), f"{job_name.upper()}_SQL", None)
