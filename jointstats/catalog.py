"""Job discovery and loading of each job's reference SQL."""

from __future__ import annotations

import importlib
import pkgutil
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from jointstats import plans, streaming
from jointstats.plans.registry import JOBS


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover and return all batch and streaming jobs, sorted by name."""
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(sorted(JOBS.items()))


def load_reference_sql(job: Callable[..., DataFrame]) -> str | None:
    """Load the DuckDB query that reproduces the job's default output from the source tables.

    The query is stored in `sql/<job>.sql` next to the job's module. Returns None for jobs with no
    SQL equivalent, such as those with approximate, noisy or model-based results.
    """
    sql_path = resources.files(job.__module__) / "sql" / f"{job.__name__}.sql"
    return (
        prepend_common_ctes(sql_path.read_text("utf-8")) if sql_path.is_file() else None
    )


def prepend_common_ctes(query: str) -> str:
    """Prefix a query with the shared CTEs from `plans/common.sql`."""
    common_ctes = (resources.files(plans) / "common.sql").read_text("utf-8")
    return f"{common_ctes}SELECT * FROM (\n{query})"
