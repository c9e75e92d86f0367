"""Catalog of named queries. Each takes a session and a data directory and returns a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from stallbook.analytics import queries as analytics
from stallbook.audits import queries as audits
from stallbook.jobs import queries as jobs
from stallbook.models import queries as models
from stallbook.plans import queries as report
from stallbook.plans import steps, values


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: query_fn
        for module in (report, jobs, audits, analytics, models, steps, values)
        for name, query_fn in inspect.getmembers(module, inspect.isfunction)
        if query_fn.__module__ == module.__name__ and not name.startswith("_")
    }
