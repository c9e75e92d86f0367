"""Null-safe boolean expressions."""

from __future__ import annotations

from pyspark.sql import Column


def false_if_null(condition: Column) -> Column:
    """Treat a null condition as false, so it can be safely negated or stored."""
    return condition.eqNullSafe(True)
