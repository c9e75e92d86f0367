"""Quarantine input rows with unparseable values so they can be corrected."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stallbook.plans.faults import VALUE_CHECKS, find_violations
from stallbook.plans.marketplace import Marketplace
from stallbook.storage.files import child_path


def quarantine_unreadable_values(market: Marketplace, target: str) -> DataFrame:
    """Overwrite ``<target>/quarantine`` with this dump's unparseable values and read it back.

    Each row has the failed check in ``check_name`` and the full input row in ``record``.
    """
    quarantine_path = child_path(target, "quarantine")
    violations = find_violations(market, VALUE_CHECKS)
    violations.hint("rebalance").write.mode("overwrite").parquet(quarantine_path)
    return market.spark.read.schema(violations.schema).parquet(quarantine_path)
