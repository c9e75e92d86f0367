"""Select the shops covered by the report and resolve their account managers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_distinct,
    col,
    collect_set,
    count,
    flatten,
    size,
    sort_array,
)

from stallbook.functions.logic import false_if_null
from stallbook.operators.joins import join_lookup


def flag_reported_managers(
    lookup: DataFrame, manager_names: Sequence[str]
) -> DataFrame:
    """Add ``is_reported`` to the lookup to expose name mismatches such as a missing accent."""
    return lookup.withColumn(
        "is_reported", false_if_null(col("manager").isin(*manager_names))
    )


def join_shop_manager(shops: DataFrame, managers: DataFrame) -> DataFrame:
    """Left join shops to every matching manager name, using null-safe equality on ``am_id``.

    Identical lookup rows are deduplicated before the join and counted in ``lookup_rows``.
    Unmatched shops are kept, with nulls in the lookup columns.
    """
    lookup = managers.groupBy("am_id", "manager").agg(count("*").alias("lookup_rows"))
    return join_lookup(shops, lookup, ["am_id"], match_nulls=True)


def filter_managed_shops(
    shops_with_manager: DataFrame, manager_names: Sequence[str]
) -> DataFrame:
    """Keep rows whose manager exactly matches one of the given names."""
    return shops_with_manager.filter(col("manager").isin(*manager_names))


def count_pairs_per_shop(assignments: DataFrame) -> DataFrame:
    """Aggregate to one row per shop ID, counting (shop row, lookup row) matches in ``pairs``."""
    attributes = [c for c in assignments.columns if c not in ("shop_id", "lookup_rows")]
    return assignments.groupBy("shop_id").agg(
        F.sum("lookup_rows").alias("pairs"),
        *(any_value(c).alias(c) for c in attributes),
    )


def exclude_duplicated_shops(assigned_shops: DataFrame) -> DataFrame:
    """Filter :func:`count_pairs_per_shop` output to shops with one shop row and one lookup row.

    There is no rule for choosing among duplicates, and keeping them all would double-count sales.
    """
    return assigned_shops.filter(col("pairs") == 1).drop("pairs")


def find_duplicated_shop_ids(assigned_shops: DataFrame) -> DataFrame:
    """Return the shop IDs that :func:`exclude_duplicated_shops` removes."""
    return assigned_shops.filter(col("pairs") > 1).select("shop_id")


def summarize_duplicated_shops(assignments: DataFrame) -> DataFrame:
    """Summarize duplicated shop IDs, distinguishing duplicate shop rows from duplicate lookup rows.

    ``pair_count`` counts (shop row, lookup row) matches, ``shop_rows`` the shop rows involved and
    ``manager_count`` the distinct manager names.
    """
    per_name = assignments.groupBy("shop_id", "am_id", "manager").agg(
        count("*").alias("shop_rows"), F.sum("lookup_rows").alias("pairs")
    )
    # The sets contain only reported managers, so their size is bounded by that list.
    per_account = per_name.groupBy("shop_id", "am_id").agg(
        F.max("shop_rows").alias("shop_rows"),
        F.sum("pairs").alias("pairs"),
        collect_set("manager").alias("names"),
    )
    manager_names = array_distinct(flatten(collect_set(sort_array("names"))))
    return (
        per_account.groupBy("shop_id")
        .agg(
            F.sum("pairs").alias("pair_count"),
            F.sum("shop_rows").alias("shop_rows"),
            size(manager_names).cast("bigint").alias("manager_count"),
        )
        .filter(col("pair_count") > 1)
    )


def count_shops_per_seller(managed_shops: DataFrame) -> DataFrame:
    """Count shops per seller and manager as ``shop_matches``, including null seller IDs."""
    return managed_shops.groupBy("seller_id", "manager").agg(
        count("*").alias("shop_matches")
    )
