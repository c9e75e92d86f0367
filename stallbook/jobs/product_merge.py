"""Maintain a product table by diffing full dumps, which carry no change flags of their own."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from stallbook.operators.keys import keep_first_per_key
from stallbook.sources.tables import TABLE_COLUMNS
from stallbook.storage.files import child_path
from stallbook.storage.versioned import UpsertTable

_ATTRIBUTES = TABLE_COLUMNS["products"][1:]
_COLUMNS = ("product_id", *_ATTRIBUTES, "change_kind", "prior_status")
_SCHEMA = ", ".join([*(f"{column} string" for column in _COLUMNS), "changed_in bigint"])

# Duplicate products in a dump are resolved by keeping the first row in this sort order.
_DEDUP_ORDER_COLUMNS = (
    "status",
    "sku",
    "created_at",
    "created_by",
    "shop_id",
    "shop_name",
    "price",
)


class ProductTable:
    """One row per product ever seen, with its change type as of the last dump that had changes.

    A merge writes only the changed rows, as a new version. Existing data is never rewritten in
    place, so an interrupted merge cannot lose any products.
    """

    def __init__(self, spark: SparkSession, target: str) -> None:
        self._table = UpsertTable(
            spark, child_path(target, "products"), _SCHEMA, ["product_id"]
        )

    def load(self, dump_df: DataFrame) -> None:
        """Overwrite the table with a dump, which becomes the baseline for change detection."""
        version = self._table.next_version()
        change_columns = {
            "change_kind": lit("unchanged"),
            "prior_status": col("status"),
            "changed_in": lit(version).cast("bigint"),
        }
        self._table.replace(
            _deduplicate_products(dump_df).withColumns(change_columns), version
        )

    def merge(self, dump_df: DataFrame) -> None:
        """Merge a full dump into the table. A dump equal to the stored products changes nothing."""
        version = self._table.next_version()
        attributes = struct(*_ATTRIBUTES)
        existing_df = self._table.read().filter(col("change_kind") != "deleted")
        incoming_df = _deduplicate_products(dump_df)
        old, new = col("old"), col("new")
        change_kind = (
            when(old.isNull(), "inserted")
            .when(new.isNull(), "deleted")
            .otherwise("updated")
        )
        changes_df = (
            existing_df.select("product_id", attributes.alias("old"))
            .join(
                incoming_df.select("product_id", attributes.alias("new")),
                "product_id",
                "full",
            )
            .filter(~old.eqNullSafe(new))
            .withColumn("kept", coalesce(new, old))
            .select(
                "product_id",
                "kept.*",
                change_kind.alias("change_kind"),
                old["status"].alias("prior_status"),
                lit(version).cast("bigint").alias("changed_in"),
            )
        )
        self._table.update(changes_df, version)

    def read(self) -> DataFrame:
        """Return the products with ``change_kind`` and ``prior_status``.

        ``change_kind`` is ``inserted``, ``updated`` or ``unchanged``. A product that is no longer
        in the dumps is soft-deleted: it is marked ``deleted`` and keeps its last known values.
        """
        last_change_version = self._table.history().agg(F.max("changed_in")).scalar()
        is_unchanged = (col("changed_in") < last_change_version) & (
            col("change_kind") != "deleted"
        )
        change_columns = {
            "change_kind": when(is_unchanged, "unchanged").otherwise(
                col("change_kind")
            ),
            "prior_status": when(is_unchanged, col("status")).otherwise(
                col("prior_status")
            ),
        }
        return self._table.read().withColumns(change_columns).select(*_COLUMNS)


def _deduplicate_products(dump_df: DataFrame) -> DataFrame:
    return keep_first_per_key(dump_df, ["product_id"], _DEDUP_ORDER_COLUMNS)
