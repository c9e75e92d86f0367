"""Input table definitions. All columns are strings, as delivered in the source extracts."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StringType, StructField, StructType

from stallbook.errors import MissingColumnError
from stallbook.storage.files import child_path


@dataclass(frozen=True)
class Extract:
    """A source file, or folder of files, exported by the marketplace.

    Attributes:
        name: File or folder name in the source system.
        table: Input table the extract is loaded into, if the report uses it.
        columns: Mapping from required header names to target column names.
        lenient: Fill missing columns with nulls instead of rejecting the file's records.
    """

    name: str
    table: str | None = None
    columns: Mapping[str, str] = field(default_factory=dict)
    encoding: str = "UTF-8"
    lenient: bool = False

    def project(self, raw_df: DataFrame) -> DataFrame:
        """Select the required source columns and rename them to their target names."""
        _require_columns(self.name, self.columns, raw_df)
        return raw_df.select(
            *(col(f"`{src}`").alias(dst) for src, dst in self.columns.items())
        )


ORDER_EXTRACT = Extract(
    "order.csv",
    "order_lines",
    {
        "Order number": "order_number",
        "Created at": "ordered_at",
        "Order status": "order_status",
        "Order product status": "line_status",
        "Product Sku": "sku",
        "Seller id": "seller_id",
        "GMV": "gmv",
    },
)

PRODUCT_EXTRACT = Extract(
    "product.csv",
    "products",
    {
        "_id": "product_id",
        "sku": "sku",
        "createdAt": "created_at",
        "status": "status",
        "createdBy": "created_by",
        "shop._id": "shop_id",
        "shop.name": "shop_name",
        "pricing.price.value": "price",
    },
)

SHOP_EXTRACT = Extract(
    "shop.csv",
    "shops",
    {
        "_id": "shop_id",
        "slug": "slug",
        "shopType": "shop_type",
        "proType": "pro_type",
        "commissionRate": "commission_rate",
        "displayName": "display_name",
        "user": "seller_id",
        "accountManager": "am_id",
    },
)

MANAGER_LOOKUP = Extract(
    "AM_id.csv",
    "managers",
    {"am_id": "am_id", "manager": "manager"},
    encoding="ISO-8859-1",
)

REPORT_EXTRACTS = (ORDER_EXTRACT, PRODUCT_EXTRACT, SHOP_EXTRACT)

TABLE_COLUMNS = {
    **{e.table: tuple(e.columns.values()) for e in (*REPORT_EXTRACTS, MANAGER_LOOKUP)},
    "extract_records": ("extract_name", "header_line", "record_text"),
}


def table_schema(table: str) -> StructType:
    """Return the declared schema of an input table."""
    return StructType(
        [StructField(column, StringType()) for column in TABLE_COLUMNS[table]]
    )


def read_table(
    spark: SparkSession,
    folder: str,
    table: str,
    *,
    prefix: str = "",
    verify: bool = False,
) -> DataFrame:
    """Read ``<folder>/<prefix><table>.parquet`` with its declared schema.

    Declared columns missing from the Parquet files are read as nulls. Set ``verify`` to raise an
    error instead, at the cost of one small job to read the footer.
    """
    path = child_path(folder, f"{prefix}{table}.parquet")
    if verify:
        _require_columns(path, TABLE_COLUMNS[table], spark.read.parquet(path))
    return spark.read.schema(table_schema(table)).parquet(path)


def _require_columns(
    source: str, required_columns: Iterable[str], df: DataFrame
) -> None:
    actual_columns = set(df.columns)
    if missing := [name for name in required_columns if name not in actual_columns]:
        raise MissingColumnError(f"{source} lacks the columns {missing}")
