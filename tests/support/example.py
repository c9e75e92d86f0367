"""An example marketplace small enough to verify by hand. All names and rows are synthetic."""

from __future__ import annotations

import csv
import io
from collections.abc import Iterable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from stallbook import Marketplace, ReportConfig
from stallbook.operators.frames import create_literal_df
from stallbook.sources.tables import MANAGER_LOOKUP, REPORT_EXTRACTS, table_schema

CONFIG = ReportConfig(run_date=date(2018, 1, 15), managers=("Ada", "Zoé", "Ben"))

FILES = {
    "AM_id.csv": """\
am_id,manager
a1,Ada
a2,Zoé
a3,Ben
a4,Other
""",
    "shop.csv": """\
_id,slug,shopType,proType,commissionRate,displayName,user,accountManager
s1,oak,pro,dealer,0.20,"Oak, ""the"" shop",u1,a1
s2,,private,,0.25,,u2,a2
s3,elm,pro,maker,0.15,Elm,u3,a3
s4,oak-2,pro,dealer,0.20,Oak Two,u1,a2
s5,ash,pro,dealer,0.20,Ash,u5,a4
s6,fir,private,NA,0.25,Fir,u6,
s7,yew,private,NA,0.25,Yew,u7,a1
""",
    "product.csv": """\
_id,sku,createdAt,status,createdBy,shop._id,shop.name,pricing.price.value
p1,k1,2017-06-10T09:00:00.000Z,sold_out,u1,s1,Oak,100
p2,k2,2017-12-31T23:59:59.000Z,published,u1,s1,Oak,50
p3,k3,2018-01-01T00:00:00.000Z,accepted,u1,s1,Oak,20
p4,,2018-01-03T10:00:00.000Z,awaiting_crop,u1,s1,Oak,30
p5,k5,2017-01-05T10:00:00.000Z,rejected,u1,s1,Oak,10
p6,k6,2018-01-31T23:30:00-02:00,removed,u2,s2,,75
p7,k7,2017-12-02T08:00:00.000Z,removed_by_seller,u2,s2,,40
p8,k7,2018-01-08T08:00:00.000Z,published,u2,s2,,40
p9,k9,2018-01-09T08:00:00.000Z,draft,u3,s3,Elm,15
p10,k10,2018-02-02T08:00:00.000Z,published,u1,s4,Oak Two,60
p11,k11,2018-01-10T08:00:00.000Z,published,u5,s5,Ash,90
""",
    "order.csv": """\
Order number,Created at,Order status,Order product status,Product Sku,Seller id,GMV
o1,2018-01-06 10:00:00,paid,SHIPPED,k1,u1,100.00
o1,2018-01-06 10:00:00,paid,NEW,k3,u1,20.50
o2,2017-12-31 23:59:59,paid,DELIVERED,k2,u1,49.50
o3,2018-01-09 12:00:00,paid,ABORTED,k7,u2,40.25
o4,2018-01-10 12:00:00,paid,CANCELLED,k6,u2,75.00
o5,2018-01-11 12:00:00,unpaid,NEW,k6,u2,75.00
o6,2018-01-12 12:00:00,paid,CONFIRMED,k11,u5,90.00
o7,2017-11-30 12:00:00,paid,TRANSFER_PROCESSED,k1,u1,oops
o8,2018-01-13 12:00:00,paid,PENDING,k9,u3,
,2018-01-14 12:00:00,paid,TRANSFER_REQUESTED,,u2,5.00
""",
}

# Expected report for January 2018, calculated by hand.
EXPECTED_REPORT_CSV = """\
s1,oak,pro,dealer,0.20,"Oak, ""the"" shop",u1,a1,Ada,2017-06-10T09:00:00.000Z,\
6,2017,1,1,"120,5","","170,0"
s2,0,private,0,0.25,0,u2,a2,Zoé,2017-12-02T08:00:00.000Z,12,2017,2,1,"45,25","","45,25"
s4,oak-2,pro,dealer,0.20,Oak Two,u1,a2,Zoé,2018-02-02T08:00:00.000Z,2,2018,0,0,"120,5","","170,0"
s3,elm,pro,maker,0.15,Elm,u3,a3,Ben,0,0,0,0,0,0,"",0
s7,yew,private,0,0.25,Yew,u7,a1,Ada,0,0,0,0,0,0,"",0
"""
EXPECTED_REPORT_ROWS = [
    (row_number, *row)
    for row_number, row in enumerate(csv.reader(io.StringIO(EXPECTED_REPORT_CSV)), 1)
]

_EXTRACTS = (*REPORT_EXTRACTS, MANAGER_LOOKUP)

ROWS = {
    extract.table: [
        tuple(None if value in ("", "NA") else value for value in record)
        for record in csv.reader(FILES[extract.name].splitlines()[1:])
    ]
    for extract in _EXTRACTS
}


def table(spark: SparkSession, name: str, rows: Iterable[Sequence]) -> DataFrame:
    return create_literal_df(spark, table_schema(name).toDDL(), rows)


def create_example_marketplace(
    spark: SparkSession, **tables: Iterable[Sequence]
) -> Marketplace:
    """Build the example marketplace, overriding the rows of any tables passed by keyword."""
    return Marketplace(
        spark, CONFIG, lambda name: table(spark, name, tables.get(name, ROWS[name]))
    )


def write_example_files(
    folder: Path, overrides: dict[str, str | None] | None = None
) -> str:
    """Write the example as raw extracts, applying per-file overrides (``None`` omits the file)."""
    folder.mkdir(parents=True)
    for extract in _EXTRACTS:
        text = (FILES | (overrides or {}))[extract.name]
        if text is not None:
            (folder / extract.name).write_bytes(text.encode(extract.encoding))
    return str(folder)


def make_sale(
    order_number="o1", at="2018-01-10", sku="k1", seller="u1", gmv="10"
) -> tuple:
    return order_number, at, "paid", "SHIPPED", sku, seller, gmv


def make_listing(
    product_id="p1",
    sku="k1",
    at="2018-01-02",
    shop_id="s1",
    price="10",
    created_by=None,
) -> tuple:
    return product_id, sku, at, "published", created_by, shop_id, None, price


def shop(shop_id="s1", seller="u1", am_id="a1") -> tuple:
    return shop_id, None, "pro", None, "0.1", None, seller, am_id
