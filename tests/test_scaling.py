"""Tests for the physical plan properties that determine performance at scale."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, concat, lit, spark_partition_id, when

from stallbook import Marketplace
from stallbook.analytics import managers, products, shops
from stallbook.audits import changes, links, profile
from stallbook.config import DEFAULT_CONFIG
from stallbook.plans import kpis, scorecard
from stallbook.plans.marketplace import read_prior_and_current_dumps
from stallbook.session import session_settings
from stallbook.sources.tables import TABLE_COLUMNS
from tests.support.compare import LARGE_DATA_SETTINGS, to_multiset, get_executed_plan
from tests.support.example import create_example_marketplace

ROW_COUNT = 60_000

# Lower the AQE size thresholds so that Spark detects skewed partitions in the small test data.
LOW_SKEW_THRESHOLD_SETTINGS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.fixture(scope="module")
def lopsided(spark, tmp_path_factory):
    """Return a skewed marketplace where one SKU, seller and shop each have a third of the rows."""
    folder = tmp_path_factory.mktemp("lopsided")
    row_id = col("id")

    def make_key(prefix, hot_remainder=None):
        is_hot = (row_id % 3).eqNullSafe(hot_remainder)
        return when(is_hot, f"{prefix}-hot").otherwise(concat(lit(prefix), row_id))

    def write_table(table, *values):
        df = spark.range(ROW_COUNT, numPartitions=8).select(*map(lit, values))
        df.toDF(*TABLE_COLUMNS[table]).write.parquet(f"{folder}/{table}.parquet")

    sku = make_key("k", 0)
    seller = make_key("u", 1)
    shop = make_key("s", 1)
    day = "2018-01-10"
    write_table("order_lines", make_key("o"), day, "paid", "NEW", sku, seller, "1")
    write_table("products", make_key("p"), sku, day, "published", "", shop, "", "1")
    write_table("shops", make_key("s"), "", "pro", "maker", "0.1", "", seller, "a1")
    market = Marketplace.read(spark, str(folder), DEFAULT_CONFIG)
    return market.with_tables(managers=create_example_marketplace(spark).managers)


def test_scorecard_scans_each_table_once_with_column_pruning_and_filter_pushdown(
    spark, sample_dump
):
    market = Marketplace.read(spark, sample_dump, DEFAULT_CONFIG)
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(scorecard.shop_scorecard(market))
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    assert len(scans) == 4
    (order_lines_scan,) = (scan for scan in scans if "order_lines" in scan)
    pushed_filters, read_schema = re.search(
        r"PushedFilters: (.*), ReadSchema: (.*)", order_lines_scan
    ).groups()
    assert (
        "StringStartsWith(ordered_at,2017-12)" in pushed_filters
        and "In(line_status" in pushed_filters
    )
    assert "sku" not in read_schema and "order_number" not in read_schema


def test_profile_reads_one_column_per_task_without_sorting(lopsided):
    profile_df = profile.column_profile(lopsided)
    plan = get_executed_plan(profile_df)
    parquet_columns = [
        c
        for table in ("order_lines", "products", "shops")
        for c in TABLE_COLUMNS[table]
    ]
    assert re.findall(r"ReadSchema: struct<(.*)", plan) == [
        f"{c}:string>" for c in parquet_columns
    ]
    assert not re.search(r"\b(Sort|Expand|Generate|Window)\b", plan)
    third = ROW_COUNT // 3
    assert (
        "order_lines",
        "sku",
        ROW_COUNT,
        0,
        2 * third + 1,
        6,
        "k-hot",
        third,
    ) in to_multiset(profile_df)


def test_asof_join_of_sales_and_listings_uses_single_shuffle(spark, sample_dump):
    market = Marketplace.read(spark, sample_dump, DEFAULT_CONFIG)
    with session_settings(spark, LARGE_DATA_SETTINGS):
        plan = get_executed_plan(products.line_listing_asof(market))
    shuffle_keys = re.findall(
        r"hashpartitioning\((.*), \d+\)", re.sub(r"#\d+", "", plan)
    )
    assert shuffle_keys == ["sku", "sku, listed_on"]
    assert "Join" not in plan


def test_hot_sku_sales_are_distributed_across_tasks(spark, lopsided):
    with session_settings(spark, LARGE_DATA_SETTINGS | LOW_SKEW_THRESHOLD_SETTINGS):
        lines_df = products.line_listing_asof(lopsided).withColumn(
            "task", spark_partition_id()
        )
        rows_per_task = Counter(line.task for line in lines_df.collect())
    assert rows_per_task.total() == ROW_COUNT
    assert max(rows_per_task.values()) < ROW_COUNT / 10


def test_dump_diff_shuffles_once_with_low_cardinality_columns_adjacent(
    spark, sample_dump
):
    dumps = read_prior_and_current_dumps(spark, sample_dump, DEFAULT_CONFIG)
    plan = re.sub(r"#\d+", "", get_executed_plan(changes.order_dump_diff(*dumps)))
    assert re.findall(r"hashpartitioning\((.*), \d+\)", plan) == [
        "order_status, line_status, ordered_at, order_number, seller_id, sku, gmv"
    ]
    assert "partial_sum" in plan.partition("Exchange")[2]
    assert not re.search("Broadcast|Join|Sort", plan)


def test_hot_sku_matches_are_counted_without_join_explosion(spark, lopsided):
    with session_settings(spark, LARGE_DATA_SETTINGS):
        lines_sold = dict(kpis.recent_listing_sales(lopsided).collect())
    third = ROW_COUNT // 3
    assert lines_sold == {
        "Ada": third * third + third * third + third,
        "Zoé": 0,
        "Ben": 0,
    }


@pytest.mark.parametrize(
    "analysis, hot_keys",
    [
        (scorecard.unordered_scorecard, {"am_id", "seller_id"}),
        (kpis.recent_listing_sales, {"am_id", "sku"}),
        (links.recent_listing_lines, {"am_id", "sku", "seller_id"}),
        (links.shared_sku_audit, {"sku"}),
        (managers.manager_portfolio, {"am_id", "seller_id"}),
        (products.line_listing_asof, {"sku"}),
        (shops.days_to_first_sale, {"am_id", "seller_id"}),
        (shops.shop_commission, {"am_id", "shop_id"}),
    ],
)
def test_skew_join_splits_hot_key_partitions(spark, lopsided, analysis, hot_keys):
    with session_settings(spark, LARGE_DATA_SETTINGS | LOW_SKEW_THRESHOLD_SETTINGS):
        plan = get_executed_plan(analysis(lopsided))
    assert set(re.findall(r"Join\(skew=true\) \[coalesce\((\w+)#", plan)) == hot_keys
    assert not re.search("Broadcast|Cartesian|Python", plan)


def test_skew_is_detected_with_thousands_of_partitions(spark, lopsided):
    shuffle_settings = {
        "spark.sql.shuffle.partitions": "2500",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    partition_size_settings = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k"}
    with session_settings(
        spark, LOW_SKEW_THRESHOLD_SETTINGS | shuffle_settings | partition_size_settings
    ):
        plan = get_executed_plan(
            kpis.join_line_recent_listing(lopsided.sales, lopsided.listings)
        )
    assert "skew=true" in plan
