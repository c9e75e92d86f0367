"""Monthly marketplace and order metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    date_format,
    lit,
    sequence,
    when,
)

from stallbook.functions.amounts import zero_if_null, safe_divide, total, sum_or_zero
from stallbook.functions.dates import reporting_month
from stallbook.operators.frames import sum_by_key
from stallbook.operators.keys import where_filled
from stallbook.operators.months import into_two_month_periods, filter_by_month
from stallbook.operators.ranking import with_running_totals
from stallbook.periods import date_in_month
from stallbook.plans.listings import listings_per_shop_month
from stallbook.plans.marketplace import Marketplace
from stallbook.plans.sales import is_net_line, parse_order_line_columns


def marketplace_monthly_totals(market: Marketplace) -> DataFrame:
    """Aggregate gross and net orders, active sellers, GMV, listings and new shops by month."""
    is_net = is_net_line(market.config.net_line_statuses)
    orders = (
        where_filled(parse_order_line_columns(market.order_lines), "sale_month")
        .groupBy(col("sale_month").alias("report_month"), "order_number")
        .agg(bool_or(is_net).alias("is_net"))
        .groupBy("report_month")
        .agg(
            count("order_number").alias("gross_orders"),
            count(when(col("is_net"), col("order_number"))).alias("net_orders"),
            count("*").alias("activity"),
        )
    )

    is_current = col("is_current")
    sales = (
        where_filled(market.sales, "sale_month")
        .groupBy("sale_month")
        .agg(count_distinct("seller_id").alias("sellers"), total("gmv").alias("gmv"))
        .transform(into_two_month_periods, "sale_month")
        .select(
            "report_month",
            when(is_current, col("sellers")).alias("active_sellers"),
            when(is_current, col("gmv")).alias("gmv"),
            when(~is_current, col("gmv")).alias("gmv_before"),
        )
    )

    first_month = F.min("listed_month").over(Window.partitionBy("shop_id"))
    is_new_shop = (col("listed_month") == first_month) & col("shop_id").isNotNull()
    listings = listings_per_shop_month(market.listings).select(
        col("listed_month").alias("report_month"),
        "listings",
        is_new_shop.cast("int").alias("new_shops"),
        lit(1).alias("activity"),
    )

    # The month after a sale always gets a row for the GMV comparison; drop it if it has no activity.
    monthly_totals = sum_by_key(["report_month"], orders, sales, listings).filter(
        col("activity") > 0
    )
    return monthly_totals.select(
        "report_month",
        "gross_orders",
        "net_orders",
        "active_sellers",
        zero_if_null("gmv").alias("gmv"),
        "listings",
        "new_shops",
        safe_divide("gmv", "gmv_before").alias("gmv_ratio"),
    )


def replay_daily_order_count(market: Marketplace, first_month: str) -> DataFrame:
    """Recompute the month-to-date order count and GMV that each daily run would have reported.

    Returns one row per day, from the cutoff day of ``first_month`` to the run date. Each run covers
    its reporting month's sales through the previous day. An order is counted only on its first day,
    so the running sum is an exact distinct count and needs no range join of lines to run dates.
    """
    config = market.config
    keys = ["report_month", "run_date"]
    sales = filter_by_month(market.sales, "ordered_at", first_month, config.month)
    sales = where_filled(sales, "sale_day").withColumns(
        {"report_month": col("sale_month"), "run_date": date_add("sale_day", 1)}
    )
    new_orders = (
        where_filled(sales, "order_number")
        .groupBy("report_month", "order_number")
        .agg(F.min("run_date").alias("run_date"))
        .select(*keys, lit(1).alias("orders"))
    )
    dates = sequence(
        lit(date_in_month(first_month, config.cutoff_day)), lit(config.run_date)
    )
    month = date_format(reporting_month("run_date", config.cutoff_day), "yyyy-MM")
    date_spine = market.spark.tvf.explode(dates).toDF("run_date")
    date_spine = date_spine.withColumns({"report_month": month, "runs": lit(1)})

    mtd_window = Window.partitionBy("report_month").orderBy("run_date")
    return (
        sum_by_key(keys, new_orders, sales.select(*keys, "gmv"), date_spine)
        .withColumn("order_count", F.sum("orders").over(mtd_window))
        .withColumn("gmv", zero_if_null(F.sum("gmv").over(mtd_window)))
        .filter(col("runs") > 0)
        .select("run_date", "report_month", "order_count", "gmv")
    )


def order_basket_profile(market: Marketplace) -> DataFrame:
    """Aggregate orders, multi-seller orders, GMV and exact median value by month and basket size.

    A basket is an order's sales lines within one month. Most baskets have a single line, which
    skews the groups, so the median uses range-partitioned running counts over the sorted values
    instead of collecting each group.
    """
    group_keys = ["sale_month", "basket_lines"]
    baskets = (
        where_filled(market.sales, "sale_month", "order_number")
        .groupBy("sale_month", "order_number")
        .agg(
            count("*").alias("basket_lines"),
            (F.min("seller_id") < F.max("seller_id")).alias("spans_sellers"),
            sum_or_zero("gmv").alias("value"),
        )
    )
    value_counts = baskets.groupBy(*group_keys, "value").agg(
        count("*").alias("baskets"),
        count_if("spans_sellers").alias("spanning"),
        total("value").alias("gmv"),
    )
    running_counts = with_running_totals(
        value_counts, group_keys, ["value"], {"reached": col("baskets")}
    )
    at_or_above_median = col("reached") * 2 >= col("reached_overall")
    return running_counts.groupBy(*group_keys).agg(
        F.sum("baskets").alias("order_count"),
        F.sum("spanning").alias("multi_seller_orders"),
        total("gmv").alias("gmv"),
        F.min(when(at_or_above_median, col("value"))).alias("median_value"),
    )
