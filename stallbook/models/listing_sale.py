"""Predict which new listings will sell within 30 days."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    date_add,
    datediff,
    lit,
    log,
    log1p,
)

from stallbook.models.training import Prediction, evaluate_ranking, predict_probability
from stallbook.operators.frames import sum_by_key
from stallbook.operators.joins import join_lookup
from stallbook.operators.keys import keep_first_per_key, where_filled
from stallbook.periods import date_in_month, shift_month
from stallbook.plans.marketplace import Marketplace
from stallbook.storage.scratch import checkpoint

logger = logging.getLogger(__name__)

HORIZON_DAYS = 30

# Additive smoothing: this pseudocount is added to both a shop's sold and unsold counts, so that a
# short history carries little weight.
_PRIOR_LISTINGS = 2


def listing_sale_model(market: Marketplace) -> Prediction:
    """Score the SKUs first listed in the two months before the reporting month.

    The features are price, shop type and the shop's listing history as of the listing date. The
    training period ends a month before the scoring period starts, so all its labels are final.
    The baseline ranks by lowest price.
    """
    training_end, scoring_start, scoring_end = (
        date_in_month(shift_month(market.config.month, -months), 1)
        for months in (3, 2, 0)
    )
    listed_on = col("listed_on")
    labeled_df = checkpoint(
        _with_sold_label(
            _first_listings_per_sku(market).filter(listed_on < scoring_end), market
        )
    )
    shop_types_df = market.shops.groupBy("shop_id").agg(
        bool_or(col("shop_type") == "pro").alias("is_pro")
    )
    with_history_df = join_lookup(
        labeled_df, _shop_listing_history(labeled_df), ["shop_id", "listed_on"]
    )
    examples_df = checkpoint(join_lookup(with_history_df, shop_types_df, ["shop_id"]))
    scored_df = predict_probability(
        examples_df.filter(listed_on < training_end),
        examples_df.filter(listed_on >= scoring_start),
        _features(),
        "sold",
        "sale_probability",
    )
    predictions_df = scored_df.select(
        "sku", "listed_on", "list_price", "sold", "sale_probability"
    )
    baseline_score = coalesce(-col("list_price").cast("double"), lit(float("-inf")))
    result = evaluate_ranking(
        predictions_df, "sold", col("sale_probability"), baseline_score
    )
    logger.info("Listing sale model, %s", result)
    return result


def _first_listings_per_sku(market: Marketplace) -> DataFrame:
    """Return the earliest listing for each SKU, breaking ties by lowest price."""
    listings_df = where_filled(market.listings, "sku", "listed_on")
    order_cols = ["listed_on", "list_price", "shop_id"]
    return keep_first_per_key(
        listings_df.select("sku", *order_cols), ["sku"], order_cols
    )


def _with_sold_label(listings_df: DataFrame, market: Marketplace) -> DataFrame:
    """Add the ``sold`` label. Sale days are deduplicated per SKU to limit join fan-out."""
    sale_days_df = (
        where_filled(market.sales, "sku", "sale_day")
        .select("sku", "sale_day")
        .distinct()
    )
    within_horizon = datediff("sale_day", "listed_on").between(0, HORIZON_DAYS - 1)
    return (
        listings_df.join(sale_days_df, "sku", "left")
        .groupBy(*listings_df.columns)
        .agg((count_if(within_horizon) > 0).alias("sold"))
    )


def _shop_listing_history(listings_df: DataFrame) -> DataFrame:
    """Return running counts of prior listings and already known outcomes per shop and day."""
    sold = col("sold").cast("int")
    label_known_on = date_add("listed_on", HORIZON_DAYS).alias("listed_on")
    daily_counts_df = sum_by_key(
        ["shop_id", "listed_on"],
        listings_df.select("shop_id", "listed_on", lit(1).alias("launched")),
        listings_df.select(
            "shop_id", label_known_on, sold.alias("hits"), (1 - sold).alias("misses")
        ),
    )
    cumulative_window = Window.partitionBy("shop_id").orderBy("listed_on")
    return daily_counts_df.select(
        "shop_id",
        "listed_on",
        (F.sum("launched").over(cumulative_window) - col("launched")).alias(
            "earlier_launches"
        ),
        F.sum("hits").over(cumulative_window).alias("earlier_hits"),
        F.sum("misses").over(cumulative_window).alias("earlier_misses"),
    )


def _features() -> list[Column]:
    sold_count = col("earlier_hits")
    unsold_count = col("earlier_misses")
    return [
        log1p(F.abs("list_price")),
        col("list_price").isNull(),
        col("is_pro"),
        log1p("earlier_launches"),
        log((sold_count + _PRIOR_LISTINGS) / (unsold_count + _PRIOR_LISTINGS)),
    ]
