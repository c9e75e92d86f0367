"""Seller segmentation by sales volume, GMV and number of active months."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, greatest, lit, log1p

from stallbook.functions.amounts import sum_or_zero
from stallbook.models.training import feature_vector
from stallbook.operators.frames import create_literal_df
from stallbook.operators.months import filter_by_month
from stallbook.periods import shift_month
from stallbook.plans.marketplace import Marketplace
from stallbook.plans.sales import sales_per_seller
from stallbook.storage.scratch import checkpoint

logger = logging.getLogger(__name__)


class Segmentation(NamedTuple):
    """Sellers with their assigned ``segment``, plus each segment's size and mean metrics."""

    rows: DataFrame
    profiles: list[Row]

    def evaluation(self) -> DataFrame:
        """Return the segment profiles as a DataFrame."""
        schema = "segment int, sellers bigint, line_count double, gmv double, active_months double"
        return create_literal_df(self.rows.sparkSession, schema, self.profiles)


def seller_segments(
    market: Marketplace, segments: int = 5, seed: int = 0
) -> Segmentation:
    """Cluster sellers with sales in the last 12 months using k-means.

    Line count and GMV are log-transformed, and all three features are standardized to give them
    equal weight. Segments are numbered from least to most active.
    """
    month = market.config.month
    sales_df = filter_by_month(
        market.sales, "ordered_at", shift_month(month, -11), month
    )
    sellers_df = checkpoint(
        sales_per_seller(sales_df, "sale_month")
        .groupBy("seller_id")
        .agg(
            F.sum("line_count").alias("line_count"),
            sum_or_zero("gmv").alias("gmv"),
            count("*").cast("int").alias("active_months"),
        )
    )
    if sellers_df.isEmpty():
        return Segmentation(sellers_df.withColumn("segment", lit(0)), [])

    features = [
        log1p("line_count"),
        log1p(greatest("gmv", lit(0))),
        col("active_months"),
    ]
    features_df = sellers_df.withColumn("figures", feature_vector(features))
    scaler = StandardScaler(withMean=True, inputCol="figures", outputCol="features")
    features_df = scaler.fit(features_df).transform(features_df)
    # The default solver fails when there are fewer distinct points than segments.
    model = KMeans(k=segments, seed=seed, maxIter=50, tol=0.01, solver="row").fit(
        features_df
    )

    cluster_activity = [
        (center.sum(), cluster_id)
        for cluster_id, center in enumerate(model.clusterCenters())
    ]
    cluster_ranks = lit(
        [sorted(cluster_activity).index(entry) for entry in cluster_activity]
    )
    segment = cluster_ranks[col("prediction")].alias("segment")
    segmented_df = model.transform(features_df).select(*sellers_df.columns, segment)

    means = (
        avg(metric).cast("double").alias(metric) for metric in sellers_df.columns[1:]
    )
    profiles = sorted(
        segmented_df.groupBy("segment")
        .agg(count("*").alias("sellers"), *means)
        .collect()
    )
    for profile in profiles:
        logger.info("Seller segment %s", profile.asDict())
    return Segmentation(segmented_df, profiles)
