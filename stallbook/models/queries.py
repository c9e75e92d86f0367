"""Named queries that run the models on a directory of tables.

Evaluation metrics are logged and appended as JSON to ``<side_outputs>/<query name>``, building up a
monthly history. If ``side_outputs`` is not set, they are written to a scratch folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from stallbook.config import DEFAULT_CONFIG, ReportConfig
from stallbook.models import listing_sale, segments, seller_outlook
from stallbook.models.training import Prediction
from stallbook.plans.marketplace import Marketplace
from stallbook.storage.files import child_path
from stallbook.storage.scratch import create_scratch_folder


def listing_sale_model(
    spark: SparkSession,
    data_dir: str,
    config: ReportConfig = DEFAULT_CONFIG,
    side_outputs: str | None = None,
) -> DataFrame:
    """Return recent listings with their probability of selling within 30 days."""
    market = Marketplace.read(spark, data_dir, config)
    return _run_model(listing_sale.listing_sale_model, market, side_outputs)


def seller_lapse_model(
    spark: SparkSession,
    data_dir: str,
    config: ReportConfig = DEFAULT_CONFIG,
    side_outputs: str | None = None,
) -> DataFrame:
    """Return active sellers with their probability of having no sales in the reporting month."""
    market = Marketplace.read(spark, data_dir, config)
    return _run_model(seller_outlook.seller_lapse_model, market, side_outputs)


def seller_gmv_forecast(
    spark: SparkSession,
    data_dir: str,
    config: ReportConfig = DEFAULT_CONFIG,
    side_outputs: str | None = None,
) -> DataFrame:
    """Return active sellers with their forecast and actual GMV for the reporting month."""
    market = Marketplace.read(spark, data_dir, config)
    return _run_model(seller_outlook.seller_gmv_forecast, market, side_outputs)


def seller_segments(
    spark: SparkSession,
    data_dir: str,
    config: ReportConfig = DEFAULT_CONFIG,
    side_outputs: str | None = None,
) -> DataFrame:
    """Cluster sellers with sales in the last 12 months into five segments."""
    market = Marketplace.read(spark, data_dir, config)
    return _run_model(segments.seller_segments, market, side_outputs)


def _run_model(
    model_func: Callable[[Marketplace], Prediction | segments.Segmentation],
    market: Marketplace,
    side_outputs: str | None,
) -> DataFrame:
    result = model_func(market)
    metrics_path = child_path(
        side_outputs or create_scratch_folder(market.spark, "models"),
        model_func.__name__,
    )
    metrics_df = result.evaluation().withColumn(
        "report_month", lit(market.config.month)
    )
    metrics_df.write.mode("append").json(metrics_path)
    return result.rows
