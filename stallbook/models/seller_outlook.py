"""Predict lapse (churn) and GMV in the reporting month for recently active sellers.

Both models train on snapshots as of the start of each preceding month, then score the snapshot as
of the start of the reporting month. That month's sales are used only for evaluation.
"""

from __future__ import annotations

import logging

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    dayofmonth,
    explode,
    greatest,
    lit,
    log1p,
    when,
)

from stallbook.functions.amounts import total, sum_or_zero
from stallbook.functions.dates import month_to_index
from stallbook.models.training import (
    Prediction,
    evaluate_ranking,
    feature_vector,
    linear_score,
    predict_probability,
)
from stallbook.operators.keys import where_filled
from stallbook.operators.months import filter_by_month
from stallbook.periods import month_range, shift_month
from stallbook.plans.marketplace import Marketplace
from stallbook.storage.scratch import checkpoint

logger = logging.getLogger(__name__)

# A seller is active if they made a sale within this many months before the target month.
ACTIVE_MONTHS = 3
# Lookback window for seller features.
HISTORY_MONTHS = 6
# Number of preceding months that supply training examples.
TRAINING_MONTHS = 6


def seller_lapse_model(market: Marketplace) -> Prediction:
    """Predict the probability that each active seller has no sales in the reporting month.

    The baseline ranks sellers with the fewest recent sales first.
    """
    training_df, scoring_df = _build_training_and_scoring_sets(market)
    volume_cols = ["lines_prev_m", "lines_m_2", "recent_lines", "older_lines"]
    features = [
        log1p(column) for column in (*volume_cols, "active_months", "idle_days")
    ]
    scored_df = predict_probability(
        training_df, scoring_df, features, "lapsed", "lapse_probability"
    )
    predictions_df = scored_df.select(
        "seller_id", "recent_lines", "lapsed", "lapse_probability"
    )
    baseline_score = -col("recent_lines")
    result = evaluate_ranking(
        predictions_df, "lapsed", col("lapse_probability"), baseline_score
    )
    logger.info("Seller lapse model, %s", result)
    return result


def seller_gmv_forecast(market: Marketplace) -> Prediction:
    """Forecast each active seller's GMV in the reporting month, as a target for the scorecard.

    A linear regression uses GMV from the previous month, its second half and the month before.
    Huber loss keeps a single outlier month from dominating the coefficients. The baseline carries
    the previous month forward. The forecast averages the two, which halves the impact when a
    dominant seller deviates from the pattern the regression learned from them.
    """
    training_df, scoring_df = _build_training_and_scoring_sets(market)
    features = [col("gmv_prev_m"), col("gmv_late_prev_m"), col("gmv_m_2")]
    expected_gmv = col("gmv_prev_m").cast("double")
    if not training_df.filter((col("gmv_m") != 0) & (col("gmv_prev_m") != 0)).isEmpty():
        regression = LinearRegression(
            labelCol="gmv_m", loss="huber", fitIntercept=False, tol=1e-5
        )
        model = regression.fit(
            training_df.withColumn("features", feature_vector(features))
        )
        expected_gmv = (expected_gmv + linear_score(model, features)) / 2
    forecast = greatest(expected_gmv, lit(0.0)).alias("forecast_gmv")
    predictions_df = scoring_df.select("seller_id", "gmv_prev_m", "gmv_m", forecast)
    errors = (
        F.sum(F.abs(col(c) - col("gmv_m"))) for c in ("forecast_gmv", "gmv_prev_m")
    )
    metrics = predictions_df.agg(*(error.cast("double") for error in errors)).first()
    result = Prediction(predictions_df, "absolute error", *metrics)
    logger.info("Seller GMV forecast, %s", result)
    return result


def _build_training_and_scoring_sets(
    market: Marketplace,
) -> tuple[DataFrame, DataFrame]:
    """Return the training and scoring sets, with one row per active seller and target month.

    ``gmv_m`` and ``lapsed`` are the labels. All features use earlier months only.
    """
    month = market.config.month
    target_months = month_range(shift_month(month, -TRAINING_MONTHS), month)
    history_start = shift_month(target_months[0], -HISTORY_MONTHS)
    sales_df = filter_by_month(market.sales, "ordered_at", history_start, month)
    day = coalesce(dayofmonth("sale_day"), lit(1))
    monthly_sales_df = (
        where_filled(sales_df, "seller_id")
        .groupBy("seller_id", "sale_month")
        .agg(
            count("*").alias("lines"),
            total("gmv").alias("gmv"),
            total(when(day > 15, col("gmv"))).alias("gmv_late"),
            F.max(day).alias("last_day"),
        )
    )
    age = col("age")

    def sum_lines(min_lag: int, max_lag: int) -> Column:
        return F.sum(when(age.between(min_lag, max_lag), col("lines")).otherwise(0))

    def sum_amount(column: str, lag: int) -> Column:
        return sum_or_zero(when(age == lag, col(column)))

    examples_df = checkpoint(
        monthly_sales_df.withColumn("predicted_month", explode(lit(target_months)))
        .withColumn(
            "age", month_to_index("predicted_month") - month_to_index("sale_month")
        )
        .filter(age.between(0, HISTORY_MONTHS))
        .groupBy("seller_id", "predicted_month")
        .agg(
            (sum_lines(0, 0) == 0).alias("lapsed"),
            sum_amount("gmv", 0).alias("gmv_m"),
            sum_amount("gmv", 1).alias("gmv_prev_m"),
            sum_amount("gmv_late", 1).alias("gmv_late_prev_m"),
            sum_amount("gmv", 2).alias("gmv_m_2"),
            sum_lines(1, 1).alias("lines_prev_m"),
            sum_lines(2, 2).alias("lines_m_2"),
            sum_lines(1, ACTIVE_MONTHS).alias("recent_lines"),
            sum_lines(ACTIVE_MONTHS + 1, HISTORY_MONTHS).alias("older_lines"),
            count_if(age > 0).alias("active_months"),
            F.min(when(age > 0, age * 31 - col("last_day"))).alias("idle_days"),
        )
        .filter(col("recent_lines") > 0)
    )
    is_training = col("predicted_month") < month
    return examples_df.filter(is_training), examples_df.filter(~is_training)
