"""Tests for model features and labels, holdout accuracy and temporal data leakage."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from stallbook import Marketplace
from stallbook.config import DEFAULT_CONFIG
from stallbook.models import queries
from stallbook.models.listing_sale import listing_sale_model
from stallbook.models.segments import seller_segments
from stallbook.models.seller_outlook import seller_gmv_forecast, seller_lapse_model
from tests.support.compare import to_multiset, run_reference_sql
from tests.support.example import create_example_marketplace, make_listing, make_sale

# Reference queries for each model's output columns, excluding the last one (the prediction).
REFERENCE_SQL = {
    seller_lapse_model: """
        SELECT seller_id, count(*) FILTER (sale_month BETWEEN '2017-10' AND '2017-12') AS recent,
               count(*) FILTER (sale_month = '2018-01') = 0
        FROM sales WHERE seller_id IS NOT NULL GROUP BY ALL HAVING recent > 0""",
    seller_gmv_forecast: """
        SELECT seller_id, coalesce(sum(amount) FILTER (sale_month = '2017-12'), 0),
               coalesce(sum(amount) FILTER (sale_month = '2018-01'), 0)
        FROM sales WHERE seller_id IS NOT NULL
        GROUP BY ALL HAVING bool_or(sale_month BETWEEN '2017-10' AND '2017-12')""",
    listing_sale_model: """
        SELECT sku, listed_on, list_price,
               EXISTS (FROM sales n WHERE n.sku = l.sku AND sale_day - listed_on BETWEEN 0 AND 29)
        FROM listings l WHERE sku IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY sku ORDER BY listed_on, list_price) = 1
            AND listed_on BETWEEN '2017-11-01' AND '2017-12-31'""",
    seller_segments: """
        SELECT seller_id, count(*), coalesce(sum(amount), 0), count(DISTINCT sale_month) FROM sales
        WHERE seller_id IS NOT NULL AND sale_month BETWEEN '2017-02' AND '2018-01' GROUP BY ALL""",
}


def read(spark, folder):
    return Marketplace.read(spark, folder, DEFAULT_CONFIG)


def roc_auc(labels, scores):
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (pd.Series(scores).rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * n_neg
    )


@pytest.mark.parametrize("model", REFERENCE_SQL)
def test_features_and_labels_match_reference_and_all_rows_are_scored(
    spark, awkward_dump, model
):
    rows = model(read(spark, awkward_dump)).rows.collect()
    expected = run_reference_sql(awkward_dump, "sales, listings", REFERENCE_SQL[model])
    assert to_multiset(row[:-1] for row in rows) == to_multiset(expected)
    assert all(0 <= row[-1] < float("inf") for row in rows)


@pytest.mark.parametrize("model", REFERENCE_SQL)
@pytest.mark.parametrize("size", [0, 2])
def test_models_handle_insufficient_training_data(spark, model, size):
    sales = [make_sale(at="2017-12-10", seller=f"u{n}") for n in range(size)]
    listings = [make_listing(sku=f"k{n}", at="2017-12-01") for n in range(size)]
    rows = model(
        create_example_marketplace(spark, order_lines=sales, products=listings)
    ).rows.collect()
    assert len(rows) == size
    assert all(row[-1] == rows[0][-1] >= 0 for row in rows)


@pytest.mark.parametrize(
    "months, amounts",
    [([11, 12], ["5"]), (range(1, 13), ["5"]), (range(1, 13), ["5", "-70", "900"])],
    ids=["one example", "constant", "perfect fit"],
)
def test_forecast_is_bounded_on_degenerate_history(spark, months, amounts):
    sales = [
        make_sale(at=f"2017-{m:02d}-20", seller=gmv, gmv=gmv)
        for m in months
        for gmv in amounts
    ]
    for row in seller_gmv_forecast(
        create_example_marketplace(spark, order_lines=sales)
    ).rows.collect():
        baseline_gmv = max(float(row.gmv_prev_m), 0)
        assert baseline_gmv / 2 <= row.forecast_gmv <= baseline_gmv * 1.5


def test_evaluation_metrics_are_written_as_side_output(spark, awkward_dump, target):
    queries.seller_lapse_model(spark, awkward_dump, side_outputs=target)
    (metrics,) = spark.read.json(f"{target}/seller_lapse_model").collect()
    assert (metrics.report_month, metrics.measure) == ("2018-01", "ROC area")
    assert 0 < metrics.model < 1 and 0 < metrics.baseline < 1


def test_lapse_model_beats_baseline_on_holdout_month(spark, large_dump):
    prediction = seller_lapse_model(read(spark, large_dump))
    pdf = prediction.rows.toPandas()
    assert prediction.model == pytest.approx(roc_auc(pdf.lapsed, pdf.lapse_probability))
    assert prediction.baseline == pytest.approx(roc_auc(pdf.lapsed, -pdf.recent_lines))
    assert prediction.model > prediction.baseline
    assert pdf.lapse_probability.mean() == pytest.approx(pdf.lapsed.mean(), abs=0.05)


def test_listing_model_beats_baseline_on_holdout_listings(spark, large_dump):
    prediction = listing_sale_model(read(spark, large_dump))
    pdf = prediction.rows.toPandas()
    baseline_scores = -pdf.list_price.astype(float).fillna(np.inf)
    assert prediction.model == pytest.approx(roc_auc(pdf.sold, pdf.sale_probability))
    assert prediction.baseline == pytest.approx(roc_auc(pdf.sold, baseline_scores))
    assert prediction.model > prediction.baseline


def test_forecast_beats_previous_month_baseline(spark, large_dump):
    prediction = seller_gmv_forecast(read(spark, large_dump))
    pdf = prediction.rows.drop("seller_id").toPandas().astype(float)
    assert prediction.model == pytest.approx((pdf.forecast_gmv - pdf.gmv_m).abs().sum())
    assert prediction.baseline == pytest.approx(
        (pdf.gmv_prev_m - pdf.gmv_m).abs().sum()
    )
    assert prediction.model < prediction.baseline


@pytest.mark.parametrize(
    "model, known_until, scored",
    [
        (seller_lapse_model, "2018-01", "true"),
        (seller_gmv_forecast, "2018-01", "true"),
        (listing_sale_model, "2017-11-20", "listed_on <= '2017-11-20'"),
    ],
)
def test_future_sales_do_not_leak_into_predictions(
    spark, sample_dump, model, known_until, scored
):
    market = read(spark, sample_dump)
    historical_lines_df = market.order_lines.where(col("ordered_at") < known_until)
    historical_market = market.with_tables(order_lines=historical_lines_df)
    with_future, without_future = (
        {row[0]: row[-1] for row in model(dump).rows.where(scored).collect()}
        for dump in (market, historical_market)
    )
    assert with_future and with_future == pytest.approx(without_future, rel=1e-9)


def test_segments_are_compact_and_ordered_by_activity(spark, large_dump):
    segmentation = seller_segments(read(spark, large_dump))
    pdf = segmentation.rows.toPandas()
    log_features = [np.log1p(pdf.line_count), np.log1p(pdf.gmv.astype(float).clip(0))]
    features = pd.concat([*log_features, pdf.active_months], axis=1)
    features = (features - features.mean()) / features.std()
    centroids = features.groupby(pdf.segment).mean()
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)

    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert centroids.sum(axis=1).is_monotonic_increasing
    assert (
        squared_distances[pdf.index, pdf.segment].sum()
        <= 0.2 * (features.to_numpy() ** 2).sum()
    )
    assert (squared_distances.argmin(axis=1) == pdf.segment).mean() >= 0.95
    segment_sizes = {
        profile.segment: profile.sellers for profile in segmentation.profiles
    }
    assert segment_sizes == pdf.segment.value_counts().to_dict()
