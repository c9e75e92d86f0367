"""Shared helpers for model training and evaluation."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, count_if, exp, lit, zeroifnull

from stallbook.operators.frames import create_literal_df
from stallbook.session import run_concurrently


class Prediction(NamedTuple):
    """Scored rows, with the same evaluation metric for the model and a simple baseline.

    The metric values are ``None`` when they are undefined, such as when there are no rows.
    """

    rows: DataFrame
    measure: str
    model: float | None
    baseline: float | None

    def evaluation(self) -> DataFrame:
        """Return the metrics as a single-row DataFrame."""
        schema = "measure string, model double, baseline double"
        metrics = self.measure, self.model, self.baseline
        return create_literal_df(self.rows.sparkSession, schema, [metrics])

    def __str__(self) -> str:
        return f"{self.measure}: model {self.model}, baseline {self.baseline}"


def feature_vector(features: Sequence[Column]) -> Column:
    """Assemble the features into an MLlib vector, replacing nulls with zero."""
    return array_to_vector(array(*map(_to_double_or_zero, features)))


def linear_score(
    model: LinearRegressionModel | LogisticRegressionModel, features: Sequence[Column]
) -> Column:
    """Return the linear predictor as a column expression, to avoid serializing the model."""
    terms = zip(model.coefficients.toArray().tolist(), features, strict=True)
    return sum(
        (weight * _to_double_or_zero(feature) for weight, feature in terms),
        model.intercept,
    )


def predict_probability(
    training_df: DataFrame,
    scoring_df: DataFrame,
    features: Sequence[Column],
    label_col: str,
    output_col: str,
) -> DataFrame:
    """Fit a logistic regression on a boolean label and add its probability to ``scoring_df``.

    If either class is missing from ``training_df``, all rows get the smoothed training base rate.
    """
    examples_df = training_df.select(
        feature_vector(features).alias("features"),
        col(label_col).cast("double").alias("label"),
    )
    num_rows, num_positives = _count_outcomes(training_df, label_col)
    if num_positives in (0, num_rows):
        return scoring_df.withColumn(
            output_col, lit((num_positives + 1) / (num_rows + 2))
        )
    model = LogisticRegression(regParam=0.002, tol=1e-5).fit(examples_df)
    return scoring_df.withColumn(
        output_col, 1 / (1 + exp(-linear_score(model, features)))
    )


def evaluate_ranking(
    df: DataFrame, label_col: str, model_score: Column, baseline_score: Column
) -> Prediction:
    """Return ``df`` with the exact ROC AUC of the model and baseline scores for a boolean label."""

    def compute_roc_auc(score: Column) -> float:
        score_label_df = df.select(score.cast("double"), col(label_col).cast("double"))
        evaluator = BinaryClassificationEvaluator(numBins=0)
        return evaluator.evaluate(score_label_df.toDF("rawPrediction", "label"))

    num_rows, num_positives = _count_outcomes(df, label_col)
    if num_positives in (0, num_rows):
        return Prediction(df, "ROC area", None, None)
    aucs = run_concurrently(
        df.sparkSession,
        [
            partial(compute_roc_auc, model_score),
            partial(compute_roc_auc, baseline_score),
        ],
    )
    return Prediction(df, "ROC area", *aucs)


def _to_double_or_zero(feature: Column) -> Column:
    return zeroifnull(feature.cast("double"))


def _count_outcomes(df: DataFrame, label_col: str) -> tuple[int, int]:
    return tuple(df.agg(count("*"), count_if(label_col)).first())
