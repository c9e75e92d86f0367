"""A quality classifier: kernel ridge regression on text statistics, calibrated to a probability.

Random Fourier features (Rahimi and Recht, NeurIPS 2007) approximate the Gaussian kernel with a fixed
number of columns. Each partition computes partial sums of the normal equations, so only fixed-size
aggregates cross the network. Isotonic regression on a held-out calibration set then maps the ridge
scores to probabilities. Every labelled row is used.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    floor,
    greatest,
    lit,
    pmod,
    stddev_pop,
    zeroifnull,
)

from stallbook.llm import arrays, corpus
from stallbook.llm.tasks import Columns, collect_sum, map_partitions, apply_text_udf
from stallbook.llm.texts import TextBlock, is_between, is_space
from stallbook.operators.joins import join_lookup

STATISTICS = (
    "log_bytes",
    "log_word_length",
    "log_line_length",
    "capitals",
    "digits",
    "non_ascii",
    "stops_and_commas",
    "exclamations",
    "symbols",
    "short_words",
    "distinct_words",
    "commonest_word",
    "distinct_triples",
)

_SCORE_BINS = 1000
_BATCH_ROWS = 4096


def compute_text_statistics(texts: TextBlock) -> np.ndarray:
    """Compute one row of :data:`STATISTICS` per text. Ratios are square-root transformed."""
    data, byte_counts = texts.data, texts.lengths
    words = texts.lower().words()
    hashes, word_counts = words.hashes(), words.counts
    text_ids = arrays.segment_ids(word_counts)

    is_upper = is_between(data, "A", "Z")
    is_digit = is_between(data, "0", "9")
    is_period_or_comma = (data == ord(".")) | (data == ord(","))
    is_exclamation_or_question = (data == ord("!")) | (data == ord("?"))
    masks = [
        is_upper,
        is_digit,
        data > 0x7F,
        is_period_or_comma,
        is_exclamation_or_question,
    ]
    masks.append(
        ~np.logical_or.reduce([*masks, is_between(data, "a", "z"), is_space(data)])
    )
    byte_ratios = [
        arrays.segment_sums(mask, texts.offsets) / np.maximum(byte_counts, 1)
        for mask in masks
    ]

    n_distinct, max_freq = _compute_repetition_stats(hashes, text_ids, len(texts))
    starts = np.flatnonzero(text_ids[2:] == text_ids[:-2])
    trigrams = (
        (hashes[:-2] * arrays.GOLDEN_RATIO_64 + hashes[1:-1]) * arrays.GOLDEN_RATIO_64
        + hashes[2:]
    )[starts]
    distinct_trigrams = _compute_repetition_stats(
        trigrams, text_ids[starts], len(texts)
    )[0] + np.minimum(word_counts, 2)
    word_stats = (
        arrays.segment_sums(words.lengths <= 3, words.offsets),
        n_distinct,
        max_freq,
        distinct_trigrams,
    )
    word_ratios = [count / np.maximum(word_counts, 1) for count in word_stats]

    line_counts = arrays.segment_sums(data == ord("\n"), texts.offsets) + 1
    lengths = (
        byte_counts,
        byte_counts / np.maximum(word_counts, 1),
        byte_counts / line_counts,
    )
    return np.column_stack(
        [*np.log1p(lengths), *np.sqrt(byte_ratios), *np.sqrt(word_ratios)]
    )


def _compute_repetition_stats(
    hashes: np.ndarray, text_ids: np.ndarray, texts: int
) -> tuple[np.ndarray, ...]:
    """Return the distinct hash count and the highest hash frequency for each text."""
    starts, counts = arrays.find_runs(
        np.sort(text_ids << 32 | (hashes >> 32).view(np.int64))
    )
    max_freq = np.zeros(texts, np.int64)
    np.maximum.at(max_freq, text_ids[starts], counts)
    return np.bincount(text_ids[starts], minlength=texts), max_freq


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier. Input standardisation is folded into ``frequencies`` and ``phases``."""

    frequencies: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    base_rate: float
    knots: tuple[np.ndarray, np.ndarray]

    def features(self, statistics: np.ndarray) -> np.ndarray:
        """Compute random Fourier features, whose inner products approximate the Gaussian kernel."""
        return np.cos(statistics @ self.frequencies + self.phases) * np.sqrt(
            2 / len(self.phases)
        )

    def ridge_scores(self, statistics: np.ndarray) -> np.ndarray:
        """Return uncalibrated scores, roughly from 0 to 1."""
        return self.base_rate + self.features(statistics) @ self.weights

    def probability(self, spark: SparkSession) -> Column:
        """Return a column with the probability that each row's ``text`` has label 1."""
        return apply_text_udf(spark, self._score, "score double")["score"]

    def _score(self, texts: TextBlock) -> Columns:
        return [
            np.interp(self.ridge_scores(compute_text_statistics(texts)), *self.knots)
        ]


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    n_features: int = 384,
    bandwidth: float = 5.0,
    reg_param: float = 0.05,
    calibration_folds: int = 4,
    seed: int = 0,
) -> QualityModel:
    """Train a classifier to predict ``labels.quality`` (0 or 1 per ``doc_id``) from text alone.

    Null labels and ids are ignored, and labels for duplicate ids are averaged. If there are no
    labels, every text scores 0.5.

    Args:
        n_features: The number of random Fourier features.
        bandwidth: The kernel bandwidth, in standard deviations of the statistics.
        reg_param: The L2 regularisation strength.
        calibration_folds: The number of folds to split labelled texts into. One fold is held out
            for calibration.
    """
    examples = _build_training_examples(docs, labels, calibration_folds)
    stat_cols = [col("statistics")[index] for index in range(len(STATISTICS))]
    base_rate, means, stddevs = examples.agg(
        coalesce(avg("label"), lit(0.5)),
        array(*(zeroifnull(avg(column)) for column in stat_cols)),
        array(*(greatest(stddev_pop(column), lit(0.05)) for column in stat_cols)),
    ).first()

    rng = np.random.default_rng(seed)
    frequencies = (
        rng.normal(size=(len(stat_cols), n_features)) / bandwidth / np.c_[stddevs]
    )
    phases = rng.uniform(0, 2 * np.pi, n_features) - means @ frequencies
    identity_knots = np.array([0.0, 1.0]), np.array([0.0, 1.0])
    model = QualityModel(
        frequencies, phases, np.zeros(n_features), base_rate, identity_knots
    )
    model = replace(
        model, weights=_solve_ridge(model, examples.filter("not calibrates"), reg_param)
    )
    return replace(model, knots=_calibrate(model, examples.filter("calibrates")))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and a ``score`` from 0 to 1 for each input row.

    Identical texts get identical scores. Null and empty texts are scored with all-zero statistics.
    """
    return docs.select(
        corpus.doc_id(), model.probability(docs.sparkSession).alias("score")
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float
) -> DataFrame:
    """Return the rows that score at least ``threshold``, unchanged."""
    return docs.filter(
        coalesce(model.probability(docs.sparkSession), lit(0.0)) >= threshold
    )


def fit_isotonic(
    scores: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic regression by pooling adjacent violators (PAVA) and return its knots."""
    pools: list[np.ndarray] = []
    for index in np.argsort(scores, kind="stable"):
        pool = np.array([scores[index], labels[index], 1.0]) * weights[index]
        while pools and pools[-1][1] / pools[-1][2] > pool[1] / pool[2]:
            pool = pool + pools.pop()
        pools.append(pool)
    score_sums, label_sums, weight_sums = np.array(pools).T
    return score_sums / weight_sums, label_sums / weight_sums


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, n_folds: int
) -> DataFrame:
    """Build labelled examples by joining the labels to text statistics rather than full texts."""
    mean_labels = (
        labels.filter(col("quality").isNotNull())
        .groupBy(corpus.doc_id())
        .agg(avg(col("quality").cast("double")).alias("label"))
    )
    doc_stats = docs.select(
        corpus.doc_id(),
        (pmod(corpus.text_key(), lit(n_folds)) == 0).alias("calibrates"),
        apply_text_udf(docs.sparkSession, _extract_features, "row array<double>")[
            "row"
        ].alias("statistics"),
    )
    return corpus.materialize(
        join_lookup(doc_stats, mean_labels, ["doc_id"], "inner").drop("doc_id")
    )


def _extract_features(texts: TextBlock) -> Columns:
    values = compute_text_statistics(texts).ravel()
    return [pa.FixedSizeListArray.from_arrays(pa.array(values), len(STATISTICS))]


def _labelled_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        for offset in range(0, batch.num_rows, _BATCH_ROWS):
            rows = batch.slice(offset, _BATCH_ROWS)
            statistics = (
                rows["statistics"].flatten().to_numpy().reshape(rows.num_rows, -1)
            )
            yield statistics, rows["label"].to_numpy()


def _solve_ridge(
    model: QualityModel, examples: DataFrame, reg_param: float
) -> np.ndarray:
    n_features = len(model.phases)

    def sum_normal_equations(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros((n_features, n_features + 1))
        for statistics, labels in _labelled_blocks(batches):
            features = model.features(statistics)
            total += features.T @ np.column_stack([features, labels - model.base_rate])
        return total

    equations = collect_sum(
        examples, sum_normal_equations, (n_features, n_features + 1)
    )
    return np.linalg.solve(
        equations[:, :-1] + reg_param * np.eye(n_features), equations[:, -1]
    )


def _calibrate(
    model: QualityModel, examples: DataFrame
) -> tuple[np.ndarray, np.ndarray]:
    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for statistics, labels in _labelled_blocks(batches):
            yield model.ridge_scores(statistics).clip(0, 1), labels

    bins = (
        map_partitions(examples, score_partition, "score double, label double")
        .groupBy(floor(col("score") * _SCORE_BINS))
        .agg(avg("score"), avg("label"), F.count("*"))
    )
    # Add a pseudo-observation at each end to preserve the ridge score's scale when labels are scarce.
    points = [
        (0.0, 0.0, 1),
        *(row[1:] for row in sorted(bins.collect())),
        (1.0, 1.0, 1),
    ]
    return fit_isotonic(*np.array(points).T)
