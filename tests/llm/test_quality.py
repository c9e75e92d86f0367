"""Test the quality classifier against hand-computed values and held-out labels."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from stallbook.llm import corpus, queries
from stallbook.llm.quality import (
    STATISTICS,
    drop_low_quality,
    fit_quality_model,
    fit_isotonic,
    score_quality,
    compute_text_statistics,
)
from stallbook.llm.texts import TextBlock
from stallbook.operators.frames import create_literal_df
from tests.llm.support import EDGE_CASE_ROWS, create_documents_df, generate_text
from tests.support.compare import to_multiset


def labels(spark, rows):
    return create_literal_df(spark, "doc_id long, quality int", rows)


def test_text_statistics_match_hand_computed_values():
    stats = compute_text_statistics(TextBlock.of(pa.array(["", "Go go go go,\n#12!"])))
    assert not stats[0].any()
    byte_ratios = [1 / 17, 2 / 17, 0, 1 / 17, 1 / 17, 1 / 17]
    expected = [
        *np.log1p([17, 17 / 5, 17 / 2]),
        *np.sqrt([*byte_ratios, 4 / 5, 3 / 5, 3 / 5, 1]),
    ]
    assert len(expected) == len(STATISTICS) and stats[1] == pytest.approx(expected)


def test_isotonic_fit_pools_adjacent_violators():
    knots = fit_isotonic(
        np.arange(4.0), np.array([0.0, 1.0, 0.0, 1.0]), np.array([1, 1, 3, 1])
    )
    assert np.array(knots).tolist() == [[0, 1.75, 3], [0, 0.25, 1]]


def test_predicts_held_out_labels_without_leakage(spark, sample_dump, tmp_path):
    labels_df = queries.read_table(spark, sample_dump, "labels")
    flipped_quality = when(corpus.held_out(5), 1 - col("quality")).otherwise(
        col("quality")
    )
    labels_df.withColumn("quality", flipped_quality).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    queries.read_table(spark, sample_dump).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    scores = sorted(queries.quality_scores(spark, sample_dump).collect())
    flipped_label_scores = sorted(
        queries.quality_scores(spark, str(tmp_path)).collect()
    )
    assert [row.score for row in flipped_label_scores] == pytest.approx(
        [row.score for row in scores], abs=1e-6
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in scores
    )
    true_labels = dict(labels_df.select("doc_id", "quality").collect())
    test_rows = [row for row in scores if row.held_out and row.doc_id in true_labels]
    assert sum(
        row.predicted == true_labels[row.doc_id] for row in test_rows
    ) >= 0.95 * len(test_rows)


def test_kernel_learns_nonlinear_decision_boundary(spark):
    word_counts = [8, 120, 2000] * 60
    docs_df = create_documents_df(
        spark, [(n, generate_text(n, count)) for n, count in enumerate(word_counts)]
    )
    model = fit_quality_model(
        docs_df, labels(spark, [(n, int(word_counts[n] == 120)) for n in range(120)])
    )
    filtered_df = drop_low_quality(docs_df, model, 0.5)
    assert filtered_df.columns == docs_df.columns
    assert to_multiset(filtered_df.select("doc_id")) == to_multiset(
        zip(range(1, 180, 3))
    )


@pytest.mark.parametrize(
    "given, expected",
    [([], 0.5), ([(1, None), (None, 0)], 0.5), ([(5, 1), (5, 1), (2, 1)], 1.0)],
)
def test_edge_case_rows_get_constant_score_with_no_labels_or_single_class(
    spark, given, expected
):
    docs_df = create_documents_df(spark, EDGE_CASE_ROWS)
    scores_df = score_quality(docs_df, fit_quality_model(docs_df, labels(spark, given)))
    assert to_multiset(scores_df) == to_multiset(
        (doc_id, expected) for doc_id, _ in EDGE_CASE_ROWS
    )
