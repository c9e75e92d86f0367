"""Test the language model's word counts, probability normalisation and gains on held-out text."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from stallbook.llm import queries
from stallbook.llm.language_model import score_texts, train_language_model
from stallbook.llm.maxent import BRANCHES, MaxEnt, Tokens
from tests.llm.support import EDGE_CASE_ROWS, create_documents_df, read_library_sql
from tests.support.compare import connect_duckdb


def round_scores(rows):
    return Counter((*row[:-1], round(row[-1], 4)) for row in rows)


def test_sample_corpus_matches_sql_and_context_improves_held_out_scores(
    spark, sample_dump
):
    scores = queries.language_model_scores(spark, sample_dump).collect()
    folds = [
        (row.doc_id, zlib.crc32(str(row.doc_id).encode()) % 10 == 0) for row in scores
    ]
    conn = connect_duckdb(sample_dump)
    conn.register(
        "folds", pa.table(list(zip(*folds, strict=True)), ["doc_id", "held_out"])
    )
    expected = conn.sql(read_library_sql("word_frequency_scores")).fetchall()
    assert round_scores(row[:-1] for row in scores) == round_scores(expected)
    held_out = [row for row in scores if row.held_out]
    assert sum(row.score > row.base_score for row in held_out) > 0.9 * len(held_out)


@pytest.mark.parametrize("broadcast_words", [0, 50, 10**6])
def test_counts_are_exact_regardless_of_broadcast_limit(spark, broadcast_words):
    def tokenize(text):
        return [*(text or "").encode().lower().split(), b""]

    train_rows = EDGE_CASE_ROWS[2:]
    test_rows = [*EDGE_CASE_ROWS, (30, "ONE unheard word")]
    counts = Counter(token for _, text in train_rows for token in tokenize(text))
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    expected = []
    for doc_id, text in test_rows:
        frequencies = [counts[token] for token in tokenize(text)]
        base_score = math.fsum(
            math.log10((count + 0.1) / smoothed_total) for count in frequencies
        )
        expected.append(
            (doc_id, len(frequencies), np.count_nonzero(frequencies), base_score)
        )

    model = train_language_model(
        create_documents_df(spark, train_rows), broadcast_words=broadcast_words
    )
    scores = score_texts(create_documents_df(spark, test_rows), model).collect()
    assert len(model.frequent) <= broadcast_words
    assert round_scores(row[:-1] for row in scores) == round_scores(expected)
    assert all(-math.inf < row.score < 0 for row in scores)


def test_learns_dependencies_between_non_adjacent_words(spark):
    def generate_paired_text(seed, shift=0):
        rng = random.Random(seed)
        pairs = ((rng.randrange(8), rng.randrange(30)) for _ in range(60))
        return " ".join(f"open{a} filler{b} close{(a + shift) % 8}" for a, b in pairs)

    model = train_language_model(
        create_documents_df(spark, [(n, generate_paired_text(n)) for n in range(1000)])
    )
    held_out_df = create_documents_df(
        spark, [(0, generate_paired_text(-1)), (1, generate_paired_text(-1, shift=1))]
    )
    matching, mismatched = sorted(score_texts(held_out_df, model).collect())
    assert matching.score > mismatched.score + 30
    assert matching.score > matching.base_score + 60


def test_cell_probabilities_sum_to_one():
    rng = np.random.default_rng(0)
    num_cells = BRANCHES**2
    model = MaxEnt.untrained(
        np.arange(1, num_cells), rng.dirichlet(np.ones(num_cells)), hash_bits=6
    )
    model.weights[:] = rng.normal(size=model.weights.shape)
    cell_tokens = Tokens(
        np.ones(num_cells, np.uint64), np.arange(num_cells), np.arange(num_cells + 1)
    )
    assert model.cell_shares @ 10 ** model.context_gains(cell_tokens) == pytest.approx(
        1, abs=1e-5
    )


def test_empty_training_set_leaves_all_words_out_of_vocabulary(spark):
    model = train_language_model(create_documents_df(spark, []))
    (row,) = score_texts(
        create_documents_df(spark, [(1, "two words")]), model
    ).collect()
    assert row[:4] == (1, 3, 0, 0.0) and row.score < 0
