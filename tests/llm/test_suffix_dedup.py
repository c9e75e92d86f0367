"""Test suffix-array deduplication against a brute-force sliding-window lookup."""

import random
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stallbook.llm import arrays, suffix_dedup
from stallbook.llm.loser_tree import merge_runs
from stallbook.llm.queries import read_table
from stallbook.llm.suffix_dedup import remove_duplicate_substrings
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    replace_random_words,
    generate_text,
    rank,
)
from tests.support.compare import to_multiset


def brute_force_dedup(rows, window):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    min_ranks = {}
    for doc_id, text in sorted(texts, key=lambda row: rank(row[0])):
        for start in range(len(text) - window + 1):
            min_ranks.setdefault(text[start : start + window], rank(doc_id))
    for doc_id, text in texts:
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - window + 1):
            if min_ranks[text[start : start + window]] < rank(doc_id):
                duplicate_mask[start : start + window] = b"\1" * window
        runs = [
            list(run)
            for is_duplicate, run in groupby(
                range(len(text)), duplicate_mask.__getitem__
            )
            if is_duplicate
        ]
        deduped = bytes(
            byte
            for byte, is_duplicate in zip(text, duplicate_mask, strict=True)
            if not is_duplicate
        )
        yield doc_id, len(text), tuple((run[0], run[-1] + 1) for run in runs), deduped


def assert_matches_brute_force(docs_df, rows, window=50, **options):
    actual = remove_duplicate_substrings(docs_df, window, **options).collect()
    actual = [
        (i, size, tuple(map(tuple, removed)), bytes(deduped))
        for i, size, removed, deduped in actual
    ]
    assert to_multiset(actual) == to_multiset(brute_force_dedup(rows, window))


def test_handles_edge_case_rows_and_window_size_boundary(spark):
    passage = "".join(random.Random(0).choices("abcdefghijklmnopqrstuvwxyz", k=60))
    rows = [
        *EDGE_CASE_ROWS,
        (20, passage),
        (21, f"<{passage[:49]}>"),
        (22, f"<{passage[3:53]}>"),
        (23, passage[:25]),
        (24, passage[25:]),
        (25, f"{'a' * 70}-{'ab' * 40}"),
        (26, "ba" * 30),
    ]
    assert_matches_brute_force(create_documents_df(spark, rows), rows)


@pytest.mark.parametrize("window", [17, 50])
def test_matches_brute_force_with_multilevel_merge_and_skewed_anchors(
    spark, monkeypatch, window
):
    monkeypatch.setattr(suffix_dedup, "_SAMPLED_SHARE", 0.5)
    rng = random.Random(window)
    boilerplate = generate_text(0, 30)
    rows = [
        (
            n,
            f"{generate_text(n, 20)} {boilerplate} {replace_random_words(generate_text(n % 9, 90), n, 3)}",
        )
        for n in range(150)
    ]
    rows += [(1000 - n, "".join(rng.choices("ab", [9, 1], k=150))) for n in range(60)]
    assert_matches_brute_force(
        create_documents_df(spark, rows), rows, window, bucket_bytes=6000, fan_out=3
    )


def test_sample_corpus_matches_brute_force(spark, sample_dump):
    docs_df = read_table(spark, sample_dump)
    assert_matches_brute_force(
        docs_df, docs_df.select("doc_id", "text").collect(), bucket_bytes=300_000
    )


@settings(max_examples=150, deadline=None)
@given(
    st.lists(st.lists(st.text("\0a", max_size=20), min_size=1, max_size=40), min_size=1)
)
def test_loser_tree_merge_returns_sorted_order_and_lcp_array(runs):
    runs = [sorted(text.rjust(20, "a").encode() for text in run) for run in runs]
    matrices = [np.frombuffer(b"".join(run), np.uint8).reshape(-1, 20) for run in runs]
    keys = np.concatenate(matrices)
    offsets = arrays.lengths_to_offsets(np.array(list(map(len, runs))))
    run_lcp = np.concatenate(
        [arrays.common_prefix_lengths(matrix) for matrix in matrices]
    )
    order, merged_lcp = merge_runs(keys, run_lcp, offsets)
    assert sorted(order) == list(range(len(keys)))
    assert [key.tobytes() for key in keys[order]] == sorted(
        key for run in runs for key in run
    )
    assert merged_lcp.tolist() == arrays.common_prefix_lengths(keys[order]).tolist()
