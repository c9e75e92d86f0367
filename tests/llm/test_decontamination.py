"""Test decontamination against a brute-force edit distance search."""

import random
import re
from dataclasses import replace

import numpy as np
import pytest

from stallbook.llm import decontamination
from stallbook.llm.decontamination import (
    QGramIndex,
    MatchRule,
    drop_contaminated,
    find_contamination,
)
from stallbook.operators.frames import create_literal_df
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    replace_random_words,
    generate_text,
)
from tests.support.compare import to_multiset

ITEMS = [(n, generate_text(500 + n, 8 + 6 * n).rstrip(".,")) for n in range(8)]


def create_benchmark_df(spark, items):
    return create_literal_df(spark, "item_id long, text string", items)


def min_edit_distance(passage, text):
    chars = np.array(list(text))
    positions = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for char in passage:
        row = np.append(row[0] + 1, np.minimum(row[:-1] + (chars != char), row[1:] + 1))
        row = np.minimum.accumulate(row - positions) + positions
    return row.min()


def has_fuzzy_match(item, text, rule):
    item, text = (
        re.sub(r"[\W_]+", " ", value.lower()).strip() for value in (item, text)
    )
    size = min(len(item), rule.passage_chars)
    starts = [*range(0, len(item) - size, rule.stride), len(item) - size]
    distance = min(
        min_edit_distance(item[start : start + size], f"{text} ") for start in starts
    )
    return size >= rule.min_chars and distance <= rule.edit_budget(np.int64(size))


def add_typos(text, rng):
    """Deliberately corrupt test text with random deletions, substitutions and insertions."""
    chars = list(text)
    for _ in range(int(len(chars) * rng.uniform(0.05, 0.25))):
        index = rng.randrange(len(chars))
        chars[index : index + 1] = rng.choice([[], ["w"], ["w", chars[index]]])
    return "".join(chars)


@pytest.mark.parametrize("hits_at_once", [1 << 18, 100])
def test_qgram_search_has_no_false_negatives_or_positives(monkeypatch, hits_at_once):
    monkeypatch.setattr(decontamination, "_HITS_AT_ONCE", hits_at_once)
    rng, rule = random.Random(4), MatchRule()
    injected_items = [ITEMS[n % len(ITEMS)] for n in range(200)]
    texts = [
        f"{generate_text(n, n % 4)} {add_typos(text, rng)} {generate_text(-n, n % 3)}"
        for n, (_, text) in enumerate(injected_items)
    ]
    actual = [
        {match[0] for match in matches}
        for matches in QGramIndex(ITEMS, rule).search(texts)
    ]
    pairs = zip(injected_items, texts, strict=True)
    assert actual == [
        {i} if has_fuzzy_match(item, text, rule) else set() for (i, item), text in pairs
    ]
    assert 40 < sum(map(len, actual)) < 160


def test_spans_use_original_text_offsets_across_multiple_indexes(spark):
    reformatted_item = ITEMS[5][1].upper().replace(" ", " -\n")
    rows = [
        (1, f"\U0001f642 ... {reformatted_item}!"),
        (2, f"{ITEMS[1][1]} | {generate_text(7, 30)} | {ITEMS[1][1]}"),
        (3, replace_random_words(ITEMS[7][1], 1, 3)),
        (4, ITEMS[7][1][40:200]),
        (5, ITEMS[1][1][:40]),
        (6, ITEMS[1][1][40:]),
    ]
    benchmark_df = create_benchmark_df(
        spark, [*ITEMS, ITEMS[5], (20, None), (21, ""), (22, "ka")]
    )
    rule = replace(MatchRule(), index_chars=600)
    matches = dict(
        find_contamination(
            create_documents_df(spark, rows, 1), benchmark_df, rule
        ).collect()
    )
    assert [tuple(match) for match in matches[1]] == [
        (5, 6, 6 + len(reformatted_item), 0)
    ]
    assert [rows[1][1][match.start : match.end] for match in matches[2]] == [
        ITEMS[1][1]
    ] * 2
    assert [{match.item_id for match in matches[n]} for n in (3, 4, 5, 6)] == [
        {7},
        {7},
        set(),
        set(),
    ]


def test_keeps_edge_case_rows_unless_contaminated(spark):
    docs_df = create_documents_df(
        spark, [*EDGE_CASE_ROWS, (77, f"{generate_text(8, 100_000)} {ITEMS[2][1]}")]
    )
    benchmark_df = create_benchmark_df(
        spark, [ITEMS[2], (None, generate_text(3, 40)), (30, "a" * 200)]
    )
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    expected = [
        row
        for row in EDGE_CASE_ROWS
        if row[1] not in (generate_text(3, 40), "a" * 3000)
    ]
    assert to_multiset(clean_df.select("doc_id", "text")) == to_multiset(expected)
    assert (
        drop_contaminated(docs_df, create_benchmark_df(spark, [])).count()
        == docs_df.count()
    )
