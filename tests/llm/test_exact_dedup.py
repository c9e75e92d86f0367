"""Test exact deduplication against a reference that groups by normalised text."""

import hashlib
import re

import pyarrow as pa
import pytest

from stallbook.llm.exact_dedup import (
    Chunker,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from stallbook.llm.texts import TextBlock
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    replace_random_words,
    generate_text,
    rank,
)
from tests.support.compare import to_multiset

ROWS = [
    *EDGE_CASE_ROWS,
    *(
        (100 + n, replace_random_words(generate_text(9, 400), n % 7, 1))
        for n in range(30)
    ),
    (200, " one"),
    (201, "One"),
    (202, "\n\none"),
]


def brute_force_dedup(rows):
    normalised = [(i, re.sub("[ \t-\r]+", " ", text or "")) for i, text in rows]
    for doc_id, text in normalised:
        group = [other_id for other_id, other_text in normalised if other_text == text]
        canonical_id = min(group, key=rank)
        yield doc_id, canonical_id, len(group), doc_id == canonical_id, hashlib.sha256(
            text.encode()
        ).hexdigest()


@pytest.mark.parametrize(
    "chunker",
    [Chunker(), Chunker(min_bytes=64, mean_gap=256, max_bytes=512, fingerprint_bits=1)],
    ids=["usual", "colliding"],
)
def test_groups_are_exact_even_if_fingerprints_collide(spark, chunker):
    actual_df = find_exact_duplicates(create_documents_df(spark, ROWS), chunker).drop(
        "text_key"
    )
    assert to_multiset(actual_df) == to_multiset(brute_force_dedup(ROWS))


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    docs_df = create_documents_df(
        spark,
        [*EDGE_CASE_ROWS, (4, "one"), (5, generate_text(1, 60).replace(" ", "  "))],
    )
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert to_multiset(deduped_df.select("doc_id")) == to_multiset(
        zip([1, 3, 4, 5, 5, None, -7, 2**40, 8])
    )


def test_insertion_changes_only_adjacent_chunks():
    text = generate_text(5, 8000)
    chunks, offsets = Chunker().cut(
        TextBlock.of(pa.array([text, f"A new start. {text}"]))
    )
    fingerprints = Chunker().fingerprints(chunks)
    assert offsets[1] > 20
    assert len(set(fingerprints[: offsets[1]]) - set(fingerprints[offsets[1] :])) <= 2


def test_chunk_fingerprints_are_independent_of_batching():
    chunker = Chunker(min_bytes=2, mean_gap=4, max_bytes=9)
    texts = [generate_text(n, 6) for n in range(200)]

    def compute_fingerprints(batch):
        return chunker.fingerprints(
            chunker.cut(TextBlock.of(pa.array(batch)))[0]
        ).tolist()

    assert compute_fingerprints(texts) == [
        fingerprint for text in texts for fingerprint in compute_fingerprints([text])
    ]
