"""Test token counts and sequence packing against full-text encoding by the ``tokenizers`` library."""

import json
import random
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stallbook.llm.packing import pack_sequences, write_buckets
from stallbook.llm.queries import TOKEN_COUNT_TOKENIZER, PACKING_TOKENIZER
from stallbook.llm.texts import TextBlock
from stallbook.llm.token_counts import count_tokens
from stallbook.llm.tokenizer import CachingEncoder, broadcast_tokenizer, tokenizer_path
from tests.llm.support import EDGE_CASE_ROWS, create_documents_df, generate_text
from tests.support.compare import to_multiset

TOKENIZERS = [TOKEN_COUNT_TOKENIZER, PACKING_TOKENIZER]

FRAGMENTS = [
    *"aZ7 \n\t\r'.,|<>=_\x00\x1f\x85\xa0\u2003\u3000\u0301\u0338\u0130\u03a3\u4e2d\U0001f642",
    *[
        "  ",
        "'s",
        "'ll",
        "re",
        "é",
        "à",
        "word",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|endof",
    ],
]
EDGE_CASE_TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2)).map(
    "".join
)


@cache
def library(name):
    return Tokenizer.from_file(tokenizer_path(name))


@cache
def forgetful_encoder(name):
    return CachingEncoder(Path(tokenizer_path(name)).read_text("utf-8"), capacity=40)


def reference_token_ids(name, text):
    return library(name).encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", TOKENIZERS)
@settings(max_examples=400, deadline=None)
@given(st.lists(EDGE_CASE_TEXTS, min_size=1))
def test_caching_encoder_matches_full_text_encoding(name, texts):
    ids, offsets = forgetful_encoder(name).encode(TextBlock.of(pa.array(texts)))
    actual = [part.tolist() for part in np.split(ids, offsets[1:-1])]
    assert actual == [reference_token_ids(name, text) for text in texts]


@pytest.mark.parametrize("name", TOKENIZERS)
def test_chunked_token_counts_match_full_text_encoding(spark, name):
    rng = random.Random(1)
    rows = [(n, "".join(rng.choices(FRAGMENTS, k=50 + 20 * n))) for n in range(60)]
    rows += [
        (100, " " * 5000),
        (101, "<|endoftext|>" * 300),
        (102, f"a {'xyz' * 400} b " * 3),
    ]
    actual_df = count_tokens(
        create_documents_df(spark, rows), tokenizer_path(name), 64, 24
    )
    assert to_multiset(actual_df) == to_multiset(
        (i, len(text.encode()), len(reference_token_ids(name, text)))
        for i, text in rows
    )


def test_counts_tokens_for_every_edge_case_row(spark):
    actual_df = count_tokens(
        create_documents_df(spark, EDGE_CASE_ROWS),
        tokenizer_path(TOKEN_COUNT_TOKENIZER),
    )
    expected = [
        (i, len((t or "").encode()), len(reference_token_ids(TOKEN_COUNT_TOKENIZER, t)))
        for i, t in EDGE_CASE_ROWS
    ]
    assert to_multiset(actual_df) == to_multiset(expected)


def test_rejects_tokenizer_with_add_prefix_space(spark, tmp_path):
    config = json.loads(Path(tokenizer_path(TOKEN_COUNT_TOKENIZER)).read_text("utf-8"))
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "prefixing.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="each word on its own"):
        broadcast_tokenizer(spark, str(tmp_path / "prefixing.json"))


def test_splits_documents_into_power_of_two_sequences(spark, target):
    rows = [*EDGE_CASE_ROWS, *((100 + n, generate_text(n, 7 * n)) for n in range(40))]
    expected = []
    for doc_id, text in rows:
        ids = [*reference_token_ids(PACKING_TOKENIZER, text), 2]
        start = 0
        while start < len(ids):
            length = min(1 << (len(ids) - start).bit_length() - 1, 256)
            expected.append(
                (length, doc_id, start, len(ids), tuple(ids[start : start + length]))
            )
            start += length

    packed_df = pack_sequences(
        create_documents_df(spark, rows), tokenizer_path(PACKING_TOKENIZER), 2, 256
    )
    actual = sorted(packed_df.collect())
    assert to_multiset(
        (*row[1:-1], tuple(np.frombuffer(row[-1], "<u4"))) for row in actual
    ) == to_multiset(expected)
    assert [row.sequence_id for row in actual] == list(range(len(actual)))
    assert [row.length for row in actual] == sorted(
        (row.length for row in actual), reverse=True
    )

    write_buckets(packed_df, target)
    partition_dirs = {path.name for path in Path(target).glob("length=*")}
    assert partition_dirs == {f"length={1 << power}" for power in range(9)}


def test_max_sequence_length_must_be_power_of_two(spark):
    with pytest.raises(ValueError, match="power of two"):
        pack_sequences(
            create_documents_df(spark, []), tokenizer_path(PACKING_TOKENIZER), 2, 1000
        )
