"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

import stallbook.llm
from stallbook.operators.frames import create_literal_df

Row = tuple[int | None, str | None]

# Column names the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "row",
    "count",
    "kept",
    "score",
    "text_key",
    "spans",
    "node",
    "length",
    "digest",
    "a.b",
)

_SYLLABLES = "ka lo mi ren tu és ba dor ñi vek sa qu po zel".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of synthetic words. Texts from different seeds share no long substrings."""
    rng = random.Random(seed)

    def generate_word() -> str:
        word = "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
        return rng.choice([word] * 8 + [word.title(), f"{word},", f"{word}."])

    return " ".join(generate_word() for _ in range(num_words))


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"x{seed}y{index}"
    return " ".join(words)


EDGE_CASE_ROWS: list[Row] = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c "),
    (4, "one"),
    (5, generate_text(1, 60)),
    (5, generate_text(1, 60)),
    (5, generate_text(2, 70)),
    (None, generate_text(2, 70)),
    (None, generate_text(3, 40)),
    (None, None),
    (
        -7,
        "nul\x00 \U0001f6cb\ufe0f \u00a0  \u2003 \u0130\u1e9e e\u0301 <|endoftext|> it's  \n\n x",
    ),
    (2**40, generate_text(4, 120_000)),
    (8, "a" * 3000),
    (9, generate_text(1, 60).replace(" ", " \n")),
]


def create_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], num_partitions: int = 3
) -> DataFrame:
    """Create a repartitioned ``(doc_id, text)`` DataFrame with extra null columns to expose name collisions."""
    docs_df = create_literal_df(spark, "doc_id long, text string", rows).repartition(
        num_partitions
    )
    return docs_df.select(
        "*", *(lit(None).cast("string").alias(name) for name in CONFLICTING_COLUMNS)
    )


def rank(doc_id: int | None) -> float:
    """Return a sort key that orders document IDs ascending, nulls last."""
    return float("inf") if doc_id is None else doc_id


def read_library_sql(name: str) -> str:
    return (Path(stallbook.llm.__file__).parent / "sql" / f"{name}.sql").read_text()
