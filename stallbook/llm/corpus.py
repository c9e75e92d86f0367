"""Spark helpers shared by the corpus operators: document text, IDs and holdout folds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    crc32,
    lit,
    make_valid_utf8,
    min_by,
    struct,
    to_json,
    xxhash64,
)

from stallbook.session import session_settings
from stallbook.storage.scratch import materialize_to_scratch

# Replaces null IDs in comparisons so that they sort last.
NULL_ID_SENTINEL = 2**63 - 1

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def text() -> Column:
    """Return the document text as valid UTF-8, with null replaced by an empty string."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit(""))).alias("text")


def doc_id() -> Column:
    """Return the document ID cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def doc_id_or_sentinel() -> Column:
    """Return the document ID, or :data:`NULL_ID_SENTINEL` if it is null."""
    return coalesce(doc_id(), lit(NULL_ID_SENTINEL)).alias("doc_id")


def text_key() -> Column:
    """Return a hash of the text, used to distinguish rows with the same ID."""
    return xxhash64(text()).alias("text_key")


def held_out(num_folds: int) -> Column:
    """Return whether a document is in the one fold of ``num_folds`` held out from training.

    The fold depends only on the ID, so it is independent of row order. Null IDs are held out.
    """
    fold = crc32(doc_id().cast("string").cast("binary")) % num_folds
    return coalesce(fold == 0, lit(True)).alias("held_out")


def materialize(df: DataFrame) -> DataFrame:
    """Materialize the DataFrame to the shared scratch folder and clean up its shuffle files."""
    with session_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize_to_scratch(df)


def keep_representatives(docs_df: DataFrame, decisions_df: DataFrame) -> DataFrame:
    """Deduplicate ``docs_df``, keeping one full row per group of duplicates.

    ``decisions_df`` has ``doc_id``, ``text_key`` and ``kept`` for every row. Rows with the same ID
    and text share a decision, and the one that sorts first by its other columns is kept. Only the
    decisions that remove rows are joined, and Spark broadcasts them if they are small enough.
    """
    dedup_keys_df = materialize(
        decisions_df.groupBy(doc_id_or_sentinel(), "text_key")
        .agg(count_if("kept").alias("kept_rows"))
        .filter(col("kept_rows") != 1)
    )
    join_keys = ["doc_id", "text_key"]
    keyed_df = docs_df.select(
        doc_id_or_sentinel(), text_key(), struct("*").alias("row")
    )
    deduplicated_df = keyed_df.join(dedup_keys_df, join_keys, "left_anti")
    tied_keys_df = dedup_keys_df.filter(col("kept_rows") > 1)
    if not tied_keys_df.isEmpty():
        min_row = min_by("row", to_json("row")).alias("row")
        deduplicated_df = deduplicated_df.unionByName(
            keyed_df.join(tied_keys_df, join_keys, "left_semi")
            .groupBy(*join_keys)
            .agg(min_row)
        )
    return deduplicated_df.select("row.*")
