"""Reports that run each operator on a folder of tables with its production settings.

The folder contains ``documents`` (doc_id, text), ``benchmark`` (item_id, text) and ``labels`` (doc_id,
quality). Where an operator returns texts or tokens, the report contains digests instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from stallbook.llm import corpus
from stallbook.llm.decontamination import find_contamination
from stallbook.llm.exact_dedup import find_exact_duplicates
from stallbook.llm.language_model import score_texts, train_language_model
from stallbook.llm.licenses import find_licenses
from stallbook.llm.near_dedup import find_near_duplicates
from stallbook.llm.packing import pack_sequences
from stallbook.llm.quality import QualityModel, fit_quality_model, score_quality
from stallbook.llm.secret_scan import DETECTORS, find_secrets
from stallbook.llm.suffix_dedup import remove_duplicate_substrings
from stallbook.llm.token_counts import count_tokens
from stallbook.llm.tokenizer import tokenizer_path
from stallbook.storage.files import child_path

TOKEN_COUNT_TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024

LANGUAGE_MODEL_FOLDS = 10

PACKING_TOKENIZER = "word_bpe_49k.json"
EOS_TOKEN_ID = 2

QUALITY_FOLDS = 5
QUALITY_THRESHOLD = 0.3


def read_table(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    """Read the named Parquet table from ``folder``."""
    return spark.read.parquet(child_path(folder, f"{name}.parquet"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain benchmark passages and list each match as ``item:start:end``."""
    matches = find_contamination(
        read_table(spark, folder), read_table(spark, folder, "benchmark")
    )
    return matches.select(
        "doc_id",
        (size("matches") > 0).alias("contaminated"),
        size(array_distinct("matches.item_id")).cast("long").alias("n_items"),
        _format_structs(col("matches"), "item_id", "start", "end").alias("spans"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Report how much of each document duplicates earlier ones, with a digest of the remaining bytes."""
    span_lengths = transform("removed", lambda span: span["end"] - span["start"])
    return remove_duplicate_substrings(read_table(spark, folder)).select(
        "doc_id",
        "n_bytes",
        aggregate(span_lengths, lit(0).cast("long"), lambda acc, x: acc + x).alias(
            "n_removed"
        ),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed the context length."""
    counts = count_tokens(
        read_table(spark, folder), tokenizer_path(TOKEN_COUNT_TOKENIZER)
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's log10 probability under a model fitted on the training split."""
    docs = read_table(spark, folder)
    is_held_out = corpus.held_out(LANGUAGE_MODEL_FOLDS)
    model = train_language_model(docs.filter(~is_held_out))
    return score_texts(docs, model).select(
        "doc_id",
        is_held_out,
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the canonical one in its connected component (similarity threshold 0.75)."""
    return find_near_duplicates(read_table(spark, folder)).drop("text_key")


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Report each chunk's position in its document, token id checksum and sequence id."""
    return pack_documents(read_table(spark, folder)).select(
        "doc_id",
        "start",
        "length",
        crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        lit(0).cast("long").alias("offset"),
    )


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Report counts and a digest of each document's plaintext secrets, plus the spans of all findings."""
    plaintext_findings = F.filter(
        "findings", lambda finding: size(finding["encodings"]) == 0
    )
    span_fields = "kind", "start", "end"

    def count_findings(kind: str) -> Column:
        return size(
            F.filter(plaintext_findings, lambda finding: finding["kind"] == kind)
        ).cast("long")

    return find_secrets(read_table(spark, folder)).select(
        "doc_id",
        *(count_findings(kind).alias(f"n_{kind}") for kind in DETECTORS),
        sha2(_format_structs(plaintext_findings, *span_fields), 256).alias(
            "base_sha256"
        ),
        _format_structs(col("findings"), *span_fields).alias("spans"),
    )


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the canonical one with the same whitespace-normalised text."""
    return find_exact_duplicates(read_table(spark, folder)).drop("text_key")


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's licence mentions, combined mention and notice labels, and top notice score."""

    def format_labels(labels: Column) -> Column:
        return array_join(array_sort(array_distinct(labels)), ",")

    return find_licenses(read_table(spark, folder)).select(
        "doc_id",
        "n_words",
        size("mentions").cast("long").alias("n_base"),
        array_min("mentions.word").alias("first_word"),
        array_max("mentions.word").alias("last_word"),
        format_labels(col("mentions.label")).alias("base_labels"),
        format_labels(concat("mentions.label", "notices.label")).alias("labels"),
        coalesce(array_max("notices.score"), lit(0.0)).alias("score"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's probability of being high quality, using the training split's labels."""
    docs = read_table(spark, folder)
    return score_quality(docs, train_quality_classifier(docs, folder)).select(
        "doc_id",
        corpus.held_out(QUALITY_FOLDS),
        "score",
        (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def train_quality_classifier(docs: DataFrame, folder: str) -> QualityModel:
    """Fit the quality classifier on the labels in ``folder``, excluding the held-out fold."""
    labels = read_table(docs.sparkSession, folder, "labels")
    return fit_quality_model(docs, labels.filter(~corpus.held_out(QUALITY_FOLDS)))


def pack_documents(docs: DataFrame) -> DataFrame:
    """Pack documents into training sequences using the production tokenizer."""
    return pack_sequences(docs, tokenizer_path(PACKING_TOKENIZER), EOS_TOKEN_ID)


def _format_structs(structs: Column, *fields: str) -> Column:
    """Format an array of structs as comma-separated entries of colon-separated ``fields``."""
    entries = transform(
        structs, lambda struct: concat_ws(":", *(struct[f] for f in fields))
    )
    return array_join(entries, ",")


REPORTS = (
    benchmark_contamination,
    repeated_passages,
    document_token_counts,
    language_model_scores,
    near_duplicate_groups,
    packed_pieces,
    secret_findings,
    exact_duplicate_groups,
    license_labels,
    quality_scores,
)
