"""Build training sequences from raw documents: filter, deduplicate, decontaminate and pack.

Each stage takes a SparkSession, the previous stage's output and the input data directory. Every
stage except the last returns a subset of its input rows, with values and schema unchanged. Null
text is treated as an empty string, and deduplication keeps one copy of identical rows. See the
operators in :mod:`stallbook.llm` for other edge cases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stallbook.llm import queries
from stallbook.llm.corpus import materialize
from stallbook.llm.decontamination import drop_contaminated
from stallbook.llm.exact_dedup import drop_exact_duplicates
from stallbook.llm.near_dedup import drop_near_duplicates
from stallbook.llm.quality import drop_low_quality


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labels in ``sf_dir``."""
    return drop_low_quality(
        docs, queries.train_quality_classifier(docs, sf_dir), queries.QUALITY_THRESHOLD
    )


def deduplicate_exactly(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact duplicates, ignoring whitespace differences and keeping the first document."""
    return drop_exact_duplicates(docs)


def deduplicate_nearly(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each cluster of near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the benchmark table in ``sf_dir``."""
    return drop_contaminated(docs, queries.read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into token ID sequences with power-of-two lengths."""
    return queries.pack_documents(docs)


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", deduplicate_exactly),
    ("near_dedup", deduplicate_nearly),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on ``sf_dir``, materializing intermediate results to shared storage."""
    *filter_stages, final_stage = (stage for _, stage in STAGES)
    docs = queries.read_table(spark, sf_dir)
    for stage in filter_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)
