"""Sequence packing without padding: each document is split into power-of-two-length chunks.

Based on Pouransari et al., "Dataset Decomposition", NeurIPS 2024. A 5,000-token document becomes
chunks of 4096, 512, 256, 128 and 8. Each chunk is its own training sequence, so none crosses a
document boundary. Sequences of the same length form a bucket from which dense batches are sampled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, zeroifnull

from stallbook.llm import arrays, corpus
from stallbook.llm.tasks import Columns, map_partitions, iter_text_blocks
from stallbook.llm.tokenizer import (
    ENCODER_BLOCK_BYTES,
    encoder_for,
    broadcast_tokenizer,
)
from stallbook.session import session_settings

_ARROW_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(ENCODER_BLOCK_BYTES)
}
_SEQUENCE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, token_ids binary, part int, place long"


def pack_sequences(
    docs: DataFrame, tokenizer_file: str, end_id: int, max_length: int = 4096
) -> DataFrame:
    """Tokenize each row, append ``end_id`` and split the result into sequences, longest first.

    Returns one row per sequence: ``sequence_id``, ``length``, ``doc_id``, ``start`` (token offset
    in the document), ``doc_tokens`` and ``token_ids`` (little-endian unsigned 32-bit). Sequence ids
    are consecutive from 0, ordered by descending bucket length and then by input order. They are
    derived from counts per partition and bucket, which avoids a global sort of the sequences.

    A null or empty text yields one sequence containing only ``end_id``. Duplicate rows and rows
    with a null id are packed like any other.
    """
    if max_length < 1 or max_length & (max_length - 1):
        raise ValueError(
            f"the longest sequence must be a power of two, not {max_length}"
        )
    definition = broadcast_tokenizer(docs.sparkSession, tokenizer_file)
    split_partition = partial(_tokenize_and_split, definition, end_id, max_length)
    rows = docs.select(corpus.doc_id(), corpus.text())
    with session_settings(docs.sparkSession, _ARROW_BATCH_CONF):
        sequences = corpus.materialize(
            map_partitions(rows, split_partition, _SEQUENCE_SCHEMA)
        )
    return sequences.join(_compute_id_offsets(sequences), ["length", "part"]).select(
        (col("first_id") + col("place")).alias("sequence_id"),
        "length",
        "doc_id",
        "start",
        "doc_tokens",
        "token_ids",
    )


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write packed sequences as Parquet to a new directory, partitioned by ``length``."""
    sequences.write.partitionBy("length").parquet(path)


def decompose_lengths(
    doc_lengths: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each sequence's document index and length.

    Documents split into ``max_length`` sequences, then the binary decomposition of the remainder.
    """
    powers = max_length >> np.arange(max_length.bit_length())
    counts = doc_lengths[:, None] // powers
    counts[:, 1:] &= 1
    lengths = np.repeat(np.tile(powers, len(doc_lengths)), counts.ravel())
    return arrays.segment_ids(counts.sum(axis=1)), lengths


def _compute_id_offsets(sequences: DataFrame) -> DataFrame:
    """Return the first sequence id for each combination of length bucket and partition."""
    preceding_window = Window.orderBy(desc("length"), "part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    first_id = zeroifnull(F.sum("count").over(preceding_window)).alias("first_id")
    partition_counts = sequences.groupBy("length", "part").count()
    return corpus.materialize(partition_counts.select("length", "part", first_id))


def _tokenize_and_split(
    definition: Broadcast,
    end_id: int,
    max_length: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    encoder = encoder_for(definition.value)
    bucket_sizes: dict[int, int] = {}
    for rows, texts in iter_text_blocks(batches, 2 * ENCODER_BLOCK_BYTES):
        token_ids, offsets = encoder.encode(texts)
        token_ids = np.insert(token_ids, offsets[1:], end_id).astype("<u4", copy=False)
        doc_lengths = np.diff(offsets) + 1
        doc_indices, lengths = decompose_lengths(doc_lengths, max_length)
        sequence_offsets = arrays.lengths_to_offsets(lengths)
        bucket_positions = np.empty(len(lengths), np.int64)
        for length in np.unique(lengths).tolist():
            indices = np.flatnonzero(lengths == length)
            bucket_size = bucket_sizes.get(length, 0)
            bucket_positions[indices] = bucket_size + np.arange(len(indices))
            bucket_sizes[length] = bucket_size + len(indices)
        yield (
            rows["doc_id"].take(doc_indices),
            sequence_offsets[:-1] - arrays.lengths_to_offsets(doc_lengths)[doc_indices],
            lengths,
            doc_lengths[doc_indices],
            arrays.to_binary_array(token_ids, sequence_offsets),
            np.full(len(doc_indices), TaskContext.get().partitionId()),
            bucket_positions,
        )
