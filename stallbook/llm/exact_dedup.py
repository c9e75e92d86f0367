"""Exact deduplication using content-defined chunking.

Each text is split at content-defined boundaries and represented by a manifest (the ``recipe``
column): the ordered list of its chunk fingerprints. Fingerprints are verified against the chunk
bytes, so hash collisions cannot cause false duplicates. Verification requires each task to shuffle
each of its distinct chunks once. Manifests, at 8 bytes per chunk, are shuffled instead of documents.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    lit,
    nullif,
    posexplode,
    size,
    sort_array,
    struct,
)

from stallbook.llm import arrays, corpus
from stallbook.llm.tasks import Columns, map_partitions, iter_text_blocks
from stallbook.llm.texts import TextBlock, is_space
from stallbook.operators.joins import join_lookup

_ROW_KEY = ["doc_id", "text_key"]
_MANIFEST_SCHEMA = "doc_id long, text_key long, text_sha256 string, recipe binary"
_CHUNK_SCHEMA = (
    "doc_id long, text_key long, position long, fingerprint long, content binary"
)


@dataclass(frozen=True)
class Chunker:
    """Content-defined chunking and fingerprinting. Settings do not affect deduplication results.

    Attributes:
        min_bytes: Minimum chunk size. Only the last chunk of a text may be smaller.
        mean_gap: Mean distance between candidate chunk boundaries.
        max_bytes: Maximum chunk size, at which a boundary is forced.
        fingerprint_bits: Fingerprint width. Fewer bits only mean more collisions to resolve.
    """

    min_bytes: int = 256
    mean_gap: int = 1024
    max_bytes: int = 8192
    fingerprint_bits: int = 63

    def cut(self, texts: TextBlock) -> tuple[TextBlock, np.ndarray]:
        """Return the chunks and each text's offset into them. Empty texts produce no chunks."""
        window_hash = arrays.sliding_uint64(texts.data) * arrays.GOLDEN_RATIO_64
        candidates = np.flatnonzero(window_hash < (2**64 - 1) // self.mean_gap)
        # Skip windows that cross into the next text, so a manifest depends only on its own text.
        text_ends = texts.offsets[np.searchsorted(texts.offsets, candidates, "right")]
        boundaries = iter(candidates[candidates + 8 <= text_ends].tolist())
        is_chunk_start = np.zeros(len(texts.data), bool)
        boundary = -1
        for start, end in pairwise(texts.offsets.tolist()):
            while start < end:
                is_chunk_start[start] = True
                while boundary < min(start + self.min_bytes, end):
                    boundary = next(boundaries, len(is_chunk_start))
                start = min(boundary, start + self.max_bytes)
        return texts.cut_before(is_chunk_start)

    def fingerprints(self, chunks: TextBlock) -> np.ndarray:
        """Return the hash of each chunk, truncated to ``fingerprint_bits``."""
        hashes = [
            xxhash.xxh3_64_intdigest(chunks.data[a:b])
            for a, b in pairwise(chunks.offsets)
        ]
        return (np.array(hashes, np.uint64) >> (64 - self.fingerprint_bits)).view(
            np.int64
        )


def find_exact_duplicates(docs: DataFrame, chunker: Chunker = Chunker()) -> DataFrame:
    """Group texts that are identical after collapsing each run of ASCII whitespace to one space.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the group's smallest id),
    ``group_size``, ``kept``, ``text_sha256`` of the normalised text, and ``text_key``.

    Null and empty texts form one group. Identical rows each count towards ``group_size`` and get
    the same ``kept`` value. A row with a null id is kept only if all ids in its group are null.
    """
    rows = docs.select(corpus.doc_id_or_sentinel(), corpus.text_key(), corpus.text())
    manifests = corpus.materialize(
        map_partitions(rows, partial(_build_manifests, chunker), _MANIFEST_SCHEMA)
    )
    manifests = _verified(
        manifests,
        map_partitions(rows, partial(_split_into_chunks, chunker), _CHUNK_SCHEMA),
    )
    groups = manifests.groupBy("recipe", "variants").agg(
        F.min(struct(*_ROW_KEY)).alias("first"), count("*").alias("group_size")
    )
    return join_lookup(manifests, groups, ["recipe", "variants"]).select(
        nullif("doc_id", lit(corpus.NULL_ID_SENTINEL)).alias("doc_id"),
        nullif("first.doc_id", lit(corpus.NULL_ID_SENTINEL)).alias("keep_id"),
        "group_size",
        (struct(*_ROW_KEY) == col("first")).alias("kept"),
        "text_sha256",
        "text_key",
    )


def drop_exact_duplicates(docs: DataFrame, chunker: Chunker = Chunker()) -> DataFrame:
    """Return the row with the smallest id in each :func:`find_exact_duplicates` group, unchanged."""
    return corpus.keep_representatives(docs, find_exact_duplicates(docs, chunker))


def _verified(manifests: DataFrame, chunks: DataFrame) -> DataFrame:
    """Add a ``variants`` column that disambiguates colliding fingerprints in each manifest."""
    collisions = corpus.materialize(
        chunks.groupBy("fingerprint")
        .agg(sort_array(collect_set("content")).alias("contents"))
        .filter(size("contents") > 1)
        .select("fingerprint", posexplode("contents").alias("variant", "content"))
    )
    if collisions.isEmpty():
        return manifests.withColumn("variants", lit(""))
    sorted_variants = sort_array(collect_set(struct("position", "variant")))
    variants = (
        join_lookup(chunks, collisions, ["fingerprint", "content"], "inner")
        .groupBy(*_ROW_KEY)
        .agg(sorted_variants["variant"].cast("string").alias("variants"))
    )
    return corpus.materialize(
        join_lookup(manifests, variants, _ROW_KEY).fillna({"variants": ""})
    )


def _normalize_whitespace(texts: TextBlock) -> TextBlock:
    space_mask = is_space(texts.data)
    normalized = TextBlock(
        np.where(space_mask, np.uint8(0x20), texts.data), texts.offsets
    )
    return normalized.without(space_mask & texts.follows(space_mask))


def _build_manifests(
    chunker: Chunker, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for rows, texts in iter_text_blocks(batches):
        texts = _normalize_whitespace(texts)
        chunks, offsets = chunker.cut(texts)
        digests = [
            hashlib.sha256(texts.data[a:b]).hexdigest()
            for a, b in pairwise(texts.offsets)
        ]
        manifests = arrays.to_binary_array(chunker.fingerprints(chunks), offsets)
        yield rows["doc_id"], rows["text_key"], digests, manifests


def _split_into_chunks(
    chunker: Chunker, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for rows, texts in iter_text_blocks(batches):
        chunks, offsets = chunker.cut(_normalize_whitespace(texts))
        counts = np.diff(offsets)
        row_keys = rows.select(_ROW_KEY).take(arrays.segment_ids(counts))
        contents = arrays.to_binary_array(chunks.data, chunks.offsets)
        yield *row_keys.columns, arrays.concat_ranges(0, counts), chunker.fingerprints(
            chunks
        ), contents
