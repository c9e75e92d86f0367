"""Exact token counts, with large documents encoded in parallel as overlapping chunks.

A chunk that starts mid-word is tokenized incorrectly at first. Since the tokenizer has no
lookbehind, it resynchronizes at the first word start it shares with the full text. Adjacent chunks
are therefore spliced at a position in their overlap where both start a word. This is exact: the
left chunk is correct from its own splice point onward, except near its truncated end, and positions
near a chunk's ends are never candidates. If a chunk boundary (seam) has no splice point, the
document is retried with larger overlaps, if necessary until it fits in a single chunk.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_min,
    col,
    create_map,
    every,
    inline,
    isnotnull,
    lit,
    map_keys,
    max_by,
    min_by,
    octet_length,
    sha2,
    struct,
    when,
)

from stallbook.llm import arrays, corpus
from stallbook.llm.tasks import (
    Columns,
    map_partitions,
    apply_text_udf,
    iter_text_blocks,
)
from stallbook.llm.texts import TextBlock
from stallbook.llm.tokenizer import (
    ENCODER_BLOCK_BYTES,
    CachingEncoder,
    encoder_for,
    broadcast_tokenizer,
)
from stallbook.operators.frames import union_by_name
from stallbook.operators.joins import join_lookup

_OVERLAP_GROWTH_FACTOR = 8
# The split patterns look ahead at most this many characters to find the end of a word.
_LOOKAHEAD = 3
_MAX_BYTES_PER_CHAR = 4

_CHUNK_SCHEMA = (
    "digest string, chunk long, is_last boolean, first_char long, text string"
)
# head and tail map a word's starting character offset to the number of preceding chunk tokens.
_ENCODED_CHUNK_SCHEMA = (
    "digest string, chunk long, is_last boolean, n_tokens long, "
    "head map<long, long>, tail map<long, long>"
)


def count_tokens(
    docs_df: DataFrame,
    tokenizer_file: str,
    chunk_chars: int = 16_384,
    overlap_chars: int = 128,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each input row, including duplicates.

    Counts match encoding the full text with ``tokenizers`` without adding special tokens; a special
    token inside a text counts as one. Null and empty texts have zero tokens. Chunk and overlap
    sizes do not affect the counts.

    Args:
        chunk_chars: Characters between chunk boundaries. Texts up to this many bytes are not split.
        overlap_chars: Initial number of characters by which a chunk extends past a boundary.
    """
    if min(chunk_chars, overlap_chars) < 1:
        raise ValueError("chunks and overlaps need at least one character")
    definition = broadcast_tokenizer(docs_df.sparkSession, tokenizer_file)
    texts_df = docs_df.select(corpus.doc_id(), corpus.text())
    texts_df = texts_df.withColumn("n_bytes", octet_length("text").cast("long"))
    is_large = col("n_bytes") > chunk_chars

    count_func = partial(_count_unchunked, definition)
    counts = apply_text_udf(
        docs_df.sparkSession, count_func, "n_tokens long", ENCODER_BLOCK_BYTES
    )
    small_df = texts_df.filter(~is_large).select(
        "doc_id", "n_bytes", counts["n_tokens"].alias("n_tokens")
    )

    large_df = texts_df.filter(is_large).withColumn("digest", sha2("text", 256))
    totals_df = _count_in_chunks(
        large_df.select("digest", "text"), definition, chunk_chars, overlap_chars
    )
    return small_df.unionByName(
        join_lookup(large_df.drop("text"), totals_df, ["digest"]).drop("digest")
    )


def _count_unchunked(definition: Broadcast, texts: TextBlock) -> Columns:
    return [encoder_for(definition.value).count(texts)]


def _count_in_chunks(
    texts: DataFrame, definition: Broadcast, step: int, overlap: int
) -> DataFrame:
    """Return ``digest`` and ``n_tokens`` for each distinct text."""
    aligned_dfs, pending_df = [], texts
    while True:
        step = max(step, 2 * overlap)
        chunks_df = map_partitions(
            pending_df, partial(_split_into_chunks, step, overlap), _CHUNK_SCHEMA
        ).distinct()
        encoded_df = map_partitions(
            chunks_df,
            partial(_encode_chunks, definition, step, overlap),
            _ENCODED_CHUNK_SCHEMA,
        )
        totals_df = corpus.materialize(_merge_chunk_counts(encoded_df))
        aligned_dfs.append(totals_df.filter("aligned").drop("aligned"))
        unaligned_df = totals_df.filter(~col("aligned")).select("digest")
        if unaligned_df.isEmpty():
            return union_by_name(*aligned_dfs)
        pending_df = join_lookup(texts, unaligned_df, ["digest"], "left_semi")
        overlap *= _OVERLAP_GROWTH_FACTOR


def _split_into_chunks(
    step: int, overlap: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch, _ in iter_text_blocks(batches):
        chunks = []
        for digest, text in zip(
            batch["digest"].to_pylist(), batch["text"].to_pylist(), strict=True
        ):
            boundaries = range(0, max(len(text) - overlap, 1), step)
            for chunk_index, boundary in enumerate(boundaries):
                start = max(boundary - overlap, 0)
                end = boundary + step + overlap
                chunks.append(
                    (
                        digest,
                        chunk_index,
                        boundary == boundaries[-1],
                        start,
                        text[start:end],
                    )
                )
        yield list(zip(*chunks, strict=True))


def _encode_chunks(
    definition: Broadcast, step: int, overlap: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    encoder = encoder_for(definition.value)
    # A special token truncated at the end of a chunk is tokenized as ordinary words.
    max_distance = overlap - _LOOKAHEAD - max(map(len, encoder.specials), default=0)
    for batch, chunks in iter_text_blocks(batches, ENCODER_BLOCK_BYTES):
        sections = _split_chunk_ends(encoder, chunks, 2 * overlap * _MAX_BYTES_PER_CHAR)
        counts = encoder.count(sections).reshape(-1, 3)
        section_texts = sections.to_arrow().to_pylist()
        heads, tails = [], []
        for index, row in enumerate(batch.select(["chunk", "first_char"]).to_pylist()):
            head, middle, tail = section_texts[3 * index : 3 * index + 3]
            tail_start = row["first_char"] + len(head) + len(middle)
            word_starts = _word_starts(encoder, head, row["first_char"], 0)
            word_starts |= _word_starts(
                encoder, tail, tail_start, int(counts[index, :2].sum())
            )
            for candidates, boundary in (heads, row["chunk"] * step), (
                tails,
                (row["chunk"] + 1) * step,
            ):
                candidates.append(
                    [
                        entry
                        for entry in word_starts.items()
                        if abs(entry[0] - boundary) <= max_distance
                    ]
                )
        yield batch["digest"], batch["chunk"], batch["is_last"], counts.sum(
            axis=1
        ), heads, tails


def _split_chunk_ends(
    encoder: CachingEncoder, chunks: TextBlock, min_bytes: int
) -> TextBlock:
    """Split each chunk into a head, middle and tail without changing its tokenization.

    Only the head and tail, of at least ``min_bytes`` where the chunk is long enough, cover the
    overlaps and need the slower encoding with offsets.
    """
    starts = chunks.offsets[:-1]
    ends = chunks.offsets[1:]
    split_points = chunks.cut_before(encoder.certain_cuts(chunks))[0].offsets
    middle_starts = split_points[
        np.searchsorted(split_points, np.minimum(starts + min_bytes, ends))
    ]
    tail_starts = split_points[
        np.searchsorted(
            split_points, np.maximum(ends - min_bytes, middle_starts), "right"
        )
        - 1
    ]
    return TextBlock(
        chunks.data,
        np.append(np.column_stack([starts, middle_starts, tail_starts]), ends[-1]),
    )


def _word_starts(
    encoder: CachingEncoder, text: str, char_offset: int, token_offset: int
) -> dict[int, int]:
    """Map each word's starting character offset to the index of its first token."""
    encoding = encoder.library.encode(text, add_special_tokens=False)
    spans = encoding.offsets
    start_indices = np.flatnonzero(arrays.is_run_start(np.array(encoding.word_ids)))
    return {
        char_offset + spans[index][0]: token_offset + index
        for index in start_indices.tolist()
    }


def _merge_chunk_counts(encoded_df: DataFrame) -> DataFrame:
    """Aggregate chunk counts into ``n_tokens`` per text, valid only where ``aligned`` is true.

    Each chunk boundary adds the left chunk's token count before the splice point and subtracts the
    right chunk's. The end of the text acts as a final boundary that adds the whole last chunk.
    """
    chunk, is_last = col("chunk"), col("is_last")
    end_of_text_map = create_map(lit(0), col("n_tokens"))
    boundary_sides = array(
        struct(chunk.alias("seam"), lit(-1).alias("sign"), col("head").alias("places")),
        struct(
            when(~is_last, chunk + 1).alias("seam"),
            lit(1).alias("sign"),
            when(is_last, end_of_text_map).otherwise(col("tail")).alias("places"),
        ),
    )
    left, right = col("left"), col("right")
    splice_point = array_min(array_intersect(map_keys(left), map_keys(right)))
    token_delta = when(col("seam").isNull(), left[0]).otherwise(
        left[splice_point] - right[splice_point]
    )
    return (
        encoded_df.select("digest", inline(boundary_sides))
        .filter(~col("seam").eqNullSafe(0))
        .groupBy("digest", "seam")
        .agg(
            max_by("places", "sign").alias("left"),
            min_by("places", "sign").alias("right"),
        )
        .select("digest", token_delta.alias("tokens"))
        .groupBy("digest")
        .agg(
            F.sum("tokens").alias("n_tokens"),
            every(isnotnull("tokens")).alias("aligned"),
        )
    )
