"""Deduplicate substrings using a suffix array built by a distributed merge sort.

Based on Bingmann, Sanders and Schimek, "Communication-Efficient String Sorting", 2020:

1. Each task sorts its :mod:`~stallbook.llm.suffixes` in runs of bounded size, hash-partitions each
   run into buckets by the suffixes' leading bytes, and front-codes the output.
2. Each bucket merges its runs with :mod:`~stallbook.llm.loser_tree`. If there are many buckets,
   partitioning and merging repeat over several levels to avoid tiny runs.
3. The merged order and its longest common prefix (LCP) array identify the windows that also occur
   in an earlier document.

Two measures prevent bucket skew on repetitive data. Identical suffixes in a run are shuffled only
for the earliest document, and strings that are frequent in varying contexts are avoided as anchors.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    desc,
    lit,
    nullif,
    octet_length,
    when,
)

from stallbook.llm import arrays, corpus
from stallbook.llm.loser_tree import merge_runs
from stallbook.llm.suffixes import (
    ANCHOR_BYTES,
    SLOT_BITS,
    Suffixes,
    SuffixLayout,
    anchor_hashes,
    anchor_slots,
    has_smaller_id,
    merge_spans,
)
from stallbook.llm.tasks import Columns, map_groups, map_partitions, iter_text_blocks
from stallbook.operators.joins import join_lookup

_ROW_KEY = ["doc_id", "text_key"]
# A packet holds either a front-coded run or spans already resolved as duplicates.
_PACKET_SCHEMA = (
    "bucket long, source long, numbers binary, tails binary, settled binary"
)
_SPAN_SCHEMA = "doc_id long, text_key long, span long"
_RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"

_MIN_BUCKET_BYTES = 1 << 18
_MAX_BUCKETS_PER_TASK = 64
# The minimum sampled count for a hash slot to be hot, and the fraction of documents to sample.
_SHUNNED_FROM, _SAMPLED_SHARE = 4, 1 / 1000


def remove_duplicate_substrings(
    docs: DataFrame,
    window: int = 50,
    *,
    bucket_bytes: int = 6 << 20,
    fan_out: int = 256,
) -> DataFrame:
    """Remove every ``window``-byte substring that also occurs in a document with a smaller id.

    Returns one row per input row: ``doc_id``, ``n_bytes``, ``removed`` (the maximal spans, as
    ``start`` and ``end`` UTF-8 byte offsets) and ``kept`` (the remaining bytes, which may split a
    multi-byte character).

    Windows are matched on the original input and never cross documents. Duplicates within a document
    are retained, as are those among rows with the same id or with null ids. Nothing is removed from
    null, empty or short texts.

    Args:
        bucket_bytes: The target bytes of text per run or bucket. A task needs about 30 times as much
            memory.
        fan_out: The maximum number of buckets a run is split into. Neither setting changes the result.
    """
    layout = SuffixLayout(window)
    keyed_docs = _disambiguate_ids(docs)
    total_bytes = keyed_docs.agg(F.sum(octet_length("text"))).first()[0] or 1
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = max(
        math.ceil(total_bytes / bucket_bytes),
        min(n_partitions, total_bytes // _MIN_BUCKET_BYTES),
    )
    levels = max(math.ceil(math.log(n_buckets, fan_out)), 1)
    run_size = 2 * bucket_bytes // (layout.reach + 2)
    sorter = _MergeSort(
        layout,
        levels,
        math.ceil(n_buckets ** (1 / levels)),
        run_size,
        _broadcast_hot_slots(keyed_docs),
    )

    # Sort within partitions so that a retried task produces the same runs.
    packets = map_partitions(
        keyed_docs.sortWithinPartitions(*_ROW_KEY), sorter.make_runs, _PACKET_SCHEMA
    )
    n_tasks = max(min(n_buckets, 4 * n_partitions), n_buckets // _MAX_BUCKETS_PER_TASK)
    for level in range(2, levels + 1):
        packets = packets.repartition(n_tasks, "bucket", "source")
        packets = map_groups(
            packets, ["bucket", "source"], _PACKET_SCHEMA, sorter.merge_and_deal, level
        )
    spans = map_groups(
        packets.repartition(n_tasks, "bucket"),
        ["bucket"],
        _SPAN_SCHEMA,
        sorter.find_repeats,
    )
    spans = corpus.materialize(
        spans.groupBy(*_ROW_KEY).agg(collect_set("span").alias("spans"))
    )

    deduplicated = map_partitions(
        join_lookup(keyed_docs, spans, _ROW_KEY), _remove_spans, _RESULT_SCHEMA
    )
    return deduplicated.withColumn(
        "doc_id", nullif("doc_id", lit(corpus.NULL_ID_SENTINEL))
    )


def _disambiguate_ids(docs: DataFrame) -> DataFrame:
    """Add ``text_key``: the text hash for duplicate ids, otherwise zero, which compresses away."""
    keyed_docs = docs.select(
        corpus.doc_id_or_sentinel(),
        lit(0).cast("long").alias("text_key"),
        corpus.text(),
    )
    duplicate_ids = keyed_docs.groupBy("doc_id").count().filter(col("count") > 1)
    if duplicate_ids.isEmpty():
        return keyed_docs
    text_key = when(col("count").isNull(), 0).otherwise(corpus.text_key())
    return (
        join_lookup(keyed_docs, duplicate_ids, ["doc_id"])
        .withColumn("text_key", text_key)
        .drop("count")
    )


def _broadcast_hot_slots(docs: DataFrame) -> Broadcast:
    """Broadcast a mask of hash slots with frequent strings. It reduces skew without affecting results."""

    def count_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for _, texts in iter_text_blocks(batches):
            yield np.unique(anchor_slots(anchor_hashes(texts.data)), return_counts=True)

    hot_slots = (
        map_partitions(
            docs.sample(_SAMPLED_SHARE, seed=0), count_slots, "slot long, count long"
        )
        .groupBy("slot")
        .agg(F.sum("count").alias("count"))
        .filter(col("count") >= _SHUNNED_FROM)
        .orderBy(desc("count"), "slot")
        .limit(1 << SLOT_BITS - 5)
    )
    is_hot_slot = np.zeros(1 << SLOT_BITS, bool)
    is_hot_slot[hot_slots.toArrow()["slot"].to_numpy()] = True
    return docs.sparkSession.sparkContext.broadcast(is_hot_slot)


@dataclass(frozen=True)
class _MergeSort:
    """The executor-side steps of the distributed merge sort.

    Each level multiplies the number of buckets by ``fan`` and divides the number of sources by it,
    so every (bucket, source) group covers about the same amount of text.
    """

    layout: SuffixLayout
    levels: int
    fan: int
    run_size: int
    shunned: Broadcast

    def make_runs(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Build sorted runs from a partition's suffixes, split across the first level's buckets."""
        rng = np.random.default_rng(TaskContext.get().partitionId())
        for run in self._unsorted_runs(batches):
            sub_runs = (
                (bucket, sub_run.sorted()) for bucket, sub_run in self._shares(run, 1)
            )
            yield self._dealt(sub_runs, 1, int(rng.integers(1 << 62)))

    def merge_and_deal(self, packets: pa.Table, level: int) -> Iterator[Columns]:
        """Merge a bucket's runs and partition the result into the finer buckets of ``level``."""
        source = packets["source"][0].as_py()
        yield self._packets(level, source, [], _unpack_resolved_spans(packets))
        for run, _ in self._merged(packets):
            yield self._dealt(self._shares(run, level), level, source)

    def find_repeats(self, packets: pa.Table) -> Iterator[Columns]:
        """Yield the duplicate spans of a final-level bucket, each packed as ``start << 32 | end``."""
        spans = [self.layout.repeats(run, lcp) for run, lcp in self._merged(packets)]
        ids, keys, starts, ends = merge_spans(
            np.concatenate([_unpack_resolved_spans(packets), *spans])
        ).T
        yield ids, keys, starts << 32 | ends

    def _unsorted_runs(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Suffixes]:
        chunks, n_buffered = [], 0
        for rows, texts in iter_text_blocks(batches):
            row_keys = np.column_stack([rows[name].to_numpy() for name in _ROW_KEY])
            for chunk in self.layout.cut(texts, row_keys, self.shunned.value):
                chunks.append(chunk)
                n_buffered += len(chunk.keys)
                if n_buffered >= self.run_size:
                    run = Suffixes.concatenate(chunks)
                    chunks = []
                    n_buffered = 0
                    yield run
        if n_buffered:
            yield Suffixes.concatenate(chunks)

    def _merged(self, packets: pa.Table) -> list[tuple[Suffixes, np.ndarray]]:
        """Decode and merge the packets' runs into ``[(run, lcp)]``, or ``[]`` if there are none."""
        encoded_runs = packets.select(["numbers", "tails"]).drop_null().to_pylist()
        if not encoded_runs:
            return []
        runs, lcp = zip(
            *(self.layout.expand(**run) for run in encoded_runs), strict=True
        )
        runs = Suffixes.concatenate(runs)
        offsets = arrays.lengths_to_offsets(np.array(list(map(len, lcp))))
        order, lcp = merge_runs(runs.keys, np.concatenate(lcp), offsets)
        return [(runs.take(order), lcp)]

    def _shares(self, run: Suffixes, level: int) -> Iterator[tuple[int, Suffixes]]:
        """Hash-partition a run by anchor into (bucket, sub-run) pairs for ``level``, preserving order."""
        anchors = run.keys[:, :ANCHOR_BYTES].copy().view("<u8")
        buckets = (
            arrays.mix64(anchors[:, 0] + arrays.mix64(anchors[:, 1])) % self.fan**level
        )
        order = np.argsort(
            buckets.astype(np.min_scalar_type(self.fan**level)), kind="stable"
        )
        for start, count in zip(*arrays.find_runs(buckets[order]), strict=True):
            yield int(buckets[order[start]]), run.take(order[start : start + count])

    def _dealt(
        self, sub_runs: Iterable[tuple[int, Suffixes]], level: int, source: int
    ) -> Columns:
        """Encode sorted sub-runs as packets. Suffixes also seen under a smaller id become resolved spans."""
        encoded_runs = []
        resolved_spans = [np.empty((0, 4), np.int64)]
        for bucket, sub_run in sub_runs:
            lcp = arrays.common_prefix_lengths(sub_run.keys)
            key_groups = arrays.find_runs(np.cumsum(lcp < self.layout.width))
            is_duplicate = has_smaller_id(sub_run.places[:, 0], *key_groups)
            if is_duplicate.any():
                resolved_spans.append(sub_run.spans(*sub_run.extents.T)[is_duplicate])
                retained_rows = np.flatnonzero(~is_duplicate)
                lcp = np.minimum.reduceat(lcp, np.append(0, retained_rows[:-1] + 1))
                sub_run = sub_run.take(retained_rows)
            encoded_runs.append((bucket, *self.layout.front_code(sub_run, lcp), None))
        return self._packets(
            level, source, encoded_runs, merge_spans(np.concatenate(resolved_spans))
        )

    def _packets(
        self, level: int, source: int, runs: list[tuple], resolved_spans: np.ndarray
    ) -> Columns:
        """Build one packet per encoded run, plus one for the resolved spans, bucketed by content hash."""
        span_bucket = (
            int(arrays.mix64(resolved_spans.view(np.uint64)).sum()) % self.fan**level
        )
        buckets, *payloads = zip(
            *runs, (span_bucket, None, None, resolved_spans.tobytes()), strict=True
        )
        return (
            buckets,
            [source % self.fan ** (self.levels - level)] * len(buckets),
            *payloads,
        )


def _unpack_resolved_spans(packets: pa.Table) -> np.ndarray:
    spans = b"".join(packets["settled"].drop_null().to_pylist())
    return np.frombuffer(spans, np.int64).reshape(-1, 4)


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for rows, texts in iter_text_blocks(batches):
        packed = rows["spans"].flatten().to_numpy()
        row_ids = arrays.segment_ids(
            rows["spans"].value_lengths().fill_null(0).to_numpy()
        )
        spans = np.column_stack([row_ids, row_ids, packed >> 32, packed & 0xFFFFFFFF])
        row_ids, _, starts, ends = merge_spans(spans).T
        removed = pa.ListArray.from_arrays(
            pa.array(np.searchsorted(row_ids, np.arange(len(texts) + 1)), pa.int32()),
            pa.StructArray.from_arrays([starts, ends], ["start", "end"]),
        )
        boundaries = (
            np.column_stack([starts, ends]) + texts.offsets[row_ids, None]
        ).ravel()
        segment_lengths = np.diff(boundaries, prepend=0, append=len(texts.data))
        retained = texts.without(
            np.repeat(np.arange(len(segment_lengths)) % 2 == 1, segment_lengths)
        )
        yield rows["doc_id"], texts.lengths, removed, arrays.to_binary_array(
            retained.data, retained.offsets
        )
