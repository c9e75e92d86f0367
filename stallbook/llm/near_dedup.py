"""Near-duplicate detection: LSH forest candidate pairs, verified against the full shingle sets.

Documents with identical shingle sets are first deduplicated into one node. Each node is then
compared with its best candidate, which connects most of a group with one comparison per member. The
remaining candidates are generated afterwards, so pairs that are already connected can be skipped.
Finally, an exact search covers the root buckets that are too large for all pairs to be candidates.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    first,
    lit,
    monotonically_increasing_id,
    nullif,
    size,
    struct,
)

from stallbook.llm import arrays, corpus
from stallbook.llm.crowds import find_missing_edges
from stallbook.llm.lsh_forest import LshForest, build_sketches
from stallbook.llm.shingles import (
    compute_minhashes,
    intersection_size,
    compute_shingle_sets,
)
from stallbook.llm.tasks import Columns, map_partitions, iter_text_blocks
from stallbook.operators.components import connected_components
from stallbook.operators.joins import join_lookup

# This many edges use about 100 MB in a single task. Larger graphs use distributed contraction.
EDGES_PER_TASK = 1_000_000

_ROW_KEY = ["doc_id", "text_key"]
_SIGNATURE_SCHEMA = "doc_id long, text_key long, size long, set_key binary, signature binary, sketch binary"


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, forest: LshForest = LshForest()
) -> DataFrame:
    """Group documents connected by edges of at least ``forest.percent`` Jaccard similarity.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the group's
    smallest id), ``kept`` and ``text_key``. There are no false positive edges; see
    :class:`LshForest` for the probability of a false negative.

    A text that is null or has no words matches nothing and is kept. Duplicate rows get the same
    result. A row with a null id is kept only if every id in its group is null.
    """
    rows = docs.select(corpus.doc_id_or_sentinel(), corpus.text_key(), corpus.text())
    signatures = corpus.materialize(
        map_partitions(
            rows, partial(_compute_signatures, shingle_words, forest), _SIGNATURE_SCHEMA
        )
    )
    nodes = _deduplicate_shingle_sets(signatures)
    members = forest.plant(nodes.select("node", "size", "signature", "sketch"))

    best_candidates = corpus.materialize(forest.best_partners(members))
    oversized_bucket_nodes = members.filter(size("crowds") > 0).select("node", "size")
    candidate_nodes = oversized_bucket_nodes.select("node").union(
        best_candidates.select("a")
    )
    candidate_keys = nodes.join(candidate_nodes, "node", "left_semi").select(
        "node", "first.*"
    )
    texts = (
        join_lookup(rows, candidate_keys, _ROW_KEY, "inner")
        .select("node", "text")
        .dropDuplicates(["node"])
    )
    sets = map_partitions(
        texts,
        partial(_build_node_shingles, shingle_words),
        "node long, shingles binary",
    )
    sets = corpus.materialize(sets)
    verify_pairs = partial(_verify_candidate_pairs, sets, forest.percent)

    edges = verify_pairs(best_candidates.filter(col("b").isNotNull()))
    labels = label_components(edges)
    additional_edges = verify_pairs(forest.open_pairs(_with_component(members, labels)))
    if not additional_edges.isEmpty():
        edges = edges.unionByName(additional_edges)
        labels = label_components(edges)
    missing_edges = find_missing_edges(
        _with_component(oversized_bucket_nodes, labels), sets, forest.percent
    )
    if not missing_edges.isEmpty():
        labels = label_components(edges.unionByName(missing_edges))
    return _build_dedup_results(
        signatures, _with_component(nodes.select("node", "set_key", "first"), labels)
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, forest: LshForest = LshForest()
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each :func:`find_near_duplicates` group."""
    return corpus.keep_representatives(
        docs, find_near_duplicates(docs, shingle_words, forest)
    )


def label_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``(node, component)`` for the endpoints of edges ``(a, b)``, in one task if they fit."""
    if edges.count() > edges_per_task:
        return corpus.materialize(connected_components(edges))
    labels = map_partitions(edges.coalesce(1), _union_find, "node long, component long")
    return corpus.materialize(labels)


def _deduplicate_shingle_sets(signatures: DataFrame) -> DataFrame:
    """Assign a ``node`` id to each distinct non-empty set, with its smallest row key as ``first``."""
    aggregations = (first(name).alias(name) for name in ("size", "signature", "sketch"))
    return corpus.materialize(
        signatures.filter(col("size") > 0)
        .groupBy("set_key")
        .agg(F.min(struct(*_ROW_KEY)).alias("first"), *aggregations)
        .withColumn("node", monotonically_increasing_id())
    )


def _verify_candidate_pairs(
    sets: DataFrame, percent: int, pairs: DataFrame
) -> DataFrame:
    """Return the pairs ``(a, b)`` whose exact Jaccard similarity meets the ``percent`` threshold."""

    def filter_by_jaccard(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            is_match = []
            for pair in zip(batch["set_a"], batch["set_b"], strict=True):
                a, b = (
                    np.frombuffer(shingles.as_buffer(), np.uint64) for shingles in pair
                )
                overlap = intersection_size(a, b)
                is_match.append(100 * overlap >= percent * (len(a) + len(b) - overlap))
            yield batch.select(["a", "b"]).filter(is_match).columns

    for side in "ab":
        pairs = join_lookup(pairs, sets.toDF(side, f"set_{side}"), [side], "inner")
    return corpus.materialize(
        map_partitions(pairs, filter_by_jaccard, "a long, b long")
    )


def _with_component(nodes: DataFrame, labels: DataFrame) -> DataFrame:
    labelled = nodes.join(labels, "node", "left")
    return labelled.withColumn("component", coalesce("component", "node"))


def _build_dedup_results(signatures: DataFrame, nodes: DataFrame) -> DataFrame:
    representatives = nodes.groupBy("component").agg(F.min("first").alias("leader"))
    representatives = join_lookup(
        nodes, representatives, ["component"], "inner"
    ).select("set_key", "leader")
    representative = coalesce("leader", struct(*_ROW_KEY))
    return join_lookup(signatures, representatives, ["set_key"]).select(
        nullif("doc_id", lit(corpus.NULL_ID_SENTINEL)).alias("doc_id"),
        col("size").alias("n_shingles"),
        nullif(representative["doc_id"], lit(corpus.NULL_ID_SENTINEL)).alias(
            "component_id"
        ),
        (representative == struct(*_ROW_KEY)).alias("kept"),
        "text_key",
    )


def _compute_signatures(
    words: int, forest: LshForest, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for rows, texts in iter_text_blocks(batches):
        shingles, offsets = compute_shingle_sets(texts, words)
        signatures = compute_minhashes(shingles, offsets, forest.hashes)
        yield (
            rows["doc_id"],
            rows["text_key"],
            np.diff(offsets),
            [
                xxhash.xxh3_128_digest(shingles[start:end])
                for start, end in pairwise(offsets)
            ],
            arrays.matrix_to_binary(signatures),
            arrays.matrix_to_binary(build_sketches(signatures)),
        )


def _build_node_shingles(
    words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for rows, texts in iter_text_blocks(batches):
        yield rows["node"], arrays.to_binary_array(*compute_shingle_sets(texts, words))


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Run vectorized union-find: attach each root to a smaller adjacent root, then compress paths."""
    edges = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if not edges:
        return
    nodes, endpoints = np.unique(np.concatenate(edges, axis=1), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parents = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parents[parents] != parents).any():
            parents = parents[parents]
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    yield nodes, nodes[parents]
