"""An LSH forest over MinHash signatures that generates candidate pairs of similar sets.

Based on Bawa, Condie and Ganesan, "LSH Forest: Self-Tuning Indexes for Similarity Search", 2005.
Each tree uses its own slice of the signature as a label and is stored as the sets sorted by that
label. Similar sets tend to share a long prefix, so they end up adjacent.

Sets that share the first ``root_depth`` hashes form a root bucket. A set's region in a tree is the
shortest prefix, of at least ``root_depth`` hashes, shared by at most ``region_size`` sets. Regions
are therefore shallow where sets are sparse and deep where they are dense. A set is paired with the
rest of its region, with its neighbours in sort order and, in an oversized bucket, with three hubs:
the bucket's most representative, most central and smallest members. These are the likeliest matches
for a set that only shares the bucket's common text. The trees are range-partitioned evenly, so an
oversized bucket is spread over many tasks while a smaller one stays in a single partition.
:mod:`stallbook.llm.crowds` finds the edges within oversized buckets that these candidates miss.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_list,
    concat,
    explode,
    lit,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from stallbook.llm import arrays, corpus
from stallbook.llm.tasks import Columns, map_partitions
from stallbook.operators.joins import join_lookup

# Prune pairs whose sketch agreement is this many standard deviations below the value expected at
# the similarity threshold.
_ERROR_MARGIN_SIGMAS = 4.5
_LOW_BITS_MASK = np.uint64(0x5555555555555555)


@dataclass(frozen=True)
class LshForest:
    """LSH forest parameters and candidate generation.

    Sets with similarity ``s`` share a root bucket with probability ``1 - (1 - s^root_depth)^trees``.
    With the defaults, this is 0.999995 for sets exactly at the similarity threshold.

    Attributes:
        percent: The Jaccard similarity threshold for an edge between two sets, as a percentage.
        trees: The number of trees, each with its own sort order.
        root_depth: The minimum number of leading label hashes two sets must share to be paired.
        region_size: The maximum number of sets in a region. All pairs in a region are candidates.
        neighbours: The number of adjacent sets on each side that are paired regardless of region.
    """

    percent: int = 75
    trees: int = 32
    root_depth: int = 4
    region_size: int = 32
    neighbours: int = 2

    @property
    def hashes(self) -> int:
        """The number of hashes in a signature."""
        return self.trees * 2 * self.root_depth

    @property
    def max_depth(self) -> int:
        """The number of hashes in a label. The second half overlaps the next tree's label."""
        return 4 * self.root_depth

    def plant(self, nodes: DataFrame) -> DataFrame:
        """Return the sets ``(node, size, signature, sketch)`` that share a root bucket with another.

        Adds ``trees`` (the trees where the set shares a bucket), ``crowds`` (the trees where that
        bucket exceeds ``region_size``) and ``centrality`` (the total size of its shared buckets).
        """
        tree = explode(sequence(lit(0), lit(self.trees - 1))).alias("tree")
        root = xxhash64("tree", self._prefix(col("signature"), self.root_depth)).alias(
            "root"
        )
        node_buckets = nodes.select("node", "signature", tree).select(
            "node", "tree", root
        )
        shared_buckets = node_buckets.groupBy("root").count().filter(col("count") > 1)
        tree_if_oversized = when(col("count") > self.region_size, col("tree"))
        memberships = (
            join_lookup(node_buckets, shared_buckets, ["root"], "inner")
            .groupBy("node")
            .agg(
                collect_list("tree").alias("trees"),
                collect_list(tree_if_oversized).alias("crowds"),
                F.sum("count").alias("centrality"),
            )
        )
        return corpus.materialize(nodes.join(memberships, "node"))

    def best_partners(self, members: DataFrame) -> DataFrame:
        """Pair each set ``a`` that has candidates with ``b``, its best match of higher centrality.

        The pairs form trees spanning most of each near-duplicate group. ``b`` is null if ``a`` has
        no more central candidate.
        """
        sorted_entries = self._sorted(members.withColumn("component", col("node")))
        candidates = map_partitions(
            sorted_entries, self._best_offers, "a long, b long, agreement long"
        )
        return candidates.groupBy("a").agg(
            F.max(struct("agreement", "b"))["b"].alias("b")
        )

    def open_pairs(self, members: DataFrame) -> DataFrame:
        """Return all candidate pairs ``(a, b)`` that are not yet in the same ``component``."""
        return map_partitions(
            self._sorted(members), self._all_offers, "a long, b long"
        ).distinct()

    def _prefix(self, signature: Column, depth: int) -> Column:
        return signature.substr(col("tree") * 4 * self.root_depth + 1, lit(2 * depth))

    def _sorted(self, members: DataFrame) -> DataFrame:
        label = self._prefix(concat("signature", "signature"), self.max_depth).alias(
            "label"
        )
        is_oversized = array_contains("crowds", col("tree")).alias("crowded")
        entries = members.withColumn("tree", explode("trees")).select(
            "tree",
            label,
            is_oversized,
            "node",
            "size",
            "centrality",
            "component",
            "sketch",
        )
        sort_columns = "label", "sketch", "node"
        root = substring("label", 1, 2 * self.root_depth)
        skew_split_keys = (when(col("crowded"), col(name)) for name in sort_columns)
        partitioned = entries.repartitionByRange("tree", root, *skew_split_keys)
        return partitioned.sortWithinPartitions("tree", *sort_columns)

    def _best_offers(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for nodes, less_central, more_central, agreement in self._candidates(batches):
            best = np.full(len(nodes), -1)
            best[more_central] = 0
            np.maximum.at(
                best, less_central, (agreement + 1) * len(nodes) + more_central
            )
            rows = np.flatnonzero(best >= 0)
            agreement, match_rows = np.divmod(best[rows], len(nodes))
            yield nodes[rows], pa.array(
                nodes[match_rows], mask=agreement == 0
            ), agreement

    def _all_offers(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for nodes, less_central, more_central, _ in self._candidates(batches):
            yield nodes[less_central], nodes[more_central]

    def _candidates(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield each batch's nodes and, per pair, the less and more central row and their agreement."""
        match_prob = (1 + 3 * self.percent / 100) / 4
        min_agreement = self.hashes * match_prob - _ERROR_MARGIN_SIGMAS * math.sqrt(
            self.hashes * match_prob * (1 - match_prob)
        )
        overlap: list[pa.RecordBatch] = []
        for batch in batches:
            entries = pa.concat_batches([*overlap, batch])
            overlap = [entries[-self.region_size :]]
            nodes, sizes, centrality, components = (
                entries[name].to_numpy()
                for name in ("node", "size", "centrality", "component")
            )
            ranks = np.argsort(np.lexsort((nodes, -sizes, centrality)))
            sketches = arrays.binary_to_matrix(entries["sketch"], np.uint64)
            a, b = self._pairs(self._shared_depths(entries), sketches, [-ranks, sizes])
            is_unconnected = components[a] != components[b]
            a, b = np.divmod(
                np.unique(a[is_unconnected] * len(nodes) + b[is_unconnected]),
                len(nodes),
            )

            mismatches = sketches[a] ^ sketches[b]
            mismatches = np.bitwise_count(
                (mismatches | mismatches >> 1) & _LOW_BITS_MASK
            )
            agreement = self.hashes - mismatches.sum(axis=1, dtype=np.int64)
            smaller, larger = np.sort([sizes[a], sizes[b]], axis=0)
            is_candidate = (agreement >= min_agreement) & (
                100 * smaller >= self.percent * larger
            )
            less_central, more_central = np.where(ranks[a] < ranks[b], [a, b], [b, a])[
                :, is_candidate
            ]
            yield nodes, less_central, more_central, agreement[is_candidate]

    def _shared_depths(self, entries: pa.RecordBatch) -> np.ndarray:
        """Return the number of leading hashes each entry's label shares with the previous one."""
        labels = arrays.binary_to_matrix(entries["label"], np.uint16)
        return arrays.common_prefix_lengths(labels) * ~arrays.is_run_start(
            entries["tree"].to_numpy()
        )

    def _pairs(
        self,
        prefix_lengths: np.ndarray,
        sketches: np.ndarray,
        hub_sort_keys: list[np.ndarray],
    ) -> np.ndarray:
        """Return entry index pairs as a 2-row array. A bucket's first entry by each key is a hub."""
        region_depths = np.full(len(prefix_lengths), self.max_depth + 1)
        for depth in range(self.max_depth, self.root_depth - 1, -1):
            _, counts = arrays.find_runs(np.cumsum(prefix_lengths < depth))
            region_depths[np.repeat(counts <= self.region_size, counts)] = depth

        pairs = []
        pair_depths = np.full(len(prefix_lengths), self.max_depth)
        for gap in range(
            1, min(max(self.region_size, self.neighbours + 1), len(prefix_lengths))
        ):
            pair_depths = np.minimum(pair_depths[:-1], prefix_lengths[gap:])
            required_depth = (
                self.root_depth if gap <= self.neighbours else region_depths[gap:]
            )
            rows = np.flatnonzero(pair_depths >= required_depth)
            pairs.append([rows, rows + gap])

        oversized_rows = np.flatnonzero(region_depths > self.root_depth)
        is_bucket_start = prefix_lengths[oversized_rows] < self.root_depth
        bucket_ids = np.cumsum(is_bucket_start) - 1
        sort_keys = [
            -_centrality_scores(sketches[oversized_rows], bucket_ids),
            *(key[oversized_rows] for key in hub_sort_keys),
        ]
        for sort_key in sort_keys:
            hubs = oversized_rows[np.lexsort((sort_key, bucket_ids))[is_bucket_start]]
            pairs.append([oversized_rows, hubs[bucket_ids]])
        return np.concatenate(pairs, axis=1)


def _centrality_scores(sketches: np.ndarray, bucket_ids: np.ndarray) -> np.ndarray:
    """Score each sketch's agreement with its bucket, using per-hash counts to avoid comparing pairs."""
    values = np.hstack([sketches.view(np.uint8) >> shift & 3 for shift in (0, 2, 4, 6)])
    bins = (
        bucket_ids[:, None] * values.shape[1] + np.arange(values.shape[1])
    ) * 4 + values
    return np.bincount(bins.ravel())[bins].sum(axis=1)


def build_sketches(signatures: np.ndarray) -> np.ndarray:
    """Pack the low two bits of each hash into whole 64-bit words for similarity estimation."""
    low_bits = np.pad(signatures & 3, ((0, 0), (0, -signatures.shape[1] % 32))).astype(
        np.uint8
    )
    return np.bitwise_or.reduce(
        [low_bits[:, offset::4] << 2 * offset for offset in range(4)]
    )
