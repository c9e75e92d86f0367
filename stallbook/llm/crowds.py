"""Exact similarity join for sets in oversized buckets, which an LSH forest cannot fully pair up.

Based on Xiao, Wang, Lin and Yu, "Efficient Similarity Joins for Near Duplicate Detection", 2008,
but restricted to edges between components. These depend on *bridges*, the shingles that occur in
more than one component. With each set's bridges sorted by ascending frequency, two sets can only
overlap from their first common bridge onward. This gives an upper bound on the size of a matching
set, called the set's *reach* at that bridge.

Candidates are generated per component, so a million near duplicates collapse to one row per bridge,
and a passage shared by many texts matches only those that consist mostly of it. Sets from the
lower-weight component that pass the size filter (the probe side) are then verified against the
higher-weight component (the build side, ``host`` in column names), in tiles of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftleft,
    struct,
    xxhash64,
)

from stallbook.llm import arrays, corpus
from stallbook.llm.tasks import Columns, map_cogroups, map_groups
from stallbook.operators.frames import create_empty_df
from stallbook.operators.joins import join_lookup

# A task needs about 30 MB for this many shingles.
SHINGLES_PER_PARTITION = 1 << 18

_EDGE_SCHEMA = "a long, b long"
_SHINGLE_STATS_SCHEMA = "block long, shingle long, sets long, low long, high long"
_POSTING_SCHEMA = (
    "shingle long, node long, component long, weight long, size long, reach long"
)


def find_missing_edges(
    members_df: DataFrame,
    sets_df: DataFrame,
    percent: int,
    partition_size: int = SHINGLES_PER_PARTITION,
) -> DataFrame:
    """Return edges ``(a, b)`` connecting every pair of components that have similar members.

    Args:
        members_df: The sets to search, as ``(node, component, size)``. Each must be non-empty.
        sets_df: The ``(node, shingles)`` of each member. May also contain other nodes.
        percent: Minimum Jaccard similarity for an edge, as a percentage.
        partition_size: Approximate number of shingles processed at once. Does not affect the
            resulting components.
    """
    members_df = corpus.materialize(
        members_df.select("node", "component", "size").join(sets_df, "node")
    )
    weights_df = _weights(members_df)
    total_shingles, num_components = weights_df.agg(F.sum("weight"), count("*")).first()
    if num_components < 2:
        return create_empty_df(members_df.sparkSession, _EDGE_SCHEMA)

    members_df = _partition_components(members_df, weights_df, partition_size)
    block_id = pmod(
        xxhash64("component", "part"), lit(math.ceil(total_shingles / partition_size))
    )
    blocks_df = members_df.withColumn("block", block_id)
    postings_df = map_cogroups(
        blocks_df,
        _find_bridge_shingles(blocks_df),
        ["block"],
        _POSTING_SCHEMA,
        _build_postings,
        percent,
    )
    candidates_df = corpus.materialize(
        _find_candidate_components(corpus.materialize(postings_df))
    )
    if candidates_df.isEmpty():
        return create_empty_df(members_df.sparkSession, _EDGE_SCHEMA)
    tiles_df = _build_tiles(members_df, candidates_df, partition_size)
    return corpus.materialize(
        map_groups(
            tiles_df, ["component", "tile"], _EDGE_SCHEMA, _find_tile_edges, percent
        )
    )


def _weights(sets_df: DataFrame) -> DataFrame:
    """Return each ``component`` with the total shingle count of its sets as ``weight``."""
    return corpus.materialize(
        sets_df.groupBy("component").agg(F.sum("size").alias("weight"))
    )


def _partition_components(
    sets_df: DataFrame, weights_df: DataFrame, partition_size: int
) -> DataFrame:
    """Add each set's component ``weight`` and its hash partition in that component, ``part``."""
    partition_id = pmod(xxhash64("node"), ceil(col("weight") / partition_size))
    return join_lookup(sets_df, weights_df, ["component"], "inner").withColumn(
        "part", partition_id
    )


def _find_bridge_shingles(blocks_df: DataFrame) -> DataFrame:
    """Return each block's bridge shingles with their document frequency across all blocks."""
    stats_df = corpus.materialize(
        map_groups(blocks_df, ["block"], _SHINGLE_STATS_SCHEMA, _compute_shingle_stats)
    )
    bridges_df = (
        stats_df.groupBy("shingle")
        .agg(
            F.sum("sets").alias("sets"),
            (F.min("low") != F.max("high")).alias("is_bridge"),
        )
        .filter("is_bridge")
        .select("shingle", "sets")
    )
    block_shingles_df = stats_df.select("block", "shingle")
    return join_lookup(
        block_shingles_df, corpus.materialize(bridges_df), ["shingle"], "inner"
    )


def _find_candidate_components(postings_df: DataFrame) -> DataFrame:
    """Pair each set with the higher-weight components that pass the size filter.

    Returns ``(node, size)`` with the ``component`` and ``host_weight`` of each candidate.
    """

    def passes_size_filter(a: Column, b: Column) -> Column:
        return (a["size"] <= b["reach"]) & (b["size"] <= a["reach"])

    posting = struct("weight", "component", "size", "reach")
    left = col("a")
    right = col("b")
    bounds = F.min("size").alias("size"), F.max("reach").alias("reach")
    bounds_df = corpus.materialize(
        postings_df.groupBy("shingle", "weight", "component").agg(*bounds)
    )
    # The smaller set of a matching pair always has reach >= size.
    smaller_df = bounds_df.filter(col("reach") >= col("size")).select(
        "shingle", posting.alias("a")
    )
    component_pairs_df = (
        join_lookup(
            bounds_df.select("shingle", posting.alias("b")),
            smaller_df,
            ["shingle"],
            "inner",
        )
        .filter(
            (left["component"] != right["component"]) & passes_size_filter(left, right)
        )
        .select(
            "shingle",
            least(left, right)["component"].alias("component"),
            greatest(left, right).alias("host"),
        )
    )
    return (
        join_lookup(postings_df, component_pairs_df, ["shingle", "component"], "inner")
        .filter(passes_size_filter(posting, col("host")))
        .select(
            "node", "size", "host.component", col("host.weight").alias("host_weight")
        )
        .distinct()
    )


def _build_tiles(
    members_df: DataFrame, candidates_df: DataFrame, partition_size: int
) -> DataFrame:
    """Replicate sets so each ``tile`` pairs a partition of a component with one of its probes."""

    def explode_partitions(weight_column: str) -> Column:
        return explode(sequence(lit(0), ceil(col(weight_column) / partition_size) - 1))

    def assign_tiles(
        sets_df: DataFrame, is_build_side: bool, build_part: str, probe_part: str
    ) -> DataFrame:
        tile_id = (shiftleft(build_part, 32) + col(probe_part)).alias("tile")
        return sets_df.select(
            "component",
            tile_id,
            lit(is_build_side).alias("is_host"),
            "node",
            "shingles",
        )

    probe_weights_df = _weights(candidates_df)
    build_df = join_lookup(
        members_df,
        probe_weights_df.toDF("component", "guest_weight"),
        ["component"],
        "inner",
    )
    build_df = build_df.withColumn("other", explode_partitions("guest_weight"))
    probe_df = join_lookup(
        candidates_df, members_df.select("node", "shingles"), ["node"], "inner"
    )
    probe_df = _partition_components(
        probe_df, probe_weights_df, partition_size
    ).withColumn("other", explode_partitions("host_weight"))
    return assign_tiles(build_df, True, "part", "other").unionByName(
        assign_tiles(probe_df, False, "other", "part")
    )


def _unpack_shingles(sets: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingles of all sets as one flat array, and the size of each set."""
    data, offsets = arrays.flatten_bytes(sets["shingles"].combine_chunks())
    return data.view(np.int64), np.diff(offsets) // 8


def _compute_shingle_stats(block: pa.Table) -> Iterator[Columns]:
    """Yield each shingle's document frequency and min and max component ID within a block."""
    shingles, sizes = _unpack_shingles(block)
    order = np.argsort(shingles)
    shingles = shingles[order]
    components = np.repeat(block["component"].to_numpy(), sizes)[order]
    starts, counts = arrays.find_runs(shingles)
    min_ids, max_ids = (
        ufunc.reduceat(components, starts) for ufunc in (np.minimum, np.maximum)
    )
    yield np.full(len(starts), block["block"][0].as_py()), shingles[
        starts
    ], counts, min_ids, max_ids


def _build_postings(
    block: pa.Table, bridges: pa.Table, percent: int
) -> Iterator[Columns]:
    """Yield a posting, including the reach, for each bridge in a set's prefix.

    The prefix contains the bridges that could be the first one shared with a matching set.
    """
    if not bridges.num_rows:
        return
    sort_keys = [("sets", "ascending"), ("shingle", "ascending")]
    ranked_bridges = bridges.sort_by(sort_keys)["shingle"].to_numpy()
    shingles, sizes = _unpack_shingles(block)
    value_order = np.argsort(ranked_bridges)
    ranks = value_order.take(
        np.searchsorted(ranked_bridges[value_order], shingles), mode="clip"
    )
    packed_keys = (arrays.segment_ids(sizes) * len(ranked_bridges) + ranks)[
        ranked_bridges[ranks] == shingles
    ]
    set_ids, ranks = np.divmod(np.sort(packed_keys), len(ranked_bridges))
    max_overlap = np.cumsum(np.bincount(set_ids))[set_ids] - np.arange(len(set_ids))
    in_prefix = 100 * max_overlap >= percent * sizes[set_ids]
    set_ids, ranks, max_overlap = (
        set_ids[in_prefix],
        ranks[in_prefix],
        max_overlap[in_prefix],
    )
    set_columns = (
        block[name].to_numpy()[set_ids]
        for name in ("node", "component", "weight", "size")
    )
    yield ranked_bridges[ranks], *set_columns, max_overlap * (
        100 + percent
    ) // percent - sizes[set_ids]


def _find_tile_edges(tile: pa.Table, percent: int) -> Iterator[Columns]:
    """Yield one edge per matching probe set. One is enough, since the build side is connected."""
    is_build_side = tile["is_host"].to_numpy()
    build_sets = tile.filter(is_build_side)
    probe_sets = tile.filter(~is_build_side)
    if not build_sets.num_rows:
        return
    shingles, sizes = _unpack_shingles(build_sets)
    vocabulary, vocab_indices = np.unique(shingles, return_inverse=True)
    offsets = arrays.lengths_to_offsets(sizes)
    build_nodes = build_sets["node"].to_numpy()
    matches = {}
    for node, packed in zip(
        probe_sets["node"].to_pylist(), probe_sets["shingles"], strict=True
    ):
        probe_shingles = np.frombuffer(packed.as_buffer(), np.int64)
        positions = np.searchsorted(vocabulary, probe_shingles).clip(
            max=len(vocabulary) - 1
        )
        is_shared = np.zeros(len(vocabulary), bool)
        is_shared[positions[vocabulary[positions] == probe_shingles]] = True
        overlap = arrays.segment_sums(is_shared[vocab_indices], offsets)
        is_match = 100 * overlap >= percent * (sizes + len(probe_shingles) - overlap)
        if is_match.any():
            matches[node] = build_nodes[is_match].min()
    yield list(matches), list(matches.values())
