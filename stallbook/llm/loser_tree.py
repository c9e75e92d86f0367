"""K-way merge of sorted byte string runs using LCP-aware loser trees.

Based on Bingmann, Eberle and Sanders, "Engineering Parallel String Sorting", 2017. Each tree node
stores the loser of its comparison and the length of its longest common prefix (LCP) with the
winner. When the next string moves up the previous winner's path, both keys in each comparison have
a known LCP with that winner. The longer LCP wins without reading either key; on a tie, the
comparison starts after the common prefix. Bytes known to be equal are never read again.

A single tree would need one Python iteration per string. Instead, the runs are range-partitioned
into lanes with one tree each, and numpy vectorizes each comparison across all trees.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from stallbook.llm import arrays

# Sentinel LCP for an exhausted run. It loses every comparison.
_EXHAUSTED = -1
_SAMPLES_PER_LANE, _SMALLEST_LANE = 16, 128


def as_byte_strings(keys: np.ndarray) -> np.ndarray:
    """View the rows of a byte matrix as fixed-width strings that numpy can sort and search."""
    return keys.view(f"S{keys.shape[1]}").ravel()


def merge_runs(
    keys: np.ndarray, lcps: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row order that merges the runs, and the LCP array of the merged keys.

    Args:
        keys: One byte string per row. Run ``i`` is the sorted rows ``offsets[i]:offsets[i + 1]``.
        lcps: The length of each key's common prefix with the previous key in its run.
    """
    num_runs = len(offsets) - 1
    num_leaves = 1 << (num_runs - 1).bit_length()
    offsets = np.pad(offsets, (0, num_leaves - num_runs), mode="edge")
    lane_offsets = _partition_into_lanes(
        keys, offsets, lane_size=max(num_runs, _SMALLEST_LANE)
    )
    sizes = np.diff(lane_offsets, axis=0).sum(axis=1)
    # Sort lanes by descending size so the active lanes always form a prefix.
    lanes = np.argsort(-sizes)
    starts = lane_offsets[lanes]
    ends = lane_offsets[lanes + 1]
    output_offsets = arrays.lengths_to_offsets(sizes)[lanes]

    leaf_by_row = num_leaves + arrays.segment_ids(np.diff(offsets))
    next_lcps = np.roll(lcps, -1).astype(np.int16)
    next_lcps[ends[starts < ends] - 1] = _EXHAUSTED
    trees = _LoserTrees(keys, len(lanes), num_leaves)
    winners, winner_lcps = trees.build(starts, np.where(starts < ends, 0, _EXHAUSTED))

    order, merged_lcps = np.empty((2, len(keys)), np.int64)
    for step, num_active in enumerate(
        np.searchsorted(-sizes[lanes], -np.arange(sizes.max())).tolist()
    ):
        winners = winners[:num_active]
        positions = output_offsets[:num_active] + step
        order[positions], merged_lcps[positions] = winners, winner_lcps[:num_active]
        winners, winner_lcps = trees.replay(
            leaf_by_row[winners], winners + 1, next_lcps[winners]
        )

    boundaries = output_offsets[output_offsets > 0]
    merged_lcps[boundaries] = trees.extend(
        order[boundaries - 1], order[boundaries], np.zeros_like(boundaries)
    )
    return order, merged_lcps


def _partition_into_lanes(
    keys: np.ndarray, offsets: np.ndarray, lane_size: int
) -> np.ndarray:
    """Return a matrix whose row ``i`` is lane ``i``'s start in each run. Equal keys may span lanes."""
    strings = as_byte_strings(keys)
    num_samples = len(keys) * _SAMPLES_PER_LANE // lane_size
    sample = np.sort(np.random.default_rng(0).integers(len(keys), size=num_samples))
    splitters = sample[np.argsort(strings[sample], kind="stable")][::_SAMPLES_PER_LANE]
    bounds = strings[splitters]
    lane_offsets = []
    for start, end in pairwise(offsets.tolist()):
        equal_range = (
            start + np.searchsorted(strings[start:end], bounds, side)
            for side in ("left", "right")
        )
        lane_offsets.append(
            np.concatenate([[start], np.clip(splitters, *equal_range), [end]])
        )
    return np.column_stack(lane_offsets)


class _LoserTrees:
    """One loser tree per lane. Each entry is a row index into the keys and its known LCP."""

    def __init__(self, keys: np.ndarray, num_lanes: int, num_leaves: int) -> None:
        self._width = keys.shape[1]
        self._bytes = np.concatenate(
            [keys.ravel(), np.zeros(self._width + 8, np.uint8)]
        )
        self._words = np.ndarray(keys.size + 1, "<u8", self._bytes, strides=(1,))
        self._rests = sliding_window_view(self._bytes, self._width + 1)
        self._leaves = num_leaves
        # Store node ``n`` of all lanes contiguously so the upper tree levels stay in the CPU cache.
        self._lanes = np.arange(num_lanes)
        self._losers = np.zeros(num_leaves * num_lanes, np.int32)
        self._known = np.zeros(num_leaves * num_lanes, np.int16)

    def build(
        self, candidates: np.ndarray, lcps: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Build the trees from initial candidates, indexed by lane and leaf. Return the winners."""
        candidates = candidates.ravel()
        lcps = lcps.ravel()
        level_size = self._leaves // 2
        while level_size:
            nodes = np.add.outer(
                self._lanes, np.arange(level_size, 2 * level_size) * len(self._lanes)
            )
            nodes = nodes.ravel()
            self._losers[nodes], self._known[nodes] = candidates[1::2], lcps[1::2]
            candidates, lcps = self._play(nodes, candidates[::2], lcps[::2])
            level_size //= 2
        return candidates, lcps

    def replay(
        self, leaves: np.ndarray, candidates: np.ndarray, lcps: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Propagate a new candidate up each active tree, starting at the previous winner's leaf."""
        lanes = self._lanes[: len(candidates)]
        for height in range(1, self._leaves.bit_length()):
            nodes = (leaves >> height) * len(self._lanes) + lanes
            candidates, lcps = self._play(nodes, candidates, lcps)
        return candidates, lcps

    def extend(
        self, left: np.ndarray, right: np.ndarray, known_lcps: np.ndarray
    ) -> np.ndarray:
        """Return the LCP of each pair of rows, skipping the first ``known_lcps`` bytes."""
        left = left * self._width + known_lcps
        right = right * self._width + known_lcps
        diff_bits = self._words[left] ^ self._words[right]
        match_lengths = (np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3).astype(
            np.int64
        )
        unresolved = np.flatnonzero(diff_bits == 0)
        if len(unresolved):
            mismatches = self._rests[left[unresolved]] != self._rests[right[unresolved]]
            mismatches[:, -1] = True
            match_lengths[unresolved] = mismatches.argmax(axis=1)
        return np.minimum(known_lcps + match_lengths, self._width)

    def _play(
        self, nodes: np.ndarray, candidates: np.ndarray, lcps: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compare candidates with the entries at ``nodes``. Store the losers, return the winners."""
        stored = self._losers.take(nodes)
        stored_lcps = self._known.take(nodes)
        stored_wins = stored_lcps > lcps
        loser_lcps = np.minimum(lcps, stored_lcps)
        tied = np.flatnonzero((stored_lcps == lcps) & (lcps != _EXHAUSTED))
        tied_candidates = candidates[tied]
        tied_stored = stored[tied]
        loser_lcps[tied] = depth = self.extend(tied_candidates, tied_stored, lcps[tied])
        candidate_byte, stored_byte = (
            self._bytes[rows * self._width + depth]
            for rows in (tied_candidates, tied_stored)
        )
        stored_wins[tied] = (stored_byte < candidate_byte) & (depth < self._width)
        self._losers[nodes], self._known[nodes] = (
            np.where(stored_wins, candidates, stored),
            loser_lcps,
        )
        return np.where(stored_wins, stored, candidates), np.maximum(lcps, stored_lcps)
