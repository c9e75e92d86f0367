"""Benchmark decontamination by approximate matching of benchmark passages in documents.

Based on Rasmussen, Stoye and Myers, "Efficient q-gram filters for finding all epsilon-matches",
2006. If a passage of ``m`` characters occurs with at most ``k`` edits, then ``m - q + 1 - kq`` of
its q-grams are preserved, on at most ``k + 1`` adjacent diagonals (document position minus item
position). Shared q-grams are therefore counted in overlapping bands of diagonals, and banded
alignment runs only where the count reaches that threshold. The filter has no false negatives.

The benchmark index is broadcast to avoid shuffling the documents.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache, partial
from typing import NamedTuple

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    length,
    lit,
    pmod,
    size,
    sort_array,
    xxhash64,
)

from stallbook.llm import arrays, corpus
from stallbook.llm.tasks import Columns, apply_text_udf
from stallbook.llm.texts import TextBlock

_MATCHES_SCHEMA = (
    "matches array<struct<item_id: long, start: long, end: long, edits: int>>"
)

_SPACE, _BETWEEN_TEXTS = ord(" "), 0
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_HITS_AT_ONCE = 1 << 18
_ALIGNMENT_BATCH_SIZE = 1 << 12


@dataclass(frozen=True)
class MatchRule:
    """Criteria for matching a benchmark item against a document.

    Texts are lowercased and each run of non-alphanumeric characters is collapsed to one space
    before comparison. An item matches if any of its passages does.

    Attributes:
        passage_chars: Passage length. A shorter item is treated as a single passage.
        stride: Distance between the starts of consecutive passages of an item.
        error_rate: Edits allowed per character. Very short passages are allowed fewer, so that at
            least ``q`` of their q-grams are preserved.
        min_chars: Minimum item length. Shorter items are ignored because they match by chance.
        q: The q-gram length.
        index_chars: Benchmark characters per broadcast index. Larger benchmarks are sharded.
    """

    passage_chars: int = 64
    stride: int = 8
    error_rate: float = 0.1
    min_chars: int = 32
    q: int = 8
    index_chars: int = 2_000_000

    def __post_init__(self) -> None:
        if (
            not 2 * self.q <= self.min_chars <= self.passage_chars
            or self.q * self.error_rate >= 1
        ):
            raise ValueError(f"the q-gram bound would be void for {self}")

    def edit_budget(self, lengths: np.ndarray) -> np.ndarray:
        """Return the maximum edit distance allowed for each passage length."""
        max_edits = np.floor(lengths * self.error_rate).astype(np.int64)
        return np.minimum(max_edits, (lengths - 2 * self.q + 1) // self.q)

    def surviving_grams(self, lengths: np.ndarray) -> np.ndarray:
        """Return the minimum number of q-grams a match preserves for each passage length."""
        return lengths - self.q + 1 - self.q * self.edit_budget(lengths)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Return ``doc_id`` and the benchmark ``matches`` for each input row.

    ``benchmark`` must have ``item_id`` and ``text`` columns.

    Each match is ``(item_id, start, end, edits)``: the span of the original text, in code points,
    covered by overlapping passages of the item, and the lowest edit distance among them. Matches
    are sorted. Null or empty texts and items never match. Duplicate items are reported once, while
    duplicate documents each get a row.
    """
    return docs.select(
        corpus.doc_id(), _build_matches_column(benchmark, rule).alias("matches")
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Return the rows for which :func:`find_contamination` finds no matches, unchanged."""
    return docs.filter(size(_build_matches_column(benchmark, rule)) == 0)


def _build_matches_column(benchmark: DataFrame, rule: MatchRule) -> Column:
    spark = benchmark.sparkSession
    items = benchmark.select(col("item_id").cast("long"), corpus.text()).distinct()
    total_chars = items.agg(F.sum(length("text"))).first()[0] or 1
    n_shards = math.ceil(total_chars / rule.index_chars)
    match_cols = []
    for shard in range(n_shards):
        shard_items = items.filter(
            pmod(xxhash64("item_id", "text"), lit(n_shards)) == shard
        ).collect()
        index = spark.sparkContext.broadcast(QGramIndex(shard_items, rule))
        match_cols.append(
            apply_text_udf(spark, partial(_search_block, index), _MATCHES_SCHEMA)[
                "matches"
            ]
        )
    return sort_array(concat(*match_cols))


def _search_block(index: Broadcast, texts: TextBlock) -> Columns:
    return [index.value.search(texts.to_arrow().to_pylist())]


class NormalizedTexts(NamedTuple):
    """Concatenated normalised texts, each followed by a separator that never matches.

    Attributes:
        chars: The normalised code points.
        places: Position of each code point in the original texts, concatenated in the same way.
        offsets: Start offset of each original text.
    """

    chars: np.ndarray
    places: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str]) -> NormalizedTexts:
        """Lowercase the texts and collapse each run of punctuation and whitespace to one space."""
        offsets = arrays.lengths_to_offsets(
            np.array([len(text) + 1 for text in texts], np.int64)
        )
        code_points = np.frombuffer(" ".join([*texts, ""]).encode("utf-32-le"), "<u4")
        chars = _build_normalization_table(
            int(code_points.max(initial=0)).bit_length()
        ).take(code_points)
        chars[offsets[1:] - 1] = _BETWEEN_TEXTS
        positions = np.flatnonzero((chars != _SPACE) | (np.roll(chars, 1) > _SPACE))
        return cls(chars[positions], positions, offsets)


@lru_cache(maxsize=None)
def _build_normalization_table(bits: int) -> np.ndarray:
    characters = map(chr, range(min(1 << bits, sys.maxunicode + 1)))
    normalized = (
        ord(char.lower()[0]) if char.isalnum() else _SPACE for char in characters
    )
    return np.fromiter(normalized, np.uint32)


def _hash_qgrams(chars: np.ndarray, q: int) -> np.ndarray:
    hashes = np.zeros(max(len(chars) - q + 1, 0), np.uint32)
    for offset in range(q):
        hashes += chars[offset : offset + len(hashes)]
        hashes *= _HASH_MULTIPLIER
    return hashes


class QGramIndex:
    """An inverted q-gram index for finding passages of benchmark items ``(item_id, text)``.

    Diagonals are grouped into fixed-width bins, and two adjacent bins form a band. Each hit (a
    shared q-gram on some diagonal) is packed into one integer holding its item, bin and position
    in the item, so a single sort groups hits for counting. Hash collisions can only add hits.
    """

    def __init__(
        self, items: Sequence[tuple[int | None, str]], rule: MatchRule
    ) -> None:
        self.rule = rule
        self.item_ids = [item_id for item_id, _ in items]
        self.chars = NormalizedTexts.of([text for _, text in items]).chars
        ends = np.flatnonzero(self.chars == _BETWEEN_TEXTS)
        lengths = np.diff(ends, prepend=-1)
        self.starts = ends + 1 - lengths
        self.sizes = lengths - 1 - (self.chars[ends - 1] == _SPACE)
        self.sizes[self.sizes < rule.min_chars] = 0
        self.passage_sizes = np.minimum(self.sizes, rule.passage_chars)
        self.needed = rule.surviving_grams(self.passage_sizes)
        self.width_bits = int(
            rule.edit_budget(np.int64(rule.passage_chars))
        ).bit_length()
        self.place_bits = max(
            int(self.sizes.max(initial=0)).bit_length(), self.width_bits
        )

        gram_counts = np.maximum(self.sizes - rule.q + 1, 0)
        self.slot_shift = 32 - min(int(gram_counts.sum()).bit_length() + 4, 24)
        slots = self._slots(self.chars)[arrays.concat_ranges(self.starts, gram_counts)]
        order = np.argsort(slots, kind="stable")
        self.gram_items = arrays.segment_ids(gram_counts)[order].astype(np.int32)
        self.gram_places = arrays.concat_ranges(0, gram_counts)[order].astype(np.int32)
        slot_counts = np.bincount(slots, minlength=1 << (32 - self.slot_shift))
        self.slot_offsets = arrays.lengths_to_offsets(slot_counts).astype(np.int32)
        self.slot_used = slot_counts > 0

    def search(self, texts: Sequence[str]) -> list[list[tuple]]:
        """Return the ``(item_id, start, end, edits)`` matches for each text."""
        normalized = NormalizedTexts.of(texts)
        alignments = []
        for candidates in self._candidates(normalized.chars):
            for i in range(0, candidates.shape[1], _ALIGNMENT_BATCH_SIZE):
                alignments += self._align(
                    normalized.chars, *candidates[:, i:][:, :_ALIGNMENT_BATCH_SIZE]
                )
        matches: list[list[tuple]] = [[] for _ in texts]
        for item, i, j, edits in _merge_overlapping(alignments):
            start = normalized.places[i]
            end = normalized.places[j - 1] + 1
            text_idx = np.searchsorted(normalized.offsets, start, "right") - 1
            offset = normalized.offsets[text_idx]
            matches[text_idx].append(
                (self.item_ids[item], int(start - offset), int(end - offset), edits)
            )
        return matches

    def _slots(self, chars: np.ndarray) -> np.ndarray:
        return _hash_qgrams(chars, self.rule.q) >> np.uint32(self.slot_shift)

    def _candidates(self, chars: np.ndarray) -> Iterator[np.ndarray]:
        """Yield rows of item, passage start and first diagonal for each bounded batch of hits."""
        slots = self._slots(chars)
        positions = np.flatnonzero(self.slot_used.take(slots))
        slots = slots[positions]
        slot_starts = self.slot_offsets.take(slots)
        hit_counts = self.slot_offsets[1:].take(slots) - slot_starts
        hit_offsets = arrays.lengths_to_offsets(hit_counts)
        batch_start = 0
        while batch_start < len(positions):
            next_start = int(
                np.searchsorted(hit_offsets, hit_offsets[batch_start] + _HITS_AT_ONCE)
            )
            # Overlap batches so that a match starting in this batch also ends in it.
            batch = slice(batch_start, next_start + 2 * self.rule.passage_chars)
            gram_indices = arrays.concat_ranges(slot_starts[batch], hit_counts[batch])
            yield self._filter(
                np.repeat(positions[batch], hit_counts[batch]), gram_indices
            )
            batch_start = next_start

    def _filter(
        self, text_positions: np.ndarray, gram_indices: np.ndarray
    ) -> np.ndarray:
        """Return the passages that reach the hit threshold within a band, each with that band."""
        rule, bits = self.rule, self.place_bits
        diag_offset = 2 << bits
        bins_per_item = ((int(text_positions[-1]) + diag_offset) >> self.width_bits) + 2
        item_positions = self.gram_places.take(gram_indices)
        bins = (text_positions - item_positions + diag_offset) >> self.width_bits
        bins += self.gram_items.take(gram_indices) * np.int64(bins_per_item)
        hits = np.sort(bins << bits | item_positions)

        def count_hits(low: np.ndarray, high: np.ndarray) -> np.ndarray:
            return np.searchsorted(hits, high) - np.searchsorted(hits, low)

        # One of a band's two bins must contain at least half of its hits.
        min_bin_hits = (int(self.needed[self.sizes > 0].min()) + 1) // 2
        bins = hits >> bits
        shifted_bins = bins[min_bin_hits - 1 :]
        dense_bins = shifted_bins[shifted_bins == bins[: len(shifted_bins)]]
        dense_bins = dense_bins[arrays.is_run_start(dense_bins)]
        bands = np.union1d(dense_bins - 1, dense_bins)
        band_hit_counts = count_hits(bands << bits, (bands + 2) << bits)
        bands = bands[band_hit_counts >= self.needed[bands // bins_per_item]]

        last_start = (self.sizes - self.passage_sizes)[bands // bins_per_item]
        n_passages = -(-last_start // rule.stride) + 1
        starts = np.minimum(
            arrays.concat_ranges(0, n_passages) * rule.stride,
            last_start.repeat(n_passages),
        )
        bands = bands.repeat(n_passages)
        items, first_bins = np.divmod(bands, bins_per_item)
        gram_counts = self.passage_sizes[items] - rule.q + 1
        lower_bounds = (
            ((bands + bin_offset) << bits) + starts for bin_offset in (0, 1)
        )
        is_candidate = (
            sum(count_hits(low, low + gram_counts) for low in lower_bounds)
            >= self.needed[items]
        )
        return np.stack([items, starts, (first_bins << self.width_bits) - diag_offset])[
            :, is_candidate
        ]

    def _align(
        self,
        chars: np.ndarray,
        items: np.ndarray,
        starts: np.ndarray,
        diagonals: np.ndarray,
    ) -> list[tuple]:
        """Return ``(item, start, end, edits)`` for each banded alignment within the edit budget.

        The edit-distance table is computed row by row, vectorised across candidates. Each cell
        stores ``edits * width`` plus the starting diagonal of its alignment.
        """
        width = 2 << self.width_bits
        sizes = self.passage_sizes[items]
        origins = diagonals + starts
        # The last character is a separator, so it also serves as out-of-bounds padding.
        positions = origins + np.arange(sizes.max() + width)[:, None]
        window = chars[np.clip(positions, -1, len(chars) - 1)]
        edit_costs = np.where(
            window == _BETWEEN_TEXTS, self.rule.passage_chars * width, width
        )
        cumulative_costs = np.cumsum(edit_costs, axis=0)
        cells = np.arange(width)[:, None].repeat(len(items), axis=1)
        final_cells = np.empty_like(cells)
        for row in range(sizes.max()):
            band = slice(row, row + width)
            item_chars = self.chars.take(self.starts[items] + starts + row, mode="clip")
            next_cells = cells + edit_costs[band] * (window[band] != item_chars)
            np.minimum(next_cells[:-1], cells[1:] + width, out=next_cells[:-1])
            cells = (
                np.minimum.accumulate(next_cells - cumulative_costs[band])
                + cumulative_costs[band]
            )
            np.copyto(final_cells, cells, where=sizes == row + 1)
        edits, start_diags = np.divmod(final_cells.min(axis=0), width)
        alignments = np.stack(
            [
                items,
                origins + start_diags,
                origins + sizes + final_cells.argmin(axis=0),
                edits,
            ]
        )
        return list(
            map(tuple, alignments.T[edits <= self.rule.edit_budget(sizes)].tolist())
        )


def _merge_overlapping(alignments: list[tuple]) -> list[list[int]]:
    merged: list[list[int]] = []
    for item, start, end, edits in sorted(alignments):
        if merged and merged[-1][0] == item and start <= merged[-1][2]:
            merged[-1][2:] = max(merged[-1][2], end), min(merged[-1][3], edits)
        else:
            merged.append([item, start, end, edits])
    return merged
