"""Extract, sort and front-code the sampled suffixes of a corpus.

A window's anchor is its minimizer: the substring of :data:`ANCHOR_BYTES` bytes with the lowest hash.
Identical windows have the same anchor offset, and adjacent windows usually share an anchor, so only
the suffixes at anchors need sorting. Each suffix is truncated to the bytes its windows cover,
including their context before the anchor. Every window belongs to exactly one suffix.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import zstandard
from numpy.lib.stride_tricks import sliding_window_view

from stallbook.llm import arrays
from stallbook.llm.loser_tree import as_byte_strings
from stallbook.llm.texts import TextBlock

ANCHOR_BYTES = 16
# The number of hash bits in a slot index, used to flag frequent anchors.
SLOT_BITS = 22

# Pads the key positions that no window covers. This byte never occurs in UTF-8.
_SEPARATOR_BYTE = 0xFF
_SEGMENT_BYTES = 1 << 16


def anchor_hashes(data: np.ndarray) -> np.ndarray:
    """Hash every substring of :data:`ANCHOR_BYTES` bytes in ``data``."""
    words = (
        arrays.sliding_uint64(data)[: max(len(data) - 7, 0)] * arrays.GOLDEN_RATIO_64
    )
    return (words[:-8] ^ (words[:-8] >> 29) ^ (words[8:] >> 3)) * arrays.GOLDEN_RATIO_64


def anchor_slots(hashes: np.ndarray) -> np.ndarray:
    """Map each hash from :func:`anchor_hashes` to its slot index."""
    return (hashes >> 64 - SLOT_BITS).view(np.int64)


class Suffixes(NamedTuple):
    """A columnar batch of suffixes, one per row of each array.

    Attributes:
        keys: The bytes from the anchor onward, then those before it, each padded to a fixed width.
        extents: The number of bytes from the anchor onward, and the number before it.
        places: The document id, the text key (set only for duplicate ids) and the anchor offset.
    """

    keys: np.ndarray
    extents: np.ndarray
    places: np.ndarray

    @classmethod
    def concatenate(cls, chunks: Sequence[Suffixes]) -> Suffixes:
        """Concatenate the chunks in order."""
        return cls(*map(np.concatenate, zip(*chunks, strict=True)))

    def take(self, indices: np.ndarray) -> Suffixes:
        """Select the rows at the given indices."""
        return Suffixes(*(column.take(indices, axis=0) for column in self))

    def sorted(self) -> Suffixes:
        """Return the rows sorted by key."""
        return self.take(np.argsort(as_byte_strings(self.keys)))

    def spans(self, n_after: np.ndarray, n_before: np.ndarray) -> np.ndarray:
        """Return (id, text key, start, end) rows covering the given byte counts around each anchor."""
        anchors = self.places[:, 2]
        return np.column_stack(
            [self.places[:, :2], anchors - n_before, anchors + n_after]
        )


@dataclass(frozen=True)
class SuffixLayout:
    """The suffix key layout and operations for a ``window``, the minimum duplicate length in bytes."""

    window: int

    def __post_init__(self) -> None:
        if not ANCHOR_BYTES < self.window <= 128:
            raise ValueError(f"the window must be {ANCHOR_BYTES + 1} to 128 bytes")

    @property
    def reach(self) -> int:
        """The maximum offset of an anchor within its window."""
        return self.window - ANCHOR_BYTES

    @property
    def width(self) -> int:
        """The key width in bytes."""
        return self.window + self.reach

    def cut(
        self, texts: TextBlock, row_keys: np.ndarray, is_hot_slot: np.ndarray
    ) -> Iterator[Suffixes]:
        """Extract suffixes in small chunks. ``row_keys`` holds the id and text key of each text.

        A substring in a hot slot is chosen as an anchor only if the window has no other candidate.
        """
        for offset in range(0, len(texts.data) - self.window + 1, _SEGMENT_BYTES):
            data = texts.data[offset : offset + _SEGMENT_BYTES + self.window - 1]
            hashes = anchor_hashes(data)
            ranks = (hashes >> 33 << 32) | np.arange(len(hashes), dtype=np.uint64)
            ranks |= is_hot_slot.take(anchor_slots(hashes)).astype(np.uint64) << 63

            text_ends = texts.offsets[
                (texts.offsets > offset) & (texts.offsets < offset + len(data))
            ]
            is_valid_start = np.ones(len(data), bool)
            is_valid_start[
                np.maximum(text_ends[:, None] - offset - np.arange(1, self.window), 0)
            ] = False
            window_starts = np.flatnonzero(is_valid_start[: 1 - self.window])
            anchors = (
                _sliding_minimum(ranks, self.reach + 1)[window_starts].view(np.int64)
                & 0xFFFFFFFF
            )
            run_starts, run_lengths = arrays.find_runs(anchors)
            anchors, n_before = (
                anchors[run_starts],
                anchors[run_starts] - window_starts[run_starts],
            )
            extents = np.column_stack(
                [self.window - n_before + run_lengths - 1, n_before]
            ).astype(np.uint8)

            contexts = sliding_window_view(np.pad(data, self.reach), self.width)[
                anchors
            ]
            keys = np.roll(contexts, self.window, axis=1)
            keys |= self._filled(extents).view(np.uint8) + np.uint8(_SEPARATOR_BYTE)
            text_ids = np.searchsorted(texts.offsets, offset + anchors, "right") - 1
            locations = np.column_stack(
                [row_keys[text_ids], offset + anchors - texts.offsets[text_ids]]
            )
            yield Suffixes(keys, extents, locations)

    def front_code(self, run: Suffixes, lcp: np.ndarray) -> tuple[bytes, bytes]:
        """Front-code a sorted run into compressed numeric metadata and key tails.

        A tail is the part of a key after its longest common prefix (LCP) with the previous key.
        """
        lcp = np.append(0, lcp[1:]).astype(np.uint8)
        metadata = np.column_stack([lcp, run.extents, run.places.view(np.uint8)])
        tails = run.keys[self._filled(run.extents, lcp)]
        return zstandard.compress(metadata.T.tobytes()), zstandard.compress(
            tails.tobytes()
        )

    def expand(self, numbers: bytes, tails: bytes) -> tuple[Suffixes, np.ndarray]:
        """Decode the output of :meth:`front_code` into suffixes and their LCP array."""
        planes = np.frombuffer(zstandard.decompress(numbers), np.uint8).reshape(
            1 + 2 + 3 * 8, -1
        )
        lcp = planes[0]
        extents = planes[1:3].T
        locations = planes[3:].T.copy().view(np.int64)
        keys = np.full((len(lcp), self.width), _SEPARATOR_BYTE, np.uint8)
        keys[self._filled(extents, lcp)] = np.frombuffer(
            zstandard.decompress(tails), np.uint8
        )
        # Forward-fill each omitted prefix byte from the nearest previous row that stores that column.
        columns = np.arange(lcp.max(), dtype=np.uint8)[:, None]
        omitted = np.flatnonzero(columns < lcp)
        omitted_columns = omitted // len(lcp)
        flat_indices = (
            omitted - omitted_columns * len(lcp)
        ) * self.width + omitted_columns
        run_starts, run_lengths = arrays.find_runs(omitted - np.arange(len(omitted)))
        keys.ravel()[flat_indices] = np.repeat(
            keys.take(flat_indices[run_starts] - self.width), run_lengths
        )
        return Suffixes(keys, extents, locations), lcp

    def repeats(self, suffixes: Suffixes, lcp: np.ndarray) -> np.ndarray:
        """Find the spans of sorted suffixes covered by windows that also occur under a smaller id.

        Two windows with the same anchor offset are equal if the LCP between them covers the window
        both from the anchor onward (in suffix order) and before it (in reversed-context order).
        """
        candidates = np.flatnonzero(
            np.maximum(lcp, np.append(lcp[1:], 0)) >= ANCHOR_BYTES
        )
        suffixes = suffixes.take(candidates)
        lcp = lcp[candidates]
        reversed_contexts = np.ascontiguousarray(
            suffixes.keys[:, : self.window - 1 : -1]
        )
        order = np.argsort(as_byte_strings(reversed_contexts))
        reversed_lcp = arrays.common_prefix_lengths(reversed_contexts[order])
        rank = np.argsort(order)

        max_after, max_before = suffixes.extents.T
        n_after, n_before = np.zeros((2, len(lcp)), np.int64)
        for offset in range(self.reach + 1):
            rows = np.flatnonzero(
                (max_before >= offset) & (max_after >= self.window - offset)
            )
            group_ids = np.cumsum(lcp < self.window - offset)[rows] << 32
            group_ids |= np.cumsum(reversed_lcp < offset)[rank[rows]]
            by_group = np.argsort(group_ids, kind="stable")
            rows = rows[by_group]
            duplicates = rows[
                has_smaller_id(
                    suffixes.places[rows, 0], *arrays.find_runs(group_ids[by_group])
                )
            ]
            n_after[duplicates], n_before[duplicates] = (
                np.maximum(n_after[duplicates], self.window - offset),
                offset,
            )
        return suffixes.spans(n_after, n_before)[n_after > 0]

    def _filled(self, extents: np.ndarray, lcp: np.ndarray | None = None) -> np.ndarray:
        """Return a mask of each key's non-padding bytes, excluding the first ``lcp`` bytes if given."""
        columns = np.arange(self.width)
        sizes = np.arange(self.width + 1)[:, None]
        mask = (columns < sizes).take(extents[:, 0], axis=0)
        mask |= (columns >= self.width - sizes).take(extents[:, 1], axis=0)
        return mask if lcp is None else mask & (columns >= sizes).take(lcp, axis=0)


def has_smaller_id(
    ids: np.ndarray, run_starts: np.ndarray, run_lengths: np.ndarray
) -> np.ndarray:
    """Return a mask of the ids that are greater than the minimum id in their run."""
    return ids > np.repeat(np.minimum.reduceat(ids, run_starts), run_lengths)


def merge_spans(spans: np.ndarray) -> np.ndarray:
    """Sort (id, text key, start, end) rows and merge overlapping or adjacent spans."""
    spans = spans[np.lexsort(spans.T[2::-1])]
    doc_offsets = np.cumsum(arrays.is_run_start(spans[:, 0], spans[:, 1])) << 32
    running_max_end = np.maximum.accumulate(spans[:, 3] + doc_offsets)
    group_starts = np.flatnonzero(
        spans[:, 2] + doc_offsets > np.append(0, running_max_end)[:-1]
    )
    return np.column_stack(
        [spans[group_starts, :3], np.maximum.reduceat(spans[:, 3], group_starts)]
    )


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size += step
    return values
