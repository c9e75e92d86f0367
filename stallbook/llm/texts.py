"""Blocks of texts stored as a single UTF-8 byte array, for vectorized processing of words."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from stallbook.llm import arrays

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes: space, tab, LF, VT, FF and CR."""
    return (data == 0x20) | (data - np.uint8(0x09) < 5)


def is_between(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Return a mask of the bytes in the ASCII range ``first`` to ``last``, inclusive."""
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)


@dataclass(frozen=True)
class TextBlock:
    """Concatenated UTF-8 texts, where text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, values: pa.Array) -> TextBlock:
        """Create a view of an Arrow string array, which must not contain nulls."""
        return cls(*arrays.flatten_bytes(values))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        """The length of each text in bytes."""
        return np.diff(self.offsets)

    def to_arrow(self) -> pa.StringArray:
        """Return the texts as an Arrow string array."""
        return arrays.to_binary_array(self.data, self.offsets).view(pa.string())

    def blocks(self, max_bytes: int) -> Iterator[tuple[slice, TextBlock]]:
        """Yield row slices and blocks of up to ``max_bytes``. A longer text gets its own block."""
        start = 0
        while start < len(self):
            stop_within_limit = (
                int(
                    np.searchsorted(
                        self.offsets, self.offsets[start] + max_bytes, "right"
                    )
                )
                - 1
            )
            stop = max(stop_within_limit, start + 1)
            offsets = self.offsets[start : stop + 1]
            data = self.data[offsets[0] : offsets[-1]]
            yield slice(start, stop), TextBlock(data, offsets - offsets[0])
            start = stop

    def lower(self) -> TextBlock:
        """Return the texts with ASCII letters lowercased."""
        is_upper = is_between(self.data, "A", "Z").view(np.uint8)
        return TextBlock(self.data + is_upper * np.uint8(32), self.offsets)

    def follows(self, mask: np.ndarray) -> np.ndarray:
        """Shift ``mask`` forward by one byte without crossing text boundaries."""
        shifted = np.concatenate([[False], mask])
        shifted[self.offsets] = False
        return shifted[:-1]

    def without(self, mask: np.ndarray) -> TextBlock:
        """Return the texts with the bytes selected by ``mask`` removed."""
        new_lengths = self.lengths - arrays.segment_sums(mask, self.offsets)
        return TextBlock(self.data[~mask], arrays.lengths_to_offsets(new_lengths))

    def cut_before(self, mask: np.ndarray) -> tuple[TextBlock, np.ndarray]:
        """Split the texts before each byte selected by ``mask``.

        Return the non-empty pieces and the offsets of each text's pieces.
        """
        is_boundary = np.append(mask, True)
        is_boundary[self.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return TextBlock(self.data, boundaries), np.searchsorted(
            boundaries, self.offsets
        )

    def words(self, in_word: np.ndarray | None = None) -> WordBlock:
        """Split into words: maximal runs of ``in_word`` bytes, non-whitespace by default."""
        in_word = ~is_space(self.data) if in_word is None else in_word
        continues_word = in_word & self.follows(in_word)
        starts = np.flatnonzero(in_word & ~continues_word)
        ends = np.flatnonzero(in_word & ~np.append(continues_word, False)[1:]) + 1
        offsets = np.searchsorted(starts, self.offsets)
        return WordBlock(self.data, in_word, starts, ends - starts, offsets)


@dataclass(frozen=True)
class WordBlock:
    """The words of a text block, in order. Text ``i`` has words ``offsets[i]:offsets[i + 1]``."""

    data: np.ndarray
    in_word: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def to_arrow(self) -> pa.StringArray:
        """Return the words as an Arrow string array."""
        return TextBlock(
            self.data[self.in_word], arrays.lengths_to_offsets(self.lengths)
        ).to_arrow()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all its bytes."""
        windows = arrays.sliding_uint64(self.data)
        acc = windows[self.starts] & _LOW_BYTE_MASKS[np.minimum(self.lengths, 8)]
        long_words = np.flatnonzero(self.lengths > 8)
        num_extra_chunks = (self.lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, num_extra_chunks)
        byte_offsets = 8 * arrays.concat_ranges(1, num_extra_chunks)
        chunks = windows[self.starts[word_indices] + byte_offsets]
        chunks &= _LOW_BYTE_MASKS[
            np.minimum(self.lengths[word_indices] - byte_offsets, 8)
        ]
        chunks = arrays.mix64(
            chunks + byte_offsets.view(np.uint64) * arrays.GOLDEN_RATIO_64
        )
        acc[long_words] += arrays.segment_sums(
            chunks, arrays.lengths_to_offsets(num_extra_chunks), np.uint64
        )
        return arrays.mix64(acc + self.lengths.view(np.uint64) * arrays.GOLDEN_RATIO_64)

    def endings(self) -> np.ndarray:
        """Pack each word's last eight bytes into an integer key that sorts by reversed spelling."""
        suffix_lengths = np.minimum(self.lengths, 8)
        suffixes = arrays.sliding_uint64(self.data)[
            self.starts + self.lengths - suffix_lengths
        ]
        return suffixes << (8 * (8 - suffix_lengths)).view(np.uint64)
