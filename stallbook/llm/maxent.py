"""A maximum-entropy language model with hashed features and a class-factored softmax.

Based on Goodman, "Classes for fast maximum entropy training", 2001, and Mikolov et al., "Strategies
for training large scale neural network language models", 2011. Words are sorted by suffix and
partitioned into cells: a frequent word gets its own cell, and rarer words with similar suffixes
share one. Adjacent cells form a class, and

    P(word | context) = P(class | context) P(cell | class, context) P(word | cell).

The first two factors are softmaxes over sums of feature weights. Features are hashed into a
fixed-size table, so the model does not grow with the corpus. The last factor comes from word counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np

from stallbook.llm import arrays
from stallbook.llm.texts import WordBlock

# Number of classes, and number of cells per class.
BRANCHES = 16

# Each feature combines (kind, distance) terms: the word or cell that many tokens back.
FEATURES = (
    (("word", 1),),
    (("cell", 1), ("cell", 2)),
    (("word", 2),),
    (("cell", 3),),
)

_BATCH_TOKENS = 2048
_MAX_LOGIT = np.float32(60)


class Tokens(NamedTuple):
    """Each text's words followed by an end-of-text token, whose hash and suffix are zero."""

    hashes: np.ndarray
    endings: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, words: WordBlock) -> Tokens:
        """Build tokens from ``words``, appending an end-of-text token to each text."""
        end_offsets = words.offsets[1:]
        return cls(
            np.insert(words.hashes(), end_offsets, 0),
            np.insert((words.endings() >> 1).view(np.int64), end_offsets, 0),
            arrays.lengths_to_offsets(words.counts + 1),
        )


def compute_class_boundaries(suffixes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the starting suffix of every cell except the first, given the word counts."""
    suffixes, suffix_ids = np.unique(suffixes, return_inverse=True)
    suffix_counts = np.bincount(suffix_ids, counts)
    frequent = np.argsort(-suffix_counts, kind="stable")[: BRANCHES**2 // 4]
    suffix_counts[frequent] = 0
    quantiles = np.arange(1, BRANCHES**2 // 2) / (BRANCHES**2 // 2)
    splits = np.searchsorted(np.cumsum(suffix_counts), quantiles * suffix_counts.sum())
    boundaries = (
        suffixes[frequent],
        suffixes[frequent] + 1,
        suffixes[splits[splits < len(suffixes)]],
    )
    return np.unique(np.concatenate(boundaries))


@dataclass(frozen=True)
class MaxEnt:
    """A two-level hierarchical softmax over classes and cells.

    Attributes:
        cuts: The cell boundaries from :func:`compute_class_boundaries`.
        cell_shares: The prior probability of each cell, which determines the softmax biases.
        weights: One row of :data:`BRANCHES` weights per hash slot. Each softmax has an equally
            sized range of slots for each feature.
    """

    cuts: np.ndarray
    cell_shares: np.ndarray
    weights: np.ndarray

    @classmethod
    def untrained(
        cls, boundaries: np.ndarray, cell_priors: np.ndarray, hash_bits: int
    ) -> MaxEnt:
        """Create a model with all-zero weights, which ignores context."""
        num_slots = 2 * len(FEATURES) << hash_bits
        return cls(boundaries, cell_priors, np.zeros((num_slots, BRANCHES), np.float32))

    def working_copy(self) -> MaxEnt:
        """Return a copy aligned so that each slot occupies exactly one CPU cache line."""
        buffer = np.empty(self.weights.size + BRANCHES, np.float32)
        padding = -buffer.ctypes.data // buffer.itemsize % BRANCHES
        weights = buffer[padding : padding + self.weights.size].reshape(
            self.weights.shape
        )
        weights[:] = self.weights
        return replace(self, weights=weights)

    def context_gains(self, tokens: Tokens) -> np.ndarray:
        """Return each text's gain in log10 probability from conditioning on context."""
        gains = np.zeros(len(tokens.hashes))
        for softmax in self._softmaxes(tokens):
            gains[softmax.batch] += softmax.chosen_logits - np.log(softmax.totals)
        return arrays.segment_sums(gains, tokens.offsets, np.float64) / np.log(10)

    def learn(
        self,
        tokens: Tokens,
        update_counts: np.ndarray,
        learning_rate: float,
        damping: float,
    ) -> None:
        """Update the weights in place by mini-batch gradient ascent on the log likelihood.

        A slot's step size is ``learning_rate / (damping + update_counts)``, where ``update_counts``
        tracks how often each slot has been updated.
        """
        # Scatter-add cost is per element, so update two weights at a time.
        weight_pairs = self.weights.view(np.complex64).ravel()
        for softmax in self._softmaxes(tokens):
            softmax.odds.ravel()[softmax.chosen] -= softmax.totals
            errors = np.ascontiguousarray(softmax.odds.view(np.complex64).T).view(
                np.float32
            )
            for slots in softmax.slots:
                np.add.at(update_counts, slots, np.float32(1))
                step_sizes = (
                    -learning_rate
                    / (damping + update_counts.take(slots))
                    / softmax.totals
                )
                row_offsets = slots * (BRANCHES // 2)
                for column, updates in enumerate(
                    (errors * step_sizes.repeat(2)).view(np.complex64)
                ):
                    np.add.at(weight_pairs[column:], row_offsets, updates)

    def _softmaxes(self, tokens: Tokens) -> Iterator[_Softmax]:
        """Yield the class softmax and then the cell softmax for each batch of tokens."""
        cells = _assign_classes(tokens.endings, self.cuts)
        contexts = _hash_contexts(tokens, cells)
        cell_priors = self.cell_shares.reshape(BRANCHES, BRANCHES)
        priors = np.vstack(
            [
                cell_priors.sum(axis=1),
                cell_priors / cell_priors.sum(axis=1, keepdims=True),
            ]
        )
        priors = priors.astype(np.float32)
        ones = np.ones(BRANCHES, np.float32)
        slots_per_feature = len(self.weights) // (2 * len(FEATURES))
        offsets_by_level = (np.arange(2 * len(FEATURES)) * slots_per_feature).reshape(
            2, -1, 1
        )
        for start in range(0, len(cells), _BATCH_TOKENS):
            batch = slice(start, start + _BATCH_TOKENS)
            classes, cells_in_class = np.divmod(cells[batch], BRANCHES)
            levels = (np.zeros_like(classes), classes), (classes + 1, cells_in_class)
            for feature_offsets, (node, targets) in zip(
                offsets_by_level, levels, strict=True
            ):
                slots = feature_offsets + (
                    (contexts[:, batch] + node) & (slots_per_feature - 1)
                )
                scores = self._rows(slots[0])
                for feature_slots in slots[1:]:
                    scores += self._rows(feature_slots)
                target_indices = np.arange(0, scores.size, BRANCHES) + targets
                target_logits = np.minimum(scores, _MAX_LOGIT, out=scores).take(
                    target_indices
                )
                np.exp(scores, out=scores)
                scores *= priors.take(node, axis=0)
                yield _Softmax(
                    batch, slots, scores, scores @ ones, target_indices, target_logits
                )

    def _rows(self, slots: np.ndarray) -> np.ndarray:
        # Prefetch by reading one weight per row, so the CPU can overlap the cache misses.
        self.weights.take(slots * BRANCHES, mode="wrap")
        return self.weights.take(slots, axis=0, mode="wrap")


class _Softmax(NamedTuple):
    """One softmax level for a batch of tokens. ``odds / totals`` gives the branch probabilities.

    Attributes:
        slots: The active slot for each feature and token.
        chosen: The flat index into ``odds`` of each token's target branch.
        chosen_logits: The summed weights of the target branches.
    """

    batch: slice
    slots: np.ndarray
    odds: np.ndarray
    totals: np.ndarray
    chosen: np.ndarray
    chosen_logits: np.ndarray


def _assign_classes(suffixes: np.ndarray, boundaries: np.ndarray) -> np.ndarray:
    """Count the boundaries at or below each suffix with a vectorized, branchless binary search."""
    lower_bounds = np.full(BRANCHES**2, np.iinfo(np.int64).max)
    lower_bounds[1 : len(boundaries) + 1] = boundaries
    cells = np.zeros(len(suffixes), np.int64)
    step = BRANCHES**2
    while step := step // 2:
        cells += (lower_bounds[step:].take(cells, mode="wrap") <= suffixes) * step
    return cells


def _hash_contexts(tokens: Tokens, cells: np.ndarray) -> np.ndarray:
    """Return a context hash per feature and token. Positions before a text's start count as zero."""
    history = {"word": tokens.hashes, "cell": cells.view(np.uint64) + 1}
    positions = arrays.concat_ranges(0, np.diff(tokens.offsets))
    contexts = np.zeros((len(FEATURES), len(cells)), np.uint64)
    for context, feature in zip(contexts, FEATURES, strict=True):
        for kind, distance in feature:
            context += np.roll(history[kind], distance) * (positions >= distance)
            context *= arrays.GOLDEN_RATIO_64
    return (contexts >> 32).view(np.int64)
