"""License notice detection using a positional inverted index of rare words.

Each template word is weighted by its inverse document frequency (IDF) in the corpus. The rarer half
of each template's words are indexed by position. A text's words are looked up in the index, and
postings from one template that imply roughly the same start offset form a candidate match. A
candidate is accepted if it contains the template's key phrases and aligns with enough of the
template's weight. The index takes a few kilobytes, and no text is shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from difflib import SequenceMatcher
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from stallbook.llm import arrays, corpus
from stallbook.llm.license_templates import LICENSE_NAMES, TEMPLATES
from stallbook.llm.tasks import Columns, collect_sum, apply_text_udf, iter_text_blocks
from stallbook.llm.texts import TextBlock, WordBlock, is_between

# Postings are grouped together if their implied start offsets differ by at most this many words.
_ALIGNMENT_TOLERANCE = 4
# Fraction of a template's indexed weight that must match before running the full alignment.
_MIN_MATCH_RATIO = 0.25

_FINDINGS_SCHEMA = (
    "n_words long, mentions array<struct<label: string, word: long>>, "
    "notices array<struct<label: string, start: long, end: long, score: double>>"
)


def find_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    names: Mapping[str, str] = LICENSE_NAMES,
    min_score: float = 0.6,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``mentions`` and ``notices`` for each input row.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased, and
    are indexed from 0. A mention ``(label, word)`` is an occurrence of one of the ``names``. A
    notice ``(label, start, end, score)`` is a word span that contains a template's key phrases and
    matches the fraction ``score`` of its weight. When notices overlap, the one with the highest
    matched weight is kept.

    Null and empty texts have no words. Each duplicate row is reported and counts toward the IDF.
    """
    lexicon = _Vocabulary([*names, *(text for _, text in templates)])
    doc_counts = collect_sum(
        docs.select(corpus.text()), lexicon.count, (len(lexicon.words) + 1,)
    )
    weights = np.log1p((doc_counts[-1] + 1) / (doc_counts[:-1] + 1))
    index = _TemplateIndex(lexicon, templates, weights, min_score)
    encoded_names = [(label, lexicon.spell(name)) for name, label in names.items()]
    findings = apply_text_udf(
        docs.sparkSession,
        partial(_scan_block, lexicon, encoded_names, index),
        _FINDINGS_SCHEMA,
    )
    return docs.select(corpus.doc_id(), findings.alias("found")).select(
        "doc_id", "found.*"
    )


def _words(texts: TextBlock) -> WordBlock:
    texts = texts.lower()
    data = texts.data
    return texts.words(
        is_between(data, "a", "z") | is_between(data, "0", "9") | (data > 0x7F)
    )


class _Vocabulary:
    """Maps the words in license names and templates to ids. Out-of-vocabulary words map to -1."""

    def __init__(self, texts: list[str]) -> None:
        self.words = (
            _words(TextBlock.of(pa.array(texts, pa.string()))).to_arrow().unique()
        )

    def number(self, texts: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of word ids and each text's offset into it."""
        words = _words(texts)
        return (
            pc.index_in(words.to_arrow(), self.words).fill_null(-1).to_numpy(),
            words.offsets,
        )

    def spell(self, text: str) -> list[int]:
        """Encode a single text as word ids."""
        return self.number(TextBlock.of(pa.array([text])))[0].tolist()

    def count(self, batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        """Return each word's document frequency, followed by the total document count."""
        doc_counts = np.zeros(len(self.words) + 1)
        for _, texts in iter_text_blocks(batches):
            word_ids, offsets = self.number(texts)
            doc_word_keys = (
                arrays.segment_ids(np.diff(offsets)) * len(doc_counts) + word_ids
            )[word_ids >= 0]
            doc_counts += np.bincount(
                np.unique(doc_word_keys) % len(doc_counts), minlength=len(doc_counts)
            )
            doc_counts[-1] += len(texts)
        return doc_counts


class _Template(NamedTuple):
    label: str
    words: list[int]
    key_phrases: list[list[int]]


class _Notice(NamedTuple):
    weight: float
    score: float
    label: str
    start: int
    end: int


class _TemplateIndex:
    """Inverted index of rare template words: ``(template, position)`` postings sorted by word."""

    def __init__(
        self,
        lexicon: _Vocabulary,
        templates: Sequence[tuple[str, str]],
        weights: np.ndarray,
        min_score: float,
    ) -> None:
        self._weights = weights
        self._min_score = min_score
        self._templates = []
        postings = []
        for template_id, (label, text) in enumerate(templates):
            word_ids = lexicon.spell(text)
            key_phrases = [
                lexicon.spell(phrase) for phrase in re.findall(r"\[(.+?)\]", text)
            ]
            self._templates.append(_Template(label, word_ids, key_phrases))
            rare_positions = np.flatnonzero(
                weights[word_ids] >= np.median(weights[word_ids])
            )
            postings += [
                (word_ids[position], template_id, position)
                for position in rare_positions
            ]
        word_ids, self._owners, self._positions = (
            np.array(sorted(postings), int).reshape(-1, 3).T
        )
        self._posting_weights = weights[word_ids]
        self._indexed_weights = np.bincount(self._owners, self._posting_weights)
        # The extra trailing count is for the out-of-vocabulary id, -1.
        self._counts = np.bincount(word_ids, minlength=len(weights) + 1)
        self._firsts = arrays.lengths_to_offsets(self._counts)

    def search(self, word_ids: np.ndarray, offsets: np.ndarray) -> list[list[tuple]]:
        """Return the ``(label, start, end, score)`` notices found in each text."""
        notices_by_text: list[list[_Notice]] = [[] for _ in offsets[1:]]
        for text_id, template_id, min_start, max_start in self._candidates(
            word_ids, offsets
        ):
            words = word_ids[offsets[text_id] : offsets[text_id + 1]]
            template = self._templates[template_id]
            start = max(min_start - _ALIGNMENT_TOLERANCE, 0)
            end = max_start + len(template.words) + _ALIGNMENT_TOLERANCE
            notices_by_text[text_id] += self._verified(
                template, words[start:end], start
            )
        return [_select_best_notices(notices) for notices in notices_by_text]

    def _candidates(self, word_ids: np.ndarray, offsets: np.ndarray) -> list[list[int]]:
        """Return ``[text_id, template_id, min_start, max_start]`` for each candidate match."""
        hit_positions = np.flatnonzero(self._counts[word_ids])
        counts = self._counts[word_ids[hit_positions]]
        postings = arrays.concat_ranges(self._firsts[word_ids[hit_positions]], counts)
        text_ids = np.repeat(
            np.searchsorted(offsets, hit_positions, "right") - 1, counts
        )
        starts = (
            np.repeat(hit_positions, counts)
            - offsets[text_ids]
            - self._positions[postings]
        )
        order = np.lexsort((starts, self._owners[postings], text_ids))
        text_ids = text_ids[order]
        starts = starts[order]
        postings = postings[order]
        template_ids = self._owners[postings]

        is_group_start = arrays.is_run_start(text_ids, template_ids) | (
            starts - np.roll(starts, 1) > _ALIGNMENT_TOLERANCE
        )
        group_offsets, sizes = arrays.find_runs(np.cumsum(is_group_start))
        unique_hits = np.unique(arrays.segment_ids(sizes) << 32 | postings)
        matched_weights = np.bincount(
            unique_hits >> 32, self._posting_weights[unique_hits & 0xFFFFFFFF]
        )
        is_candidate = (sizes > 1) & (
            matched_weights
            >= _MIN_MATCH_RATIO * self._indexed_weights[template_ids[group_offsets]]
        )
        columns = (
            text_ids[group_offsets],
            template_ids[group_offsets],
            starts[group_offsets],
            starts[group_offsets + sizes - 1],
        )
        return np.column_stack(columns)[is_candidate].tolist()

    def _verified(
        self, template: _Template, region: np.ndarray, region_start: int
    ) -> list[_Notice]:
        """Return the notice, if any, in a region that begins at word ``region_start``."""
        if not all(
            len(_find_phrase_starts(region, phrase)) for phrase in template.key_phrases
        ):
            return []
        matcher = SequenceMatcher(None, template.words, region.tolist(), autojunk=False)
        blocks = matcher.get_matching_blocks()[:-1]
        weights = self._weights[template.words]
        matched_positions = [
            position
            for block in blocks
            for position in range(block.a, block.a + block.size)
        ]
        matched_weight = float(weights[matched_positions].sum())
        score = matched_weight / float(weights.sum())
        start = region_start + blocks[0].b
        end = region_start + blocks[-1].b + blocks[-1].size
        return [_Notice(matched_weight, score, template.label, start, end)] * (
            score >= self._min_score
        )


def _find_phrase_starts(word_ids: np.ndarray, phrase: list[int]) -> np.ndarray:
    starts = np.flatnonzero(
        word_ids[: max(len(word_ids) - len(phrase) + 1, 0)] == phrase[0]
    )
    for offset, word_id in enumerate(phrase):
        starts = starts[word_ids[starts + offset] == word_id]
    return starts


def _select_best_notices(notices: list[_Notice]) -> list[tuple]:
    selected, covered_positions = [], set()
    for notice in sorted(notices, reverse=True):
        if covered_positions.isdisjoint(span := range(notice.start, notice.end)):
            covered_positions.update(span)
            selected.append((notice.label, notice.start, notice.end, notice.score))
    return sorted(selected, key=lambda notice: notice[1])


def _scan_block(
    lexicon: _Vocabulary,
    names: list[tuple[str, list[int]]],
    index: _TemplateIndex,
    texts: TextBlock,
) -> Columns:
    word_ids, offsets = lexicon.number(texts)
    mentions: list[list[tuple]] = [[] for _ in offsets[1:]]
    matches = [
        (start, label, len(name))
        for label, name in names
        for start in _find_phrase_starts(word_ids, name)
    ]
    for position, label, length in sorted(matches):
        text_id = np.searchsorted(offsets, position, "right") - 1
        if position + length <= offsets[text_id + 1]:
            mentions[text_id].append((label, int(position - offsets[text_id])))
    return np.diff(offsets), mentions, index.search(word_ids, offsets)
