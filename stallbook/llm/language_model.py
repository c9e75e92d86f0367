"""Distributed training and scoring for the :mod:`~stallbook.llm.maxent` language model.

Texts are tokenised on ASCII whitespace, with A to Z lowercased and an end token appended. Exact
token counts are stored in a DataFrame. A bounded number of the most frequent words are broadcast
and looked up by 64-bit hash. Only the remaining words need a join, so that join has no hot keys.

Weights are trained by iterative parameter mixing (McDonald, Hall and Mann, 2010): each task runs
gradient updates on its own partition, and the weight deltas are averaged per slot, weighted by each
task's observation count for that slot.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
    zeroifnull,
)

from stallbook.llm import arrays, corpus
from stallbook.llm.maxent import BRANCHES, MaxEnt, Tokens, compute_class_boundaries
from stallbook.llm.tasks import (
    BLOCK_BYTES,
    Columns,
    collect_sum,
    map_partitions,
    iter_text_blocks,
)
from stallbook.llm.texts import TextBlock
from stallbook.operators.joins import join_lookup

# Added to every count so that out-of-vocabulary (OOV) words have non-zero probability.
SMOOTHING = 0.1

# Vocabulary entry for the end token. Real words are never empty, so it cannot collide with one.
_END_TOKEN = ""
_WORD_COUNT_BLOCK_BYTES = 32 << 20
# Each task returns a full weight table, so it should train on enough text to amortise that cost.
_TOKENS_PER_SLOT = 16
_PARTIAL_SCORE_SCHEMA = "doc_id long, n_tokens long, n_known long, evidence double, gain double, others array<string>"


@dataclass(frozen=True)
class LanguageModel:
    """A trained language model and its vocabulary.

    Attributes:
        frequent: ``word`` and ``count`` for the broadcast words.
        rare: ``word`` and ``count`` for all other words.
        n_tokens: The number of training tokens.
        n_words: The number of distinct training tokens.
    """

    frequent: pa.Table
    rare: DataFrame
    n_tokens: int
    n_words: int
    maxent: MaxEnt


def train_language_model(
    docs: DataFrame,
    *,
    hash_bits: int = 15,
    mixing_steps: int = 2,
    learning_rate: float = 4.0,
    damping: float = 100.0,
    broadcast_words: int = 300_000,
) -> LanguageModel:
    """Train for one epoch over all rows. Null and empty texts contribute only an end token.

    Duplicate rows count once per occurrence. Word counts are exact, but the weights vary slightly
    with partitioning. Empty input produces an empty vocabulary.

    Args:
        hash_bits: Each feature has ``2 ** hash_bits`` slots in each softmax.
        mixing_steps: Number of shards to train on in sequence, averaging the weights after each.
        learning_rate, damping: Control the step size; see :meth:`MaxEnt.learn`.
        broadcast_words: Maximum number of words to broadcast.
    """
    texts = docs.select(corpus.text())
    vocabulary = corpus.materialize(
        map_partitions(texts, _count_words, "word string, count long")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )
    frequency_bucket = floor(4 * log2("count"))
    bucket_stats = (
        vocabulary.groupBy(frequency_bucket).agg(count("*"), F.sum("count")).collect()
    )
    n_words = n_tokens = 0
    is_frequent = lit(False)
    for bucket, word_count, token_count in sorted(bucket_stats, reverse=True):
        n_words = n_words + word_count
        n_tokens = n_tokens + token_count
        if n_words <= broadcast_words:
            is_frequent = (frequency_bucket >= bucket) & (octet_length("word") <= 64)
    frequent = vocabulary.where(is_frequent).toArrow().combine_chunks()

    suffixes = _tokenize_vocabulary(frequent["word"].combine_chunks()).endings
    cuts = compute_class_boundaries(suffixes, frequent["count"].to_numpy())
    # Each word class has one extra entry representing all OOV words with that class's suffixes.
    class_counts = SMOOTHING + collect_sum(
        vocabulary, partial(_compute_class_counts, cuts), (BRANCHES**2,)
    )
    maxent = MaxEnt.untrained(cuts, class_counts / class_counts.sum(), hash_bits)
    n_partitions = math.ceil(
        n_tokens / mixing_steps / (_TOKENS_PER_SLOT * len(maxent.weights))
    )
    n_partitions = max(n_partitions, docs.sparkSession.sparkContext.defaultParallelism)
    for step in range(mixing_steps):
        shard = texts.where(pmod(xxhash64("text"), lit(mixing_steps)) == step)
        maxent = _train_and_mix(
            maxent, shard.coalesce(n_partitions), learning_rate, damping
        )
    return LanguageModel(
        frequent, vocabulary.where(~is_frequent), n_tokens, n_words, maxent
    )


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score every input row, including duplicates and rows with a null id.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (in-vocabulary tokens), ``score`` (the text's
    log10 probability) and ``base_score`` (its log10 probability under a smoothed unigram model).
    A null or empty text is scored as a single end token.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.frequent, model.maxent))
    rows = docs.select(corpus.doc_id(), corpus.text())
    scored = map_partitions(rows, partial(_score, shared), _PARTIAL_SCORE_SCHEMA)
    scored = corpus.materialize(scored.withColumn("row", monotonically_increasing_id()))
    rare_scores = (
        scored.select("row", explode("others").alias("word"))
        .transform(join_lookup, model.rare, ["word"], "inner")
        .groupBy("row")
        .agg(
            count("*").alias("rare_known"),
            F.sum(log10(1 + col("count") / SMOOTHING)).alias("rare_evidence"),
        )
    )

    def oov_log_prob(n_oov_classes: int) -> float:
        return math.log10(
            SMOOTHING / (model.n_tokens + SMOOTHING * (model.n_words + n_oov_classes))
        )

    log_ratio = col("evidence") + zeroifnull("rare_evidence")
    n_tokens = col("n_tokens")
    return scored.join(rare_scores, "row", "left").select(
        "doc_id",
        "n_tokens",
        (col("n_known") + zeroifnull("rare_known")).alias("n_known"),
        (log_ratio + n_tokens * oov_log_prob(1)).alias("base_score"),
        (log_ratio + n_tokens * oov_log_prob(BRANCHES**2) + col("gain")).alias("score"),
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for _, texts in iter_text_blocks(batches, _WORD_COUNT_BLOCK_BYTES):
        words = [
            block.lower().words().to_arrow() for _, block in texts.blocks(BLOCK_BYTES)
        ]
        yield pa.chunked_array(words).value_counts().flatten()
        yield [_END_TOKEN], [len(texts)]


def _tokenize_vocabulary(words: pa.StringArray) -> Tokens:
    """Tokenise each vocabulary entry as a text and keep only its first token."""
    tokens = Tokens.of(TextBlock.of(words).words())
    starts = tokens.offsets[:-1]
    return Tokens(
        tokens.hashes[starts], tokens.endings[starts], np.arange(len(starts) + 1)
    )


def _compute_class_counts(
    cuts: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> np.ndarray:
    """Sum the smoothed word counts for each word class, given the class boundaries ``cuts``."""
    class_counts = np.zeros(BRANCHES**2)
    for batch in batches:
        class_ids = np.searchsorted(
            cuts, _tokenize_vocabulary(batch["word"]).endings, "right"
        )
        class_counts += np.bincount(
            class_ids, batch["count"].to_numpy() + SMOOTHING, len(class_counts)
        )
    return class_counts


def _train_and_mix(
    maxent: MaxEnt, texts: DataFrame, learning_rate: float, damping: float
) -> MaxEnt:
    """Train a model copy on each partition and apply the weighted average of the updates."""
    shared = texts.sparkSession.sparkContext.broadcast(maxent)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        local_model = shared.value.working_copy()
        counts = np.zeros(len(local_model.weights), np.float32)
        for _, block in iter_text_blocks(batches):
            local_model.learn(
                Tokens.of(block.lower().words()), counts, learning_rate, damping
            )
        return np.column_stack(
            [(local_model.weights - shared.value.weights) * counts[:, None], counts]
        )

    totals = collect_sum(
        texts, train_partition, (len(maxent.weights), BRANCHES + 1), np.float32
    )
    shared.destroy()
    return replace(
        maxent, weights=maxent.weights + totals[:, :-1] / np.maximum(totals[:, -1:], 1)
    )


def _score(shared: Broadcast, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Compute partial scores from the broadcast vocabulary and model.

    The ``evidence`` column sums the log10 probability ratios of the known words to an OOV word.
    """
    frequent = shared.value[0]
    maxent = shared.value[1].working_copy()
    vocab_index = pd.Index(
        _tokenize_vocabulary(frequent["word"].combine_chunks()).hashes
    )
    log_ratios = np.append(np.log10(1 + frequent["count"].to_numpy() / SMOOTHING), 0.0)
    for rows, texts in iter_text_blocks(batches):
        words = texts.lower().words()
        tokens = Tokens.of(words)
        word_ids = vocab_index.get_indexer(tokens.hashes)
        n_known = arrays.segment_sums(word_ids >= 0, tokens.offsets)
        n_tokens = np.diff(tokens.offsets)
        lengths = np.insert(words.lengths, words.offsets[1:], len(_END_TOKEN))
        token_strings = TextBlock(
            words.data[words.in_word], arrays.lengths_to_offsets(lengths)
        ).to_arrow()
        unmatched = pa.array(
            arrays.lengths_to_offsets(n_tokens - n_known), pa.int32()
        ), token_strings.filter(word_ids < 0)
        yield (
            rows["doc_id"],
            n_tokens,
            n_known,
            arrays.segment_sums(log_ratios[word_ids], tokens.offsets, np.float64),
            maxent.context_gains(tokens),
            pa.ListArray.from_arrays(*unmatched),
        )
