"""Cached encoding of text blocks with a BPE tokenizer from the ``tokenizers`` library.

The library spends most of its time re-encoding repeated words. To avoid this, texts are split at
guaranteed pre-tokenizer boundaries, and only the pieces missing from the worker's cache are passed
to the library. The token IDs are identical to those from encoding the full text.
"""

from __future__ import annotations

import json
import os
import re
import string
from array import array
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from stallbook.llm import arrays
from stallbook.llm.texts import TextBlock

# Each block is matched against the entire cache, so blocks should not be much smaller than this.
ENCODER_BLOCK_BYTES = 4 << 20
_PIECE_BATCH_SIZE = 1 << 15

# The split pattern used by lowercase word BPE tokenizers, and the associated normalizers.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
)
_PRE_TOKENIZERS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)
# Text that all supported tokenizers treat as one word and normalize character by character.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer's JSON definition, so executors do not need a copy of the file.

    Raises:
        ValueError: If a word's tokens may depend on the preceding text. Such a tokenizer cannot
            encode parts of a text independently.
    """
    definition = Path(path).read_text("utf-8")
    config = json.loads(definition)
    steps = [
        *_component_steps(config["normalizer"]),
        *_component_steps(config["pre_tokenizer"]),
    ]
    is_pre_tokenizer = [
        any(supported.items() <= step.items() for supported in _PRE_TOKENIZERS)
        for step in steps
    ]
    is_local_normalizer = [
        any(supported.items() <= step.items() for supported in _LOCAL_NORMALIZERS)
        for step in steps
    ]
    context_dependent_options = ("lstrip", "rstrip", "single_word", "normalized")
    if (
        sum(is_pre_tokenizer) != 1
        or sum(is_local_normalizer) != len(steps) - 1
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in context_dependent_options
        )
    ):
        raise ValueError(f"{path} is not known to encode each word on its own")
    return spark.sparkContext.broadcast(definition)


def _component_steps(component: dict | None) -> list[dict]:
    if component is None:
        return []
    return component.get("normalizers") or component.get("pretokenizers") or [component]


class CachingEncoder:
    """A tokenizer that caches the token IDs of up to about ``capacity`` pieces of text."""

    def __init__(self, definition: str, capacity: int = 400_000) -> None:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.library = Tokenizer.from_str(definition)
        self.library.no_truncation()
        self.library.no_padding()
        self.specials = [
            t.content for t in self.library.get_added_tokens_decoder().values()
        ]
        self._cuts_between = _build_word_boundary_table(self.specials).ravel()
        self._spelling = self._plain_spelling()
        self._capacity = capacity
        self._pieces = pa.array([], pa.string())
        self._uses = np.zeros(0, np.int64)
        self._sizes = np.zeros(0, np.int64)
        self._ids = np.zeros(0, np.uint32)

    def count(self, texts: TextBlock) -> np.ndarray:
        """Return the number of tokens in each text."""
        cache_indices, offsets = self._look_up(texts)
        return arrays.segment_sums(self._sizes[cache_indices], offsets)

    def encode(self, texts: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the offsets of each text's IDs."""
        cache_indices, offsets = self._look_up(texts)
        starts = arrays.lengths_to_offsets(self._sizes)
        batches = np.array_split(
            cache_indices, len(cache_indices) // _PIECE_BATCH_SIZE + 1
        )
        ids = [
            self._ids[arrays.concat_ranges(starts[batch], self._sizes[batch])]
            for batch in batches
        ]
        return np.concatenate(ids), arrays.lengths_to_offsets(
            arrays.segment_sums(self._sizes[cache_indices], offsets)
        )

    def certain_cuts(self, texts: TextBlock) -> np.ndarray:
        """Return a mask of the bytes before which a split leaves the tokenization unchanged."""
        return self._cuts_between[
            (np.roll(texts.data, 1).astype(np.uint16) << 8) | texts.data
        ]

    def _look_up(self, texts: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """Cache new pieces, then return each piece's cache index and each text's piece offsets."""
        if (
            len(self._pieces) > self._capacity
            or self._pieces.nbytes > 64 * self._capacity
        ):
            self._forget_rare_pieces()
        pieces, offsets = texts.cut_before(self.certain_cuts(texts))
        num_cached = len(self._pieces)
        # Arrow's default allocator would retain the hash table's memory after it is freed.
        pool = pa.system_memory_pool()
        all_pieces = pa.concat_arrays([self._pieces, pieces.to_arrow()], pool)
        dict_encoded = pc.dictionary_encode(all_pieces, memory_pool=pool)
        self._learn(dict_encoded.dictionary[num_cached:])
        self._pieces = dict_encoded.dictionary
        cache_indices = dict_encoded.indices.to_numpy()[num_cached:]
        self._uses += np.bincount(cache_indices, minlength=len(self._uses))
        return cache_indices, offsets

    def _learn(self, pieces: pa.StringArray) -> None:
        tokenize_word = self.library.model.tokenize
        token_counts = array("q")
        ids = array("I")
        for piece in pieces.to_numpy(zero_copy_only=False):
            if self._spelling and _PLAIN_WORD.fullmatch(piece):
                token_ids = [
                    token.id for token in tokenize_word(piece.translate(self._spelling))
                ]
            else:
                token_ids = self.library.encode_batch_fast(
                    [piece], add_special_tokens=False
                )[0].ids
            token_counts.append(len(token_ids))
            ids.fromlist(token_ids)
        self._uses = np.concatenate([self._uses, np.zeros(len(pieces), np.int64)])
        self._sizes = np.concatenate([self._sizes, token_counts])
        self._ids = np.concatenate([self._ids, ids])

    def _plain_spelling(self) -> list[str]:
        """Build a translation table from code point to normalized, pre-tokenized form.

        The table lets plain words go straight to the BPE model, which is five times as fast. It is
        empty if a special token could occur inside a plain word.
        """

        def preprocess(word: str) -> str:
            normalizer = self.library.normalizer
            word = normalizer.normalize_str(word) if normalizer else word
            return self.library.pre_tokenizer.pre_tokenize_str(word)[0][0]

        if any(_PLAIN_WORD.fullmatch(f"{special}a") for special in self.specials):
            return []
        return [
            preprocess(f"{chr(code_point)}a").removesuffix("a")
            for code_point in range(256)
        ]

    def _forget_rare_pieces(self) -> None:
        short_indices = np.flatnonzero(TextBlock.of(self._pieces).lengths <= 32)
        retained_indices = short_indices[
            np.argsort(-self._uses[short_indices], kind="stable")[
                : self._capacity * 3 // 4
            ]
        ]
        starts = arrays.lengths_to_offsets(self._sizes)[retained_indices]
        self._pieces, self._uses = (
            self._pieces.take(retained_indices),
            self._uses[retained_indices],
        )
        self._sizes = self._sizes[retained_indices]
        self._ids = self._ids[arrays.concat_ranges(starts, self._sizes)]


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> CachingEncoder:
    """Return this worker's encoder, whose cache is reused across tasks."""
    return CachingEncoder(definition)


def _build_word_boundary_table(special_tokens: list[str]) -> np.ndarray:
    """Build a lookup table of the byte pairs that form a word boundary in any context."""
    is_boundary = np.zeros((256, 256), bool)
    alphanumeric = list((string.ascii_letters + string.digits).encode())
    is_boundary[np.ix_(alphanumeric, list(string.punctuation.encode()))] = True
    is_boundary[:, list(string.whitespace.encode())] = True
    # Whitespace runs are pre-tokenized as a whole, so never split after a byte that could end a
    # whitespace character.
    spaces = [
        chr(code_point) for code_point in range(0x3001) if chr(code_point).isspace()
    ]
    is_boundary[[space.encode()[-1] for space in spaces]] = False
    for special in special_tokens:
        for left_byte, right_byte in pairwise(special.encode()):
            is_boundary[left_byte, right_byte] = False
    return is_boundary
