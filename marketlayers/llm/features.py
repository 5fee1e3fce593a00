"""Hashed word and character n-gram count features for the text classifiers."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import xxhash

from marketlayers.llm.words import (
    ODD_MULTIPLIER,
    TokenizedTexts,
    distinct,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
    window_hashes,
)

# Smaller than the default chunk size, because each word produces a dozen or more features.
FEATURE_CHUNK_BYTES = 2**19

_SPACE = ord(" ")


def _hash_character_ngrams(
    vocabulary: list[bytes], lengths: Sequence[int], prefixes_only: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and hash of each code point n-gram. Spaces mark word boundaries."""
    text = b" ".join([b"", *vocabulary, b""]).decode(errors="replace")
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.uint64)
    word_idx = np.cumsum(code_points == _SPACE) - 1
    word_ids, hashes = [], []
    for length in lengths:
        ngrams = window_hashes(code_points, length)
        is_valid = (
            word_idx[: len(ngrams)] == word_idx[length - 2 : length - 2 + len(ngrams)]
        )
        if prefixes_only:
            is_valid &= code_points[: len(ngrams)] == _SPACE
        word_ids.append(word_idx[: len(ngrams)][is_valid])
        hashes.append(ngrams[is_valid])
    return np.concatenate(word_ids), np.concatenate(hashes)


@dataclass(frozen=True)
class HashedFeatures:
    """Hashes words and their character n-grams of the given `lengths` into `2 ** bits` buckets.

    `stems_only` keeps only the n-grams at the start of a word. `word_pairs` adds word bigrams. All
    bigrams that repeat the same word share a bucket, so repetition is detected in any language.
    """

    separators: bytes
    lower: bool
    lengths: tuple[int, ...]
    bits: int
    stems_only: bool = False
    word_pairs: bool = False

    def _buckets(self, hashes: np.ndarray) -> np.ndarray:
        return ((hashes * ODD_MULTIPLIER) >> np.uint64(64 - self.bits)).view(np.int64)

    def count(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a sparse COO matrix as (text index, bucket, count) arrays, ordered by text."""
        words = TokenizedTexts(texts, self.separators, self.lower)
        vocabulary, word_ids = distinct(words.array())
        word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)
        ngram_word_ids, ngram_hashes = _hash_character_ngrams(
            vocabulary, self.lengths, self.stems_only
        )
        feature_word_ids = np.concatenate([np.arange(len(vocabulary)), ngram_word_ids])
        hashes = np.concatenate([word_hashes, ngram_hashes])[
            np.argsort(feature_word_ids, kind="stable")
        ]
        sizes = np.bincount(feature_word_ids)

        row_keys = words.owners() << self.bits
        entries = self._buckets(hashes)[
            concat_ranges(lengths_to_offsets(sizes)[word_ids], sizes[word_ids])
        ]
        entries |= np.repeat(row_keys, sizes[word_ids])
        if self.word_pairs:
            starts = words.window_starts(2)
            bigram_hashes = (
                word_hashes[word_ids[starts]] - word_hashes[word_ids[starts + 1]]
            )
            entries = np.concatenate(
                [entries, row_keys[starts] | self._buckets(bigram_hashes)]
            )
        entries.sort()
        runs = run_starts(entries)
        keys = entries[runs]
        return (
            keys >> self.bits,
            keys & (2**self.bits - 1),
            np.diff(runs, append=len(entries)),
        )
