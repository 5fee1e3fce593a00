"""Tests that vectorised word operations match plain Python string handling."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from marketlayers.llm.features import HashedFeatures
from marketlayers.llm.words import (
    NOT_ALPHANUMERIC,
    WHITE_SPACE,
    HashSet,
    TokenizedTexts,
    as_list,
    iter_chunks,
)
from tests.llm.corpus import ascii_lower, words_of

TEXTS_STRATEGY = st.lists(
    st.text("aB9é🙂 \n\t,_\u00a0\0", max_size=20), min_size=1, max_size=5
)
DETERMINISTIC_SETTINGS = settings(deadline=None, derandomize=True, database=None)


@DETERMINISTIC_SETTINGS
@given(TEXTS_STRATEGY)
def test_words_and_bigrams_do_not_cross_text_boundaries(texts):
    words = TokenizedTexts([text.encode() for text in texts], WHITE_SPACE)
    expected = list(map(words_of, texts))

    assert words.counts.tolist() == list(map(len, expected))
    bigrams = [
        f"{a} {b}".encode() for tokens in expected for a, b in zip(tokens, tokens[1:])
    ]
    assert as_list(words.phrases(words.window_starts(2), 2)) == bigrams


@DETERMINISTIC_SETTINGS
@given(TEXTS_STRATEGY)
def test_normalised_words_split_only_on_ascii_delimiters(texts):
    words = TokenizedTexts(
        [text.encode() for text in texts], NOT_ALPHANUMERIC, lower=True
    )
    expected = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(" ".join(texts))
    )
    assert as_list(words.array()) == [word.encode() for word in expected]


def test_chunking_keeps_texts_intact():
    texts = pa.array(["a" * 30, None, "b", "c" * 9, "d"])
    chunks = list(iter_chunks(texts, size=10))

    assert len(chunks) > 1
    assert [text for _, chunk in chunks for text in chunk] == [
        b"a" * 30,
        b"",
        b"b",
        b"c" * 9,
        b"d",
    ]


def test_hash_set_returns_all_matching_entries():
    hash_set = HashSet(np.array([7, 2**63, 7], np.uint64))
    probes, matches = hash_set.find(np.array([8, 7, 2**63], np.uint64))
    assert list(zip(probes, matches)) == [(1, 0), (1, 2), (2, 1)]


def test_features_include_words_padded_char_ngrams_and_bigrams():
    features = HashedFeatures(
        WHITE_SPACE, lower=False, lengths=(3,), bits=30, word_pairs=True
    )
    rows, buckets, counts = features.count(["éab éab".encode(), b"", b"c c"])

    # Each non-empty text has one bigram, and its word and character n-grams each occur twice.
    # The first text's word has three n-grams; the last text's word has one.
    assert sorted(counts[rows == 0]) == [1, 2, 2, 2, 2]
    assert sorted(counts[rows == 2]) == [1, 2, 2]
    assert len(set(buckets[counts == 1])) == 1
