"""Tests that packing preserves token IDs and outperforms best-fit decreasing."""

from __future__ import annotations

import math
import os
import zlib
from collections import defaultdict
from pathlib import Path
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from tokenizers import Tokenizer

from marketlayers.llm.bin_evolution import Island
from marketlayers.llm.packing import (
    EvolutionConfig,
    assemble_sequences,
    tokenize_into_pieces,
    migrate,
    pack_pieces,
)
from marketlayers.llm.queries import packed_pieces
from marketlayers.llm.tokenizing import Encoder
from tests.comparing import assert_rows_equal, collect_rows
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, random_text

FRAGMENTS = [
    *"ab.,'\n\t\r 1é…🙂<\u00a0\u0085\u2003\u3000\x1c\x7f",
    "  ",
    "'s",
    "the",
    "\n\n",
]


def tokenizer_path(name="byte_bpe_50k.json"):
    return Path(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def plain_ids():
    tokenizer = Tokenizer.from_file(str(tokenizer_path()))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoder(request):
    return Encoder(tokenizer_path(request.param).read_text(encoding="utf-8"))


def reference_chunks(ids, capacity):
    first_length = len(ids) % capacity or capacity
    ends = range(first_length, len(ids) + 1, capacity)
    return [
        (n, max(end - capacity, 0), ids[max(end - capacity, 0) : end])
        for n, end in enumerate(ends)
    ]


def validate_and_count_sequences(packed, capacity):
    """Assert that each sequence is contiguous and within capacity, then return the count."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(
        collect_rows(packed, "sequence_id", "offset", "length")
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@settings(deadline=None, derandomize=True, database=None, max_examples=500)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join), min_size=1)
)
def test_cached_word_encoding_matches_full_text_encoding(encoder, texts):
    ids, bounds = encoder.encode([text.encode() for text in texts])
    expected = [
        encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [token_ids.tolist() for token_ids in np.split(ids, bounds[1:-1])] == expected


def test_cache_eviction_preserves_token_ids(plain_ids, monkeypatch):
    monkeypatch.setattr("marketlayers.llm.tokenizing._MAX_REMEMBERED_BYTES", 2000)
    encoder = Encoder(tokenizer_path().read_text(encoding="utf-8"))
    rng = Random(2)
    for text in (random_text(rng, 40) for _ in range(20)):
        assert encoder.encode([text.encode()])[0].tolist() == plain_ids(text)
    assert len(encoder.known_words) < 150


def test_documents_round_trip_through_packed_sequences(spark, any_size, plain_ids):
    rng = Random(1)
    texts = [
        *(random_text(rng, rng.randint(1, 60)) for _ in range(60)),
        *EDGE_CASE_TEXTS,
    ]
    texts += [" a" * 63, " a" * 64, " a" * 127, "before \n <|endoftext|> after"]
    rows = [*enumerate(texts), (0, texts[0]), (0, texts[1]), (None, texts[2])]
    docs = corpus.with_conflicting_columns(make_documents_df(spark, rows))
    pieces = corpus.with_conflicting_columns(tokenize_into_pieces(docs, capacity=64))
    packed = pack_pieces(pieces, 64, EvolutionConfig(shard_pieces=30))

    actual = []
    for ids, doc_ids, lengths in collect_rows(
        assemble_sequences(packed), "ids", "doc_ids", "lengths"
    ):
        parts = np.split(np.frombuffer(ids, "<u4"), np.cumsum(lengths))
        actual += zip(doc_ids, (part.tolist() for part in parts))
    expected = [
        (i, ids)
        for i, text in rows
        for _, _, ids in reference_chunks([*plain_ids(text), 0], 64)
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert (
        validate_and_count_sequences(packed, 64)
        <= 1.05 * sum(len(ids) for _, ids in expected) / 64
    )
    corpus.assert_conflicting_columns_preserved(packed)


def test_long_text_is_split_without_truncation(spark):
    pieces = tokenize_into_pieces(make_documents_df(spark, [(1, " a" * 1_500_000)]))
    assert_rows_equal(pieces.groupBy("length").count(), [(2048, 732), (865, 1)])


def test_crossover_injects_whole_bins_and_unassigns_displaced_pieces():
    island = Island(np.array([6, 4, 3, 3, 9]), 10, np.random.default_rng(0))
    child = island.crossover(
        receiver=np.array([0, 1, 0, 1, 2]), donor=np.array([0, 0, 1, 2, 3])
    )

    assert child.tolist() == [3, 3, -1, -1, 2]
    assert sorted(island.loads(island.repair(child))) == [6, 9, 10]


def test_migration_copies_each_elite_to_next_island(spark):
    rows = [
        (0, island, rank, None, [island, rank])
        for island in range(3)
        for rank in range(2)
    ]
    packings = corpus.table(
        spark,
        rows,
        "shard long, island int, rank int, sizes array<long>, bins array<int>",
    )
    migrants = migrate(packings, islands=3).exceptAll(packings)
    assert_rows_equal(
        migrants.select("island", "bins"), [(1, [0, 0]), (2, [1, 0]), (0, [2, 0])]
    )


def test_genetic_search_uses_fewer_sequences_than_best_fit_decreasing(spark):
    lengths = np.random.default_rng(1).integers(250, 500, 300)
    (best_fit,) = Island(lengths, 1000, np.random.default_rng(0)).founders(1)
    packed = pack_pieces(
        corpus.table(spark, zip(lengths.tolist()), "length long"), 1000
    )

    assert packed.count() == 300
    assert validate_and_count_sequences(packed, 1000) <= best_fit.max() + 1 - 5


@pytest.mark.parametrize("length", [0, 11, None])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(PySparkException, match="between 1 and 10"):
        pack_pieces(corpus.table(spark, [(length,)], "length long"), 10)


def test_empty_input(spark):
    assert pack_pieces(tokenize_into_pieces(make_documents_df(spark, []))).isEmpty()


def test_query_matches_reference_on_sample_data(spark, sample_dir, plain_ids):
    rows = collect_rows(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id", "text"
    )
    expected = [
        (doc_id, piece, start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for doc_id, text in rows
        for piece, start, ids in reference_chunks([*plain_ids(text), 0], 2048)
    ]
    packed = packed_pieces(spark, sample_dir)

    assert_rows_equal(packed.drop("sequence_id", "offset"), expected)
    assert (
        validate_and_count_sequences(packed, 2048)
        <= math.ceil(sum(row[3] for row in expected) / 2048) + 1
    )
