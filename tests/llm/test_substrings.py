"""Tests for substring deduplication against a brute-force index of all word windows."""

from __future__ import annotations

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from marketlayers.llm import substrings
from marketlayers.llm.definitions import REPEATED_PASSAGES_SQL
from marketlayers.llm.queries import repeated_passages
from marketlayers.llm.substrings import remove_repeated_passages
from marketlayers.llm.words import WHITE_SPACE, HashSet, TokenizedTexts, window_hashes
from tests.comparing import assert_rows_equal, assert_tables_equal, collect_rows
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, random_text, words_of


def brute_force_deduplicate(rows, window):
    def get_windows(doc_id, words):
        starts = range(len(words) - window + 1) if doc_id is not None else ()
        return [(start, tuple(words[start : start + window])) for start in starts]

    min_ids = {}
    for doc_id, text in rows:
        for _, key in get_windows(doc_id, words_of(text)):
            min_ids[key] = min(min_ids.get(key, doc_id), doc_id)
    for doc_id, text in rows:
        words = words_of(text)
        duplicate_starts = [
            start for start, key in get_windows(doc_id, words) if min_ids[key] < doc_id
        ]
        removed_indices = {
            start + offset for start in duplicate_starts for offset in range(window)
        }
        yield doc_id, len(words), len(removed_indices), [
            w for i, w in enumerate(words) if i not in removed_indices
        ]


def assert_matches_brute_force(spark, rows, window=50, **options):
    result = remove_repeated_passages(make_documents_df(spark, rows), window, **options)
    actual = collect_rows(
        result.select("doc_id", "repeats.n_words", "repeats.n_removed", "text")
    )
    actual = [(*fields, words_of(text)) for *fields, text in actual]
    assert sorted(actual, key=repr) == sorted(
        brute_force_deduplicate(rows, window), key=repr
    )


def generate_overlapping_texts():
    rng = Random(7)
    shared_words = random_text(rng, 400).split()
    for _ in range(60):
        start = rng.randrange(300)
        length = rng.choice([49, 50, 51, 99])
        passage = "  ".join(shared_words[start : start + length])
        yield f"{random_text(rng, 20)}\n{passage}\t{random_text(rng, 9)}"
    yield from [" ".join(shared_words)] * 5
    yield from ("la " * count for count in (49, 300, 50, 700))
    yield from (" ".join(rng.choices("01", k=200)) for _ in range(10))
    yield " ".join(shared_words).upper()


@pytest.mark.parametrize("frequent_from", [3, 10**6])
def test_overlapping_passages_and_edge_cases(spark, any_size, frequent_from):
    texts = [*generate_overlapping_texts(), *EDGE_CASE_TEXTS * 2]
    rows = list(zip(Random(1).sample(range(-50, 500), len(texts)), texts))
    rows += [
        rows[3],
        rows[62],
        (None, texts[61]),
        (rows[0][0], texts[61]),
        (2**63 - 1, texts[5]),
    ]
    assert_matches_brute_force(spark, rows, frequent_from=frequent_from)


@pytest.mark.parametrize("window", [1, 4, 13])
def test_custom_window_sizes(spark, window):
    assert_matches_brute_force(
        spark,
        list(enumerate([*generate_overlapping_texts(), *EDGE_CASE_TEXTS * 2])),
        window,
    )


def test_removes_duplicate_passage_at_end_of_long_text(spark):
    suffix = random_text(Random(2), 50)
    rows = [(1, suffix), (2, f"{random_text(Random(3), 500_000)} {suffix}")]
    result = remove_repeated_passages(make_documents_df(spark, rows))
    assert_rows_equal(
        result.select("repeats.n_words", "repeats.n_removed"), [(50, 0), (500_050, 50)]
    )


def test_preserves_remaining_text_and_other_columns(spark):
    rows = [(1, " a b\tc "), (2, "x\n\na  b c\ny z "), (3, None), (4, "a b c")]
    result = remove_repeated_passages(
        corpus.with_conflicting_columns(make_documents_df(spark, rows)), window=3
    )

    assert_rows_equal(
        result.select("doc_id", "text"), [rows[0], (2, "x\n\ny z "), (3, None), (4, "")]
    )
    corpus.assert_conflicting_columns_preserved(result)


def test_long_duplicate_passage_is_reported_as_one_span(spark):
    passage = random_text(Random(5), 400)
    result = remove_repeated_passages(
        make_documents_df(spark, [(1, passage), (2, f"A {passage} B {passage}")])
    )
    assert_rows_equal(
        result.selectExpr("doc_id", "inline(repeats.spans)"),
        [(2, 1, 401), (2, 402, 802)],
    )


def test_boilerplate_does_not_cause_bucket_skew():
    rng = Random(4)
    line = random_text(rng, 30)
    passage = random_text(rng, 120)
    texts = [
        f"{random_text(rng, 60)} {line} {random_text(rng, 60)} {passage}"
        for _ in range(300)
    ]
    frequent_hashes = window_hashes(
        TokenizedTexts([f"{line} {passage}".encode()], WHITE_SPACE).hashes(), 6
    )
    batch = pa.record_batch(
        {"doc_id": range(300), "text": texts, "text_hash": range(300)}
    )

    def get_max_bucket_size(frequent_hashes):
        super_kmers = pa.concat_batches(
            substrings._SuperKmerSplitter(50, HashSet(frequent_hashes))([batch])
        )
        return np.unique(super_kmers["minimiser"], return_counts=True)[1].max()

    assert (
        get_max_bucket_size(frequent_hashes)
        < 30
        < 300
        <= get_max_bucket_size(frequent_hashes[:0])
    )


def test_empty_input(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark, sample_dir):
    expected = corpus.run_corpus_sql(REPEATED_PASSAGES_SQL, sample_dir)
    assert any(expected["n_removed"].to_pylist())
    assert_tables_equal(repeated_passages(spark, sample_dir), expected)
