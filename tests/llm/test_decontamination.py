"""Tests for benchmark decontamination, checked against a brute-force n-gram search."""

from __future__ import annotations

import re
from random import Random
from unittest import mock

import numpy as np
import pytest

from marketlayers.llm import decontamination
from marketlayers.llm.decontamination import (
    MAX_INDEX_BYTES,
    extract_benchmark_ngrams,
    drop_contaminated,
    find_contamination,
    remove_contaminated_spans,
)
from marketlayers.llm.definitions import BENCHMARK_OVERLAP_SQL
from marketlayers.llm.queries import benchmark_overlap
from marketlayers.llm.words import TokenizedTexts
from tests.comparing import assert_rows_equal, assert_tables_equal
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    make_documents_df,
    random_text,
)


def items(spark, rows):
    return corpus.table(spark, rows, "item_id long, text string")


def brute_force_decontaminate(rows, benchmark):
    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))

    ngrams = [
        (item_id, words[start : start + 10])
        for item_id, text in benchmark
        if (words := tokenize(text))
        for start in range(max(len(words) - 9, 1))
    ]
    for doc_id, text in rows:
        words, matched_positions, matched_item_ids = tokenize(text), set(), set()
        for item_id, ngram in ngrams:
            for start in range(len(words)):
                if words[start : start + len(ngram)] == ngram:
                    matched_positions.update(range(start, start + len(ngram)))
                    matched_item_ids.add(item_id)
        yield doc_id, len(words), len(matched_positions), sorted(
            map(str, matched_item_ids - {None})
        )


@pytest.mark.parametrize("index_bytes", [MAX_INDEX_BYTES, 2500])
def test_finds_full_and_partial_matches_in_edge_case_rows(spark, any_size, index_bytes):
    rng = Random(5)
    long_item, other_item, null_id_item = (
        random_text(rng, count).split() for count in (30, 12, 10)
    )
    benchmark = [
        (9, " ".join(long_item)),
        (10, " ".join(long_item[5:20])),
        (11, " ".join(other_item)),
    ]
    benchmark += [
        (12, "two, words"),
        (13, "?!"),
        (14, None),
        (None, " ".join(null_id_item)),
        benchmark[0],
    ]
    texts = [
        *(
            f"{random_text(rng, 5)} {' '.join(long_item[start : start + length])}"
            for start in (0, 7, 20)
            for length in (9, 10, 15)
        ),
        ",\n".join(other_item).encode().upper().decode()
        + " and again: "
        + "_".join(other_item),
        " ".join(other_item[:6]),
        " ".join(other_item[6:]),
        " ".join(null_id_item),
        *EDGE_CASE_TEXTS,
    ]
    rows = [*enumerate(texts), (None, texts[2]), (2, texts[2]), (2, texts[9])]

    result_df = find_contamination(
        make_documents_df(spark, rows), items(spark, benchmark), 10, index_bytes
    )
    metrics_df = result_df.select("doc_id", "contamination.*").drop("spans")
    assert_rows_equal(metrics_df, list(brute_force_decontaminate(rows, benchmark)))


def test_hash_collisions_do_not_cause_false_matches(spark):
    ngrams = extract_benchmark_ngrams(items(spark, [(1, "red fox"), (2, "blue jay")]))
    with mock.patch.object(
        TokenizedTexts, "hashes", lambda tokens: np.zeros(len(tokens.starts), np.uint64)
    ):
        (result,) = (
            decontamination._BenchmarkIndex(ngrams)
            .scan([b"a red jay or a blue jay"])
            .to_pylist()
        )
    assert result == {
        "n_words": 7,
        "spans": [{"start": 5, "end": 7}],
        "item_ids": ["2"],
    }


def test_removes_contaminated_spans_or_documents(spark):
    long_text = random_text(Random(6), 500_000)
    rows = [
        (1, "Keep this: RED, fox! And this."),
        (2, "A red hen."),
        (3, None),
        (4, f"{long_text} red fox"),
    ]
    docs_df = corpus.with_conflicting_columns(make_documents_df(spark, rows))
    benchmark_df = items(spark, [(1, "red fox")])
    spans_removed_df = remove_contaminated_spans(docs_df, benchmark_df)
    filtered_df = drop_contaminated(docs_df, benchmark_df)

    assert spans_removed_df.columns == filtered_df.columns == docs_df.columns
    assert_rows_equal(
        spans_removed_df.select("doc_id", "text"),
        [(1, "Keep this: And this."), *rows[1:3], (4, f"{long_text} ")],
    )
    assert_rows_equal(filtered_df.select("doc_id", "text"), rows[1:3])
    corpus.assert_conflicting_columns_preserved(spans_removed_df)


def test_handles_empty_corpus_or_benchmark(spark):
    assert drop_contaminated(
        make_documents_df(spark, []), items(spark, [(1, "a")])
    ).isEmpty()
    assert (
        drop_contaminated(
            make_documents_df(spark, [(1, "a")]), items(spark, [])
        ).count()
        == 1
    )


def test_query_matches_reference_sql_without_shuffle(spark, sample_dir):
    expected = corpus.run_corpus_sql(BENCHMARK_OVERLAP_SQL, sample_dir)
    overlap_df = benchmark_overlap(spark, sample_dir)

    assert any(
        expected["contaminated"].to_pylist()
    ) and "Exchange" not in corpus.get_physical_plan(overlap_df)
    assert_tables_equal(overlap_df, expected)
