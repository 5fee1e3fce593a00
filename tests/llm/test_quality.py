"""Tests for the quality classifier on held-out texts. Low-quality examples are synthetic."""

from __future__ import annotations

import zlib
from random import Random

import numpy as np
import pytest

from marketlayers.llm.frames import read_table
from marketlayers.llm.quality import score_quality, train_quality_model
from marketlayers.llm.queries import quality_scores
from tests.comparing import assert_rows_equal, assert_tables_equal, collect_rows
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, random_text

LABELS_SCHEMA = "doc_id long, quality int"
CORRUPTIONS = (str.upper, lambda word: f"{word}$$$", lambda word: " ".join([word] * 12))


def generate_examples(seed, count):
    rng = Random(seed)
    for _ in range(count):
        text = random_text(rng, rng.randint(8, 60))
        is_clean = rng.random() < 0.7
        yield (
            text if is_clean else " ".join(map(rng.choice(CORRUPTIONS), text.split()))
        ), int(is_clean)


def train_model(spark, count, tasks=3):
    texts, labels = zip(*generate_examples(1, count))
    docs = make_documents_df(spark, enumerate(texts), tasks)
    return train_quality_model(
        docs, corpus.table(spark, enumerate(labels), LABELS_SCHEMA)
    )


@pytest.fixture(scope="module")
def model(spark):
    """Train a model on enough examples to span several shards."""
    return train_model(spark, 5200)


def test_detects_low_quality_in_held_out_texts(model):
    texts, labels = zip(*generate_examples(2, 1000))
    assert (
        np.mean((model.predict([text.encode() for text in texts]) >= 0.5) == labels)
        >= 0.99
    )


def test_model_is_independent_of_partitioning(spark, model):
    assert np.allclose(
        train_model(spark, 5200, tasks=5).weights, model.weights, atol=1e-5
    )


def test_scores_edge_cases_and_long_text_without_truncation(spark, any_size, model):
    clean_prefix = random_text(Random(3), 20_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "one"),
        (None, "one"),
        (20, clean_prefix),
        (21, clean_prefix + " ba$$$" * 400_000),
    ]
    scores = score_quality(
        corpus.with_conflicting_columns(make_documents_df(spark, rows)), model
    )
    actual = collect_rows(scores)

    assert len(actual) == len(rows) and all(0 <= score <= 1 for _, score, _ in actual)
    assert len({score for doc_id, score, _ in actual if doc_id in (0, 1, 2)}) == 1
    assert (
        len({round(score, 12) for doc_id, score, _ in actual if doc_id in (3, None)})
        == 1
    )
    assert {(20, 1), (21, 0)} <= {
        (doc_id, predicted) for doc_id, _, predicted in actual
    }


def test_no_labels_or_no_documents(spark):
    docs = make_documents_df(spark, [(1, "a")])
    model = train_quality_model(
        docs, corpus.table(spark, [(1, None)], LABELS_SCHEMA), passes=1
    )

    assert_rows_equal(score_quality(docs, model), [(1, 0.5, 1)])
    assert score_quality(make_documents_df(spark, []), model).isEmpty()


def test_query_predicts_held_out_labels_without_leakage(spark, sample_dir, tmp_path):
    labels = dict(
        collect_rows(read_table(spark, sample_dir, "labels"), "doc_id", "quality")
    )
    held_out = {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 3 == 1
    }
    scores = quality_scores(spark, sample_dir)
    predictions = dict(collect_rows(scores.filter("held_out"), "doc_id", "predicted"))
    assert (
        np.mean([predictions[doc_id] == labels[doc_id] for doc_id in held_out]) >= 0.97
    )

    flipped_labels = [
        (doc_id, label ^ (doc_id in held_out)) for doc_id, label in labels.items()
    ]
    corpus.table(spark, flipped_labels, LABELS_SCHEMA).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    read_table(spark, sample_dir, "documents").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert_tables_equal(quality_scores(spark, tmp_path), scores)
