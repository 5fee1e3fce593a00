"""Tests for the toxicity classifier chain on held-out texts. Toxic examples are synthetic."""

from __future__ import annotations

from random import Random
from unittest import mock

import numpy as np
import pytest
from pyspark.sql.functions import col

from marketlayers.llm import toxicity
from marketlayers.llm.frames import sample_labelled_texts, read_table
from marketlayers.llm.queries import toxicity_scores
from marketlayers.llm.toxicity import (
    drop_toxic,
    score_toxicity,
    train_chain,
    train_on_toxic_flag,
)
from tests.comparing import assert_rows_equal, collect_rows
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    random_toxic_text,
    make_documents_df,
    random_text,
)

EXAMPLES_SCHEMA = "text string, labels array<int>"


def generate_examples(seed, count):
    """Yield texts with insult, threat and toxic labels. Threat words share only a stem."""
    rng = Random(seed)
    for _ in range(count):
        has_insult = rng.random() < 0.15
        has_threat = rng.random() < 0.15
        toxic_words = [rng.choice(["idiot", "Moron!"])] * has_insult + [
            f"zork{random_text(rng, 1)}"
        ] * has_threat
        text = random_toxic_text(rng, rng.randint(10, 200), *toxic_words)
        yield text, [int(has_insult), int(has_threat), int(has_insult or has_threat)]


@pytest.fixture(scope="module")
def chain(spark):
    return train_chain(
        corpus.table(spark, generate_examples(1, 600), EXAMPLES_SCHEMA),
        ["insult", "threat", "toxic"],
    )


def test_detects_every_category_in_held_out_texts(chain):
    texts, labels = zip(*generate_examples(2, 500))
    predicted = chain.predict([text.encode() for text in texts])
    for category, expected in zip(chain.categories, np.transpose(labels)):
        assert (
            np.mean((predicted.field(category).to_numpy() >= 0.5) == expected) >= 0.99
        )


def test_last_classifier_uses_earlier_predictions(chain):
    assert all(chain.links[-1].weights[-2:] > 0.5)


def test_later_classifiers_train_on_out_of_fold_probabilities(spark):
    rng = Random(3)
    noise = [(random_text(rng, 150), [int(rng.random() < 0.2)] * 2) for _ in range(300)]
    with mock.patch.object(
        toxicity, "_fit_link", side_effect=toxicity._fit_link
    ) as fit_spy:
        chain = train_chain(
            corpus.table(spark, noise, EXAMPLES_SCHEMA), ["first", "second"]
        )

    def compute_class_separation(probabilities, labels):
        return probabilities[labels == 1].mean() - probabilities[labels == 0].mean()

    # The first classifier overfits the random labels, which must not leak into the second's inputs.
    in_sample_scores = (
        chain.predict([text.encode() for text, _ in noise]).field("first").to_numpy()
    )
    inputs, labels, _ = fit_spy.call_args.args
    assert (
        compute_class_separation(
            in_sample_scores, np.array([targets[0] for _, targets in noise])
        )
        > 0.5
    )
    assert (
        compute_class_separation(
            inputs.values[inputs.columns == len(chain.features)], labels
        )
        < 0.1
    )


def test_scores_edge_cases_and_drops_only_toxic_rows(spark, any_size, chain):
    rng = Random(4)
    long_text = random_text(rng, 500_000)
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "da ba"),
        (1, ""),
        (20, long_text),
    ]
    toxic_rows = [
        (1, "idiot, you moron"),
        (None, "IDIOT moron"),
        (21, long_text + " you idiot" * 3000),
    ]
    docs = corpus.with_conflicting_columns(
        make_documents_df(spark, clean_rows + toxic_rows)
    )

    expected = [(row[0], row in toxic_rows) for row in clean_rows + toxic_rows]
    assert_rows_equal(score_toxicity(docs, chain).select("doc_id", "toxic"), expected)
    filtered_docs = drop_toxic(docs, chain)
    assert filtered_docs.columns == docs.columns
    assert_rows_equal(filtered_docs.select("doc_id", "text"), clean_rows)


def test_labelled_sample_is_bounded_and_deduplicated(spark):
    docs = make_documents_df(
        spark,
        [(1, "a"), (1, "a"), (2, "a"), (3, None), (4, "b"), (None, "c"), (5, "d")],
    )
    label_rows = [(1, 0), (2, 0), (2, 1), (3, 0), (4, None), (None, 1), (5, 1), (6, 1)]
    labels = corpus.table(spark, label_rows, "doc_id long, toxic int")

    assert_rows_equal(
        sample_labelled_texts(docs, labels, ["toxic"], 9),
        [("a", [1]), ("", [0]), ("d", [1])],
    )
    assert sample_labelled_texts(docs, labels, ["toxic"], 1).count() == 1


@pytest.mark.parametrize("given", [[], [(1, 0)]])
def test_predicts_non_toxic_without_positive_examples(spark, given):
    docs = make_documents_df(spark, [(1, "idiot")])
    chain = train_on_toxic_flag(
        docs, corpus.table(spark, given, "doc_id long, toxic int")
    )

    assert collect_rows(score_toxicity(docs, chain), "toxic") == [(False,)]
    assert drop_toxic(make_documents_df(spark, []), chain).isEmpty()


def test_held_out_false_positive_rate_and_recall_on_larger_sample(spark, sample_dir):
    docs, labels = (
        read_table(spark, f"{sample_dir}/../sf0.1", t) for t in ("documents", "labels")
    )
    held_out = col("doc_id") % 4 == 0
    scores = score_toxicity(
        docs.filter(held_out), train_on_toxic_flag(docs, labels.filter(~held_out))
    )
    predictions = scores.select(
        "doc_id", col("toxic").cast("int").alias("called")
    ).join(labels, "doc_id")

    positive_rates = dict(collect_rows(predictions.groupBy("toxic").avg("called")))
    assert positive_rates[0] < 0.01 and positive_rates[1] > 0.93


def test_query_scores_every_document_without_a_shuffle(spark, sample_dir):
    scores = toxicity_scores(spark, sample_dir)
    assert "Exchange" not in corpus.get_physical_plan(scores)
    assert (
        scores.filter("score BETWEEN 0 AND 1").count()
        == read_table(spark, sample_dir, "documents").count()
    )
