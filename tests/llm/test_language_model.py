"""Tests for the language model, using a token-by-token reference and held-out texts."""

from __future__ import annotations

import math
import zlib
from collections import Counter
from random import Random

import numpy as np
import pytest

from marketlayers.llm.gru import END_SYMBOL, Network, NetworkShape
from marketlayers.llm.language_model import score_documents, train_language_model
from marketlayers.llm.queries import language_model_scores
from tests.comparing import assert_rows_equal, collect_rows
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    make_documents_df,
    random_text,
    words_of,
)

SMALL_SHAPE = NetworkShape(hidden=4, classes=3, class_size=5)


def random_network():
    num_weights = len(Network(SMALL_SHAPE).weights)
    return Network(SMALL_SHAPE, np.random.default_rng(0).normal(0, 0.7, num_weights))


def reference_log_probability(network, symbols):
    """Compute the natural log-probability of a text, one symbol at a time."""

    def log_softmax(logits):
        return logits - np.log(np.exp(logits).sum())

    state = np.zeros(network.shape.hidden)
    prev_symbol = END_SYMBOL
    log_prob = 0.0
    for symbol in symbols:
        input_proj = np.split(
            network.entry @ network.embedding[prev_symbol] + network.bias[:, 0], 3
        )
        hidden_proj = np.split(network.loop @ state, 3)
        reset, update = (
            1 / (1 + np.exp(-input_proj[gate] - hidden_proj[gate])) for gate in (0, 1)
        )
        state = update * state + (1 - update) * np.tanh(
            input_proj[2] + reset * hidden_proj[2]
        )
        class_index, member_index = divmod(symbol, network.shape.class_size)
        log_prob += log_softmax(network.to_class @ [*state, 1])[class_index]
        log_prob += log_softmax(network.to_member[class_index] @ [*state, 1])[
            member_index
        ]
        prev_symbol = symbol
    return log_prob


def reference_tokenize(text):
    return [*words_of(ascii_lower(text)), None]


def reference_count_scores(rows, train_rows):
    counts = Counter(
        token for _, text in train_rows for token in reference_tokenize(text)
    )
    total = counts.total()
    for doc_id, text in rows:
        tokens = reference_tokenize(text)
        base_score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        yield doc_id, len(tokens), sum(
            token in counts for token in tokens
        ), total, base_score


def test_gradient_matches_finite_differences():
    network = random_network()
    rng = np.random.default_rng(1)
    window = rng.integers(0, SMALL_SHAPE.symbols, (7, 5))
    state = rng.normal(size=(4, 5))
    _, gradient, _ = network.backpropagate(window[:-1], window[1:], state)

    def compute_loss(delta):
        return Network(SMALL_SHAPE, network.weights + delta).backpropagate(
            window[:-1], window[1:], state
        )[0]

    numerical_gradient = [
        (compute_loss(delta) - compute_loss(-delta)) / 2e-6
        for delta in 1e-6 * np.eye(len(gradient))
    ]
    assert (window[1:-1] == END_SYMBOL).any() and np.allclose(
        gradient, numerical_gradient, atol=1e-6
    )


def test_hidden_state_carries_across_windows():
    network = random_network()
    rng = np.random.default_rng(2)
    lengths = np.array([1, 9000, 2, *rng.integers(1, 12, 1100)])
    sequences = [
        np.append(rng.integers(1, SMALL_SHAPE.symbols, length - 1), END_SYMBOL)
        for length in lengths
    ]

    expected = [reference_log_probability(network, sequence) for sequence in sequences]
    assert np.allclose(
        network.log_likelihoods(np.concatenate(sequences), lengths),
        expected,
        rtol=1e-10,
    )


@pytest.mark.parametrize("common_words", [250_000, 30, 0])
def test_edge_case_scores_match_reference_for_any_broadcast_vocabulary_size(
    spark, common_words
):
    rng = Random(3)
    train_rows = [
        *enumerate([*(random_text(rng, 40) for _ in range(40)), *EDGE_CASE_TEXTS]),
        (None, "ba"),
        (3, "ba"),
    ]
    rows = [
        *train_rows,
        train_rows[0],
        (70, random_text(rng, 30)),
        (71, "unseen words only"),
    ]
    model = train_language_model(
        make_documents_df(spark, train_rows), SMALL_SHAPE, common_words=common_words
    )
    scores_df = score_documents(
        corpus.with_conflicting_columns(make_documents_df(spark, rows)), model
    )
    assert_rows_equal(
        scores_df.drop("score"), list(reference_count_scores(rows, train_rows))
    )

    vocabulary = model.vocabulary.value
    dedicated_symbols = {
        word.decode(): i + 2
        for i, word in enumerate(vocabulary.words.to_pylist()[: vocabulary.own_symbols])
    }

    def encode_word(word):
        return dedicated_symbols.get(word) or vocabulary.endings.get(
            word.encode()[-3:], 1
        )

    counts = Counter(
        word for _, text in train_rows for word in reference_tokenize(text)[:-1]
    )
    smoothed_symbol_counts = Counter()
    for word, count in counts.items():
        smoothed_symbol_counts[encode_word(word)] += count + 1

    def compute_score(words):
        emission_probs = (
            (counts[word] + 1) / (smoothed_symbol_counts[encode_word(word)] + 1)
            for word in words
            if word not in dedicated_symbols
        )
        log_prob = reference_log_probability(
            Network(SMALL_SHAPE, model.weights), [*map(encode_word, words), END_SYMBOL]
        )
        return log_prob / math.log(10) + sum(map(math.log10, emission_probs))

    expected = sorted(compute_score(reference_tokenize(text)[:-1]) for _, text in rows)
    assert np.allclose(
        sorted(value for (value,) in collect_rows(scores_df, "score")),
        expected,
        rtol=1e-5,
    )


def test_model_learns_long_range_dependencies(spark):
    rng = Random(4)

    def make_text(closing_tags):
        tags = rng.choices("ab", k=12)
        return " ".join(f"open{tag} la la la close{closing_tags[tag]}" for tag in tags)

    matched = {"a": "a", "b": "b"}
    mismatched = {"a": "b", "b": "a"}
    train_df = make_documents_df(
        spark, enumerate(make_text(matched) for _ in range(900))
    )
    model = train_language_model(train_df, NetworkShape(16, 4, 4), epochs=2)
    scores_df = score_documents(
        make_documents_df(spark, [(1, make_text(matched)), (2, make_text(mismatched))]),
        model,
    )

    (_, base_score, matched_score), (_, _, mismatched_score) = sorted(
        collect_rows(scores_df, "doc_id", "base_score", "score")
    )
    assert matched_score > base_score / 3 and matched_score > mismatched_score + 10


def test_scores_long_text_without_truncation(spark, any_size):
    rows = [(1, random_text(Random(5), 60_000)), *enumerate(["ba be"] * 30, 2)]
    model = train_language_model(
        make_documents_df(spark, rows), SMALL_SHAPE, averagings=1, common_words=100
    )
    assert_rows_equal(
        score_documents(make_documents_df(spark, rows), model).drop("score"),
        list(reference_count_scores(rows, rows)),
    )


def test_handles_empty_training_or_scoring_input(spark):
    model = train_language_model(
        make_documents_df(spark, []), SMALL_SHAPE, averagings=1
    )
    ((*metrics, score),) = collect_rows(
        score_documents(make_documents_df(spark, [(1, "a b")]), model)
    )

    assert metrics == [1, 3, 0, 0, 0.0] and score == pytest.approx(
        3 * math.log10(0.5), abs=1e-3
    )
    assert score_documents(make_documents_df(spark, []), model).isEmpty()


def test_query_outperforms_unigram_baseline_on_held_out_texts(spark, sample_dir):
    rows = collect_rows(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id", "text"
    )
    train_rows = [row for row in rows if zlib.crc32(str(row[0]).encode()) % 7 != 2]
    scores_df = language_model_scores(spark, sample_dir)

    assert_rows_equal(
        scores_df.drop("held_out", "score"),
        list(reference_count_scores(rows, train_rows)),
    )
    num_improved = scores_df.filter("held_out AND score > base_score").count()
    assert num_improved >= 0.95 * (len(rows) - len(train_rows))
