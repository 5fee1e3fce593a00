"""Toxicity scoring with a chain of linear classifiers, one per category.

Each link's features are the text's words and word stems plus the probabilities from all previous
links (Read et al., "Classifier Chains for Multi-label Classification", 2009). Training uses
out-of-fold probabilities, so their weights reflect how well they generalize to unseen text.

Spark counts features over a bounded sample and selects those predictive of a category. Only the
selected features' values are collected to the driver for fitting. Scoring is a single pass with no
shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    inline,
    lit,
    log,
    lower,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from marketlayers.llm import frames
from marketlayers.llm.features import FEATURE_CHUNK_BYTES, HashedFeatures
from marketlayers.llm.frames import iter_text_chunks
from marketlayers.llm.words import (
    NOT_ALPHANUMERIC,
    ODD_MULTIPLIER,
    HashSet,
    lengths_to_offsets,
)

# English seed words used to assign categories to texts already labelled toxic.
CATEGORY_SEEDS = {
    "insult": (
        "clown",
        "dumb",
        "fool",
        "idiot",
        "imbecile",
        "jerk",
        "loser",
        "moron",
        "stupid",
    ),
    "contempt": (
        "disgusting",
        "filth",
        "pathetic",
        "scum",
        "trash",
        "vermin",
        "worthless",
    ),
    "threat": ("hurt", "kill", "murder", "shoot", "stab", "strangle"),
}

_FEATURES = HashedFeatures(
    NOT_ALPHANUMERIC, lower=True, lengths=(4, 5, 6, 7, 8), bits=31, stems_only=True
)
_FIT_PASSES, _STEPS_PER_PASS = 7, 80
_L1_PENALTY = 0.2
_L2_PENALTY = 0.002


def _extract_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return log-scaled counts, only weakly length-normalized so long texts do not dilute abuse."""
    rows, features, counts = _FEATURES.count(texts)
    lengths = np.bincount(rows, counts, len(texts))
    return rows, features, np.log1p(counts) / (1 + lengths[rows] / 1000) ** 0.25


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


@dataclass
class _CooMatrix:
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def transposed_times(self, errors: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, self.values * errors[self.rows], self.shape[1])

    def only(self, columns: np.ndarray) -> _CooMatrix:
        mask = np.isin(self.columns, columns)
        return _CooMatrix(
            self.rows[mask], self.columns[mask], self.values[mask], self.shape
        )

    def with_column(self, values: np.ndarray) -> _CooMatrix:
        n_rows, n_cols = self.shape
        return _CooMatrix(
            np.append(self.rows, np.arange(n_rows)),
            np.append(self.columns, np.full(n_rows, n_cols)),
            np.append(self.values, values),
            (n_rows, n_cols + 1),
        )


@dataclass
class ChainLink:
    """A logistic regression model. The last weights apply to the previous links' probabilities."""

    weights: np.ndarray
    bias: float

    def predict(self, inputs: _CooMatrix) -> np.ndarray:
        return _sigmoid(inputs.times(self.weights) + self.bias)


def _loss_gradient(
    inputs: _CooMatrix, labels: np.ndarray, used: np.ndarray, params: np.ndarray
) -> np.ndarray:
    """Return the gradient of the regularized loss at `params` (the weights, then the bias)."""
    errors = used * (ChainLink(params[:-1], params[-1]).predict(inputs) - labels)
    penalties = _L1_PENALTY + _L2_PENALTY * params[:-1]
    return np.append(inputs.transposed_times(errors) + penalties, errors.sum())


def _run_gradient_descent(
    inputs: _CooMatrix, labels: np.ndarray, used: np.ndarray, params: np.ndarray
) -> np.ndarray:
    """Run accelerated projected gradient descent starting from `params`."""
    row_sums = used * (inputs.times(np.ones(inputs.shape[1])) + 1) / 4
    curvature = (
        np.append(inputs.transposed_times(row_sums), row_sums.sum()) + _L2_PENALTY
    )
    lookahead = params
    for step in range(_STEPS_PER_PASS):
        updated = (
            lookahead - _loss_gradient(inputs, labels, used, lookahead) / curvature
        )
        updated[:-1] = np.maximum(updated[:-1], 0)
        params, lookahead = updated, updated + step / (step + 3) * (updated - params)
    return params


def _fit_link(inputs: _CooMatrix, labels: np.ndarray, used: np.ndarray) -> ChainLink:
    """Fit an elastic-net logistic regression on the rows selected by the `used` mask.

    Weights are non-negative, so padding a text with benign words cannot offset abusive ones. Most
    weights stay zero, so each pass optimizes only the active set and the best-ranked candidates.
    """
    prior = np.log((labels[used].sum() + 0.1) / ((1 - labels[used]).sum() + 1))
    params = np.append(np.zeros(inputs.shape[1]), prior)
    feature_scales = np.sqrt(inputs.transposed_times(used) + 1)
    for _ in range(_FIT_PASSES if labels[used].any() else 0):
        active_set = np.flatnonzero(params[:-1])
        candidates = np.argsort(
            _loss_gradient(inputs, labels, used, params)[:-1] / feature_scales,
            kind="stable",
        )
        working_set = np.append(active_set, candidates[: max(len(active_set), 32)])
        params = _run_gradient_descent(inputs.only(working_set), labels, used, params)
    return ChainLink(params[:-1], float(params[-1]))


@dataclass
class ToxicityChain:
    """A classifier chain with one link per category over shared, sorted, hashed `features`."""

    categories: tuple[str, ...]
    features: np.ndarray
    links: list[ChainLink]

    def inputs(self, texts: list[bytes]) -> _CooMatrix:
        rows, features, values = _extract_features(texts)
        vocabulary = HashSet(self.features.view(np.uint64) * ODD_MULTIPLIER)
        entries, columns = vocabulary.find(features.view(np.uint64) * ODD_MULTIPLIER)
        return _CooMatrix(
            rows[entries], columns, values[entries], (len(texts), len(self.features))
        )

    def predict(self, texts: list[bytes]) -> pa.Array:
        inputs, probabilities = self.inputs(texts), []
        for link in self.links:
            probabilities.append(link.predict(inputs))
            inputs = inputs.with_column(probabilities[-1])
        return pa.StructArray.from_arrays(probabilities, self.categories)

    def probabilities(self) -> Column:
        """Return a struct column with each category's probability for `text`."""
        schema = ", ".join(f"`{name}` double" for name in self.categories)
        return frames.map_texts(self.predict, schema, FEATURE_CHUNK_BYTES)


def _select_top_features(
    examples: DataFrame, count: int, folds: int, most: int
) -> pa.Table:
    """Select up to `most` features per `category` and held-out fold, by log-likelihood ratio.

    The extra fold index `folds` holds out no examples.
    """

    def list_features(texts: list[bytes]) -> pa.Array:
        rows, features, _ = _FEATURES.count(texts)
        offsets = lengths_to_offsets(np.bincount(rows, minlength=len(texts)))
        return pa.ListArray.from_arrays(offsets, features)

    label_counts = array(
        *(
            struct(
                lit(category).alias("category"),
                lit(fold).alias("without"),
                count_if(col("fold") != fold).alias("texts"),
                count_if((col("fold") != fold) & col(f"is_{category}")).alias("hits"),
            )
            for category in range(count)
            for fold in range(folds + 1)
        )
    ).alias("tallies")
    flags = [
        (col("labels")[category] > 0).alias(f"is_{category}")
        for category in range(count)
    ]
    examples = examples.select("text", "fold", *flags)
    totals = examples.agg(label_counts).first().tallies
    base_rates = lit([(total.hits + 0.5) / (total.texts + 1) for total in totals])
    base_rate = base_rates[col("category") * (folds + 1) + col("without")]

    featurized = examples.withColumn(
        "own", frames.map_texts(list_features, "array<long>", FEATURE_CHUNK_BYTES)
    )
    feature_counts = (
        featurized.withColumn("feature", explode("own"))
        .groupBy("feature")
        .agg(label_counts)
    )
    positives = col("hits")
    negatives = col("texts") - col("hits")
    positive_rate = (positives + base_rate) / (col("texts") + 1)
    llr = positives * log(positive_rate / base_rate) + negatives * log(
        (1 - positive_rate) / (1 - base_rate)
    )
    rank = row_number().over(
        Window.partitionBy("category", "without").orderBy(-llr, "feature")
    )
    candidates = feature_counts.select("feature", inline("tallies")).filter(
        (positives > 1) & (positive_rate > 2 * base_rate)
    )
    top_features = candidates.withColumn("rank", rank).filter(col("rank") <= most)
    return top_features.select("category", "without", "feature").toArrow()


def _collect_inputs(
    examples: DataFrame, chain: ToxicityChain
) -> tuple[_CooMatrix, np.ndarray, np.ndarray]:
    """Collect the examples' feature matrix, labels and fold ids to the driver."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in iter_text_chunks(batches, FEATURE_CHUNK_BYTES):
            inputs = chain.inputs(texts)
            offsets = lengths_to_offsets(np.bincount(inputs.rows, minlength=len(texts)))
            columns = pa.ListArray.from_arrays(offsets, inputs.columns)
            values = pa.ListArray.from_arrays(offsets, inputs.values.astype(np.float32))
            rows = rows.select(["order", "fold", "labels"])
            yield rows.append_column("columns", columns).append_column("values", values)

    schema = "order long, fold long, labels array<int>, columns array<int>, values array<float>"
    table = examples.mapInArrow(extract, schema).toArrow().sort_by("order")
    columns, values, labels = (
        table[name].combine_chunks() for name in ("columns", "values", "labels")
    )
    inputs = _CooMatrix(
        pc.list_parent_indices(columns).to_numpy(),
        columns.flatten().to_numpy().astype(np.int64),
        values.flatten().to_numpy(),
        (len(table), len(chain.features)),
    )
    labels = labels.flatten().to_numpy().reshape(len(table), len(chain.categories))
    return inputs, (labels > 0).astype(float), table["fold"].to_numpy()


def train_chain(
    examples: DataFrame,
    categories: Sequence[str],
    folds: int = 3,
    features_per_link: int = 500,
) -> ToxicityChain:
    """Fit a chain on a bounded sample of `text` and `labels` (a 0 or 1 per category, in order).

    Use `frames.sample_labelled_texts` to draw the sample. A category with no positive examples,
    including every category of an empty sample, gets a low constant probability.
    """
    sort_key = xxhash64("text")
    examples = examples.withColumns(
        {"order": sort_key, "fold": pmod(sort_key, lit(folds))}
    )
    top_features = _select_top_features(
        examples, len(categories), folds, features_per_link
    )
    features, columns = np.unique(
        top_features["feature"].to_numpy(), return_inverse=True
    )
    category_ids = top_features["category"].to_numpy()
    held_out_folds = top_features["without"].to_numpy()
    chain = ToxicityChain(tuple(categories), features, [])
    inputs, labels, fold_ids = _collect_inputs(examples, chain)

    for category in range(len(categories)):
        previous_link_cols = len(features) + np.arange(category)
        out_of_fold = np.zeros(len(fold_ids))
        for fold in range(folds + 1):
            feature_cols = columns[
                (category_ids == category) & (held_out_folds == fold)
            ]
            link = _fit_link(
                inputs.only(np.append(feature_cols, previous_link_cols)),
                labels[:, category],
                fold_ids != fold,
            )
            out_of_fold = np.where(fold_ids == fold, link.predict(inputs), out_of_fold)
        chain.links.append(link)
        inputs = inputs.with_column(out_of_fold)
    return chain


def train_on_toxic_flag(
    docs: DataFrame,
    labels: DataFrame,
    seeds: Mapping[str, Sequence[str]] = CATEGORY_SEEDS,
    max_rows: int = 20_000,
) -> ToxicityChain:
    """Train a chain on at most `max_rows` documents that have only a binary `toxic` label.

    A toxic example is also labelled with each category for which it contains a seed word. Those
    categories come first in the chain and `toxic` last. Seeds are used only to derive labels, not
    for scoring.
    """
    sample = frames.sample_labelled_texts(docs, labels, ["toxic"], max_rows)
    toxic_label = col("labels")[0]
    patterns = (
        rf"\b(?:{'|'.join(map(re.escape, words))})\b" for words in seeds.values()
    )
    category_labels = [
        when((toxic_label > 0) & lower("text").rlike(p), 1).otherwise(0)
        for p in patterns
    ]
    return train_chain(
        sample.withColumn("labels", array(*category_labels, toxic_label)),
        [*seeds, "toxic"],
    )


def score_toxicity(
    docs: DataFrame, chain: ToxicityChain, threshold: float = 0.5
) -> DataFrame:
    """Return each row's `doc_id`, `toxic` flag, `score` and `p_<category>` probabilities.

    `score` is the last category's probability, and `toxic` is `score >= threshold`. Scores depend
    only on the text, so null ids and duplicate rows are scored like any other. A text with no words
    gets the chain's minimum probabilities.
    """
    scored = docs.select("doc_id", chain.probabilities().alias("chain"))
    score = col("chain")[chain.categories[-1]]
    probability_cols = (
        col("chain")[name].alias(f"p_{name}") for name in chain.categories
    )
    return scored.select(
        "doc_id",
        (score >= threshold).alias("toxic"),
        score.alias("score"),
        *probability_cols,
    )


def drop_toxic(
    docs: DataFrame, chain: ToxicityChain, threshold: float = 0.5
) -> DataFrame:
    """Drop the rows that `score_toxicity` would flag as toxic, leaving the rest unchanged."""
    return docs.filter(chain.probabilities()[chain.categories[-1]] < threshold)
