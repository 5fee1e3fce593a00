"""Gradient-boosted trees for binary classification, trained by aggregation and scored as a Column.

Features are binned by quantile, and rows with identical bins are aggregated into one row. Each tree
level takes one `groupBy` over the binned rows, which sums the gradients and Hessians of the
logistic loss per leaf, feature and bin (Chen and Guestrin, 2016). Only these fixed-size histograms
are collected to the driver.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    exp,
    lit,
    percentile_approx,
    posexplode,
    when,
)

from marketlayers.llm.frames import materialize_and_clean_shuffle

_L2_PENALTY = 1.0
_MIN_SPLIT_GAIN = 1e-3


@dataclass
class Tree:
    """A regression tree. Node `n` has children `2n` and `2n + 1`; values <= its cut go left."""

    cuts: dict[int, tuple[str, float]] = field(default_factory=dict)
    values: dict[int, float] = field(default_factory=lambda: {1: 0.0})

    def descend(self, leaf_outputs: dict[int, float], node: int = 1) -> Column:
        if node not in self.cuts:
            return lit(leaf_outputs[node])
        feature, threshold = self.cuts[node]
        left = self.descend(leaf_outputs, 2 * node)
        right = self.descend(leaf_outputs, 2 * node + 1)
        return when(col(feature) <= threshold, left).otherwise(right)

    def value(self) -> Column:
        return self.descend(self.values)

    def leaf(self) -> Column:
        return self.descend({node: node for node in self.values})


def _sigmoid(margin: Column) -> Column:
    return 1 / (1 + exp(-margin))


@dataclass
class BoostedTrees:
    prior: float
    trees: list[Tree]

    def probability(self) -> Column:
        """Return the positive-class probability. Null feature values go to the right child."""
        return _sigmoid(sum((tree.value() for tree in self.trees), lit(self.prior)))


def _bin_examples(
    examples: DataFrame, features: Sequence[str], label_col: str, num_bins: int
) -> DataFrame:
    """Round each feature up to its next quantile and count `rows` and `positives` per group."""
    fractions = [i / num_bins for i in range(1, num_bins)]
    values = [col(name).cast("double") for name in features]
    quantiles = examples.agg(
        *(percentile_approx(value, fractions) for value in values)
    ).first()

    def bucketize(value: Column, edges: list[float] | None) -> Column:
        cases = (when(value <= edge, edge) for edge in sorted(set(edges or ())))
        return coalesce(*cases, lit(math.inf))

    keys = [
        key.alias(name)
        for key, name in zip(map(bucketize, values, quantiles), features)
    ]
    counts = count("*").alias("rows"), count_if(col(label_col)).alias("positives")
    return materialize_and_clean_shuffle(examples.groupBy(*keys).agg(*counts), "cells")


def _compute_histograms(
    binned_df: DataFrame, features: Sequence[str], margin: Column, tree: Tree
) -> list[Row]:
    probability = col("chance")
    scored_df = binned_df.select(
        "*", _sigmoid(margin).alias("chance"), tree.leaf().alias("node")
    )
    histograms_df = (
        scored_df.select("*", posexplode(array(*features)).alias("feature", "value"))
        .groupBy("node", "feature", "value")
        .agg(
            F.sum(col("rows") * probability - col("positives")).alias("slope"),
            F.sum(col("rows") * probability * (1 - probability)).alias("curvature"),
        )
    )
    return sorted(histograms_df.collect())


def _split_leaves(
    tree: Tree, histograms: list[Row], features: Sequence[str], rate: float
) -> bool:
    """Split each leaf with enough gain and return whether any split. Ties keep the first split."""

    def leaf_weight(bins: list[Row]) -> float:
        return -sum(row.slope for row in bins) / (
            sum(row.curvature for row in bins) + _L2_PENALTY
        )

    def leaf_score(bins: list[Row]) -> float:
        return -leaf_weight(bins) * sum(row.slope for row in bins)

    best_gains: dict[int, float] = {}
    for (node, feature_idx), rows in itertools.groupby(histograms, lambda row: row[:2]):
        bins = list(rows)
        tree.values[node] = rate * leaf_weight(bins)
        for split_idx in range(1, len(bins)):
            left, right = bins[:split_idx], bins[split_idx:]
            gain = leaf_score(left) + leaf_score(right) - leaf_score(bins)
            # The tolerance stops floating-point error in the sums from breaking ties.
            if gain > best_gains.get(node, _MIN_SPLIT_GAIN) * (1 + 1e-9):
                best_gains[node], tree.cuts[node] = gain, (
                    features[feature_idx],
                    left[-1].value,
                )
                tree.values |= {
                    2 * node: rate * leaf_weight(left),
                    2 * node + 1: rate * leaf_weight(right),
                }
    return bool(best_gains)


def train_boosted_trees(
    examples: DataFrame,
    features: Sequence[str],
    label_col: str,
    trees: int = 10,
    depth: int = 3,
    rate: float = 0.5,
    num_bins: int = 32,
) -> BoostedTrees:
    """Fit on all `examples` with a non-null boolean label. With none, the model predicts 0.5."""
    binned_df = _bin_examples(
        examples.filter(col(label_col).isNotNull()), features, label_col, num_bins
    )
    total, positives = (
        n or 0 for n in binned_df.agg(F.sum("rows"), F.sum("positives")).first()
    )
    model = BoostedTrees(math.log((positives + 1) / (total - positives + 1)), [])
    margin = lit(model.prior)
    for _ in range(trees):
        tree = Tree()
        for _ in range(depth):
            if not _split_leaves(
                tree,
                _compute_histograms(binned_df, features, margin, tree),
                features,
                rate,
            ):
                break
        if not tree.cuts:
            break
        model.trees.append(tree)
        margin += tree.value()
    return model
