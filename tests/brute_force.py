"""Brute-force reference implementations of algorithms that cannot be expressed in SQL."""

from __future__ import annotations

import itertools
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pytest

from marketlayers.definitions import build_standalone_sql
from tests.comparing import run_sql


def smallest_reachable(edges: Sequence[tuple]) -> dict[str, str]:
    """Map each node in `edges` to the smallest node in its connected component."""
    labels = {node: node for edge in edges for node in edge[:2]}
    while any(labels[a] != labels[b] for a, b, *_ in edges):
        for a, b, *_ in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def forest(sorted_edges: Sequence[tuple]) -> list[tuple]:
    """Build a spanning forest with Kruskal's algorithm from edges sorted best first."""
    forest_edges, components = [], {}
    for edge in sorted_edges:
        if components.get(edge[0], edge[0]) != components.get(edge[1], edge[1]):
            forest_edges.append(edge)
            components = smallest_reachable(forest_edges)
    return forest_edges


def find_similar_pairs(
    ids: Sequence[str], vectors: np.ndarray, threshold: float
) -> dict:
    """Return the cosine similarity of each pair of unit vectors at or above `threshold`."""
    similarities = vectors @ vectors.T
    return {
        tuple(sorted((ids[a], ids[b]))): similarities[a, b]
        for a, b in itertools.combinations(range(len(ids)), 2)
        if similarities[a, b] >= threshold
    }


def validate_and_find_missed_pairs(
    actual_rows: Sequence[tuple], expected_pairs: dict
) -> set:
    """Assert that actual pairs are unique and match the expected similarities; return missed pairs."""
    actual_pairs = {(a, b): similarity for a, b, similarity in actual_rows}
    assert len(actual_pairs) == len(actual_rows)
    assert actual_pairs == pytest.approx(
        {pair: expected_pairs[pair] for pair in actual_pairs}, rel=1e-9
    )
    return expected_pairs.keys() - actual_pairs.keys()


def load_return_vectors(data_dir: str) -> pd.DataFrame:
    """Load an L2-normalized row per coin with at least 20 daily returns, with one column per day."""
    statement = """
        FROM daily_returns
        WINDOW coin AS (PARTITION BY id)
        QUALIFY count(*) OVER coin >= 20 AND max(abs(log_return)) OVER coin > 0
    """
    returns = run_sql(build_standalone_sql(statement), data_dir).to_pandas()
    matrix = returns.pivot(index="id", columns="day", values="log_return").fillna(0.0)
    return matrix.div(np.linalg.norm(matrix, axis=1), axis=0)


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    """Return the probability that a positive row scores above a negative one, counting ties as half."""
    differences = np.subtract.outer(
        scores[labels].to_numpy(), scores[~labels].to_numpy()
    )
    return (np.sign(differences).mean() + 1) / 2
