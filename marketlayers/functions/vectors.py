"""Convert sparse vectors in Arrow batches to NumPy arrays on executors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def used_positions(indices: pa.ListArray) -> np.ndarray:
    """Return the sorted, distinct indices present in a batch of sparse vectors."""
    return np.unique(indices.flatten().to_numpy())


def to_matrix(
    indices: pa.ListArray, values: pa.ListArray, columns: np.ndarray
) -> np.ndarray:
    """Convert sparse vectors to dense rows over the sorted `columns`, dropping other indices."""
    rows = np.repeat(np.arange(len(indices)), indices.value_lengths().to_numpy())
    flat_indices = indices.flatten().to_numpy()
    mask = np.isin(flat_indices, columns)
    matrix = np.zeros((len(indices), len(columns)))
    matrix[rows[mask], columns.searchsorted(flat_indices[mask])] = (
        values.flatten().to_numpy()[mask]
    )
    return matrix
