"""Distributed averaging of model weights that tasks trained from the same initial values."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from marketlayers.llm.frames import materialize_and_clean_shuffle
from marketlayers.llm.words import as_list, slice_by_offsets

WEIGHT_BLOCKS_SCHEMA = "block long, examples long, weights binary"

_BLOCK_BYTES = 1024


def to_weight_blocks(weights: np.ndarray, num_examples: int) -> pa.RecordBatch:
    """Split one task's float32 `weights` into small blocks that can be averaged in parallel."""
    offsets = np.append(np.arange(0, weights.nbytes, _BLOCK_BYTES), weights.nbytes)
    blocks = slice_by_offsets(weights.tobytes(), offsets).cast(pa.binary())
    block_ids = np.arange(len(blocks))
    return pa.record_batch(
        {
            "block": block_ids,
            "examples": np.full_like(block_ids, num_examples),
            "weights": blocks,
        }
    )


def _average_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    counts: dict[int, int] = {}
    for batch in batches:
        for block, num_examples, weights in zip(*map(as_list, batch.columns)):
            scaled_weights = num_examples * np.frombuffer(weights, np.float32).astype(
                np.float64
            )
            sums[block] = sums.get(block, 0) + scaled_weights
            counts[block] = counts.get(block, 0) + num_examples
    if sums:
        means = [
            (sums[block] / counts[block]).astype(np.float32).tobytes() for block in sums
        ]
        yield pa.record_batch({"block": list(sums), "weights": means})


def average_weights(blocks: DataFrame, default: np.ndarray) -> np.ndarray:
    """Average the blocks from `to_weight_blocks`, weighted by example count.

    Only the averaged model is collected to the driver. Return `default` if there are no blocks.
    """
    means = blocks.repartition("block").mapInArrow(
        _average_blocks, "block long, weights binary"
    )
    chunks = as_list(
        materialize_and_clean_shuffle(means, "weights")
        .toArrow()
        .sort_by("block")["weights"]
    )
    return np.frombuffer(b"".join(chunks), np.float32) if chunks else default
