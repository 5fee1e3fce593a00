"""Approximate cosine similarity self-join using locality-sensitive hashing (LSH).

Each vector is hashed to a bit sketch using random hyperplanes. The Hamming distance between two
sketches is proportional to the angle between their vectors (Charikar, "Similarity Estimation
Techniques from Rounding Algorithms", 2002). A band is a random subset of bits, and two sketches
collide if they match on every bit of any band. Only distinct sketches are shuffled for banding, so
duplicate vectors count once. Vectors are then joined back for sketches that are identical or close
in Hamming distance, and the candidate pairs are filtered by exact similarity.
"""

from __future__ import annotations

import itertools
import math
import operator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    ceil,
    col,
    collect_set,
    count,
    exists,
    explode,
    from_json,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    xxhash64,
)

from marketlayers.functions.vectors import to_matrix, used_positions
from marketlayers.operators.skew import (
    compute_block_count,
    join_totals,
    get_shuffle_partitions,
)
from marketlayers.runtime import staged

_SKETCH_WORD_INDICES = range(8)
_SKETCH_BITS = 64 * len(_SKETCH_WORD_INDICES)
_SEED = 20_260_105

# Skewed buckets are split into tiles of about this many sketches; a task compares two tiles.
TILE_SIZE = 1_000


def _compute_sketches(positions: pa.Array, values: pa.Array) -> pa.Array:
    columns = used_positions(positions)
    # Seed by vector position so that every task generates the same hyperplanes.
    rngs = (np.random.default_rng([_SEED, int(column) % 2**32]) for column in columns)
    planes = np.array([rng.standard_normal(_SKETCH_BITS) for rng in rngs]).reshape(
        -1, _SKETCH_BITS
    )
    words = np.packbits(to_matrix(positions, values, columns) @ planes > 0).view(
        np.int64
    )
    return pa.ListArray.from_arrays(
        np.arange(len(positions) + 1) * len(_SKETCH_WORD_INDICES), words
    )


def _compute_dot_products(
    at_a: pa.Array, a: pa.Array, at_b: pa.Array, b: pa.Array
) -> pa.Array:
    columns = used_positions(at_a)
    return pa.array(
        (to_matrix(at_a, a, columns) * to_matrix(at_b, b, columns)).sum(axis=1)
    )


def plan_bands(
    num_vectors: int, threshold: float, miss_rate: float
) -> tuple[list[list[int]], int]:
    """Return the LSH band bit masks and the maximum Hamming distance for a candidate pair.

    Band width grows with the number of vectors. This slows, but does not stop, the growth of random
    collisions per vector, especially when the vectors point in a similar direction. The band count
    is chosen so that a pair exactly at `threshold` is missed with probability at most `miss_rate`.
    """
    width = max(8, math.ceil(math.log2(num_vectors + 1)) + 1)
    p_diff = math.acos(threshold) / math.pi
    distances = range(_SKETCH_BITS + 1)
    distance_pmf = np.array(
        [
            math.comb(_SKETCH_BITS, d) * p_diff**d * (1 - p_diff) ** (_SKETCH_BITS - d)
            for d in distances
        ]
    )
    p_match = np.array(
        [
            math.comb(_SKETCH_BITS - d, width) / math.comb(_SKETCH_BITS, width)
            for d in distances
        ]
    )
    max_distance = int(np.searchsorted(distance_pmf.cumsum(), 1 - miss_rate / 10))
    p_match[max_distance + 1 :] = 0
    num_bands = next(
        n for n in itertools.count(1) if distance_pmf @ (1 - p_match) ** n <= miss_rate
    )

    rng = np.random.default_rng(_SEED)
    masks = [
        np.packbits(rng.permutation(_SKETCH_BITS) < width).view(np.int64)
        for _ in range(num_bands)
    ]
    return [mask.tolist() for mask in masks], max_distance


def _find_candidate_pairs(
    sketches: DataFrame, masks: list[list[int]], max_distance: int, tile_size: int
) -> DataFrame:
    """Return the distinct colliding sketch pairs within `max_distance`, with the cells of both."""
    all_masks = from_json(lit(str(masks)), "array<array<long>>")
    banded = sketches.select(
        "sketch", "cells", posexplode(all_masks).alias("band", "mask")
    )
    band_bits = (
        col("sketch")[i].bitwiseAND(col("mask")[i]) for i in _SKETCH_WORD_INDICES
    )
    bucketed = banded.select(
        "sketch", "cells", "band", xxhash64(*band_bits).alias("bucket")
    )
    tile_counts = (
        bucketed.groupBy("band", "bucket")
        .count()
        .filter(col("count") > 1)
        .select("band", "bucket", ceil(col("count") / tile_size).alias("tiles"))
    )
    # Force a sort-merge join: Spark underestimates exploded tables and might broadcast them.
    tiled = join_totals(bucketed.hint("merge"), tile_counts, ["band", "bucket"])
    tile_id = pmod(xxhash64("sketch"), col("tiles"))

    def build_join_side(side: str, other_side: str, other_tiles: Column) -> DataFrame:
        return tiled.select(
            "band",
            "bucket",
            tile_id.alias(f"tile_{side}"),
            explode(other_tiles).alias(f"tile_{other_side}"),
            col("sketch").alias(f"sketch_{side}"),
            col("cells").alias(f"cells_{side}"),
        )

    left = build_join_side("a", "b", sequence(tile_id, col("tiles") - 1))
    right = build_join_side("b", "a", sequence(lit(0).cast("long"), tile_id))
    xor_words = [
        col("sketch_a")[i].bitwiseXOR(col("sketch_b")[i]) for i in _SKETCH_WORD_INDICES
    ]
    matches_earlier_band = exists(
        F.slice(all_masks, 1, col("band")),
        lambda mask: reduce(
            operator.and_,
            (xor_words[i].bitwiseAND(mask[i]) == 0 for i in _SKETCH_WORD_INDICES),
        ),
    )
    return (
        left.join(right.hint("merge"), ["band", "bucket", "tile_a", "tile_b"])
        .filter((col("tile_a") < col("tile_b")) | (col("sketch_a") < col("sketch_b")))
        .filter(sum(map(bit_count, xor_words)) <= max_distance)
        .filter(~matches_earlier_band)
        .select("sketch_a", "cells_a", "sketch_b", "cells_b")
    )


def _join_candidate_vectors(sketch_pairs: DataFrame, sketched: DataFrame) -> DataFrame:
    """Join each sketch pair to its vectors, salting the join key with the cell to reduce skew."""
    pairs = (
        sketch_pairs.withColumn("cell_a", explode("cells_a"))
        .repartition(
            get_shuffle_partitions(sketched.sparkSession), "sketch_a", "cell_a"
        )
        .withColumn("cell_b", explode("cells_b"))
    )
    for side in "ab":
        vectors = sketched.toDF(*(f"{name}_{side}" for name in sketched.columns))
        pairs = pairs.join(vectors, [f"sketch_{side}", f"cell_{side}"])
    return pairs.filter(
        (col("sketch_a") != col("sketch_b")) | (col("id_a") < col("id_b"))
    )


def similar_pairs(
    vectors: DataFrame,
    threshold: float,
    miss_rate: float = 0.01,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return pairs `id_a` < `id_b` whose exact cosine `similarity` is at least `threshold`.

    `vectors` holds one sparse unit vector per `id`, in `positions` and `values`. `miss_rate` is
    the false negative rate at the threshold; more similar pairs are missed less often.
    """
    if not (0.5 <= threshold < 1 and 0 < miss_rate < 1):
        raise ValueError(
            "threshold must be from 0.5 to below 1, and miss_rate between 0 and 1"
        )
    sketch = arrow_udf(_compute_sketches, "array<long>")("positions", "values")
    salt = pmod(xxhash64("id"), lit(compute_block_count(vectors.sparkSession)))
    sketched = staged(vectors.withColumns({"sketch": sketch, "cell": salt}), "sketched")
    sketches = sketched.groupBy("sketch").agg(
        collect_set("cell").alias("cells"), count("*").alias("vectors")
    )
    masks, max_distance = plan_bands(sketched.count(), threshold, miss_rate)
    candidate_pairs = _find_candidate_pairs(sketches, masks, max_distance, tile_size)
    same_sketch_pairs = sketches.filter(col("vectors") > 1).select(
        "sketch", "cells", "sketch", "cells"
    )

    # Mark the UDF as non-deterministic so that the filter does not evaluate it a second time.
    cosine = arrow_udf(_compute_dot_products, "double").asNondeterministic()
    return (
        _join_candidate_vectors(candidate_pairs.union(same_sketch_pairs), sketched)
        .select(
            least("id_a", "id_b").alias("id_a"),
            greatest("id_a", "id_b").alias("id_b"),
            cosine("positions_a", "values_a", "positions_b", "values_b").alias(
                "similarity"
            ),
        )
        .filter(col("similarity") >= threshold)
    )
