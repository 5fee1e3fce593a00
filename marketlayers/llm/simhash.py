"""Near-duplicate detection using SimHash fingerprints and pigeonhole blocking.

If 64 bits are split into `d + 3` blocks, two fingerprints within Hamming distance `d` match on at
least three blocks (Manku et al., "Detecting Near-Duplicates for Web Crawling", 2007). Fingerprints
are therefore bucketed by every combination of three blocks, and the distance is verified within
each bucket. At distance 3 the blocking keys have about 32 bits, which keeps random collisions rare
even across billions of fingerprints.

Fingerprints are deduplicated before comparison. Buckets skewed by near-duplicates are split
recursively in the same way, using the bits that vary within the bucket. Splitting loses no edges,
and each task emits only a spanning forest of the verified edges.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_and,
    bit_or,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    isnull,
    lit,
    shiftleft,
    struct,
)

from marketlayers.llm import frames
from marketlayers.llm.words import (
    WHITE_SPACE,
    TokenizedTexts,
    as_list,
    lengths_to_offsets,
    concat_ranges,
)
from marketlayers.operators.graph import connected_components

_SEED = 42
_KEY_BLOCKS = 3
_VERIFY_BATCH_SIZE = 2**20


def _compute_fingerprints(texts: list[bytes], shingle: int) -> pa.Array:
    words = TokenizedTexts(texts, WHITE_SPACE, lower=True)
    widths = np.minimum(words.counts, shingle)
    shingle_counts = np.where(widths > 0, words.counts - widths + 1, 0)
    shingles = as_list(
        words.phrases(
            concat_ranges(words.bounds[:-1], shingle_counts),
            np.repeat(widths, shingle_counts),
        )
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, itertools.repeat(_SEED)), "<u8"
    )
    bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
    bit_counts = [
        text_bits.sum(axis=0, dtype=np.int32)
        for text_bits in np.split(bits, lengths_to_offsets(shingle_counts)[1:-1])
    ]
    majority = np.array(bit_counts) > shingle_counts[:, None] // 2
    return pa.array(
        np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
    )


def simhash(shingle: int = 3) -> Column:
    """Return the SimHash fingerprint of `text` as a signed 64-bit integer.

    The text is split on ASCII whitespace and A-Z are lowercased. A bit is set if it is set in the
    XXH64 hash of more than half of the shingles, counting duplicates, so a tie gives 0. A text with
    fewer than `shingle` words is a single shingle, and a text with no words has fingerprint 0.
    """
    return frames.map_texts(lambda texts: _compute_fingerprints(texts, shingle), "long")


def block_masks(max_distance: int) -> list[int]:
    """Return signed bit masks; fingerprints within `max_distance` match under at least one."""
    num_blocks = max_distance + _KEY_BLOCKS
    blocks = [
        sum(1 << bit for bit in range(first_bit, 64, num_blocks))
        for first_bit in range(num_blocks)
    ]
    masks = map(sum, itertools.combinations(blocks, _KEY_BLOCKS))
    return np.array(list(masks), np.uint64).view(np.int64).tolist()


def _refine_masks(max_distance: int) -> Column:
    """Return `max_distance + 1` masks, each extending `mask` by one block of the `varying` bits."""
    bits = array(*(shiftleft(lit(1).cast("long"), bit) for bit in range(64)))
    varying_bits = F.filter(bits, lambda bit: bit.bitwiseAND(col("varying")) != 0)

    def extend_mask(block_index: int) -> Column:
        block = F.filter(
            varying_bits, lambda _, index: index % (max_distance + 1) == block_index
        )
        return aggregate(block, col("mask"), lambda mask, bit: mask.bitwiseOR(bit))

    return array(*map(extend_mask, range(max_distance + 1)))


def _buckets(
    fingerprints: DataFrame, max_distance: int, max_bucket: int
) -> Iterator[DataFrame]:
    """Yield DataFrames of `mask`, `key` and `fingerprint` with 2 to `max_bucket` rows per bucket.

    Each split adds a fraction of a bucket's varying bits to its key, so a few iterations suffice.
    """
    bucket_cols = ["mask", "key"]
    fingerprint = col("fingerprint")
    masks = array(*(lit(mask).cast("long") for mask in block_masks(max_distance)))
    members = fingerprints.select(fingerprint, explode(masks).alias("mask"))
    while True:
        members = members.withColumn("key", fingerprint.bitwiseAND(col("mask")))
        varying_bits = bit_or(fingerprint).bitwiseXOR(bit_and(fingerprint))
        bucket_stats = members.groupBy(bucket_cols).agg(
            count("*").alias("size"), varying_bits.alias("varying")
        )
        candidate_buckets = frames.materialize_and_clean_shuffle(
            bucket_stats.filter(col("size") > 1), "shared-blocks"
        )
        joined = members.join(frames.broadcast_if_small(candidate_buckets), bucket_cols)
        is_oversized = col("size") > max_bucket
        yield joined.filter(~is_oversized).select(*bucket_cols, fingerprint)
        if candidate_buckets.filter(is_oversized).isEmpty():
            return
        refined_mask = explode(_refine_masks(max_distance)).alias("mask")
        members = frames.materialize_and_clean_shuffle(
            joined.filter(is_oversized).select(fingerprint, refined_mask).distinct(),
            "finer-blocks",
        )


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union each `left`/`right` pair and return the smallest node in every node's component."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _build_spanning_forest(buckets: pa.ListArray, max_distance: int) -> pa.RecordBatch:
    """Return the edges of a spanning forest over the same-bucket pairs within `max_distance`."""
    members = buckets.flatten().to_numpy()
    sizes = buckets.value_lengths().to_numpy()
    fingerprints, nodes = np.unique(members, return_inverse=True)
    roots = np.arange(len(fingerprints))
    pair_counts = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(members)) - 1
    batch_bounds = (
        np.flatnonzero(np.diff(np.cumsum(pair_counts) // _VERIFY_BATCH_SIZE)) + 1
    )
    for indices in np.split(np.arange(len(members)), batch_bounds):
        left = np.repeat(indices, pair_counts[indices])
        right = concat_ranges(indices + 1, pair_counts[indices])
        is_match = (
            np.bitwise_count((members[left] ^ members[right]).view(np.uint64))
            <= max_distance
        )
        roots = _union_components(roots, nodes[left[is_match]], nodes[right[is_match]])
    has_parent = roots != np.arange(len(fingerprints))
    return pa.record_batch(
        {"id_a": fingerprints[has_parent], "id_b": fingerprints[roots[has_parent]]}
    )


def find_fingerprint_components(
    fingerprints: DataFrame, max_distance: int = 3, max_bucket: int = 2048
) -> DataFrame:
    """Map each `fingerprint` to the `root` of its connected component, omitting the roots.

    `fingerprints` must be distinct. Buckets larger than `max_bucket` are split before verification.
    """
    if max_bucket < 2**max_distance:
        raise ValueError(f"max_bucket must be at least {2**max_distance}")
    members = reduce(DataFrame.union, _buckets(fingerprints, max_distance, max_bucket))
    buckets = members.groupBy("mask", "key").agg(
        collect_list("fingerprint").alias("members")
    )
    edges = buckets.select("members").mapInArrow(
        lambda batches: (
            _build_spanning_forest(batch["members"], max_distance) for batch in batches
        ),
        "id_a long, id_b long",
    )
    # A task's spanning forest depends on its row order, so materialize it before shuffling.
    return connected_components(
        frames.materialize_and_clean_shuffle(edges, "links")
    ).toDF("fingerprint", "root")


def find_near_duplicate_groups(
    docs: DataFrame, shingle: int = 3, max_distance: int = 3, max_bucket: int = 2048
) -> DataFrame:
    """Return each row's `doc_id`, `text_hash`, SimHash `fingerprint` and near-duplicate group.

    A group is a connected component of rows whose fingerprints differ by at most `max_distance`
    bits per edge. Texts with no words are matched like any other. `component_id` is the group's
    smallest id, or null if all its ids are null. `group_size` is its row count, including
    duplicates. `is_first` flags the row with that id, with ties broken by the smallest `text_hash`,
    and any exact duplicates of that row.
    """
    fingerprints = frames.select_id_and_text(docs).select(
        "doc_id",
        frames.text_hash().alias("text_hash"),
        simhash(shingle).alias("fingerprint"),
    )
    fingerprints = frames.materialize_and_clean_shuffle(fingerprints, "fingerprints")
    distinct_fingerprints = frames.materialize_and_clean_shuffle(
        fingerprints.select("fingerprint").distinct(), "different-fingerprints"
    )
    components = frames.materialize_and_clean_shuffle(
        find_fingerprint_components(distinct_fingerprints, max_distance, max_bucket),
        "classes",
    )
    rows = fingerprints.join(
        frames.broadcast_if_small(components), "fingerprint", "left"
    )
    sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", "text_hash")
    rows = rows.withColumns({"root": coalesce("root", "fingerprint"), "rank": sort_key})
    groups = rows.groupBy("root").agg(
        F.min("rank").alias("first"), count("*").alias("size")
    )
    groups = frames.materialize_and_clean_shuffle(
        groups.filter(col("size") > 1), "groups"
    )
    min_sort_key = coalesce("first", "rank")
    return rows.join(frames.broadcast_if_small(groups), "root", "left").select(
        "doc_id",
        "text_hash",
        "fingerprint",
        min_sort_key.doc_id.alias("component_id"),
        coalesce("size", lit(1)).alias("group_size"),
        (min_sort_key == col("rank")).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep only the first row of each group from `find_near_duplicate_groups`, unchanged.

    If several rows share that row's id and text, an arbitrary one of them is kept.
    """
    grouped = find_near_duplicate_groups(docs, shingle, max_distance).filter(
        col("group_size") > 1
    )
    duplicates = grouped.groupBy("doc_id", "text_hash", "is_first").count()
    duplicates = frames.materialize_and_clean_shuffle(
        duplicates.filter(~col("is_first") | (col("count") > 1)), "duplicates"
    )
    duplicate_col = frames.unique_column_name(docs, "fate")
    join_keys = {"doc_id": col("doc_id"), "text_hash": frames.text_hash()}
    joined = frames.left_join_as_struct(
        docs, frames.broadcast_if_small(duplicates), duplicate_col, **join_keys
    )
    deduplicated = joined.filter(isnull(duplicate_col))
    if not duplicates.filter("is_first").isEmpty():
        deduplicated = deduplicated.union(
            joined.filter(col(duplicate_col).is_first).dropDuplicates([duplicate_col])
        )
    return deduplicated.drop(duplicate_col)
