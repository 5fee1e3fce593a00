"""Bin packing of tokenized documents into as few training sequences as possible.

A document is split only if it exceeds the sequence capacity. Full-length pieces become sequences of
their own, and shorter pieces are hash-partitioned into shards of bounded size. Each shard is packed
by an island-model genetic algorithm, with one Spark group per island. Between epochs, a shuffle
migrates each island's best packing to the next island. Underfilled sequences from all shards are
then pooled and repacked once.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    arrays_zip,
    col,
    collect_list,
    concat,
    explode,
    first,
    inline,
    lit,
    make_valid_utf8,
    min_by,
    monotonically_increasing_id,
    pmod,
    raise_error,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from marketlayers.llm import frames
from marketlayers.llm.bin_evolution import Island
from marketlayers.llm.frames import iter_text_chunks
from marketlayers.llm.tokenizing import Encoder
from marketlayers.llm.words import lengths_to_offsets, concat_ranges, slice_by_offsets
from marketlayers.operators.skew import get_shuffle_partitions

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_PACKINGS_SCHEMA = (
    "shard long, island int, rank int, sizes array<long>, bins array<int>"
)


@dataclass(frozen=True)
class EvolutionConfig:
    """Genetic algorithm settings. The search cost is proportional to the number of pieces."""

    shard_pieces: int = 8192
    islands: int = 3
    population: int = 4
    epochs: int = 2
    generations: int = 20
    seed: int = 0


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = 2048,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize each row, append `eos_id` and split the result into pieces of `capacity` tokens.

    Only a document's first piece may be shorter. Returns `doc_id`, `piece` (zero-based), `start`
    (token offset in the document), `length` and `ids` (little-endian uint32). An empty text yields
    just `eos_id`. Null ids and duplicate rows are processed normally. The tokenizer is loaded on the
    driver and broadcast; it defaults to `byte_bpe_50k.json` in the `TOKENIZER_DIR` directory.
    """
    path = Path(
        tokenizer_path or Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    # Broadcast as bytes so that each task's encoder and word cache are freed when the task ends.
    pickled_encoder = cloudpickle.dumps(Encoder(path.read_text(encoding="utf-8")))
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(pickled_encoder)

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for rows, texts in iter_text_chunks(batches):
            encoder = encoder or cloudpickle.loads(broadcast_encoder.value)
            ids, offsets = encoder.encode(texts)
            doc_lengths = np.diff(offsets) + 1
            n_pieces = -(-doc_lengths // capacity)
            doc_indices = np.repeat(np.arange(len(texts)), n_pieces)
            piece_indices = concat_ranges(0 * n_pieces, n_pieces)
            ends = doc_lengths[doc_indices] - capacity * (
                n_pieces[doc_indices] - 1 - piece_indices
            )
            starts = np.maximum(ends - capacity, 0)
            piece_tokens = slice_by_offsets(
                np.insert(ids, offsets[1:], eos_id),
                4 * lengths_to_offsets(ends - starts),
            )
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"].take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": starts,
                    "length": ends - starts,
                    "ids": piece_tokens.cast(pa.binary()),
                }
            )

    texts = frames.select_id_and_text(docs).withColumn("text", make_valid_utf8("text"))
    return texts.mapInArrow(tokenize_partition, _PIECES_SCHEMA)


def _evolve_island(
    table: pa.Table, capacity: int, config: EvolutionConfig, epoch: int
) -> pa.Table:
    """Run one epoch on one island. Fixed seeds and row order make task retries deterministic."""
    table = table.sort_by("rank")
    shard_id = table["shard"][0].as_py()
    island_id = table["island"][0].as_py()
    sizes = table["sizes"].drop_null()[0].values.to_numpy()
    rng = np.random.default_rng([config.seed, shard_id, island_id, epoch])
    island = Island(sizes, capacity, rng)
    packings = [bins.values.to_numpy() for bins in table["bins"].drop_null()]
    packings = island.evolve(
        packings or island.founders(config.population),
        config.population,
        config.generations,
    )
    n_packings = len(packings)
    return pa.table(
        {
            "shard": np.full(n_packings, shard_id),
            "island": np.full(n_packings, island_id, np.int32),
            "rank": np.arange(n_packings, dtype=np.int32),
            "sizes": pa.array(
                [sizes] + [None] * (n_packings - 1), pa.list_(pa.int64())
            ),
            "bins": pa.array(packings, pa.list_(pa.int32())),
        }
    )


def _run_epoch(
    packings: DataFrame, capacity: int, config: EvolutionConfig, epoch: int
) -> DataFrame:
    def evolve_group(table: pa.Table) -> pa.Table:
        return _evolve_island(table, capacity, config, epoch)

    # Islands are small but compute-heavy, so AQE must not coalesce their partitions.
    repartitioned = packings.repartition(
        get_shuffle_partitions(packings.sparkSession), "shard", "island"
    )
    return repartitioned.groupBy("shard", "island").applyInArrow(
        evolve_group, _PACKINGS_SCHEMA
    )


def migrate(packings: DataFrame, islands: int) -> DataFrame:
    """Keep all packings and copy each island's best to the next island in its shard's ring."""
    source = struct("island", "rank")
    neighbor = struct(
        ((col("island") + 1) % islands).alias("island"), lit(-1).alias("rank")
    )
    destinations = when(col("rank") == 0, array(source, neighbor)).otherwise(
        array(source)
    )
    return packings.select("shard", inline(destinations), "sizes", "bins")


def _pack_shards(
    items: DataFrame, n_shards: int, capacity: int, config: EvolutionConfig
) -> DataFrame:
    """Pack each shard and return `serial`, `length`, `sequence_id`, `offset` and bin `load` per item."""
    shard = pmod(xxhash64("serial"), lit(n_shards)).alias("shard")
    members = sort_array(collect_list(struct("length", "serial"))).alias("members")
    shards = frames.materialize_and_clean_shuffle(
        items.groupBy(shard).agg(members), "shards"
    )

    packings = shards.select(
        "shard",
        explode(sequence(lit(0), lit(config.islands - 1))).alias("island"),
        lit(0).alias("rank"),
        col("members.length").alias("sizes"),
        lit(None).cast("array<int>").alias("bins"),
    )
    for epoch in range(config.epochs):
        population = migrate(packings, config.islands) if epoch else packings
        packings = _run_epoch(population, capacity, config, epoch)

    fewest_bins = min_by("bins", struct(array_max("bins"), "island")).alias("bins")
    best_packings = packings.filter(col("rank") == 0).groupBy("shard").agg(fewest_bins)
    assignments = shards.join(best_packings, "shard").select(
        "shard", inline(arrays_zip("members", "bins"))
    )
    bin_window = Window.partitionBy("shard", "bins").orderBy("members.serial")
    unbounded_window = bin_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    placement = assignments.select(
        "members.serial",
        "members.length",
        first("members.serial").over(bin_window).alias("sequence_id"),
        (F.sum("members.length").over(bin_window) - col("members.length")).alias(
            "offset"
        ),
        F.sum("members.length").over(unbounded_window).alias("load"),
    )
    return frames.materialize_and_clean_shuffle(placement, "placement")


def _compute_placement(
    items: DataFrame, capacity: int, config: EvolutionConfig
) -> DataFrame:
    def get_shard_count(df: DataFrame) -> int:
        return max(math.ceil(df.count() / config.shard_pieces), 1)

    n_shards = get_shard_count(items)
    placement = _pack_shards(items, n_shards, capacity, config)
    if n_shards == 1:
        return placement
    is_underfilled = col("load") < 0.99 * capacity
    items_to_repack = placement.filter(is_underfilled).select("serial", "length")
    repacked = _pack_shards(
        items_to_repack, get_shard_count(items_to_repack), capacity, config
    )
    is_first_in_bin = col("offset") == 0
    if (
        repacked.filter(is_first_in_bin).count()
        >= placement.filter(is_underfilled & is_first_in_bin).count()
    ):
        return placement
    return placement.filter(~is_underfilled).union(repacked)


def pack_pieces(
    pieces: DataFrame, capacity: int = 2048, config: EvolutionConfig = EvolutionConfig()
) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset`, filling sequences contiguously from 0.

    Every row, including duplicates, is assigned exactly once and must have a `length` between 1 and
    `capacity`. Pieces of equal length are interchangeable, so which pieces share a sequence depends
    on the input partitioning.
    """
    serial_col = frames.unique_column_name(pieces, "serial")
    placement_col = frames.unique_column_name(pieces, "place")
    length = col("length")
    length_error = raise_error(f"a piece's length is not between 1 and {capacity}")
    row_id = when(length.between(1, capacity), monotonically_increasing_id()).otherwise(
        length_error
    )
    numbered = frames.materialize_and_clean_shuffle(
        pieces.withColumn(serial_col, row_id), "pieces"
    )

    full_pieces = numbered.filter(length == capacity).withColumns(
        {"sequence_id": col(serial_col), "offset": lit(0).cast("long")}
    )
    short_pieces = numbered.filter(length < capacity)
    items = short_pieces.select(
        col(serial_col).alias("serial"), length.cast("long").alias("length")
    )
    placement = _compute_placement(items, capacity, config).select(
        "serial", "sequence_id", "offset"
    )
    assigned = frames.left_join_as_struct(
        short_pieces,
        frames.broadcast_if_small(placement),
        placement_col,
        serial=col(serial_col),
    )
    assigned = assigned.withColumns(
        {name: col(placement_col)[name] for name in ("sequence_id", "offset")}
    )
    return full_pieces.union(assigned.drop(placement_col)).drop(serial_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its `ids` and the ordered `doc_ids` and `lengths` of its pieces."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    ids = aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x))
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces.alias("parts"))
    return sequences.select(
        "sequence_id",
        ids.alias("ids"),
        col("parts.doc_id").alias("doc_ids"),
        col("parts.length").alias("lengths"),
    )
