"""Exact substring deduplication across documents using super-k-mer partitioning.

A window is a fixed number of consecutive words, and its minimiser is the smallest hash among its
word n-grams. Identical windows have the same minimiser, and adjacent windows usually do too. Each
run of windows sharing a minimiser is therefore shuffled to that minimiser's bucket as a single
compressed string, the super-k-mer (Deorowicz et al., "KMC 2", 2015). This shuffles each word about
three times instead of fifty. Within a bucket, windows are sorted by their actual words, so hash
collisions cannot cause false matches.

Boilerplate would skew a few buckets. A first pass therefore finds the most frequent n-grams, which
serve as minimisers only for windows with no alternative. Each task deduplicates those windows
map-side and shuffles the text of only their earliest occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, struct

from marketlayers.llm import frames
from marketlayers.llm.frames import iter_text_chunks
from marketlayers.llm.spans import count_covered_words, remove_spans
from marketlayers.llm.words import (
    WHITE_SPACE,
    HashSet,
    TokenizedTexts,
    as_list,
    distinct,
    concat_ranges,
    run_starts,
    window_hashes,
)

_MINIMISER_WORDS = 6
_MAX_RUN_WINDOWS = 64
_MAX_FREQUENT_RUNS = 200_000
_MAX_CACHED_STRINGS = 100_000
_UINT64_MAX = np.iinfo(np.uint64).max

# Rows with a null `packed` are known duplicates and pass through their bucket without comparison.
_SUPER_KMERS_SCHEMA = (
    "doc_id long, text_hash long, start long, end long, minimiser long, packed binary"
)
_SPANS_SCHEMA = "doc_id long, text_hash long, start long, end long"


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def _find_frequent_runs(texts: DataFrame, width: int, min_count: int) -> np.ndarray:
    """Return the hashes of the most frequent n-grams of `width` words.

    These affect only load balancing, never the result. An n-gram that is frequent in the corpus
    also repeats within some chunks, so only those per-chunk counts are aggregated.
    """

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, chunk in iter_text_chunks(batches):
            ngram_hashes = window_hashes(
                TokenizedTexts(chunk, WHITE_SPACE).hashes(), width
            )
            ngram_hashes, counts = np.unique(
                ngram_hashes.view(np.int64), return_counts=True
            )
            yield pa.record_batch(
                {"run": ngram_hashes[counts > 2], "times": counts[counts > 2]}
            )

    partial_counts = texts.select("text").mapInArrow(
        count_ngrams, "run long, times long"
    )
    totals = partial_counts.groupBy("run").agg(F.sum("times").alias("times"))
    totals = frames.materialize_and_clean_shuffle(
        totals.filter(col("times") >= min_count), "frequent-runs"
    )
    # At most _MAX_FREQUENT_RUNS n-grams can reach this share of the total, which bounds the result.
    is_top = col("times") >= totals.agg(F.sum("times") / _MAX_FREQUENT_RUNS).scalar()
    return totals.filter(is_top).toArrow()["run"].to_numpy().view(np.uint64)


@dataclass
class _SuperKmerSplitter:
    """Splits the documents of one partition into super-k-mers."""

    window: int
    frequent: HashSet

    def minimisers(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's minimiser and whether all its n-grams are frequent, by start word."""
        hashes = words.hashes()
        width = min(_MINIMISER_WORDS, self.window)
        ngram_hashes = window_hashes(hashes, width)
        ngram_hashes[self.frequent.find(ngram_hashes)[0]] = _UINT64_MAX
        min_hashes = _sliding_min(ngram_hashes, self.window - width + 1)
        is_boilerplate = min_hashes == _UINT64_MAX
        if is_boilerplate.any():
            # Longer n-grams distinguish windows that only recombine the same few phrases.
            width = max(width, self.window // 2)
            fallback_hashes = _sliding_min(
                window_hashes(hashes, width), self.window - width + 1
            )
            min_hashes = np.where(is_boilerplate, fallback_hashes, min_hashes)
        return min_hashes.view(np.int64), is_boilerplate

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor(level=1).compress
        min_id_cache: dict[bytes, int] = {}
        for rows, chunk in iter_text_chunks(batches):
            words = TokenizedTexts(chunk, WHITE_SPACE)
            minimisers, is_boilerplate = self.minimisers(words)
            windows = words.window_starts(self.window)
            text_indices = words.owners()[windows]
            run_offsets = run_starts(text_indices, minimisers[windows])
            index_in_run = concat_ranges(
                np.zeros_like(run_offsets), np.diff(run_offsets, append=len(windows))
            )
            split_points = np.flatnonzero(index_in_run % _MAX_RUN_WINDOWS == 0)
            kmer_starts = windows[split_points]
            text_indices = text_indices[split_points]
            lengths = np.diff(split_points, append=len(windows)) + self.window - 1

            super_kmers = as_list(words.phrases(kmer_starts, lengths))
            doc_ids = rows["doc_id"].to_numpy()[text_indices]
            bucket_keys = minimisers[kmer_starts]
            if len(min_id_cache) > _MAX_CACHED_STRINGS:
                min_id_cache.clear()
            boilerplate_rows = np.flatnonzero(is_boilerplate[kmer_starts])
            for row in boilerplate_rows[
                np.argsort(doc_ids[boilerplate_rows], kind="stable")
            ]:
                if min_id_cache.get(super_kmers[row], doc_ids[row]) < doc_ids[row]:
                    super_kmers[row], bucket_keys[row] = None, doc_ids[row]
                else:
                    min_id_cache[super_kmers[row]] = doc_ids[row]

            starts = kmer_starts - words.bounds[text_indices]
            compressed = pa.array(
                [super_kmer and compress(super_kmer) for super_kmer in super_kmers],
                pa.binary(),
            )
            yield pa.record_batch(
                [
                    doc_ids,
                    rows["text_hash"].take(text_indices),
                    starts,
                    starts + lengths,
                    bucket_keys,
                    compressed,
                ],
                ["doc_id", "text_hash", "start", "end", "minimiser", "packed"],
            )


def _find_repeated_windows(
    rows: pa.RecordBatch, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and word offset of each window that also occurs under a smaller id."""
    super_kmers, kmer_indices = distinct(rows["packed"])
    words = TokenizedTexts(
        list(map(zstandard.ZstdDecompressor().decompress, super_kmers)), WHITE_SPACE
    )
    _, word_codes = distinct(words.array())
    starts = words.window_starts(window)
    encoded_windows = np.lib.stride_tricks.sliding_window_view(word_codes, window)[
        starts
    ]
    window_id_by_start = np.zeros(len(word_codes), np.int64)
    window_id_by_start[starts] = np.unique(
        encoded_windows.view(f"S{4 * window}").ravel(), return_inverse=True
    )[1]

    window_counts = words.counts[kmer_indices] - window + 1
    row_indices = np.repeat(np.arange(len(rows)), window_counts)
    offsets = concat_ranges(np.zeros_like(window_counts), window_counts)
    window_ids = window_id_by_start[words.bounds[kmer_indices][row_indices] + offsets]
    doc_ids = rows["doc_id"].to_numpy()[row_indices]
    min_doc_ids = np.full(len(starts), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, window_ids, doc_ids)
    is_repeated = doc_ids > min_doc_ids[window_ids]
    return row_indices[is_repeated], offsets[is_repeated]


def _find_repeats_in_buckets(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield the repeated spans in batches of super-k-mers sorted by minimiser.

    A bucket may continue into the next batch. Only rows that still contain a first occurrence are
    carried over, so memory stays bounded regardless of the number of duplicates.
    """
    carryover: list[pa.RecordBatch] = []
    for batch in batches:
        yield batch.filter(batch["packed"].is_null()).drop_columns(
            ["minimiser", "packed"]
        )
        rows = pa.concat_batches([*carryover, batch.filter(batch["packed"].is_valid())])
        if not len(rows):
            continue
        doc_ids = rows["doc_id"].to_numpy()
        bucket_starts = run_starts(rows["minimiser"].to_numpy())
        has_multiple_docs = np.minimum.reduceat(
            doc_ids, bucket_starts
        ) < np.maximum.reduceat(doc_ids, bucket_starts)
        candidates = np.flatnonzero(
            np.repeat(has_multiple_docs, np.diff(bucket_starts, append=len(rows)))
        )
        first_occurrences = (
            pc.subtract(rows["end"], rows["start"]).to_numpy() - window + 1
        )
        if len(candidates):
            row_indices, offsets = _find_repeated_windows(rows.take(candidates), window)
            first_occurrences[candidates] -= np.bincount(
                row_indices, minlength=len(candidates)
            )
            run_offsets = run_starts(row_indices, offsets - np.arange(len(offsets)))
            matches = rows.take(candidates[row_indices[run_offsets]])
            starts = matches["start"].to_numpy() + offsets[run_offsets]
            ends = starts + np.diff(run_offsets, append=len(row_indices)) + window - 1
            yield pa.record_batch(
                [matches["doc_id"], matches["text_hash"], starts, ends],
                ["doc_id", "text_hash", "start", "end"],
            )
        carryover = [
            rows[bucket_starts[-1] :].filter(first_occurrences[bucket_starts[-1] :] > 0)
        ]


def find_repeated_spans(
    docs: DataFrame, window: int = 50, frequent_from: int = 50
) -> DataFrame:
    """Return `doc_id`, `text_hash`, `start` and `end` of word spans seen in an earlier document.

    The spans cover exactly the windows whose words, split on ASCII whitespace and not normalized,
    also occur in a document with a smaller id. Spans may overlap or be duplicated. An n-gram seen
    at least `frequent_from` times is treated as boilerplate, which affects only load balancing.
    """
    texts = frames.select_id_and_text(docs).filter(col("doc_id").isNotNull())
    frequent_ngrams = frames.broadcast_by_value(
        docs.sparkSession,
        HashSet(
            _find_frequent_runs(texts, min(_MINIMISER_WORDS, window), frequent_from)
        ),
    )
    super_kmers = texts.withColumn("text_hash", frames.text_hash()).mapInArrow(
        lambda batches: _SuperKmerSplitter(window, frequent_ngrams.value)(batches),
        _SUPER_KMERS_SCHEMA,
    )
    buckets = super_kmers.repartition("minimiser").sortWithinPartitions("minimiser")
    return buckets.mapInArrow(
        lambda batches: _find_repeats_in_buckets(batches, window), _SPANS_SCHEMA
    )


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, frequent_from: int = 50, result: str = "repeats"
) -> DataFrame:
    """Remove from `text` the spans that `find_repeated_spans` finds in the original `docs`.

    The column named by `result` holds the text's `n_words`, `n_removed` and disjoint `spans`. No
    rows are dropped. Texts with no repeated spans, including nulls and texts shorter than a window,
    are unchanged. Repeats within a document, or between rows sharing an id, are ignored. Rows with
    a null id have no ordering, so they are neither modified nor matched against.
    """
    spans = frames.materialize_and_clean_shuffle(
        find_repeated_spans(docs, window, frequent_from), "repeated-spans"
    )
    spans_by_doc = spans.groupBy("doc_id", "text_hash").agg(
        collect_set(struct("start", "end")).alias("spans")
    )
    match_col, removal_col = (
        frames.unique_column_name(docs, f"{result}_{name}") for name in ("found", "cut")
    )
    join_keys = {"doc_id": col("doc_id"), "text_hash": frames.text_hash()}
    joined = frames.left_join_as_struct(
        docs, frames.broadcast_if_small(spans_by_doc, spans), match_col, **join_keys
    )
    report = struct(
        col(removal_col).n_words.alias("n_words"),
        count_covered_words(col(removal_col).spans).alias("n_removed"),
        col(removal_col).spans.alias("spans"),
    )
    return (
        joined.withColumn(removal_col, remove_spans(col(match_col).spans, WHITE_SPACE))
        .withColumns({"text": coalesce(col(removal_col).rest, "text"), result: report})
        .drop(match_col, removal_col)
    )
