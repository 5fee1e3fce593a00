"""Detect benchmark text in training documents and remove the contaminated spans or documents.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased, so matching
ignores ASCII case, punctuation and line breaks. The benchmark n-grams are broadcast as a hash set.
Every corpus n-gram is looked up in it, and matches are compared by text to rule out collisions.
The corpus is not shuffled unless the benchmark needs several broadcasts and has many matches.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    flatten,
    greatest,
    lit,
    octet_length,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from marketlayers.llm import frames
from marketlayers.llm.spans import (
    SPANS_TYPE,
    count_covered_words,
    build_span_lists,
    remove_spans,
)
from marketlayers.llm.words import (
    NOT_ALPHANUMERIC,
    HashSet,
    TokenizedTexts,
    iter_chunks,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
    window_hashes,
)

MAX_INDEX_BYTES = 64 * 2**20

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Overhead per indexed n-gram on top of its text and item id: hash, offsets and hash table slots.
_ENTRY_BYTES = 64


def extract_benchmark_ngrams(benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Return the distinct pairs of `item_id` (as a string) and `phrase`.

    Each phrase is an n-gram of `window` words, or the whole item if it is shorter.
    """
    words = regexp_extract_all(
        frames.ascii_lower(frames.text_or_empty()), lit(_WORD_PATTERN), 0
    )
    items_df = benchmark.select(col("item_id").cast("string"), words.alias("words"))
    starts = sequence(lit(1), greatest(size("words") - window + 1, lit(1)))
    phrases = transform(
        starts, lambda start: concat_ws(" ", F.slice("words", start, window))
    )
    non_empty_df = items_df.filter(size("words") > 0)
    return non_empty_df.select("item_id", explode(phrases).alias("phrase")).distinct()


class _BenchmarkIndex:
    """A hash index of benchmark n-grams and the ids of the items that contain them."""

    def __init__(self, ngrams_df: DataFrame):
        table = (
            ngrams_df.groupBy("phrase")
            .agg(collect_set("item_id").alias("items"))
            .toArrow()
        )
        self.phrases = table["phrase"].combine_chunks().cast(pa.large_binary())
        self.items = table["items"].combine_chunks()
        hashes = np.zeros(len(table), np.uint64)
        self.widths = set()
        for row_slice, chunk in iter_chunks(self.phrases):
            words = TokenizedTexts(chunk, NOT_ALPHANUMERIC)
            word_hashes = words.hashes()
            for width in np.unique(words.counts).tolist():
                idx = np.flatnonzero(words.counts == width)
                hashes[row_slice][idx] = window_hashes(word_hashes, width)[
                    words.bounds[idx]
                ]
                self.widths.add(width)
        self.hashes = HashSet(hashes)

    def occurrences(self, words: TokenizedTexts) -> np.ndarray:
        """Return verified matches as a (3, n) array of start word, width and phrase index."""
        hashes = words.hashes()
        batches = [np.zeros((3, 0), np.int64)]
        for width in self.widths:
            starts = words.window_starts(width)
            window_idx, phrase_idx = self.hashes.find(
                window_hashes(hashes, width)[starts]
            )
            batches.append(
                np.stack(
                    [starts[window_idx], np.full(len(window_idx), width), phrase_idx]
                )
            )
        candidates = match_starts, widths, phrase_idx = np.hstack(batches)
        is_match = pc.equal(
            words.phrases(match_starts, widths), self.phrases.take(phrase_idx)
        )
        return candidates[:, is_match.to_numpy(zero_copy_only=False)]

    def scan(self, texts: list[bytes]) -> pa.Array:
        words = TokenizedTexts(texts, NOT_ALPHANUMERIC, lower=True)
        match_starts, widths, phrase_idx = self.occurrences(words)
        text_idx = words.owners()

        matched = np.unique(concat_ranges(match_starts, widths))
        runs = run_starts(text_idx[matched], matched - np.arange(len(matched)))
        span_text_idx = text_idx[matched[runs]]
        starts = matched[runs] - words.bounds[span_text_idx]
        spans = build_span_lists(
            span_text_idx,
            starts,
            starts + np.diff(runs, append=len(matched)),
            len(texts),
        )

        pair_text_idx, phrase_idx = np.unique(
            np.stack([text_idx[match_starts], phrase_idx]), axis=1
        )
        item_lists = self.items.take(phrase_idx)
        item_text_idx = pair_text_idx[pc.list_parent_indices(item_lists).to_numpy()]
        offsets = lengths_to_offsets(np.bincount(item_text_idx, minlength=len(texts)))
        item_ids = pa.ListArray.from_arrays(offsets, item_lists.flatten())
        return pa.StructArray.from_arrays(
            [words.counts, spans, item_ids], ["n_words", "spans", "item_ids"]
        )


def _scan_for_matches(ngrams_df: DataFrame) -> Column:
    index = frames.broadcast_by_value(
        ngrams_df.sparkSession, _BenchmarkIndex(ngrams_df)
    )
    schema = f"n_words long, spans {SPANS_TYPE}, item_ids array<string>"
    return frames.map_texts(lambda texts: index.value.scan(texts), schema)


def _find_matches_by_shard(docs: DataFrame, shards: list[DataFrame]) -> DataFrame:
    """Scan `docs` once per shard and return the `spans` and `item_ids` of matching documents."""

    def scan_shard(shard: DataFrame) -> DataFrame:
        scanned_df = docs.select(
            "doc_id",
            frames.text_hash().alias("text_hash"),
            _scan_for_matches(shard).alias("hit"),
        )
        matches_df = scanned_df.filter(size("hit.spans") > 0).select(
            "doc_id", "text_hash", "hit.*"
        )
        return frames.materialize_and_clean_shuffle(matches_df, "benchmark-hits")

    aggs = (flatten(collect_set(name)).alias(name) for name in ("spans", "item_ids"))
    return (
        reduce(DataFrame.union, map(scan_shard, shards))
        .groupBy("doc_id", "text_hash")
        .agg(*aggs)
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    max_index_bytes: int = MAX_INDEX_BYTES,
    result: str = "contamination",
) -> DataFrame:
    """Add the struct column `result`: `n_words`, `n_hit`, matched `spans` and sorted `item_ids`.

    `benchmark` must have `item_id` and `text`. An item with fewer than `window` words yields one
    n-gram, and an item with no words yields none. An item with a null id still matches but is left
    out of `item_ids`. Each result depends only on the row's text, so null ids and duplicate rows
    in `docs` are handled like any other row.

    The index size is estimated first. If it exceeds `max_index_bytes`, the n-grams are
    hash-partitioned into shards of about that size, and the corpus is scanned once per shard.
    """
    ngrams_df = frames.materialize_and_clean_shuffle(
        extract_benchmark_ngrams(benchmark, window), "benchmark-windows"
    )
    entry_bytes = octet_length(concat_ws("", "phrase", "item_id")) + _ENTRY_BYTES
    num_shards = math.ceil(
        (ngrams_df.agg(F.sum(entry_bytes)).first()[0] or 1) / max_index_bytes
    )
    shard_id = pmod(xxhash64("phrase", "item_id"), lit(num_shards))
    first_shard, *other_shards = (
        ngrams_df.filter(shard_id == i) for i in range(num_shards)
    )

    scan_col, extra_col = (
        frames.unique_column_name(docs, f"{result}_{name}")
        for name in ("scanned", "more")
    )
    scanned_df = docs.withColumn(scan_col, _scan_for_matches(first_shard))
    spans = col(scan_col).spans
    item_ids = col(scan_col).item_ids
    if other_shards:
        join_keys = {"doc_id": col("doc_id"), "text_hash": frames.text_hash()}
        scanned_df = frames.left_join_as_struct(
            scanned_df,
            _find_matches_by_shard(docs, other_shards),
            extra_col,
            **join_keys,
        )
        spans = concat(spans, coalesce(col(extra_col).spans, array()))
        item_ids = concat(item_ids, coalesce(col(extra_col).item_ids, array()))
    report = struct(
        col(scan_col).n_words.alias("n_words"),
        count_covered_words(spans).alias("n_hit"),
        sort_array(spans).alias("spans"),
        sort_array(array_distinct(item_ids)).alias("item_ids"),
    )
    return scanned_df.withColumn(result, report).drop(scan_col, extra_col)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Return the rows of `docs` in which `find_contamination` finds no match, unchanged."""
    result_col = frames.unique_column_name(docs, "contamination")
    scanned_df = find_contamination(docs, benchmark, window, result=result_col)
    return scanned_df.filter(col(result_col).n_hit == 0).drop(result_col)


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Remove the words matched by `find_contamination` from `text`, keeping all rows."""
    result_col = frames.unique_column_name(docs, "contamination")
    scanned_df = find_contamination(docs, benchmark, window, result=result_col)
    cleaned_text = remove_spans(col(result_col).spans, NOT_ALPHANUMERIC).rest
    return scanned_df.withColumn("text", coalesce(cleaned_text, "text")).drop(
        result_col
    )
