"""Utilities for word spans: zero-based, half-open ranges `[start, end)` of word indices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    greatest,
    lit,
    sort_array,
    struct,
)

from marketlayers.llm.frames import text_or_empty
from marketlayers.llm.words import TokenizedTexts, iter_chunks, lengths_to_offsets

SPANS_TYPE = "array<struct<start: long, end: long>>"


def build_span_lists(
    text_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray, n_texts: int
) -> pa.Array:
    """Group spans into one list per text. The spans must be sorted by `text_indices`."""
    spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(text_indices, minlength=n_texts)), spans
    )


def count_covered_words(spans: Column) -> Column:
    """Count the words covered by `spans`, counting overlaps once."""

    def make_state(word_count: Column, max_end: Column) -> Column:
        return struct(
            word_count.cast("long").alias("words"), max_end.cast("long").alias("reach")
        )

    def add_span(acc: Column, span: Column) -> Column:
        max_end = greatest(acc.reach, span.end)
        return make_state(
            acc.words + max_end - greatest(acc.reach, span.start), max_end
        )

    return aggregate(sort_array(spans), make_state(lit(0), lit(0)), add_span).words


def _merge_spans(spans: list[dict]) -> list[dict]:
    """Merge overlapping or adjacent spans. The input must be sorted."""
    merged = spans[:1]
    for span in spans[1:]:
        if span["start"] > merged[-1]["end"]:
            merged.append(span)
        merged[-1]["end"] = max(merged[-1]["end"], span["end"])
    return merged


def _text_outside_spans(
    words: TokenizedTexts, text_index: int, spans: list[dict]
) -> bytes:
    word_starts = words.starts[words.bounds[text_index] : words.bounds[text_index + 1]]
    offsets = np.append(word_starts, words.text_starts[text_index + 1] - 1)
    segment_starts = [
        words.text_starts[text_index],
        *(offsets[span["end"]] for span in spans),
    ]
    segment_ends = [*(offsets[span["start"]] for span in spans), offsets[-1]]
    return b"".join(
        words.data[start:end] for start, end in zip(segment_starts, segment_ends)
    )


def remove_spans(spans: Column, separators: bytes) -> Column:
    """Remove `spans` from `text`, returning a struct of `n_words`, the merged `spans` and `rest`.

    `n_words` is the original word count. `rest` is the remaining text, or null if there are no
    spans. Each word is removed with its trailing separators; all other bytes are preserved.
    """

    def remove_from_batch(texts: pa.Array, sorted_spans: pa.Array) -> pa.Array:
        merged = [
            _merge_spans(text_spans or []) for text_spans in sorted_spans.to_pylist()
        ]
        word_counts = []
        remaining_texts = []
        for row_slice, chunk in iter_chunks(texts):
            words = TokenizedTexts(chunk, separators)
            word_counts.append(words.counts)
            for text_index, text_spans in enumerate(merged[row_slice]):
                remaining_texts.append(
                    _text_outside_spans(words, text_index, text_spans)
                    if text_spans
                    else None
                )
        remaining_array = pa.array(remaining_texts, pa.binary()).view(pa.string())
        fields = [
            np.concatenate(word_counts),
            pa.array(merged, sorted_spans.type),
            remaining_array,
        ]
        return pa.StructArray.from_arrays(fields, ["n_words", "spans", "rest"])

    remove_udf = arrow_udf(
        remove_from_batch, f"n_words long, spans {SPANS_TYPE}, rest string"
    ).asNondeterministic()
    return remove_udf(text_or_empty(), sort_array(spans))
