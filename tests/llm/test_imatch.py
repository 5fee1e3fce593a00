"""Tests for I-Match fingerprints and their sensitivity to text changes."""

from __future__ import annotations

import math
from collections import Counter
from random import Random

import pytest
import xxhash
from pyspark.sql.functions import avg, col, lit

from marketlayers.llm import imatch
from marketlayers.llm.imatch import (
    signature_to_hex,
    build_lexicon,
    fingerprint_texts,
    signature_similarity,
    subset_masks,
)
from marketlayers.runtime import settings
from tests.comparing import assert_rows_equal, collect_rows
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, random_text

RANDOM = Random(1)
TEXTS = [f"the {random_text(RANDOM, 300)}" for _ in range(200)]
DOC_FREQUENCIES = Counter(word for text in TEXTS for word in set(text.split()))
IN_BAND_IDF = {
    word: idf
    for word, n in DOC_FREQUENCIES.items()
    if 2 <= (idf := math.log(200 / n)) <= 5
}


def reference_xxhash64(*parts):
    """Compute Spark's xxhash64 of byte strings, using each part's hash as the seed for the next."""
    hash_value = 42
    for part in parts:
        hash_value = xxhash.xxh64_intdigest(part, hash_value)
    return hash_value - (hash_value >> 63 << 64)


def brute_force(text):
    sorted_terms = sorted(
        reference_xxhash64(word.encode())
        for word in set(text.split())
        if word in IN_BAND_IDF
    )
    subsets = (
        [
            term.to_bytes(8, "little", signed=True)
            for term in sorted_terms
            if not term & mask
        ]
        for mask in (0, *subset_masks(3, 9))
    )
    return [reference_xxhash64(*subset) if subset else None for subset in subsets]


@pytest.fixture(scope="module")
def lexicon(spark):
    return build_lexicon(
        make_documents_df(spark, enumerate(TEXTS)), min_idf=2, max_idf=5
    )


def test_lexicon_contains_terms_within_idf_band(lexicon):
    assert_rows_equal(
        lexicon,
        [(reference_xxhash64(word.encode()), idf) for word, idf in IN_BAND_IDF.items()],
    )


def test_subsets_are_distinct_and_increasingly_sparse():
    masks = subset_masks(6, 3)
    assert len(set(masks)) == 6 and [mask.bit_count() for mask in masks] == [
        1,
        1,
        2,
        2,
        3,
        3,
    ]


def test_signatures_hash_sorted_terms_of_each_subset(spark, any_size, lexicon):
    fingerprints_df = fingerprint_texts(
        make_documents_df(spark, enumerate(TEXTS)), lexicon, subsets=3
    )
    corpus.assert_native_plan(fingerprints_df)
    assert_rows_equal(fingerprints_df, list(enumerate(map(brute_force, TEXTS))))


def test_frequent_terms_are_not_exploded(spark, lexicon):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        fingerprints_df = fingerprint_texts(
            make_documents_df(spark, enumerate(TEXTS)), lexicon, subsets=1
        )
        fingerprints_df.collect()
    plan_node = fingerprints_df._jdf.queryExecution().executedPlan()
    while plan_node.nodeName() != "Generate":
        plan_node = plan_node.children().head()

    out_of_band_count = sum(
        n for word, n in DOC_FREQUENCIES.items() if word not in IN_BAND_IDF
    )
    assert (
        plan_node.metrics().apply("numOutputRows").value()
        == out_of_band_count
        < DOC_FREQUENCIES.total()
    )


@pytest.mark.parametrize("frequent", [0, len(IN_BAND_IDF) // 2, len(IN_BAND_IDF)])
def test_signatures_are_independent_of_frequent_term_limit(
    spark, any_size, lexicon, monkeypatch, frequent
):
    monkeypatch.setattr(imatch, "FREQUENT_TERMS", frequent)
    in_band_text = " ".join(list(IN_BAND_IDF)[:40])
    rows = [
        (1, TEXTS[0]),
        (1, TEXTS[1]),
        (None, TEXTS[0]),
        (2, in_band_text),
        (3, None),
        (4, "the"),
    ]
    docs_df = make_documents_df(spark, rows * 2).withColumn("frequent", lit("kept"))
    fingerprints_df = fingerprint_texts(docs_df, lexicon, carry=["frequent"], subsets=3)

    def compute_signature(text):
        full_hash, *subset_hashes = brute_force(text)
        return [full_hash or reference_xxhash64(text.encode()), *subset_hashes]

    expected = [
        (doc_id, "kept", compute_signature(text or "")) for doc_id, text in rows
    ]
    assert sorted(collect_rows(fingerprints_df), key=repr) == sorted(expected, key=repr)


def test_accepts_term_only_lexicon_with_nulls_and_duplicates(spark):
    terms = [(reference_xxhash64(word.encode()),) for word in IN_BAND_IDF] * 2 + [
        (None,)
    ]
    lexicon = corpus.table(spark, terms, "term long")
    fingerprints_df = fingerprint_texts(
        make_documents_df(spark, [(0, TEXTS[0])]), lexicon, subsets=3
    )
    assert_rows_equal(fingerprints_df, [(0, brute_force(TEXTS[0]))])


def test_signatures_ignore_order_case_duplicates_and_out_of_band_terms(spark, lexicon):
    words = TEXTS[0].split()
    variants = [
        TEXTS[0],
        ", ".join(reversed(words)).upper(),
        "typo " * 400_000 + " ".join(words[1:]),
    ]
    fingerprints_df = fingerprint_texts(
        make_documents_df(spark, enumerate([*variants, TEXTS[1]])), lexicon
    )
    assert_rows_equal(
        fingerprints_df.groupBy(signature_to_hex(col("signature")))
        .count()
        .select("count"),
        [(3,), (1,)],
    )


def test_similarity_decreases_as_more_words_are_replaced(spark, lexicon):
    rows = [
        (
            doc_id,
            num_replaced,
            " ".join(text.split()[num_replaced:] + other_text.split()[:num_replaced]),
        )
        for doc_id, (text, other_text) in enumerate(zip(TEXTS[:50], TEXTS[50:]))
        for num_replaced in (0, 3, 30, 100, 301)
    ]
    docs_df = corpus.table(spark, rows, "doc_id long, replaced int, text string")
    fingerprints_df = fingerprint_texts(docs_df, lexicon, keys=["doc_id", "replaced"])
    originals_df = fingerprints_df.filter("replaced = 0").select(
        "doc_id", col("signature").alias("original")
    )
    mean_similarity = avg(signature_similarity(col("signature"), col("original")))
    means = dict(
        collect_rows(
            fingerprints_df.join(originals_df, "doc_id")
            .groupBy("replaced")
            .agg(mean_similarity)
        )
    )

    assert (
        1
        == means[0]
        > means[3]
        > 0.7
        > means[30]
        > means[100]
        > 0.08
        > 0.02
        > means[301]
    )


def test_handles_edge_case_rows(spark, lexicon):
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (3, "other"), (None, "one")]
    docs_df = corpus.with_conflicting_columns(make_documents_df(spark, rows))
    actual = collect_rows(
        fingerprint_texts(docs_df, lexicon, carry=["term", "place"], subsets=1)
    )

    distinct_rows = {(doc_id, text or "") for doc_id, text in rows}
    expected = [
        (doc_id, "term", "place", [reference_xxhash64(text.encode()), None])
        for doc_id, text in distinct_rows
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_handles_empty_corpus(spark):
    empty_df = make_documents_df(spark, [])
    assert fingerprint_texts(empty_df, build_lexicon(empty_df)).isEmpty()
