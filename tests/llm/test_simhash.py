"""Tests for SimHash clustering against a brute-force pairwise reference."""

from __future__ import annotations

from random import Random

import pytest
import xxhash

from marketlayers.llm.queries import simhash_components
from marketlayers.llm.simhash import (
    block_masks,
    drop_near_duplicates,
    find_fingerprint_components,
    find_near_duplicate_groups,
)
from tests.comparing import assert_rows_equal, collect_rows
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    make_documents_df,
    random_text,
    words_of,
)


def reference_simhash(text):
    words = words_of(ascii_lower(text))
    starts = range(max(len(words) - 2, 1)) if words else ()
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in starts
    ]
    bit_columns = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in bit_columns),
        2,
    )


def signed(value):
    return value - (value >> 63 << 64)


def hamming_components(values, max_distance=3):
    """Map each value to its connected component under the Hamming distance threshold."""
    components, unvisited = {}, set(values)
    while unvisited:
        component = [unvisited.pop()]
        for value in component:
            neighbours = {
                other
                for other in unvisited
                if (value ^ other).bit_count() <= max_distance
            }
            component += neighbours
            unvisited -= neighbours
        components |= dict.fromkeys(component, frozenset(component))
    return components


def brute_force_simhash_clusters(rows):
    fingerprints = [reference_simhash(text) for _, text in rows]
    components = hamming_components(fingerprints)
    min_ids = {}
    for (doc_id, _), value in zip(rows, fingerprints):
        if doc_id is not None:
            min_ids[components[value]] = min(
                min_ids.get(components[value], doc_id), doc_id
            )
    return [
        (row[0], value, min_ids.get(components[value]))
        for row, value in zip(rows, fingerprints)
    ]


def generate_near_duplicates():
    rng = Random(8)
    for _ in range(4):
        words = random_text(rng, 600).split()
        for _ in range(12):
            words[rng.randrange(600)] = random_text(rng, 1)
            yield " ".join(words)


@pytest.mark.parametrize("distance", [0, 3, 5])
def test_fingerprints_within_distance_share_a_block(distance):
    rng, masks = Random(1), block_masks(distance)
    for _ in range(2000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), distance))
        assert any(mask & flipped_bits == 0 for mask in masks)


@pytest.mark.parametrize("max_bucket", [2048, 16])
def test_components_match_brute_force_for_chains_and_skewed_buckets(spark, max_bucket):
    rng = Random(2)
    values, centre = [rng.getrandbits(64) for _ in range(200)], rng.getrandbits(64)
    for step in range(90):
        values.append(
            values[-1]
            ^ sum(1 << b for b in rng.sample(range(64), 3 + (step % 30 == 0)))
        )
    values += [
        centre ^ sum(1 << 3 * b for b in rng.sample(range(20), 5)) for _ in range(400)
    ]
    fingerprints = corpus.table(
        spark, {(signed(value),) for value in values}, "fingerprint long"
    )

    roots = {
        signed(value): min(map(signed, component))
        for value, component in hamming_components(values).items()
    }
    expected = [(value, root) for value, root in roots.items() if value != root]
    assert_rows_equal(
        find_fingerprint_components(fingerprints, 3, max_bucket), expected
    )


def test_groups_match_brute_force_for_near_duplicates_and_edge_cases(spark, any_size):
    texts = [
        *generate_near_duplicates(),
        *EDGE_CASE_TEXTS,
        "two words",
        "a tie of four",
    ]
    rows = list(zip(Random(3).sample(range(-9, 99), len(texts)), texts))
    rows += [
        rows[0],
        (None, texts[1]),
        (None, "nobody's text"),
        (rows[2][0], "another text"),
    ]

    groups = find_near_duplicate_groups(
        corpus.with_conflicting_columns(make_documents_df(spark, rows))
    )
    expected = [
        (doc_id, signed(value), min_id)
        for doc_id, value, min_id in brute_force_simhash_clusters(rows)
    ]
    assert len({min_id for _, _, min_id in expected}) < 40
    assert_rows_equal(groups.select("doc_id", "fingerprint", "component_id"), expected)


def test_deduplication_keeps_one_row_per_group(spark, any_size):
    long_text = random_text(Random(4), 500_000)
    expected = [
        (1, "a b c"),
        (2, long_text),
        (2, "same id"),
        (5, None),
        (None, "unnamed"),
        (9, "x y z"),
    ]
    duplicates = [
        (1, "a b c"),
        (3, "A  B\nC"),
        (4, f"{long_text} more"),
        (6, ""),
        (None, "unnamed"),
        (None, "x y z"),
    ]
    docs = corpus.with_conflicting_columns(
        make_documents_df(spark, expected + duplicates)
    )
    result = drop_near_duplicates(docs)

    assert result.columns == docs.columns
    assert_rows_equal(result.select("doc_id", "text"), expected)
    corpus.assert_conflicting_columns_preserved(result)


def test_empty_input(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).isEmpty()


def test_query_matches_reference_on_sample_data(spark, sample_dir):
    rows = collect_rows(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id", "text"
    )
    expected = [
        (doc_id, f"{value:016x}", min_id)
        for doc_id, value, min_id in brute_force_simhash_clusters(rows)
    ]
    assert_rows_equal(simhash_components(spark, sample_dir), expected)
