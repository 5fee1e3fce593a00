"""Tests for license scanning, using a synthetic file tree and a dense cosine similarity reference."""

from __future__ import annotations

import math
import textwrap
from collections import Counter
from random import Random

import pytest

from marketlayers.llm.license_templates import TEMPLATES
from marketlayers.llm.licenses import (
    UNRECOGNISED,
    find_closest_templates,
    scan_licenses,
)
from tests.comparing import assert_rows_equal, collect_rows
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, random_text

FILES_SCHEMA = "doc_id long, path string, text string"
MIT = TEMPLATES["MIT"][-1]
APACHE = TEMPLATES["Apache-2.0"][-1]


def scan_files(spark, files):
    rows = [(doc_id, *file) for doc_id, file in enumerate(files)]
    return scan_licenses(corpus.table(spark, rows, FILES_SCHEMA))


def test_cosine_similarity_matches_dense_reference(spark):
    rng = Random(1)
    templates = {name: random_text(rng, 60) for name in "abcde"}
    passages = [random_text(rng, 40) for _ in range(30)]
    doc_frequencies = Counter(
        term for text in templates.values() for term in set(text.split())
    )

    def compute_tfidf(text):
        counts = Counter(text.split())
        weights = {
            t: (1 + math.log(n)) * math.log(6 / max(doc_frequencies[t], 1))
            for t, n in counts.items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    matches_df = find_closest_templates(
        corpus.table(spark, enumerate(passages), "digest long, passage string"),
        corpus.table(spark, templates.items(), "license string, text string"),
    )
    rows = collect_rows(matches_df, "digest", "license", "similarity")
    assert len(rows) == len(passages)
    for passage_index, name, similarity in rows:
        passage_vector = compute_tfidf(passages[passage_index])
        similarities = {
            template_name: sum(
                weight * passage_vector.get(term, 0)
                for term, weight in compute_tfidf(text).items()
            )
            for template_name, text in templates.items()
        }
        assert name == max(
            similarities, key=similarities.get
        ) and similarity == pytest.approx(similarities[name])


def test_detects_every_template_when_rewrapped_in_comment(spark):
    rng = Random(2)

    def make_source_file(notice):
        comment = textwrap.indent(textwrap.fill(notice, 96), " * ")
        return f"/*\n * Copyright 2031 Made Up Ltd\n{comment}\n */\n{random_text(rng, 200)}"

    variants = [(name, text) for name, texts in TEMPLATES.items() for text in texts]
    variants += [(name, f"SPDX-License-Identifier: {name}") for name in TEMPLATES]
    result_df = scan_files(
        spark,
        [(f"{i}.c", make_source_file(text)) for i, (_, text) in enumerate(variants)],
    )

    corpus.assert_native_plan(result_df)
    assert_rows_equal(
        result_df.select("doc_id", "license"),
        [(i, name) for i, (name, _) in enumerate(variants)],
    )


def test_identifies_long_license_by_title_not_shared_paragraph(spark):
    _, title, header = TEMPLATES["GPL-2.0"]
    warranty = header[header.index("This program is distributed") :]
    text = "\n\n".join([title.upper(), random_text(Random(4), 2000), warranty])
    assert collect_rows(scan_files(spark, [("COPYING", text)]), "license") == [
        ("GPL-2.0",)
    ]


def test_inherits_from_nearest_license_file(spark, any_size):
    tree = {
        "app/LICENSE": (MIT, "MIT", "license_file", "app/LICENSE"),
        "app/a/b/c.py": ("pass", "MIT", "inherited", "app/LICENSE"),
        "app/own.py": (APACHE, "Apache-2.0", "header", "app/own.py"),
        "app/license.py": ("the license of a pilot", "MIT", "inherited", "app/LICENSE"),
        "app/lib/COPYING.txt": (
            APACHE,
            "Apache-2.0",
            "license_file",
            "app/lib/COPYING.txt",
        ),
        "app/lib/x/y.py": (None, "Apache-2.0", "inherited", "app/lib/COPYING.txt"),
        "app/library/z.py": ("", "MIT", "inherited", "app/LICENSE"),
        "app/odd/Licence.md": (
            "Do as you please.",
            UNRECOGNISED,
            "license_file",
            "app/odd/Licence.md",
        ),
        "app/odd/w.py": ("pass", UNRECOGNISED, "inherited", "app/odd/Licence.md"),
        "apple/v.py": (
            "Licensed under the Frobnitz Tribal Covenant.",
            None,
            "none",
            None,
        ),
        "top.py": ("pass", None, "none", None),
    }
    result_df = scan_files(spark, [(path, case[0]) for path, case in tree.items()])
    actual_df = result_df.select("path", "license", "origin", "license_path")
    assert_rows_equal(actual_df, [(path, *case[1:]) for path, case in tree.items()])


def test_handles_edge_case_rows_under_root_license(spark):
    notice = "Released under the MIT License."
    cases = [
        ((0, "LICENSE", APACHE), "Apache-2.0"),
        *(
            ((i, f"/odd//{i}/", text), "Apache-2.0")
            for i, text in enumerate(EDGE_CASE_TEXTS, 1)
        ),
        ((20, "long", f"{random_text(Random(3), 400_000)}. {notice}"), "MIT"),
        ((21, "both", f"All rights reserved.\n{notice}"), "MIT"),
        *[((None, "twice", notice), "MIT")] * 2,
        ((22, "twice", "pass"), "MIT"),
        ((23, None, notice), "MIT"),
        ((24, None, None), None),
        ((25, "", "pass"), "Apache-2.0"),
    ]
    files_df = corpus.with_conflicting_columns(
        corpus.table(spark, [row for row, _ in cases], FILES_SCHEMA)
    )
    result_df = scan_licenses(files_df).select("doc_id", "path", "license")
    assert_rows_equal(result_df, [(*row[:2], name) for row, name in cases])


def test_handles_no_files_or_no_templates(spark):
    assert scan_files(spark, []).isEmpty()
    files_df = corpus.table(spark, [(1, "a", MIT)], FILES_SCHEMA)
    result_df = scan_licenses(
        files_df, corpus.table(spark, [], "license string, text string")
    )
    assert collect_rows(result_df, "origin") == [("none",)]
