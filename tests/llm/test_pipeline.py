"""End-to-end pipeline tests on a synthetic corpus with cases injected for each stage."""

from __future__ import annotations

from random import Random

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from marketlayers.llm.frames import read_table, materialize_and_clean_shuffle
from tests.comparing import collect_rows
from tests.llm import corpus
from tests.llm.corpus import random_toxic_text, make_documents_df, random_text

RANDOM = Random(1)
CLEAN_TEXTS = {doc_id: random_text(RANDOM, 300) for doc_id in range(100)}
TOXIC_TEXTS = {
    doc_id: random_toxic_text(RANDOM, 100, "idiot", "scum")
    for doc_id in range(100, 130)
}
ITEM = random_text(RANDOM, 20)
OWN_PART = random_text(RANDOM, 200)
PASSAGE = " ".join(CLEAN_TEXTS[2].split()[:60])
INJECTED_ROWS = [
    (200, CLEAN_TEXTS[0]),
    (201, CLEAN_TEXTS[1].replace(" ", "\n")),
    (3, CLEAN_TEXTS[3]),
    (300, f"{PASSAGE} {OWN_PART}"),
    (301, PASSAGE),
    (400, f"{random_text(RANDOM, 80)} {ITEM}"),
    (500, None),
    (501, ""),
    (None, random_text(RANDOM, 3000)),
]


def write_tables(spark, data_dir, rows):
    docs = make_documents_df(spark, rows).withColumn(
        "n_chars", length("text").cast("long")
    )
    labels = [(doc_id, int(doc_id in TOXIC_TEXTS)) for doc_id in range(10, 125)]
    tables = {
        "documents": corpus.with_conflicting_columns(docs),
        "labels": corpus.table(spark, labels, "doc_id long, toxic int"),
        "benchmark": corpus.table(spark, [(1, ITEM)], "item_id long, text string"),
    }
    for name, table in tables.items():
        table.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


@pytest.fixture
def planted_dir(spark, tmp_path):
    return write_tables(
        spark, tmp_path, [*CLEAN_TEXTS.items(), *TOXIC_TEXTS.items(), *INJECTED_ROWS]
    )


def test_each_stage_removes_only_expected_documents(spark, planted_dir):
    docs = read_table(spark, planted_dir, "documents")
    *filters, (_, pack) = corpus_pipeline.STAGES
    remaining_ids = {doc_id for (doc_id,) in collect_rows(docs, "doc_id")}

    for (name, stage), removed_ids in zip(
        filters, (set(TOXIC_TEXTS), {200, 201, 501}, {301}, {400}), strict=True
    ):
        filtered_docs = materialize_and_clean_shuffle(
            stage(spark, docs, planted_dir), name
        )
        assert filtered_docs.dtypes == docs.dtypes
        assert {
            doc_id for (doc_id,) in collect_rows(filtered_docs, "doc_id")
        } == remaining_ids - removed_ids
        docs, remaining_ids = filtered_docs, remaining_ids - removed_ids

    expected = CLEAN_TEXTS | {300: OWN_PART, 500: None, None: INJECTED_ROWS[-1][1]}
    actual = collect_rows(docs, "doc_id", "text", "n_chars")
    assert sorted(actual, key=repr) == sorted(
        ((i, t, t and len(t)) for i, t in expected.items()), key=repr
    )
    corpus.assert_conflicting_columns_preserved(docs)
    assert {
        doc_id for (doc_id,) in collect_rows(pack(spark, docs, planted_dir), "doc_id")
    } == remaining_ids


def test_cli_handles_empty_input(spark, tmp_path):
    output_path = str(tmp_path / "sequences")
    corpus_pipeline.main(
        ["--data", write_tables(spark, tmp_path, []), "--out", output_path]
    )

    sequences = spark.read.parquet(output_path)
    assert sequences.isEmpty() and sequences.columns == [
        "sequence_id",
        "ids",
        "doc_ids",
        "lengths",
    ]
