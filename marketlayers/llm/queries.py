"""Queries that run the corpus operators with production parameters on a directory of input tables.

The tables are `documents` (doc_id, text), `labels` (doc_id, quality, toxic), `benchmark` (item_id,
text) and `pages` (page_id, url).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    crc32,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    trim,
)

from marketlayers.llm import (
    decontamination,
    language_model,
    packing,
    quality,
    simhash,
    substrings,
    toxicity,
    urls,
)
from marketlayers.llm.frames import read_documents, read_table, select_id_and_text

URL_RULES = (
    urls.Rule("block", "net", "/"),
    urls.Rule("allow", "example.net", "/en/"),
    urls.Rule("block", "example.com", "/de/"),
    urls.Rule("allow", "org", "/fr/"),
)


def _read_document_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_id_and_text(read_documents(spark, data_dir))


def _assign_fold(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a recurrent model trained with 1/7 held out."""
    docs = _read_document_texts(spark, data_dir)
    is_held_out = _assign_fold(7).eqNullSafe(2)
    model = language_model.train_language_model(docs.filter(~is_held_out))
    scores = language_model.score_documents(docs, model)
    return scores.select("doc_id", is_held_out.alias("held_out"), *scores.columns[1:])


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and checksum."""
    pieces = packing.tokenize_into_pieces(_read_document_texts(spark, data_dir))
    return packing.pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its connected component.

    Documents are connected if their fingerprints are within a Hamming distance of 3.
    """
    groups = simhash.find_near_duplicate_groups(_read_document_texts(spark, data_dir))
    hex_fingerprint = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", hex_fingerprint.alias("fingerprint"), "component_id")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, with 1/3 of the labels held out."""
    docs = _read_document_texts(spark, data_dir)
    is_held_out = _assign_fold(3).eqNullSafe(1)
    model = quality.train_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    scores = quality.score_quality(docs, model)
    return scores.select("doc_id", is_held_out.alias("held_out"), "score", "predicted")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 50-word passages and return each document's word counts and remaining-text hash."""
    deduplicated = substrings.remove_repeated_passages(
        _read_document_texts(spark, data_dir)
    )
    normalized_text = trim(regexp_replace("text", r"[\t-\r]\s*| \s+", " "))
    return deduplicated.select(
        "doc_id",
        "repeats.n_words",
        "repeats.n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    benchmark = read_table(spark, data_dir, "benchmark")
    contamination = decontamination.find_contamination(
        _read_document_texts(spark, data_dir), benchmark
    )
    return contamination.select("doc_id", "contamination.*").select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic, overall and by category."""
    docs = _read_document_texts(spark, data_dir)
    classifier_chain = toxicity.train_on_toxic_flag(
        docs, read_table(spark, data_dir, "labels")
    )
    return toxicity.score_toxicity(docs, classifier_chain)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allow or block by rule, falling back to a tree model trained on the rules."""
    return urls.classify_urls(read_table(spark, data_dir, "pages"), URL_RULES)
