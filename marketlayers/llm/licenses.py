"""License detection for files in a directory tree, using only built-in Spark expressions.

A file's header consists of its license-related sentences, wherever they appear in the text. Headers
and whole license files are matched against templates by cosine similarity of sparse TF-IDF vectors.
IDF is computed over the templates, since they are the collection being searched: the fewer licenses
use a term, the higher its weight, and unseen terms get the maximum weight. A file that declares no
license inherits one from the nearest ancestor folder that contains a license file.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    call_function,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    explode,
    explode_outer,
    flatten,
    greatest,
    inline,
    isnull,
    least,
    left,
    length,
    lit,
    log,
    lower,
    max_by,
    md5,
    regexp_count,
    regexp_extract_all,
    sequence,
    split,
    sqrt,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
)

from marketlayers.llm import frames
from marketlayers.llm.license_templates import PROPRIETARY_LICENSE, TEMPLATES

UNRECOGNISED = "NOASSERTION"

_LICENSE_FILE_PATTERN = (
    r"(?i)^((un)?licen[cs]e|copying)(-[^/]*|\.(txt|md|rst|lesser|lib))?$"
)
# Substrings that identify a sentence as license-related.
_LICENSE_KEYWORDS = (
    "licen copyright rights permi distribut warrant public software cc0".split()
)
_SENTENCE_BREAK_PATTERN = r"\n|(?<=\S\S[.!?]) "
_PARAGRAPH_BREAK_PATTERN = r"\n\s*\n"
_TERM_PATTERN = r"[0-9]+(?:\.[0-9]+)?|\p{L}+"


def built_in_templates(spark: SparkSession) -> DataFrame:
    """Return `license` and `text` for each built-in template, plus an SPDX tag for each license."""
    rows = [
        struct(lit(spdx_id).alias("license"), lit(text).alias("text"))
        for spdx_id, texts in TEMPLATES.items()
        for text in (*texts, f"SPDX-License-Identifier: {spdx_id}")
    ]
    return spark.range(1, numPartitions=1).select(inline(array(*rows)))


def _has_license_keyword(lower_text: Column) -> Column:
    return greatest(*(lower_text.contains(keyword) for keyword in _LICENSE_KEYWORDS))


def _extract_passages(
    df: DataFrame, key: str, include_full_text: Column, in_parts: bool
) -> DataFrame:
    """Return `key` and `passage` rows: the header, plus the full text where `include_full_text` is true.

    `in_parts` also emits each header sentence and each paragraph of an included full text, so that
    a long license can be matched by its title or by the notice in its appendix.
    """
    lowercased = df.select(
        key,
        lower(frames.text_or_empty()).alias("text"),
        include_full_text.alias("whole"),
    )
    text = col("text")
    header_sentences = col("legal")
    sentences = when(
        _has_license_keyword(text),
        F.filter(split(text, _SENTENCE_BREAK_PATTERN), _has_license_keyword),
    )
    extracted = lowercased.select(
        key, when(col("whole"), text).alias("text"), sentences.alias("legal")
    )
    passages = array(array_join(header_sentences, "\n"), text)
    if in_parts:
        paragraphs = split(text, _PARAGRAPH_BREAK_PATTERN)
        passages = flatten(array_compact(array(passages, header_sentences, paragraphs)))
    exploded = extracted.select(
        key, explode_outer(array_distinct(passages)).alias("passage")
    )
    return exploded.filter(col("passage").isNotNull())


def _term_frequencies(passages: DataFrame, *keys: str) -> DataFrame:
    terms = explode(regexp_extract_all("passage", lit(_TERM_PATTERN), 0)).alias("term")
    hashed = passages.select(*keys, terms).withColumn("term", xxhash64("term"))
    return hashed.groupBy(*keys, "term").agg((1 + log(count("*"))).alias("tf"))


def _l2_normalise(terms: DataFrame, key: str) -> DataFrame:
    """Add a TF-IDF `weight` column, L2-normalized within each `key`."""
    weight = col("tf") * col("idf")
    norms = terms.groupBy(key).agg(sqrt(F.sum(weight * weight)).alias("norm"))
    return terms.join(norms, key).withColumn("weight", weight / col("norm"))


def find_closest_templates(passages: DataFrame, templates: DataFrame) -> DataFrame:
    """Return the closest `license` and its scores for each distinct `digest` and lowercase `passage`.

    `similarity` is the cosine similarity, with ties broken by license name. `evidence` is the total
    IDF of the shared terms, heavily discounted for weak matches because related licenses share
    whole paragraphs. Passages that share no term with any template are omitted.
    """
    valid_templates = templates.filter(col("license").isNotNull())
    template_passages = _extract_passages(
        valid_templates, "license", lit(True), in_parts=False
    ).distinct()
    template_passages = template_passages.withColumn(
        "template", xxhash64("license", "passage")
    )
    template_terms = frames.materialize_and_clean_shuffle(
        _term_frequencies(template_passages, "license", "template"), "template-terms"
    )
    max_idf = math.log(1 + max(template_terms.select("license").distinct().count(), 1))
    doc_frequency = count_distinct("license")
    idf = template_terms.groupBy("term").agg(
        (max_idf - log(doc_frequency)).alias("idf")
    )
    idf = frames.broadcast_if_small(idf, template_terms)
    postings = _l2_normalise(template_terms.join(idf, "term"), "template")
    postings = postings.select(
        "term", "license", "template", col("weight").alias("expected")
    )

    passage_terms = (
        _term_frequencies(passages, "digest")
        .join(idf, "term", "left")
        .fillna({"idf": max_idf})
    )
    cosine = least(F.round(F.sum(col("weight") * col("expected")), 9), lit(1.0))
    similarities = (
        _l2_normalise(passage_terms, "digest")
        .join(frames.broadcast_if_small(postings, template_terms), "term")
        .groupBy("digest", "license", "template")
        .agg(
            cosine.alias("similarity"),
            F.round(cosine**8 * F.sum("idf"), 6).alias("evidence"),
        )
    )
    best = F.min(struct(-col("similarity"), "license", "similarity", "evidence")).alias(
        "best"
    )
    closest = similarities.groupBy("digest").agg(best)
    return closest.select("digest", "best.license", "best.similarity", "best.evidence")


def _is_license_file() -> Column:
    return coalesce(
        substring_index("path", "/", -1).rlike(_LICENSE_FILE_PATTERN), lit(False)
    )


def _parent_folder() -> Column:
    """Return the path up to and including its last slash, or an empty string for root-level files."""
    return left("path", length("path") - length(substring_index("path", "/", -1)))


def _best_match() -> Column:
    """Select the match with the highest evidence.

    Proprietary matches rank last, because many open licenses start with "All rights reserved".
    """
    sort_keys = (col("license") == PROPRIETARY_LICENSE, -col("evidence"))
    return F.min(struct(*sort_keys, "license", "similarity", "evidence", "path"))


def find_declared_licenses(
    files: DataFrame, templates: DataFrame, threshold: float
) -> DataFrame:
    """Return `path`, `license`, `similarity` and `evidence` for each file that declares a license."""
    passages = _extract_passages(files, "path", _is_license_file(), in_parts=True)
    passages = frames.materialize_and_clean_shuffle(
        passages.withColumn("digest", md5("passage")), "legal-passages"
    )
    # Most notices are exact copies, so deduplicate them before matching.
    closest = find_closest_templates(
        passages.select("digest", "passage").distinct(), templates
    )
    matches = frames.materialize_and_clean_shuffle(
        closest.filter(col("similarity") >= threshold), "license-matches"
    )
    file_matches = passages.select("path", "digest").join(
        frames.broadcast_if_small(matches), "digest"
    )
    best_matches = file_matches.groupBy("path").agg(_best_match().alias("best"))
    return best_matches.select(
        "path", "best.license", "best.similarity", "best.evidence"
    )


def _find_inherited_licenses(
    paths: DataFrame, declared_licenses: DataFrame
) -> DataFrame:
    """Return each `folder` with the match `inherited` from the nearest license file in or above it."""
    license_files = paths.filter(_is_license_file()).join(
        declared_licenses, "path", "left"
    )
    license_files = license_files.fillna({"license": UNRECOGNISED, "evidence": 0.0})
    folder_licenses = license_files.groupBy(_parent_folder().alias("ancestor")).agg(
        _best_match().alias("finding")
    )

    folder = col("folder")
    ancestors = transform(
        sequence(lit(0), regexp_count(folder, lit("/"))),
        lambda depth: when(depth == 0, "").otherwise(
            concat(call_function("substring_index", folder, lit("/"), depth), lit("/"))
        ),
    )
    folders = paths.select(_parent_folder().alias("folder")).distinct()
    folder_ancestors = folders.withColumn("ancestor", explode(ancestors))
    nearest = max_by("finding", length("ancestor")).alias("inherited")
    candidates = folder_ancestors.join(
        frames.materialize_and_clean_shuffle(folder_licenses, "folders"), "ancestor"
    )
    return candidates.groupBy("folder").agg(nearest)


def scan_licenses(
    files: DataFrame, templates: DataFrame | None = None, threshold: float = 0.7
) -> DataFrame:
    """Return `license`, `similarity`, `origin` and `license_path` per (`doc_id`, `path`, `text`) row.

    `origin` is `header` or `license_file` if the file declares its own license, `inherited` if the
    license comes from `license_path`, and `none` otherwise. A license file that matches no template
    at `threshold` is `UNRECOGNISED` and still overrides licenses in ancestor folders. If a file or
    folder declares several licenses, non-proprietary ones take precedence, ranked by evidence and
    then by name.

    Rows with the same path are treated as one file and get the same result. A row with a null path
    cannot inherit a license and is matched on its own text only. `templates` has `license` and
    `text` columns; pass the full texts of long licenses to match more than their notices.
    """
    if templates is None:
        templates = built_in_templates(files.sparkSession)
    path = col("path").cast("string")
    placeholder_path = concat(lit("\0"), md5(frames.text_or_empty()))
    texts = files.select(
        "doc_id",
        coalesce(path, placeholder_path).alias("path"),
        "text",
        path.alias("given"),
    )
    declared_licenses = frames.materialize_and_clean_shuffle(
        find_declared_licenses(texts, templates, threshold), "stated-licenses"
    )

    with_path = files.select("doc_id", path.alias("path")).filter(
        col("path").isNotNull()
    )
    without_path = texts.filter(isnull("given")).select("doc_id", "path")
    joined = (
        with_path.withColumn("folder", _parent_folder())
        .join(
            frames.materialize_and_clean_shuffle(
                _find_inherited_licenses(with_path, declared_licenses), "inherited"
            ),
            "folder",
            "left",
        )
        .unionByName(without_path, allowMissingColumns=True)
        .join(declared_licenses, "path", "left")
    )
    joined = joined.withColumn(
        "license", coalesce("license", when(_is_license_file(), UNRECOGNISED))
    )
    is_declared = col("license").isNotNull()
    inherited = col("inherited")
    original_path = when(col("folder").isNotNull(), col("path"))
    origin = (
        when(is_declared, when(_is_license_file(), "license_file").otherwise("header"))
        .when(inherited.isNotNull(), "inherited")
        .otherwise("none")
    )
    return joined.select(
        "doc_id",
        original_path.alias("path"),
        coalesce("license", inherited.license).alias("license"),
        when(is_declared, col("similarity"))
        .otherwise(inherited.similarity)
        .alias("similarity"),
        origin.alias("origin"),
        when(is_declared, original_path)
        .otherwise(inherited.path)
        .alias("license_path"),
    )
