"""Allowing or blocking URLs, in built-in expressions only.

Rules decide the URLs that they fit. The others are judged by gradient-boosted trees over lexical
features, which learn from labelled URLs: by default, from those that the rules decided.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    coalesce,
    col,
    count_if,
    greatest,
    length,
    lit,
    log2,
    regexp_count,
    regexp_extract,
    replace,
    split,
    struct,
    substring_index,
    when,
    xxhash64,
    zeroifnull,
)

from marketlayers.llm import frames
from marketlayers.llm.boosting import BoostedTrees, train_boosted_trees

# A suffix's block rate is drawn towards the overall rate as if by so many further URLs.
_SUFFIX_SMOOTHING = 20


class Rule(NamedTuple):
    """Fits `host` and its subdomains, where the URL's path starts with `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


def split_urls(rows: DataFrame) -> DataFrame:
    """`rows` with the `host` and `path` of `url`; both are empty for null or without `://`.

    The host runs up to `/`, `?` or `#` and has A-Z lower-cased. A port or user is part of it.
    """
    host, path = (
        coalesce(regexp_extract("url", "://([^/?#]*)([^?#]*)", group), lit(""))
        for group in (1, 2)
    )
    return rows.withColumns({"host": frames.ascii_lower(host), "path": path})


def match_rule(rules: Sequence[Rule]) -> Column:
    """`name` and `verdict` of the longest rule that fits `host` and `path`. Block wins a tie."""
    host, path = col("host"), col("path")

    def if_fits(rule: Rule) -> Column:
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(
            rule.path
        )
        name = lit(rule.host + rule.path)
        verdict = lit(rule.verdict)
        return when(fits, struct(name.alias("name"), verdict.alias("verdict")))

    ranked = sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != "block")
    )
    none = lit(None).cast("struct<name: string, verdict: string>")
    return coalesce(*map(if_fits, ranked), none)


def _entropy(text: Column) -> Column:
    def add(total: Column, character: Column) -> Column:
        share = 1 - length(replace(text, character)) / length(text)
        return total - share * log2(share)

    bits = aggregate(array_distinct(split(text, "")), lit(0.0), add)
    return when(text != "", bits).otherwise(0.0)


def _suffix() -> Column:
    return substring_index("host", ".", -1)


def lexical_features() -> dict[str, Column]:
    """What the text of a `url`, with its `host` and `path`, shows by itself. Null is empty."""
    url = coalesce("url", lit(""))
    host = col("host")
    path = col("path")

    def count(text: Column, pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    return {
        "length": length(url),
        "host_length": length(host),
        "host_labels": count(host, "[^.]+"),
        "host_hyphens": count(host, "-"),
        "depth": count(path, "[^/]+"),
        "digit_ratio": count(url, "[0-9]") / greatest(length(url), lit(1)),
        "entropy": _entropy(url),
        "parameters": count(regexp_extract(url, r"^[^?#]*\?([^#]*)", 1), "[^&]+"),
        "suffix_length": length(_suffix()),
        "extension_length": length(regexp_extract(path, r"\.([^./]*)$", 1)),
    }


@dataclass
class _SuffixCounts:
    """Per hashed host suffix, how many labelled URLs have it and how many of those are blocked."""

    counts: DataFrame
    urls: int
    block_rate: float

    @classmethod
    def of(cls, examples: DataFrame) -> _SuffixCounts:
        counts = examples.groupBy(xxhash64(_suffix()).alias("suffix")).agg(
            F.count("*").alias("urls"), count_if("blocked").alias("blocked")
        )
        counts = frames.materialize_and_clean_shuffle(counts, "suffixes")
        urls, blocked = (
            n or 0 for n in counts.agg(F.sum("urls"), F.sum("blocked")).first()
        )
        return cls(frames.broadcast_if_small(counts), urls, (blocked + 1) / (urls + 2))

    def features(self, rows: DataFrame, *kept: str) -> DataFrame:
        rows = frames.left_join_as_struct(
            rows, self.counts, "seen", suffix=xxhash64(_suffix())
        )
        urls = zeroifnull("seen.urls")
        blocked = zeroifnull("seen.blocked")
        rate = (blocked + _SUFFIX_SMOOTHING * self.block_rate) / (
            urls + _SUFFIX_SMOOTHING
        )
        features = lexical_features() | {
            "suffix_share": urls / max(self.urls, 1),
            "suffix_block_rate": rate,
        }
        return rows.select(
            *kept, *(value.alias(name) for name, value in features.items())
        )


@dataclass
class UrlModel:
    suffixes: _SuffixCounts
    trees: BoostedTrees


def train_url_model(labelled: DataFrame, trees: int = 10, depth: int = 3) -> UrlModel:
    """Fit on all rows of `url` and boolean `blocked`, repeats included. Null labels are ignored."""
    examples = split_urls(
        labelled.select("url", "blocked").filter(col("blocked").isNotNull())
    )
    suffixes = _SuffixCounts.of(examples)
    table = frames.materialize_and_clean_shuffle(
        suffixes.features(examples, "blocked"), "url-features"
    )
    return UrlModel(
        suffixes, train_boosted_trees(table, table.columns[1:], "blocked", trees, depth)
    )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    model: UrlModel | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Per row: `page_id`, `host`, `path`, the fitting `rule`, `verdict` and `block_probability`.

    Without a rule, the verdict is block if the probability exceeds `threshold`; so a model that
    had nothing to learn from allows. Only `url` counts: null ids and repeated rows are judged like
    any other, and a null URL like an empty one.
    """
    rows = split_urls(pages.select("page_id", "url")).withColumn(
        "rule", match_rule(rules)
    )
    blocked = (col("rule.verdict") == "block").alias("blocked")
    model = model or train_url_model(rows.select("url", blocked))
    scored = model.suffixes.features(
        rows, "page_id", "host", "path", "rule"
    ).withColumn("block_probability", model.trees.probability())
    learned = when(col("block_probability") > threshold, "block").otherwise("allow")
    return scored.select(
        "page_id",
        "host",
        "path",
        col("rule.name").alias("rule"),
        coalesce("rule.verdict", learned).alias("verdict"),
        "block_probability",
    )
