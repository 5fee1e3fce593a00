"""Tests for URL rules on explicit cases and boosted trees on held-out data. URLs are synthetic."""

from __future__ import annotations

import math
import re
from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import lit

from marketlayers.llm.boosting import train_boosted_trees
from marketlayers.llm.queries import URL_RULES, url_verdicts
from marketlayers.llm.urls import (
    Rule,
    classify_urls,
    lexical_features,
    split_urls,
    train_url_model,
)
from tests.comparing import assert_rows_equal, collect_rows
from tests.llm import corpus
from tests.llm.corpus import random_text

PAGES_SCHEMA = "page_id long, url string"


@pytest.fixture(scope="module")
def untrained(spark):
    return train_url_model(
        corpus.table(spark, [("a", None)], "url string, blocked boolean")
    )


def generate_labelled_urls(seed, count):
    """Yield (url, blocked) pairs.

    A URL is blocked if it has the .invalid TLD, a numeric host, or both a deep path and many
    query parameters.
    """
    rng = Random(seed)
    for _ in range(count):
        tld = rng.choice(["test"] * 5 + ["example", "invalid"])
        has_numeric_host = rng.random() < 0.15
        depth = rng.randrange(6)
        num_params = rng.randrange(6)
        host = rng.getrandbits(120) if has_numeric_host else random_text(rng, 1)
        path = "/".join(random_text(rng, depth).split())
        query = "&".join(["k=v"] * num_params)
        is_blocked = (
            tld == "invalid" or has_numeric_host or (depth > 3 and num_params > 2)
        )
        yield f"https://{host}.{tld}/{path}?{query}", is_blocked


def test_longest_matching_rule_takes_precedence(spark, any_size, untrained):
    long_path = "/en/" + "a" * 200_000
    cases = {
        "http://net/": ("net", "/", "net/", "block"),
        "http://a.net": ("a.net", "", None, "allow"),
        "http://planet/x": ("planet", "/x", None, "allow"),
        "HTTP://WWW.Éxample.NET/en/": ("www.Éxample.net", "/en/", "net/", "block"),
        "http://M.Example.Net/en/A?b#c": (
            "m.example.net",
            "/en/A",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://example.net/en": ("example.net", "/en", "net/", "block"),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "http://example.com/de/\n1": (
            "example.com",
            "/de/\n1",
            "example.com/de/",
            "block",
        ),
        "http://example.com:80/de/": ("example.com:80", "/de/", None, "allow"),
        "x://a.org?to=http://b.net/": ("a.org", "", None, "allow"),
        "://a.org/fr/#/": ("a.org", "/fr/", "org/fr/", "allow"),
        "http://tie/": ("tie", "/", "tie/", "block"),
        f"http://example.net{long_path}": (
            "example.net",
            long_path,
            "example.net/en/",
            "allow",
        ),
        "example.net/de/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [*enumerate(cases), (0, "http://net/"), (None, "http://net/")]
    pages = corpus.table(spark, rows, PAGES_SCHEMA).withColumns(
        dict.fromkeys(["host", "rule"], lit(1))
    )
    rules = [*URL_RULES, Rule("allow", "tie"), Rule("block", "tie")]

    result = classify_urls(pages, rules, untrained).drop("block_probability")
    assert_rows_equal(result, [(page_id, *cases[url]) for page_id, url in rows])


def test_extracts_lexical_features(spark):
    url = "http://a-1.b.test/x//y.html?p=22&q#r&s"
    parsed_urls = split_urls(corpus.table(spark, [(1, url), (2, None)], PAGES_SCHEMA))
    entropy = -sum(
        n / len(url) * math.log2(n / len(url)) for n in Counter(url).values()
    )
    assert_rows_equal(
        parsed_urls.select(
            *(value.alias(name) for name, value in lexical_features().items())
        ),
        [
            (38, 10, 3, 1, 2, 3 / 38, entropy, 2, 4, 4),
            (0, 0, 0, 0, 0, 0.0, 0.0, 0, 0, 0),
        ],
    )


def test_decision_stump_leaf_values_equal_newton_step(spark):
    rows = [(1.0, False)] * 4 + [(2.0, True)] * 3 + [(None, True), (0.0, None)]
    examples = corpus.table(spark, rows, "x double, y boolean")
    (tree,) = train_boosted_trees(
        examples, ["x"], "y", trees=1, depth=1, rate=1.0
    ).trees

    # In each leaf, gradients sum to +/-4 * 0.5 and Hessians to 4 * 0.25, plus L2 regularisation.
    assert tree.cuts == {1: ("x", 1.0)} and (tree.values[2], tree.values[3]) == (
        -1.0,
        1.0,
    )


def test_boosted_trees_classify_held_out_urls(spark):
    model = train_url_model(
        corpus.table(
            spark, generate_labelled_urls(1, 3000), "url string, blocked boolean"
        )
    )
    urls, labels = zip(*generate_labelled_urls(2, 1000))
    verdicts = collect_rows(
        classify_urls(corpus.table(spark, enumerate(urls), PAGES_SCHEMA), [], model),
        "page_id",
        "verdict",
    )

    assert (
        sum((verdict == "block") == labels[page_id] for page_id, verdict in verdicts)
        >= 980
    )


def test_empty_input(spark):
    assert classify_urls(corpus.table(spark, [], PAGES_SCHEMA), URL_RULES).isEmpty()


def test_query_matches_reference_on_sample_data(spark, sample_dir):
    urls = dict(
        collect_rows(
            spark.read.parquet(f"{sample_dir}/pages.parquet"), "page_id", "url"
        )
    )
    result = url_verdicts(spark, sample_dir)
    corpus.assert_native_plan(result)

    for page_id, host, path, rule, verdict, block_probability in collect_rows(result):
        assert (host, path) == re.search(
            "://([^/?#]*)([^?#]*)", urls.pop(page_id)
        ).groups()
        matching_rules = {
            candidate.host + candidate.path: candidate.verdict
            for candidate in URL_RULES
            if f".{host}".endswith(f".{candidate.host}")
            and path.startswith(candidate.path)
        }
        assert rule == max(matching_rules, key=len, default=None)
        assert verdict == matching_rules.get(
            rule, "block" if block_probability > 0.5 else "allow"
        )
    assert not urls
