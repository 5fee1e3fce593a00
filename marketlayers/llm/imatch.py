"""I-Match fingerprints, in built-in expressions only.

The lexicon is the terms whose inverse document frequency lies in a band: neither so common that all
texts share them nor so rare that they are slips. A text's distinct lexicon terms are sorted and
hashed (Chowdhury et al., 2002). As one changed term breaks that hash, the same is done for random
subsets of the lexicon (Kolcz et al., "Improved Robustness of Signature-Based Near-Replica Detection
via Lexicon Randomization", 2004). These grow ever sparser, so the share of hashes that two texts
agree on falls gradually as they are edited apart, whatever their length.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_union,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    expr,
    flatten,
    lit,
    log,
    lower,
    lpad,
    posexplode_outer,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from marketlayers.llm import frames

_TERM_SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# So many terms make a set of a few megabytes and, by Zipf's law, most of what a text holds.
FREQUENT_TERMS = 50_000


def _distinct_terms() -> Column:
    """The text's distinct lower-case terms. There is always one, though it may be empty."""
    return array_distinct(split(lower(frames.text_or_empty()), _TERM_SEPARATOR_PATTERN))


def build_lexicon(
    docs: DataFrame, min_idf: float = 2.5, max_idf: float = 10.0
) -> DataFrame:
    """The hashed `term` and the `idf` of all terms with ln(rows / rows holding it) in the band.

    Every row counts, repeated and empty ones too. However large the corpus grows, the lexicon has
    at most exp(`max_idf`) times the terms of an average text.
    """
    words = docs.select(explode(_distinct_terms()).alias("word")).filter(
        col("word") != ""
    )
    holding = words.groupBy(xxhash64("word").alias("term")).count()
    idf = log(lit(docs.count()) / col("count")).alias("idf")
    in_band = holding.select("term", idf).filter(col("idf").between(min_idf, max_idf))
    return frames.materialize_and_clean_shuffle(in_band, "lexicon")


def subset_masks(subsets: int, most_bits: int) -> list[int]:
    """A term is in a subset if its hash has none of that mask's bits; each bit halves the share."""

    def mask(number: int) -> int:
        # Drawn by a digest, so that stored signatures stay comparable in any Python version.
        bits = sorted(
            range(63), key=lambda bit: sha256(f"{number} {bit}".encode()).digest()
        )
        return sum(1 << bit for bit in bits[: 1 + number * most_bits // subsets])

    return list(map(mask, range(subsets)))


def _signature(terms: Column, text_hash: Column, masks: Sequence[int]) -> Column:
    def hashed(some: Column) -> Column:
        return when(size(some) > 0, xxhash64(some))

    def subset(mask: int) -> Column:
        return F.filter(terms, lambda term: term.bitwiseAND(mask) == 0)

    whole = coalesce(hashed(terms), text_hash)
    return concat(array(whole), transform(array(*map(subset, masks)), hashed))


def _filter_frequent_terms(hashes: str, lexicon: DataFrame) -> Column:
    """The terms in the array column `hashes` that are among the lexicon's `FREQUENT_TERMS`."""
    ordered = lexicon.orderBy("idf") if "idf" in lexicon.columns else lexicon
    leading = ordered.limit(FREQUENT_TERMS).select("term").collect()
    # As SQL, because `isin` would call the JVM for each value.
    listed = ", ".join(f"{row.term:d}L" for row in leading if row.term is not None)
    return expr(f"filter({hashes}, term -> term IN ({listed or 'NULL'}))")


def fingerprint_texts(
    rows: DataFrame,
    lexicon: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    carry: Sequence[str] = (),
    subsets: int = 63,
    most_bits: int = 9,
) -> DataFrame:
    """`keys`, the `carry` columns and a `signature` for each different pair of keys and `text`.

    The signature has the hash for the whole lexicon, then those of `subsets` that keep from a half
    down to the share `2 ** -most_bits` of it; null where the text has no term of a subset. A text
    without any lexicon term, such as an empty one, has the hash of its bytes first, and so matches
    only its copies. Null is a key like any other, and repeated rows give one row.

    The lexicon's most frequent terms are found within a text's own row. Only the other terms get
    a row each, to be joined with the lexicon, because a task must sort such rows to gather them.
    That needs no shuffle if `rows` are partitioned by some of the `keys` and the lexicon is small
    enough to broadcast.
    """
    names = ("place", "term", "terms", "frequent", "text_hash", "carried")
    place, term, terms, frequent, text_hash, carried = (
        frames.unique_column_name(rows, n) for n in names
    )
    texts = rows.select(
        *keys,
        frames.text_hash().alias(text_hash),
        struct(*carry).alias(carried),
        transform(_distinct_terms(), lambda word: xxhash64(word)).alias(terms),
    ).withColumn(frequent, _filter_frequent_terms(terms, lexicon))
    others = posexplode_outer(array_except(terms, frequent)).alias(place, term)
    # A text's first row stays in any case, and alone holds its carried columns and frequent terms.
    is_first = coalesce(place, lit(0)) == 0
    once = {name: when(is_first, col(name)) for name in (carried, frequent)}
    words = texts.select("*", others).drop(terms).withColumns(once)
    known = frames.broadcast_if_small(lexicon.select(col("term").alias(terms)))
    found = array_union(flatten(collect_set(frequent)), collect_set(terms))
    gathered = (
        words.join(known, col(term) == col(terms), "left")
        .filter(is_first | col(terms).isNotNull())
        .groupBy(*keys, text_hash)
        .agg(sort_array(found).alias(terms), F.max(carried).alias(carried))
    )
    signature = _signature(col(terms), col(text_hash), subset_masks(subsets, most_bits))
    return gathered.select(*keys, f"{carried}.*", signature.alias("signature"))


def signature_similarity(signature: Column, other: Column) -> Column:
    """Of the hashes that either signature has, the share on which they agree: 1 for equal texts."""
    agrees = zip_with(
        signature, other, lambda a, b: when(coalesce(a, b).isNotNull(), a.eqNullSafe(b))
    )
    return size(F.filter(agrees, lambda same: same)) / size(array_compact(agrees))


def signature_to_hex(signature: Column) -> Column:
    """The signature as text: 16 digits per hash, none for a missing one, parted by colons."""
    digits = transform(signature, lambda h: coalesce(lpad(F.hex(h), 16, "0"), lit("")))
    return lower(array_join(digits, ":"))
