"""Document scoring with a recurrent language model trained on the corpus.

Text is split on ASCII whitespace, A-Z is lowercased, and an end token is appended. The network
predicts symbols: the most frequent words each have a dedicated symbol, and all other words share a
symbol based on their three-byte suffix. Within a shared symbol, word probabilities come from exact
corpus counts with add-one smoothing. The model is therefore a distribution over every word in the
corpus, with some probability mass reserved for unseen words with each suffix.

Word counts stay in a DataFrame. Only the most frequent words are broadcast; rarer words are looked
up with a join.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    length,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    pmod,
    substring,
    xxhash64,
    zeroifnull,
)

from marketlayers.llm import frames
from marketlayers.llm.averaging import (
    WEIGHT_BLOCKS_SCHEMA,
    average_weights,
    to_weight_blocks,
)
from marketlayers.llm.frames import iter_text_chunks
from marketlayers.llm.gru import END_SYMBOL, Network, NetworkShape, Trainer
from marketlayers.llm.words import (
    WHITE_SPACE,
    TokenizedTexts,
    as_list,
    distinct,
    lengths_to_offsets,
)

# Enough text to fill the network's batch dimension.
_CHUNK_BYTES = 2**21
_SUFFIX_BYTES = 3
_MAX_BROADCAST_WORD_BYTES = 64
_COUNTS_PER_FLUSH = 1_500_000
_SYMBOLS_PER_BATCH = 5_000_000
_UNKNOWN_SUFFIX = 1

_PARTIAL_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, log_counts double, within double,"
    " rare array<binary>, network double"
)


def count_words(texts: DataFrame) -> DataFrame:
    """Return each `word` (binary) with its `count`, pre-aggregating in each task before the shuffle."""

    def merge_counts(buffer: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        groups = pa.Table.from_batches(buffer).group_by("values", use_threads=False)
        sums = groups.aggregate([("counts", "sum")])
        return pa.table(
            {"word": sums["values"], "count": sums["counts_sum"]}
        ).to_batches(2**16)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for _, chunk in iter_text_chunks(batches, _CHUNK_BYTES):
            words = (
                TokenizedTexts(chunk, WHITE_SPACE, lower=True).array().cast(pa.binary())
            )
            buffer.append(pa.RecordBatch.from_struct_array(words.value_counts()))
            if sum(map(len, buffer)) > _COUNTS_PER_FLUSH:
                yield from merge_counts(buffer)
                buffer = []
        if buffer:
            yield from merge_counts(buffer)

    partial_counts = texts.select("text").mapInArrow(
        count_partition, "word binary, count long"
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


@dataclass
class Vocabulary:
    """Corpus statistics broadcast to tasks: common `words` in rank order and per-symbol totals."""

    words: pa.Array
    counts: np.ndarray
    own_symbols: int
    endings: dict[bytes, int]
    totals: np.ndarray
    tokens: int
    distinct_tokens: int


class _SymbolEncoder:
    """Encodes texts as symbols within a single task."""

    def __init__(self, vocabulary: Vocabulary):
        words = as_list(vocabulary.words)
        n_dedicated = vocabulary.own_symbols
        self.endings = vocabulary.endings
        self.log_totals = np.log10(np.maximum(vocabulary.totals, 1))
        self.ranks = dict(zip(words, itertools.count()))
        # The last entry of each array is the fallback for rare words (rank -1).
        self.symbols = np.append(
            self._ending_symbols(words), np.uint16(_UNKNOWN_SUFFIX)
        )
        self.symbols[:n_dedicated] = _UNKNOWN_SUFFIX + 1 + np.arange(n_dedicated)
        self.log_counts = np.log10(np.append(vocabulary.counts, 0) + 1)
        self.shares_symbol = np.arange(len(words) + 1) >= n_dedicated

    def _ending_symbols(self, words: list[bytes]) -> np.ndarray:
        get_symbol = self.endings.get
        return np.array(
            [get_symbol(word[-_SUFFIX_BYTES:], _UNKNOWN_SUFFIX) for word in words],
            np.uint16,
        )

    def read(self, texts: list[bytes]) -> tuple[TokenizedTexts, np.ndarray, np.ndarray]:
        """Tokenize `texts` and return the words, their ranks (-1 if rare) and their symbols."""
        words = TokenizedTexts(texts, WHITE_SPACE, lower=True)
        unique_words, codes = distinct(words.array())
        ranks = np.fromiter(
            map(self.ranks.get, unique_words, itertools.repeat(-1)), np.int64
        )
        symbols, is_rare = self.symbols[ranks], ranks < 0
        symbols[is_rare] = self._ending_symbols(
            list(itertools.compress(unique_words, is_rare.tolist()))
        )
        return words, ranks[codes], symbols[codes]

    def partial_scores(self, texts: list[bytes]) -> tuple[np.ndarray, pa.RecordBatch]:
        """Return the symbols with end tokens, and the per-text sums that need no network or join."""
        words, ranks, symbols = self.read(texts)
        text_indices = words.owners()
        log_counts = self.log_counts[ranks]
        within_symbol_log_probs = self.shares_symbol[ranks] * (
            log_counts - self.log_totals[symbols]
        )
        n_rare = np.bincount(text_indices[ranks < 0], minlength=len(texts))
        rare_words = words.array().filter(ranks < 0).cast(pa.binary())
        stats = {
            "n_tokens": words.counts + 1,
            "n_known": words.counts - n_rare,
            "log_counts": np.bincount(text_indices, log_counts, len(texts)).astype(
                float
            ),
            "within": np.bincount(
                text_indices, within_symbol_log_probs, len(texts)
            ).astype(float),
            "rare": pa.ListArray.from_arrays(lengths_to_offsets(n_rare), rare_words),
        }
        return np.insert(symbols, words.bounds[1:], END_SYMBOL), pa.record_batch(stats)


def _build_vocabulary(
    counts: DataFrame, n_docs: int, shape: NetworkShape, common_words: int
) -> Vocabulary:
    count = col("count")
    is_short = length("word") <= _MAX_BROADCAST_WORD_BYTES
    aggs = (F.sum(count).alias("tokens"), F.count("*").alias("words"))
    # A histogram of under a thousand buckets finds the frequency cutoff without a global sort.
    histogram = counts.groupBy(floor(16 * log2(count))).agg(
        F.max(count).alias("top"), *aggs
    )
    histogram = sorted(histogram.collect(), key=lambda bucket: -bucket.top)
    cumulative_words = itertools.accumulate(bucket.words for bucket in histogram)
    rare_cutoff = next(
        (
            bucket.top
            for bucket, n in zip(histogram, cumulative_words)
            if n > common_words
        ),
        0,
    )
    common = counts.filter(is_short & (count > rare_cutoff)).toArrow()
    common = common.sort_by([("count", "descending"), ("word", "ascending")])

    frequencies = common["count"].to_numpy()
    symbol_budget = shape.symbols - _UNKNOWN_SUFFIX - 1
    shared_cutoff = (
        int(frequencies[symbol_budget // 2])
        if len(common) > symbol_budget // 2
        else rare_cutoff
    )
    n_dedicated = int(np.count_nonzero(frequencies > shared_cutoff))
    suffix = substring("word", -_SUFFIX_BYTES, _SUFFIX_BYTES).alias("ending")
    suffixes = (
        counts.filter(~is_short | (count <= shared_cutoff)).groupBy(suffix).agg(*aggs)
    )
    suffixes = suffixes.orderBy(desc("tokens"), "ending").take(
        symbol_budget - n_dedicated
    )

    n_tokens = sum(bucket.tokens for bucket in histogram)
    n_words = sum(bucket.words for bucket in histogram)
    suffix_masses = [row.tokens + row.words for row in suffixes]
    unknown_mass = (
        n_tokens
        + n_words
        - int(frequencies[:n_dedicated].sum())
        - n_dedicated
        - sum(suffix_masses)
    )
    totals = [
        n_docs + 1,
        unknown_mass + 1,
        *(frequencies[:n_dedicated] + 1),
        *(mass + 1 for mass in suffix_masses),
    ]
    first_suffix_symbol = _UNKNOWN_SUFFIX + 1 + n_dedicated
    return Vocabulary(
        words=common["word"].combine_chunks(),
        counts=frequencies,
        own_symbols=n_dedicated,
        endings={
            bytes(row.ending): symbol
            for symbol, row in enumerate(suffixes, first_suffix_symbol)
        },
        totals=np.pad(np.array(totals, float), (0, shape.symbols - len(totals))),
        tokens=n_tokens + n_docs,
        distinct_tokens=n_words + (n_docs > 0),
    )


@dataclass
class LanguageModel:
    counts: DataFrame
    vocabulary: Broadcast[Vocabulary]
    shape: NetworkShape
    weights: np.ndarray


def _train_round(
    model: LanguageModel, texts: DataFrame, learning_rate: float, bptt_steps: int
) -> np.ndarray:
    """Train a copy of the model on each partition of `texts` and return the averaged weights."""
    vocabulary = model.vocabulary
    shape = model.shape
    weights = model.weights

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer = Trainer(Network(shape, weights), learning_rate, bptt_steps)
        encoder = None
        n_tokens = 0
        for _, chunk in iter_text_chunks(batches, _CHUNK_BYTES):
            encoder = encoder or _SymbolEncoder(vocabulary.value)
            words, _, symbols = encoder.read(chunk)
            trainer.learn(np.insert(symbols, words.bounds[1:], END_SYMBOL))
            n_tokens += len(symbols) + len(chunk)
        if n_tokens:
            yield to_weight_blocks(trainer.network.weights, n_tokens)

    return average_weights(
        texts.select("text").mapInArrow(train_partition, WEIGHT_BLOCKS_SCHEMA), weights
    )


def train_language_model(
    docs: DataFrame,
    shape: NetworkShape = NetworkShape(),
    epochs: int = 1,
    averagings: int = 3,
    learning_rate: float = 0.02,
    bptt_steps: int = 16,
    common_words: int = 250_000,
) -> LanguageModel:
    """Count words and train the network on every row of `docs`, including duplicates.

    Each epoch hashes the rows into `averagings` splits. For each split, all tasks start from the
    same weights, train with backpropagation truncated to `bptt_steps` tokens, and have their weights
    averaged. `common_words` caps the size of the broadcast vocabulary. If `docs` is empty, every
    word is out of vocabulary.
    """
    texts = frames.select_id_and_text(docs)
    counts = frames.materialize_and_clean_shuffle(count_words(texts), "word-counts")
    vocabulary = _build_vocabulary(counts, texts.count(), shape, common_words)
    broadcast_vocabulary = frames.broadcast_by_value(docs.sparkSession, vocabulary)
    model = LanguageModel(
        counts,
        broadcast_vocabulary,
        shape,
        Network.from_counts(shape, vocabulary.totals).weights,
    )
    split_id = pmod(xxhash64("doc_id"), lit(averagings))
    n_rounds = epochs * averagings
    for round_index in range(n_rounds):
        split = texts.filter(split_id == round_index % averagings)
        model.weights = _train_round(
            model, split, learning_rate * (1 - round_index / n_rounds), bptt_steps
        )
    return model


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known`, `train_tokens`, `base_score` and `score` for each row.

    `n_known` counts the tokens seen in training. `score` is the log10 probability of the whole text
    under the model, and `base_score` is the same under a unigram baseline with add-one smoothing.
    An empty text consists of just the end token. Null ids and duplicate rows are scored normally.
    """
    vocabulary = model.vocabulary
    shape = model.shape
    weights = model.weights

    def add_network_scores(
        buffer: list[tuple[np.ndarray, pa.RecordBatch]],
    ) -> pa.RecordBatch:
        symbols, stats = zip(*buffer)
        stats = pa.concat_batches(stats)
        lengths = stats["n_tokens"].to_numpy()
        log_likelihoods = Network(shape, weights).log_likelihoods(
            np.concatenate(symbols), lengths
        )
        return stats.append_column("network", pa.array(log_likelihoods / math.log(10)))

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, buffer = None, []
        for rows, texts in iter_text_chunks(batches, _CHUNK_BYTES):
            encoder = encoder or _SymbolEncoder(vocabulary.value)
            symbols, stats = encoder.partial_scores(texts)
            buffer.append((symbols, stats.add_column(0, "doc_id", rows["doc_id"])))
            # Batch many texts so that the longest ones are processed in the same time steps.
            if sum(len(symbols) for symbols, _ in buffer) > _SYMBOLS_PER_BATCH:
                yield add_network_scores(buffer)
                buffer = []
        if buffer:
            yield add_network_scores(buffer)

    partial_scores = frames.select_id_and_text(docs).mapInArrow(
        score_partition, _PARTIAL_SCORES_SCHEMA
    )
    partial_scores = frames.materialize_and_clean_shuffle(
        partial_scores.withColumn("row", monotonically_increasing_id()), "scores"
    )
    rare_word_stats = (
        partial_scores.select("row", explode("rare").alias("word"))
        .join(model.counts, "word")
        .groupBy("row")
        .agg(
            F.count("*").alias("found"),
            F.sum(log10(col("count") + 1)).alias("found_logs"),
        )
    )
    train_tokens = vocabulary.value.tokens
    distinct_tokens = vocabulary.value.distinct_tokens
    n_known_rare = zeroifnull("found")
    rare_log_counts = zeroifnull("found_logs")
    log_total = col("n_tokens") * math.log10(train_tokens + distinct_tokens + 1)
    log_end_count = math.log10(vocabulary.value.totals[END_SYMBOL])
    return partial_scores.join(rare_word_stats, "row", "left").select(
        "doc_id",
        "n_tokens",
        (col("n_known") + n_known_rare + int(train_tokens > 0)).alias("n_known"),
        lit(train_tokens).cast("long").alias("train_tokens"),
        (col("log_counts") + rare_log_counts + log_end_count - log_total).alias(
            "base_score"
        ),
        (col("network") + col("within") + rare_log_counts).alias("score"),
    )
