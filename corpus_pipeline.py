"""From raw documents to packed training sequences.

Each stage takes the SparkSession, the full output of the previous stage, and the input table
directory. All stages except the last preserve their input columns. Null ids, null texts and
duplicate rows are handled as documented by each stage's operator in `marketlayers.llm`. Empty
input produces empty output.
"""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Callable, Sequence
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, when

from marketlayers.llm import decontamination, packing, simhash, substrings, toxicity
from marketlayers.llm.frames import (
    limit_buffers,
    read_documents,
    read_table,
    unique_column_name,
    materialize_and_clean_shuffle,
)
from marketlayers.session import build_session

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _with_buffer_limits(stage: Stage) -> Stage:
    """Apply the session's buffer limits before the stage runs, since it may be run standalone."""

    @wraps(stage)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        limit_buffers(spark)
        return stage(spark, docs, sf_dir)

    return wrapper


@_with_buffer_limits
def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier chain trained on the labelled `documents`.

    Nothing is dropped if there are no labels.
    """
    labels = read_table(spark, sf_dir, "labels")
    classifier_chain = toxicity.train_on_toxic_flag(
        read_table(spark, sf_dir, "documents"), labels
    )
    return toxicity.drop_toxic(docs, classifier_chain)


@_with_buffer_limits
def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each cluster linked by a SimHash Hamming distance of at most 3."""
    return simhash.drop_near_duplicates(docs, shingle=3, max_distance=3)


@_with_buffer_limits
def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated 50-word passages, update `n_chars` and drop documents that lose all words."""
    stats_col = unique_column_name(docs, "repeats")
    deduped = substrings.remove_repeated_passages(docs, window=50, result=stats_col)
    stats = col(stats_col)
    is_unchanged = stats.n_removed == 0
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        deduped = deduped.withColumn(
            "n_chars", when(is_unchanged, col("n_chars")).otherwise(length)
        )
    return deduped.filter(is_unchanged | (stats.n_removed < stats.n_words)).drop(
        stats_col
    )


@_with_buffer_limits
def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that share ten consecutive words with a `benchmark` item."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark"), window=10
    )


@_with_buffer_limits
def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its token `ids`, checksum and packed position."""
    chunks = packing.tokenize_into_pieces(docs, capacity=2048)
    return packing.pack_pieces(
        chunks.withColumn("ids_crc32", crc32("ids")), capacity=2048
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result in the shared directory."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize_and_clean_shuffle(stage(spark, docs, sf_dir), name)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--data", required=True, help="the folder of input tables")
    parser.add_argument(
        "--out", required=True, help="a new folder for the sequences, as Parquet"
    )
    args = parser.parse_args(argv)
    packing.assemble_sequences(run(build_session(), args.data)).write.parquet(args.out)


if __name__ == "__main__":
    main()
