"""Small test corpora. All texts, including the toxic ones, are synthetic."""

from __future__ import annotations

import re
from collections.abc import Iterable
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from marketlayers.llm.frames import BROADCAST_ROWS_SETTING

_SYLLABLES = "ba be da de fi fo ga gu ka ki la lo ma mi na no pa pe ra ri sa so ta tu vé wü".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "Two WORDS",
    "ÉCOLE École école\u00a0with\u2003wide\u0085spaces",
    "日本語のテキスト 🙂🙂 nul\0byte",
    "!!! ... ???",
    "x" * 5000,
]

# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMN_NAMES = (
    "text_hash start end spans count root rank first size row term place serial fate fate_doc_id"
    " repeats_found repeats_cut contamination_scanned labels score chain fingerprint a.b"
).split()

# Use tiny Arrow batches and disable broadcast joins to exercise the large-table code paths.
LARGE_INPUT_CONF = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    BROADCAST_ROWS_SETTING: "0",
}


def random_text(rng: Random, num_words: int) -> str:
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def random_toxic_text(rng: Random, num_words: int, *insults: str) -> str:
    words = random_text(rng, num_words).split()
    for insult in insults * 2:
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def table(
    spark: SparkSession, rows: Iterable[tuple], schema_ddl: str, num_partitions: int = 3
) -> DataFrame:
    schema = spark.createDataFrame([], schema_ddl).schema
    rows = list(rows)
    values = {name: [row[i] for row in rows] for i, name in enumerate(schema.names)}
    return spark.createDataFrame(pa.table(values), schema).repartition(num_partitions)


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    return table(spark, rows, "doc_id long, text string", num_partitions)


def with_conflicting_columns(docs_df: DataFrame) -> DataFrame:
    return docs_df.withColumns({name: lit(name) for name in CONFLICTING_COLUMN_NAMES})


def assert_conflicting_columns_preserved(result_df: DataFrame) -> None:
    arrow_table = result_df.toArrow()
    assert all(
        set(arrow_table[name].to_pylist()) == {name}
        for name in CONFLICTING_COLUMN_NAMES
    )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_native_plan(df: DataFrame) -> None:
    assert not re.search(
        "Python|Pandas|InArrow|Cartesian|NestedLoop", get_physical_plan(df)
    )


def run_corpus_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark"):
            conn.read_parquet(str(Path(data_dir, f"{name}.parquet"))).create_view(name)
        return pa.table(conn.sql(statement))
